"""Validate table constraints with a data-quality query, since Parquet does not enforce them.

Each row emits key claims: it *holds* its primary and unique keys, and *needs* the parent key of
each of its foreign keys. Every claimed key must be held by exactly one row. A failed row-level
check is modelled as needing a key that no row holds. This lets a single aggregation validate all
constraints across any number of tables, with partial aggregation before the shuffle.
"""

from collections.abc import Collection, Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, get, lit, xxhash64

from docloom.functions.arrays import string_array
from docloom.operators.merge import hashes_fit_broadcast, prefilter_by_key_hash
from docloom.operators.reshape import union_all
from docloom.plans.tables import Table
from docloom.runtime.sizes import fits_broadcast

_MAX_ERROR_EXAMPLES = 20
_VIOLATION_SCHEMA = "STRUCT<rule: INT, row_count: BIGINT>"


class ConstraintError(ValueError):
    """Raised on constraint violations. `examples` has the first few rows of `find_violations`."""

    def __init__(self, examples: Sequence[Row]):
        self.examples = examples
        super().__init__(
            "; ".join(f"{row.rule} is broken at {row.key}" for row in examples)
        )


def row_rules(table: Table) -> dict[str, str]:
    """Return the SQL predicate of each row-level rule. As in SQL, a null result passes."""
    rules = {}
    for column in table.fields:
        if column.required:
            rules[f"not_null({column.name})"] = f"`{column.name}` IS NOT NULL"
        if column.width:
            rules[f"width({column.name})"] = (
                f"length(`{column.name}`) <= {column.width}"
            )
    return {**rules, **table.checks}


def find_violations(
    tables: Iterable[Table],
    new_dfs: Mapping[str, DataFrame],
    existing_dfs: Mapping[str, DataFrame] | None = None,
    prechecked_keys: Collection[tuple[str, tuple[str, ...]]] = (),
) -> DataFrame:
    """Return the violations that appending `new_dfs` to `existing_dfs` would cause.

    Both mappings are keyed by table name. Each result row has the `rule`, such as
    `abode.foreign_key(person_id)`, the offending `key` as text, and the `row_count` for that key.
    Nulls compare equal in unique keys. A missing parent is reported under each foreign key that
    references it. Foreign keys to tables outside `tables` aren't checked, and existing rows aren't
    validated against each other.

    `prechecked_keys` are (table name, key) pairs whose new values the caller has already checked
    against the existing data, so the existing values don't need to be read again.
    """
    builder = _KeyClaimBuilder(tables, prechecked_keys)
    new_claims = union_all(
        [builder.of_new_rows(name, df) for name, df in new_dfs.items()]
    )
    existing_dfs = {
        name: df
        for name, df in (existing_dfs or {}).items()
        if builder.must_look_up(name)
    }
    key_cols = [xxhash64("scope", "key").alias("key_hash"), "scope", "key"]
    count_exprs = [
        f"struct({rule_id}, count_if(rule = {rule_id}))"
        for rule_id in builder.foreign_keys
    ]
    count_exprs.append("struct(scope, count_if(rule = scope))")
    key_counts = new_claims.groupBy(*key_cols).agg(
        F.expr("count_if(holds) AS holders"),
        F.expr(
            f"array({', '.join(f'CAST({expr} AS {_VIOLATION_SCHEMA})' for expr in count_exprs)}) AS needs"
        ),
    )
    if existing_dfs:
        existing_keys = union_all(
            builder.of_stored_rows(name, df) for name, df in existing_dfs.items()
        )
        should_prefilter = not fits_broadcast(existing_keys) and all(
            map(fits_broadcast, new_dfs.values())
        )
        if should_prefilter and hashes_fit_broadcast(new_claims):
            existing_keys = prefilter_by_key_hash(
                existing_keys, new_claims, ["scope", "key"]
            )
        existing_keys = (
            existing_keys.select(*key_cols).distinct().withColumn("known", lit(1))
        )
        key_counts = key_counts.join(
            existing_keys, ["key_hash", "scope", "key"], "left"
        )
        key_counts = key_counts.withColumn(
            "holders", F.expr("holders + coalesce(known, 0)")
        )
    violations_expr = f"if(holders > 0, array(CAST(struct(scope, holders) AS {_VIOLATION_SCHEMA})), needs)"
    violations = key_counts.filter("holders <> 1").selectExpr(
        "key", f"inline({violations_expr})"
    )
    rule_name = get(string_array(builder.rules), col("rule")).alias("rule")
    return violations.filter("row_count > 0").select(rule_name, "key", "row_count")


def enforce(violations: DataFrame) -> None:
    """Raise `ConstraintError` if there are any violations."""
    examples = violations.orderBy("rule", "key").take(_MAX_ERROR_EXAMPLES)
    if examples:
        raise ConstraintError(examples)


class _KeyClaimBuilder:
    """Convert rows to key claims: a `key` within a `scope`, held or needed under a `rule`.

    Scopes and rules are encoded as indexes into `rules` to keep the shuffled rows small.
    """

    def __init__(self, tables: Iterable[Table], prechecked_keys: Collection):
        self._tables = {table.name: table for table in tables}
        self._unstored_keys = prechecked_keys
        self._keys_to_look_up: set[tuple[str, tuple[str, ...]]] = set()
        self.rules: list[str] = []
        self.foreign_keys: list[int] = []

    def of_new_rows(self, name: str, df: DataFrame) -> DataFrame:
        table = self._tables[name]
        claims = [self._holds(table, key) for key in table.all_keys]
        self._keys_to_look_up |= {(name, key) for key in table.all_keys} - set(
            self._unstored_keys
        )
        for rule, predicate in row_rules(table).items():
            rule_id = self._number(table, rule)
            claims.append(
                _claim_sql(
                    rule_id, rule_id, table.key or table.columns, f"NOT ({predicate})"
                )
            )
        for column in table.foreign_keys:
            if parent := self._tables.get(column.parent):
                self._keys_to_look_up.add((parent.name, parent.key))
                scope_id = self._key_number(parent, parent.key)
                rule_id = self._number(table, f"foreign_key({column.name})")
                self.foreign_keys.append(rule_id)
                claims.append(
                    _claim_sql(
                        scope_id, rule_id, [column.name], f"`{column.name}` IS NOT NULL"
                    )
                )
        return _explode_claims(df, claims)

    def must_look_up(self, name: str) -> list[tuple[str, ...]]:
        """Return the table's keys that the new rows seen so far could duplicate or reference."""
        return [
            key
            for key in self._tables[name].all_keys
            if (name, key) in self._keys_to_look_up
        ]

    def of_stored_rows(self, name: str, df: DataFrame) -> DataFrame:
        table = self._tables[name]
        return _explode_claims(
            df, [self._holds(table, key) for key in self.must_look_up(name)]
        )

    def _holds(self, table: Table, key: Sequence[str]) -> str:
        rule_id = self._key_number(table, key)
        return _claim_sql(rule_id, rule_id, key)

    def _key_number(self, table: Table, key: Sequence[str]) -> int:
        return self._number(table, f"unique({', '.join(key)})")

    def _number(self, table: Table, rule: str) -> int:
        qualified_name = f"{table.name}.{rule}"
        if qualified_name not in self.rules:
            self.rules.append(qualified_name)
        return self.rules.index(qualified_name)


def _claim_sql(
    scope_id: int, rule_id: int, key: Sequence[str], needed_if: str | None = None
) -> str:
    key_sql = ", ".join(f"CAST(`{column}` AS STRING)" for column in key)
    fields = f"'scope', {scope_id}, 'rule', {rule_id}, 'key', array({key_sql}), 'holds', {needed_if is None}"
    return f"if({needed_if or 'true'}, named_struct({fields}), NULL)"


def _explode_claims(df: DataFrame, claims: Sequence[str]) -> DataFrame:
    array_type = (
        "ARRAY<STRUCT<scope: INT, rule: INT, key: ARRAY<STRING>, holds: BOOLEAN>>"
    )
    exploded = df.selectExpr(
        f"inline(CAST(array({', '.join(claims)}) AS {array_type}))"
    )
    return exploded.filter("scope IS NOT NULL")
