"""Tests for constraint validation, column defaults and computed columns."""

from collections import Counter
from datetime import datetime

import pytest

from docloom.customers.queries import broken_constraints
from docloom.definitions import build_definition_sql
from docloom.operators.constraints import ConstraintError, enforce, find_violations
from docloom.plans.tables import BIGINT, STRING, TIMESTAMP, Field, Table
from docloom.sources.literals import literal_rows
from tests.support import rows, run_duckdb_query

TEAM = Table(
    "team",
    (Field("id", BIGINT, required=True), Field("code", STRING, width=2)),
    key=("id",),
    unique=(("code",),),
    checks={"no_x": "code <> 'x'"},
)
PLAYER = Table(
    "player",
    (Field("name", STRING, required=True), Field("team", BIGINT, parent="team")),
)


def check(spark, teams=(), players=()):
    new_dfs = {
        "team": literal_rows(spark, teams, TEAM.schema),
        "player": literal_rows(spark, players, PLAYER.schema),
    }
    existing_teams = [(1, "a"), (8, "too long"), (8, "too long")]
    return find_violations(
        [TEAM, PLAYER],
        new_dfs,
        {"team": literal_rows(spark, existing_teams, TEAM.schema)},
    )


@pytest.mark.parametrize(
    ("teams", "players", "expected"),
    [
        ([(2, "😀😀"), (3, None)], [("", 1), ("", 2), ("", 8), ("", None)], []),
        ([], [(None, 1)], [("player.not_null(name)", [None, "1"], 1)]),
        ([(2, "b  ")], [], [("team.width(code)", ["2"], 1)]),
        ([(2, "x")], [], [("team.no_x", ["2"], 1)]),
        ([(2, "b"), (2, "c")], [("", 2)], [("team.unique(id)", ["2"], 2)]),
        ([(1, "b")], [], [("team.unique(id)", ["1"], 2)]),
        ([(2, "a")], [], [("team.unique(code)", ["a"], 2)]),
        ([(2, None), (3, None)], [], [("team.unique(code)", [None], 2)]),
        ([], [("p", 5), ("q", 5), ("r", 5)], [("player.foreign_key(team)", ["5"], 3)]),
    ],
)
def test_each_constraint_reports_only_its_own_violations(
    spark, teams, players, expected
):
    assert [tuple(row) for row in check(spark, teams, players).collect()] == expected


def test_enforce_raises_with_violated_constraint_name(spark):
    enforce(check(spark, [(2, "b")]))
    with pytest.raises(ConstraintError, match=r"team\.no_x"):
        enforce(check(spark, [(2, "x")]))


def test_stored_table_violations_match_individual_checks(spark, dirty_dir):
    _, orphaned_rows = run_duckdb_query(
        dirty_dir, build_definition_sql("check_foreign_keys")
    )
    _, incomplete_addresses = run_duckdb_query(
        dirty_dir, build_definition_sql("check_address_complete")
    )
    expected = Counter(
        (f"{table}.foreign_key({column})", str(id_))
        for table, column, _, id_ in orphaned_rows
    )
    expected += Counter(
        ("address.has_location", str(address[0])) for address in incomplete_addresses
    )
    violations = broken_constraints(spark, dirty_dir).collect()
    assert {(rule, key): count for rule, key, count in violations} == expected


def test_missing_parent_is_reported_for_each_referencing_table(spark):
    coach = Table("coach", (Field("team", BIGINT, parent="team"),))
    new_dfs = {
        "player": literal_rows(spark, [("p", 5), ("q", 5)], PLAYER.schema),
        "coach": literal_rows(spark, [(5,)], coach.schema),
    }
    assert rows(
        find_violations([TEAM, PLAYER, coach], new_dfs), "rule", "row_count"
    ) == Counter([("player.foreign_key(team)", 2), ("coach.foreign_key(team)", 1)])


def test_defaults_apply_only_to_omitted_columns(spark):
    table = Table(
        "example",
        (
            Field("given", STRING, default="'default'"),
            Field("omitted", STRING, default="'default'"),
            Field("initial", STRING, computed="left(omitted, 1)"),
            Field("loaded", TIMESTAMP, stamped=True),
        ),
    )
    input_df = literal_rows(spark, [(None, "extra")], "given string, undeclared string")
    load_time = datetime(2024, 3, 10, 2, 30)
    assert rows(table.complete(input_df, load_time)) == {
        (None, "default", "d", load_time): 1
    }
    assert table.complete(input_df).first().loaded > load_time


def test_key_with_undeclared_column_raises():
    with pytest.raises(ValueError, match="undeclared"):
        Table("example", (Field("id", BIGINT),), key=("other",))
