"""Reference definitions of the queries in DuckDB SQL, for verifying results without Spark.

Each package keeps its statements in `sql/<name>.sql`. They read the tables of a data folder as
views, and may reference one another by name. Statements omit non-deterministic columns, such as
new surrogate keys.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}
DEFINITION_NAMES = frozenset(_SQL_FILES)


def build_definition_sql(name: str) -> str:
    """Return the statement in `<name>.sql`, with its transitive dependencies prepended as CTEs."""
    statement = _SQL_FILES[name].read_text(encoding="utf-8")
    dependencies: dict[str, str] = {}

    def collect_dependencies(sql: str) -> None:
        for relation in re.findall(r"\b(?:FROM|JOIN) (\w+)", sql):
            if relation in _SQL_FILES and relation not in dependencies:
                body = _SQL_FILES[relation].read_text(encoding="utf-8")
                collect_dependencies(body)
                dependencies[relation] = body

    collect_dependencies(statement)
    if not dependencies:
        return statement
    ctes = ",\n".join(
        f"{relation} AS MATERIALIZED (\n{body})"
        for relation, body in dependencies.items()
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{statement})"
