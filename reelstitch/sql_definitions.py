"""Reference DuckDB SQL for jobs with exact results, used to verify their output without Spark.

Each ``.sql`` file is stored next to the job it defines. It selects from the standard tables and
from the dependencies declared in its ``-- uses:`` line.
"""

import re
from functools import cache
from pathlib import Path


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def list_definition_names() -> list[str]:
    """Return the sorted names of all SQL definitions, covering jobs and their shared steps."""
    return sorted(_find_sql_files())


def _collect_dependencies(name: str, ordered_ctes: dict[str, str]) -> None:
    sql = _find_sql_files()[name].read_text(encoding="utf-8")
    for line in re.findall(r"^-- uses: (.+)$", sql, flags=re.MULTILINE):
        for dependency in line.split(", "):
            if dependency not in ordered_ctes:
                _collect_dependencies(dependency, ordered_ctes)
    ordered_ctes[name] = sql


def build_standalone_sql(name: str) -> str:
    """Build a single SQL statement for a definition, with its dependencies included as CTEs."""
    ordered_ctes: dict[str, str] = {}
    _collect_dependencies(name, ordered_ctes)
    cte_sql = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in ordered_ctes.items()
    )
    return f"WITH {cte_sql}\nSELECT * FROM {name}"
