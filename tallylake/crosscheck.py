"""Independent DuckDB reference queries for verifying job output on small datasets.

Each package keeps its queries in a ``crosscheck`` folder, one file per result. A first line of ``-- uses: a, b``
includes ``a.sql`` and ``b.sql`` as CTEs named ``a`` and ``b``.
"""

from __future__ import annotations

from pathlib import Path

USES_DIRECTIVE = "-- uses:"


def crosscheck_files() -> dict[str, Path]:
    return {
        path.stem: path for path in Path(__file__).parent.glob("*/crosscheck/*.sql")
    }


def crosscheck_sql(name: str) -> str:
    """Build a self-contained query over the input tables, including its dependencies as CTEs."""
    files = crosscheck_files()
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = files[cte_name].read_text(encoding="utf-8")
        if sql.startswith(USES_DIRECTIVE):
            for dependency in (
                sql.splitlines()[0].removeprefix(USES_DIRECTIVE).split(",")
            ):
                add_cte(dependency.strip())
        ctes.setdefault(cte_name, sql)

    add_cte(name)
    definitions = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {definitions}\nSELECT * FROM {name}"
