"""DuckDB reference queries for cross-checking job results on a second engine.

Each package keeps its queries in a `sql` folder, one file per result. A query may reference
other results by name, declaring these dependencies on its first line as `-- uses: a, b`.
"""

from __future__ import annotations

import re
from pathlib import Path

_USES_PATTERN = re.compile(r"-- uses: (.*)\n")


def build_sql_statement(name: str, *extra_roots: Path) -> str:
    """Build the query for result `name`, including its dependencies as CTEs."""
    roots = (Path(__file__).parent, *extra_roots)
    sql_files = {path.stem: path for root in roots for path in root.glob("*/sql/*.sql")}
    cte_bodies: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = sql_files[cte_name].read_text(encoding="utf-8")
        if header := _USES_PATTERN.match(sql):
            for dependency in header.group(1).split(", "):
                add_cte(dependency)
        cte_bodies.setdefault(cte_name, sql)

    add_cte(name)
    ctes = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in cte_bodies.items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
