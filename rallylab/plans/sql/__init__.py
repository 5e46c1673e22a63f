"""Reference implementations of the jobs in plain DuckDB SQL, not tuned for scale. Tests compare the jobs against them.

Each file is named after the job or intermediate result it computes, and may reference other files
by name as tables.
"""

import re
from pathlib import Path

_SQL_DIR = Path(__file__).parent


def names() -> list[str]:
    return sorted(path.stem for path in _SQL_DIR.glob("*.sql"))


def build_statement(name: str) -> str:
    """Build a self-contained query over the log tables, inlining the files it depends on as CTEs."""
    query_names, ctes = set(names()), {}

    def add_cte(cte_name: str) -> None:
        sql = (_SQL_DIR / f"{cte_name}.sql").read_text()
        for dependency in re.findall(r"\b(?:FROM|JOIN) (\w+)", sql):
            if dependency in query_names and dependency not in ctes:
                add_cte(dependency)
        ctes[cte_name] = f"{cte_name} AS (\n{sql})"

    add_cte(name)
    return "WITH " + ",\n".join(ctes.values()) + f"\nSELECT * FROM {name}"
