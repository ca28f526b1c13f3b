"""DuckDB reference queries used to validate each job's output at its default arguments.

Queries are stored next to the jobs as ``<name>.sql``. A query declares its dependencies in a line such as
``-- uses: billing_months as periods, metered_versions``. Each dependency can also reference those listed before it.
"""

import re
from functools import cache
from pathlib import Path

USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


@cache
def statements() -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in Path(__file__).parent.rglob("*.sql")
    }


def build_sql(name: str) -> str:
    """Build the named query over the source tables, including its dependencies as CTEs."""
    sql = statements()[name]
    dependencies = [
        entry.split() for line in USES_PATTERN.findall(sql) for entry in line.split(",")
    ]
    ctes = ",\n".join(
        f"{tokens[-1]} AS (\n{build_sql(tokens[0])}\n)" for tokens in dependencies
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{sql})" if ctes else sql
