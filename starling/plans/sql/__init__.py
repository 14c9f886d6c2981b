"""Reference results of the jobs written as DuckDB SQL over the raw extracts.

Each ``<job>.sql`` states what the job of that name returns, with the raw extracts registered as
views named after their tables.  The tests run both and compare the results.  Where a file says
``{{name}}``, the SQL of that job stands in as a subquery.
"""

from __future__ import annotations

import re
from pathlib import Path

_HERE = Path(__file__).parent


def with_subqueries(sql: str) -> str:
    """The SQL with every ``{{name}}`` replaced by that job's reference SQL."""
    return re.sub(r"\{\{(\w+)\}\}", lambda m: f"({reference_sql(m[1])}\n)", sql)


def reference_sql(name: str) -> str:
    """The reference SQL of job ``name``."""
    return with_subqueries((_HERE / f"{name}.sql").read_text(encoding="utf-8"))


def reference_names() -> list[str]:
    """Jobs that have reference SQL."""
    return sorted(p.stem for p in _HERE.glob("*.sql"))
