"""Reference SQL of the jobs in ``catalog``, for DuckDB over the raw tables.

Each job with a result that SQL can state has a file ``sql/<job>.sql``: a
final query over the typed inputs and views defined once in
``sql/inputs.sql``.  They restate the jobs' rules independently of the Spark
code, so tests can compare the two on the same tables.
"""

from __future__ import annotations

import re
from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def reference_names() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if p.stem != "inputs")


def _query_text(name: str) -> str:
    text = (SQL_DIR / f"{name}.sql").read_text().strip()
    # A query may use another job's result as a subquery: {job}.
    return re.sub(r"\{([a-z_]+)\}", lambda m: _query_text(m.group(1)), text)


def reference_sql(name: str) -> str:
    """Complete DuckDB SQL of job ``name`` over tables named as the inputs."""
    inputs = (SQL_DIR / "inputs.sql").read_text().strip()
    inputs = "\n".join(line for line in inputs.splitlines() if not line.startswith("--"))
    text = _query_text(name)
    if text.upper().startswith("WITH "):
        return f"WITH {inputs},\n{text[5:]}"
    return f"WITH {inputs}\n{text}"
