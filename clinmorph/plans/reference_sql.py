"""DuckDB SQL that states what some jobs return, used to test them.

Each ``sql/<job>.sql`` file computes the job's result independently of the
Spark code, over the raw tables registered as views under their own names.
``${research_keys}`` stands for the shared crosswalk and encounter
definitions, ``${rows of <job>}`` for the result of another job, and
``${secret}`` and ``${site_id}`` for the run parameters.
"""

from __future__ import annotations

import re
from pathlib import Path

SQL_DIR = Path(__file__).parent / "sql"
SHARED = "research_keys"


def _literal(value: str) -> str:
    return value.replace("'", "''")


def reference_sql(name: str, secret: str, site_id: str) -> str | None:
    """The reference SQL of job ``name``, or ``None`` when it has none."""
    path = SQL_DIR / f"{name}.sql"
    if name == SHARED or not path.exists():
        return None
    text = re.sub(r"\$\{rows of (\w+)\}", lambda m: f"({(SQL_DIR / f'{m[1]}.sql').read_text()})", path.read_text())
    if "${research_keys}" in text:
        shared = (SQL_DIR / f"{SHARED}.sql").read_text()
        shared = "\n".join(line for line in shared.splitlines() if not line.startswith("--"))
        text = text.replace("${research_keys}", shared)
    return text.replace("${secret}", _literal(secret)).replace("${site_id}", _literal(site_id))


def jobs_with_reference_sql() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if p.stem != SHARED)
