"""Reference SQL statements shipped beside the jobs.

Each ``<name>.sql`` file in this folder states, in portable SQL over the raw
tables (registered as views under their table names), what the job of the
same name returns.  ``{{name}}`` stands for another statement.  The tests run
them on DuckDB and compare.
"""

from __future__ import annotations

import re
from pathlib import Path

_HERE = Path(__file__).resolve().parent


def reference_sql(name: str) -> str:
    """Text of ``<name>.sql``, with the statements that it builds on filled in."""
    text = (_HERE / f"{name}.sql").read_text(encoding="utf-8")
    return re.sub(r"\{\{(\w+)\}\}", lambda m: "\n" + reference_sql(m[1]) + "\n", text)


def reference_sql_names() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))
