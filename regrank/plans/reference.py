"""Reference SQL (DuckDB dialect) stating what some tables contain.

Each ``sql/NAME.sql`` file is a standalone query over the raw tables,
registered as views under their own names.  ``{{other}}`` includes the text
of ``sql/other.sql`` as a subquery, so a gold table's reference reuses its
typed table's.  The files are test oracles: the Spark jobs never run them.
"""

from __future__ import annotations

import re
from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")
_INCLUDE = re.compile(r"\{\{(\w+)\}\}")


def reference_names() -> list[str]:
    """Names of the tables that have reference SQL."""
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))


def reference_sql(name: str) -> str:
    """The standalone reference SQL of table ``name``, includes expanded."""
    text = (SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")
    lines = [ln for ln in text.splitlines() if not ln.lstrip().startswith("--")]
    body = "\n".join(lines).strip().rstrip(";")
    return _INCLUDE.sub(lambda m: reference_sql(m.group(1)), body)
