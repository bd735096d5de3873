"""DuckDB SQL statements that state independently what some reports return.

Each ``sql/<report>.sql`` file is the report written in DuckDB SQL over the
staging tables (registered as views under their own names).  Files that start
with a comma, or that read ``star``, ``fact`` or a ``dim_`` relation, continue
the common table expressions of ``sql/lenient_star.sql``, the default star
written in SQL; files that read ``applied`` or a ``hist_`` relation also get ``sql/type2_history.sql``,
the change feed applied as type-2 history, and files that read ``strict_sales`` get ``sql/strict_star.sql``.  Tests run both engines and compare.
"""

from __future__ import annotations

import re
from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")
STAR_PRELUDE = "lenient_star"
HISTORY_PRELUDE = "type2_history"
STRICT_PRELUDE = "strict_star"


def available() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if p.stem not in (STAR_PRELUDE, HISTORY_PRELUDE, STRICT_PRELUDE))


def statement(name: str) -> str:
    """The complete DuckDB statement for report ``name``."""
    body = (SQL_DIR / f"{name}.sql").read_text()
    code = "\n".join(ln for ln in body.splitlines() if not ln.lstrip().startswith("--")).strip()
    uses_history = re.search(r"\b(FROM|JOIN)\s+(applied|hist_\w+)\b", code) is not None
    uses_star = uses_history or code.startswith(",") or re.search(r"\b(FROM|JOIN)\s+(star|fact|dim_\w+)\b", code)
    if not uses_star:
        return body
    prelude = (SQL_DIR / f"{STAR_PRELUDE}.sql").read_text()
    if uses_history:
        prelude += (SQL_DIR / f"{HISTORY_PRELUDE}.sql").read_text()
    if re.search(r"\b(FROM|JOIN)\s+strict_sales\b", code):
        prelude += (SQL_DIR / f"{STRICT_PRELUDE}.sql").read_text()
    return prelude + ("" if code.startswith(",") else "\n") + body
