"""Reference SQL (DuckDB dialect) stating exactly what checkable jobs return.

Each ``<job>.sql`` file beside this module is one query over the tables,
registered as views under their table names. Tests run them in DuckDB and
compare with the Spark job of the same name.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).resolve().parent


def reference_sql() -> dict[str, str]:
    """Job name -> SQL text, for every ``.sql`` file in this folder."""
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
