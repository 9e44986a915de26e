"""DuckDB statements of what some jobs compute, one ``<job>.sql`` file per
job in the ``sql`` folder beside this module. Each reads the store tables
as views named after them; the tests compare every job with its statement."""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def reference_sql() -> dict[str, str]:
    """Job name to its DuckDB SQL."""
    return {p.stem: p.read_text(encoding="utf-8") for p in sorted(SQL_DIR.glob("*.sql"))}
