"""Reference SQL that states what a query returns, for checking the Spark plans.

Each ``<query>.sql`` file sits in a ``sql`` folder beside the module that
implements the query.  The SQL is written for DuckDB over the project's
tables registered as views under their own names; it is a specification,
not an execution path of the library.
"""

from __future__ import annotations

from pathlib import Path

_ROOT = Path(__file__).resolve().parent
_FOLDERS = [_ROOT / "operators" / "sql", _ROOT / "plans" / "sql"]


def reference_sql() -> dict[str, str]:
    """Query name -> SQL text for every reference file in the package."""
    out: dict[str, str] = {}
    for folder in _FOLDERS:
        for path in sorted(folder.glob("*.sql")):
            out[path.stem] = path.read_text()
    return out
