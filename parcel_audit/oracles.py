"""DuckDB SQL that states, independently of Spark, what some audit queries return.

Each ``.sql`` file sits beside the module whose query it describes, is named
for that query, and reads the raw tables as views under their own names.
Tests compare the Spark jobs with it.
"""

from __future__ import annotations

from pathlib import Path

_PACKAGE = Path(__file__).parent
_FOLDERS = ("operators", "plans")


def oracle_queries() -> dict[str, str]:
    out: dict[str, str] = {}
    for folder in _FOLDERS:
        for path in sorted((_PACKAGE / folder).glob("*.sql")):
            out[path.stem] = path.read_text()
    return out
