"""Reference SQL for the jobs whose result plain SQL can state.

Each ``sql/<job>.sql`` file states what the job of that name returns, over
views named after the tables (DuckDB dialect).  The tests run both and compare.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    """Job name to SQL text, for every ``.sql`` file shipped with the package."""
    folder = resources.files("bayline.plans") / "sql"
    return {p.name[:-4]: p.read_text(encoding="utf-8") for p in folder.iterdir() if p.name.endswith(".sql")}
