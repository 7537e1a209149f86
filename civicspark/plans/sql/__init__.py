"""Reference SQL for queries whose result plain SQL can state, used to check the Spark jobs."""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def load_sql(name: str) -> str:
    """The text of ``<name>.sql`` in this folder."""
    return (_HERE / f"{name}.sql").read_text()
