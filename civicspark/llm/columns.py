"""Names for columns that operators add to tables of any shape."""

from __future__ import annotations

from collections.abc import Iterable


def free_name(columns: Iterable[str], name: str) -> str:
    """``name``, or ``name_2``, ``name_3`` and so on if a column has it already; case doesn't tell names apart."""
    taken = {c.lower() for c in columns}
    found, count = name, 1
    while found.lower() in taken:
        count += 1
        found = f"{name}_{count}"
    return found


def free_names(columns: Iterable[str], *names: str) -> list[str]:
    """A free name for each of ``names``, none of them twice."""
    taken = list(columns)
    for name in names:
        taken.append(free_name(taken, name))
    return taken[len(taken) - len(names) :]
