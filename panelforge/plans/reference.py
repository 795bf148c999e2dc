"""Reference SQL for the jobs, one ``<job>.sql`` file per job in ``reference_sql/``.

Each file states in plain SQL (DuckDB dialect, input tables as views under
their own names) what its job returns, so tests can compare the Spark plan
with an independent engine on small inputs.  Files may include shared
common table expressions with ``-- include: <name>``, which pulls in
``reference_sql/_<name>.sql`` in front of the query.
"""

from __future__ import annotations

import re
from importlib import resources


def _read(name: str) -> str:
    return resources.files("panelforge.plans").joinpath("reference_sql", name).read_text(encoding="utf-8")


def expand(text: str) -> str:
    """Replace ``-- include: x`` lines by the contents of ``_x.sql``."""
    def sub(m: re.Match) -> str:
        return expand(_read(f"_{m.group(1)}.sql"))

    return re.sub(r"^-- include: (\w+)\s*$", sub, text, flags=re.M)


def reference_sql() -> dict[str, str]:
    out = {}
    folder = resources.files("panelforge.plans").joinpath("reference_sql")
    for entry in sorted(folder.iterdir(), key=lambda e: e.name):
        if entry.name.endswith(".sql") and not entry.name.startswith("_"):
            out[entry.name[:-4]] = expand(entry.read_text(encoding="utf-8"))
    return out
