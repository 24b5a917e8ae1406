"""Reference SQL that states what a query returns, for checking the Spark jobs.

Each ``<name>.sql`` file sits beside the module that implements the query and is
written for DuckDB over the stored tables registered as views under their own
names.  A file may embed another one with ``{{other_name}}``, which is how the
panel-derived queries share the panel definition.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

_ROOT = Path(__file__).resolve().parent
_INCLUDE = re.compile(r"\{\{(\w+)\}\}")


@cache
def _index() -> dict[str, Path]:
    return {p.stem: p for p in sorted(_ROOT.rglob("*.sql"))}


def available() -> list[str]:
    """Names of the queries that have reference SQL."""
    return sorted(_index())


def reference_sql(name: str) -> str:
    """The SQL text of ``name`` with every ``{{include}}`` expanded."""
    path = _index().get(name)
    if path is None:
        raise KeyError(f"no reference SQL for {name}")
    text = "\n".join(line for line in path.read_text().splitlines() if not line.lstrip().startswith("--"))
    return _INCLUDE.sub(lambda m: reference_sql(m.group(1)), text).strip().rstrip(";")
