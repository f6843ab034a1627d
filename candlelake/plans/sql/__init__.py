"""Reference SQL (DuckDB dialect) stating what some queries return.

Each ``NAME.sql`` file computes the rows of query ``NAME`` over views named
after the landed tables (``klines``, ``klines_text``, ``object_listing``, ...).
They are written independently of the Spark plans -- brute-force joins where
the plans use grids and windows -- and serve as test references.  Shared
definitions live in ``_*.sql`` fragments, pulled in with ``{{fragment}}``.
"""

from __future__ import annotations

import re
from functools import cache
from importlib import resources

_INCLUDE = re.compile(r"\{\{(\w+)\}\}")


@cache
def _read(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def load(name: str) -> str:
    """The SQL text of a query, with fragments expanded."""
    return _INCLUDE.sub(lambda m: load(m.group(1)), _read(name))


def available() -> list[str]:
    """Names of the queries that have reference SQL."""
    return sorted(
        p.name[:-4]
        for p in resources.files(__package__).iterdir()
        if p.name.endswith(".sql") and not p.name.startswith("_")
    )
