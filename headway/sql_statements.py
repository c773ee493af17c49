"""Plain SQL statements of what several queries return, for checking the Spark plans.

Each statement lives in a ``.sql`` file beside the operator it describes and
reads the landed tables as views named after them (``trip_feed``,
``api_requests``, ...).  Statements are written in the direct form (no
binning, no pre-aggregation), in a dialect that DuckDB runs, so they check
the rewrites independently.  ``@include(name)`` stands for another statement
as a parenthesised sub-query.
"""

from __future__ import annotations

import re
from importlib import resources

_PACKAGES = ("headway.operators", "headway.sources", "headway.plans")
_INCLUDE = re.compile(r"@include\((\w+)\)")


def _raw(name: str) -> str:
    for package in _PACKAGES:
        candidate = resources.files(package) / f"{name}.sql"
        if candidate.is_file():
            return candidate.read_text()
    raise KeyError(name)


def sql_statement(name: str) -> str:
    """The statement for ``name`` with its includes expanded."""
    text = _raw(name)
    return _INCLUDE.sub(lambda m: "(" + sql_statement(m.group(1)).rstrip().rstrip(";") + ")", text)


def available() -> list[str]:
    names = []
    for package in _PACKAGES:
        for entry in resources.files(package).iterdir():
            if entry.name.endswith(".sql"):
                names.append(entry.name[:-4])
    return sorted(names)
