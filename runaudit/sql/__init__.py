"""Reference SQL (DuckDB dialect) stating the result of some queries.

Each ``.sql`` file beside this module is named for what it computes; the
tests run it over the same tables and compare it with the Spark query.
"""

from __future__ import annotations

from importlib import resources


def oracle_queries() -> dict[str, str]:
    """Query name -> SQL text, for every ``.sql`` file in this package."""
    out = {}
    for item in resources.files(__package__).iterdir():
        if item.name.endswith(".sql"):
            out[item.name[:-4]] = item.read_text(encoding="utf-8")
    return dict(sorted(out.items()))
