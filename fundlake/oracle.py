"""DuckDB SQL stating the expected result of the queries that SQL can express.

Each ``<query>.sql`` file sits beside the module that implements the query and
is an independent formulation (for example with ``ASOF JOIN`` where Spark uses
conditional aggregates). Tests run it over the same tables and compare.
"""

from __future__ import annotations

from importlib import resources

_PACKAGES = ["fundlake.sources", "fundlake.operators", "fundlake.plans", "fundlake.streaming"]


def oracle_queries() -> dict[str, str]:
    """Query name to SQL text for every bundled ``.sql`` file."""
    out = {}
    for pkg in _PACKAGES:
        for item in resources.files(pkg).iterdir():
            if item.name.endswith(".sql"):
                out[item.name[:-4]] = item.read_text(encoding="utf-8")
    return dict(sorted(out.items()))
