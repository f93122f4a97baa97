"""DuckDB SQL stating what some reporting queries return, one ``<query>.sql`` file each.

Each file is one SELECT over views named like the input tables
(``job_export``, ``build_log``, ``forecast_month_store``, ``forecast_day_store``),
with the run date taken as the newest ``snapshot_date``. Tests run them in
DuckDB and compare the results with the Spark jobs.
"""

from __future__ import annotations

from importlib import resources


def oracle_queries() -> dict[str, str]:
    """All stored SQL texts by query name."""
    out = {}
    for entry in resources.files(__name__).iterdir():
        if entry.name.endswith(".sql"):
            out[entry.name[: -len(".sql")]] = entry.read_text()
    return dict(sorted(out.items()))
