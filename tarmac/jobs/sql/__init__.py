"""Reference SQL (DuckDB dialect) stating what some jobs return.

Each ``.sql`` file here is named after the job it checks and reads the source
tables as views of the same names. The tests run them in DuckDB and compare
with the Spark job.
"""

from __future__ import annotations

from importlib import resources


def oracle_queries() -> dict[str, str]:
    """All reference SQL texts, keyed by job name."""
    out = {}
    for item in resources.files(__name__).iterdir():
        if item.name.endswith(".sql"):
            out[item.name[: -len(".sql")]] = item.read_text(encoding="utf-8")
    return out
