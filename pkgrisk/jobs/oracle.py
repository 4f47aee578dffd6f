"""Reference SQL of the jobs, for DuckDB over views named after the tables.

Each ``<query>.sql`` file beside the job modules states, in plain SQL, what
the job of the same name returns with its default parameters. The tests
run both and compare.
"""

from __future__ import annotations

from importlib import resources


def oracle_queries() -> dict[str, str]:
    """``{query name: SQL}`` for every job that has reference SQL."""
    out = {}
    for entry in resources.files(__package__).iterdir():
        if entry.name.endswith(".sql"):
            out[entry.name[: -len(".sql")]] = entry.read_text(encoding="utf-8")
    return dict(sorted(out.items()))
