"""Reference SQL of the reports, in DuckDB's dialect, used to test the Spark jobs.

Each ``<name>.sql`` file states in plain SQL what the report of that name returns
over the raw tables registered as views under their own names.
"""

from __future__ import annotations

from importlib import resources


def load(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def reference_queries() -> dict[str, str]:
    """Every reference query of this folder, by report name."""
    out = {}
    for entry in sorted(resources.files(__package__).iterdir(), key=lambda e: e.name):
        if entry.name.endswith(".sql"):
            out[entry.name[: -len(".sql")]] = entry.read_text(encoding="utf-8")
    return out
