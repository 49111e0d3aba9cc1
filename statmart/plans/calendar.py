"""The weekly run calendar: batch b covers the week starting 7 * (b - 1) days after the
first run (Sunday 2025-10-12, 00:00 UTC). A week's models are built when it ends."""

from __future__ import annotations

import datetime as dt

FIRST_RUN = dt.datetime(2025, 10, 12)
LAST_LOADED_WEEK = 52


def week_start(batch: int) -> dt.datetime:
    """Start of week ``batch`` (TIMESTAMP_NTZ, UTC)."""
    return FIRST_RUN + dt.timedelta(days=7 * (batch - 1))


def run_time(batch: int) -> dt.datetime:
    """When week ``batch`` is built: the start of the following week."""
    return week_start(batch + 1)


#: Default query time of reports on the last loaded week.
DEFAULT_AS_OF = run_time(LAST_LOADED_WEEK)
