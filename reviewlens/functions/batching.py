"""Batch keys: which slice of time a record is counted in.

Counts reset every batch. On stored comments a batch is a tumbling window of
comment time (a UTC day by default); on the live feed it is a slice of arrival
time (a second by default). Both are plain integer arithmetic on epoch
seconds, so records with a null time keep a null batch instead of being
dropped the way ``F.window`` drops them.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY_SECONDS = 86400


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def window_start(epoch_seconds: Column | str, width: int = DAY_SECONDS) -> Column:
    """Start of the tumbling window of ``width`` seconds (floor mod); null stays null."""
    ts = _col(epoch_seconds).cast("long")
    return (ts - F.pmod(ts, F.lit(width).cast("long"))).cast("long")


def day_batch(epoch_seconds: Column | str = "time_stamp") -> Column:
    """UTC day of a comment time in epoch seconds, as the epoch second it starts."""
    return window_start(epoch_seconds, DAY_SECONDS)


def arrival_second(received_at: Column | str = "received_at", width: int = 1) -> Column:
    """Arrival time floored to ``width`` whole seconds, as epoch seconds."""
    seconds = F.unix_seconds(_col(received_at))
    if width == 1:
        return seconds.cast("long")
    return window_start(seconds, width)


# Epoch seconds reach this number in the year 5138; larger times are milliseconds.
FIRST_MILLISECONDS = 100_000_000_000


def epoch_seconds(time_stamp: Column | str = "time_stamp") -> Column:
    """A comment time in seconds, also if its producer wrote milliseconds."""
    ts = _col(time_stamp)
    return F.when(ts >= FIRST_MILLISECONDS, F.floor(ts / 1000)).otherwise(ts).cast("long")
