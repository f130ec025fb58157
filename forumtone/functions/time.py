"""Epoch seconds to calendar days, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def epoch_day(epoch_seconds: Column | str, tz: str = "UTC") -> Column:
    """The calendar day, in zone ``tz``, of an instant given in epoch seconds.

    The instant is built as a zone-less timestamp of its UTC wall clock and
    converted to ``tz`` explicitly, so neither the session nor the machine
    zone plays a part.
    """
    c = F.col(epoch_seconds) if isinstance(epoch_seconds, str) else epoch_seconds
    utc_wall = F.timestamp_add("SECOND", c, F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'"))
    local_wall = utc_wall if tz == "UTC" else F.convert_timezone(F.lit("UTC"), F.lit(tz), utc_wall)
    return F.to_date(local_wall)
