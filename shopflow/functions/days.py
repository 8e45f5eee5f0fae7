"""Calendar days that do not depend on the session's time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def utc_day(moment: Column | str) -> Column:
    """The UTC date of a timestamp, computed from its epoch seconds."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(moment) / 86400).cast("int"))
