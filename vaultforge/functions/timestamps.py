"""Load timestamps: one UTC wall-clock value per load, to the second.

Vault tables store ``timestamp_ntz``. A Python datetime passed through ``F.lit``
would become a zoned timestamp, so literals are built from text instead.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text form of a load timestamp: 24-hour clock, zero padded, whole seconds.
LOAD_DATE_FORMAT = "yyyy-MM-dd HH:mm:ss"


def load_date_text(c: Column | str) -> Column:
    """Format a timestamp as load-date text; fractional seconds are dropped.

    ``date_format`` would move times that the session's time zone skips.
    """
    return F.substring(F.col(c).cast("string") if isinstance(c, str) else c.cast("string"), 1, 19)


def load_ts_from_text(c: Column | str) -> Column:
    """Read load-date text back as a timestamp without time zone."""
    c = F.col(c) if isinstance(c, str) else c
    return F.to_timestamp_ntz(c, F.lit(LOAD_DATE_FORMAT))


def ts_literal(value: dt.datetime | str) -> Column:
    """A ``timestamp_ntz`` literal for a load time given as datetime or text."""
    if isinstance(value, dt.datetime):
        value = value.strftime("%Y-%m-%d %H:%M:%S.%f")
    return F.lit(value).cast("timestamp_ntz")


def load_time_now(spark=None) -> dt.datetime:
    """The current UTC wall-clock time to the second, read once for a whole load.

    ``current_timestamp()`` inside a plan would be read again by every action, so
    a load takes its time from here and passes it on as a literal. With a
    session, the clock is read by Spark: the session-local time converted to
    UTC and formatted as load-date text.
    """
    if spark is None:
        return dt.datetime.now(dt.timezone.utc).replace(microsecond=0, tzinfo=None)
    utc = F.convert_timezone(None, F.lit("UTC"), F.localtimestamp())
    text = spark.range(1).select(load_date_text(utc)).first()[0]
    return dt.datetime.strptime(text, "%Y-%m-%d %H:%M:%S")
