"""Calendar features and time arithmetic on wall-clock timestamps.

Readings carry no time zone. Built-ins such as ``date_trunc`` and ``timestampdiff`` pass through
the session's zone and move times that fall in a daylight-saving gap; the functions here do not.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from meterworks.functions.numeric import flag

# Days of the week count from 1 for Sunday to 7 for Saturday.
WEEKEND_DAYS = (1, 7)

EPOCH = datetime(1970, 1, 1)


def calendar_features(ts: str = "ts") -> dict[str, Column]:
    """The calendar columns that follow from a timestamp, by name."""
    return {
        "hour_of_day": F.hour(ts),
        "day_of_month": F.dayofmonth(ts),
        "month_of_year": F.month(ts),
        "day_of_week": F.dayofweek(ts),
        "is_weekend": flag(F.dayofweek(ts).isin(*WEEKEND_DAYS)),
    }


def timestamp_ntz_literal(moment: datetime) -> Column:
    """A timestamp literal without a zone."""
    return F.lit(moment.isoformat()).cast("timestamp_ntz")


def interval_literal(length: timedelta) -> Column:
    """An interval literal."""
    return F.expr(f"INTERVAL {length // timedelta(microseconds=1)} MICROSECONDS")


def hour_start(ts: Column) -> Column:
    """The start of the clock hour."""
    return F.timestamp_add("HOUR", F.hour(ts), ts.cast("date").cast("timestamp_ntz"))


def month_start(ts: Column) -> Column:
    """The first day of the calendar month."""
    return F.trunc(ts.cast("date"), "month")


def seconds_between(start: Column, end: Column) -> Column:
    """The exact seconds from start to end, as a decimal."""
    return (end - start).cast("decimal(20, 6)")


def to_microseconds(ts: Column) -> Column:
    """A time as microseconds since the epoch, a number that Python can hold for any year."""
    return (seconds_between(timestamp_ntz_literal(EPOCH), ts) * 1_000_000).cast(
        "bigint"
    )


def at_microseconds(count: int) -> Column:
    """A timestamp literal without a zone: the inverse of ``to_microseconds``."""
    return timestamp_ntz_literal(EPOCH) + interval_literal(
        timedelta(microseconds=count)
    )
