"""Date arithmetic on timezone-naive timestamps, independent of the session time zone."""

from __future__ import annotations

from collections.abc import Collection, Mapping
from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    extract,
    lit,
    make_dt_interval,
    pmod,
    trunc,
)

from hemline.functions.columns import map_lookup
from hemline.settings import SEASON_MONTHS

DateLike = datetime | date | str

UNKNOWN_SEASON = "UNKNOWN"


def to_datetime(moment: DateLike) -> datetime:
    """Convert a datetime, date or ISO string to a naive datetime, discarding any time zone."""
    return datetime.fromisoformat(str(moment)).replace(tzinfo=None)


def instant(moment: DateLike | None) -> Column:
    """Build a ``timestamp_ntz`` literal. ``F.lit(datetime)`` would apply the system time zone."""
    iso_string = None if moment is None else to_datetime(moment).isoformat()
    return lit(iso_string).cast("timestamp_ntz")


def days(n_days: int) -> Column:
    """Return an interval of ``n_days`` 24-hour days."""
    return make_dt_interval(lit(n_days))


def elapsed_days(start: Column, end: Column) -> Column:
    """Return elapsed 24-hour periods, floored. ``datediff`` counts date boundaries instead."""
    elapsed = end - start
    truncated = extract(lit("DAY"), elapsed)
    return truncated - (elapsed < make_dt_interval(truncated)).cast("int")


def season_of(
    moment: Column, seasons: Mapping[str, Collection[int]] = SEASON_MONTHS
) -> Column:
    """Return the last season in ``seasons`` containing the timestamp's month, or ``UNKNOWN``."""
    season_by_month = {
        month: name for name, months in seasons.items() for month in months
    }
    return map_lookup(F.month(moment), season_by_month, UNKNOWN_SEASON)


def season_start(moment: Column) -> Column:
    """Return the start of the half-year selling season: the most recent 1 February or 1 August."""
    day = moment.cast("date")
    month_offset = pmod(F.month(day) - SEASON_MONTHS["SS"][0], lit(6))
    return add_months(trunc(day, "month"), -month_offset)
