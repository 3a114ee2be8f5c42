"""Epoch seconds to local wall-clock time, without the session time zone.

All derived times are ``timestamp_ntz`` so results do not move with
``spark.sql.session.timeZone``.
"""

from __future__ import annotations

from datetime import datetime
from zoneinfo import ZoneInfo

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _epoch_ntz() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def fixed_offset(tz: str, lo: int, hi: int) -> int | None:
    """The zone's UTC offset in seconds if it is the same from ``lo`` to ``hi``.

    Offsets change only at transitions, and real zones never have two
    transitions within one hour, so sampling every hour is exact.
    """
    zone = ZoneInfo(tz)
    offsets = {
        int(datetime.fromtimestamp(t, zone).utcoffset().total_seconds())
        for t in list(range(lo, hi, 3600)) + [hi]
    }
    return offsets.pop() if len(offsets) == 1 else None


def local_time(tsp: Column | str, tz: str, within: tuple[int, int] | None = None) -> Column:
    """Epoch seconds as wall-clock ``timestamp_ntz`` in zone ``tz``.

    With ``within=(lo, hi)``, the caller promises every ``tsp`` lies in that
    range; if the zone's offset is constant there, plain addition replaces
    the per-row zone conversion.
    """
    secs = F.col(tsp) if isinstance(tsp, str) else tsp
    if within is not None:
        offset = fixed_offset(tz, *within)
        if offset is not None:
            return F.timestamp_add("SECOND", secs + F.lit(offset), _epoch_ntz())
    utc_wall = F.timestamp_add("SECOND", secs, _epoch_ntz())
    return F.convert_timezone(F.lit("UTC"), F.lit(tz), utc_wall)


def wall_clock(text: str) -> Column:
    """A wall-clock literal such as ``2017-12-04 00:00:00`` as ``timestamp_ntz``."""
    return F.lit(text).cast("timestamp_ntz")


def epoch_seconds(text: str, tz: str) -> int:
    """The epoch second of wall-clock ``text`` in zone ``tz``.

    Computed once on the driver so a window on local time becomes a plain
    range on the raw ``tsp`` column, which the Parquet reader can push down.
    """
    naive = datetime.strptime(text, "%Y-%m-%d %H:%M:%S")
    return int(naive.replace(tzinfo=ZoneInfo(tz)).timestamp())


def _two_digits(col: Column) -> Column:
    return F.lpad(col.cast("string"), 2, "0")


def with_local_time(
    df: DataFrame, tz: str, tsp: str = "tsp", within: tuple[int, int] | None = None
) -> DataFrame:
    """Add ``event_ts``, ``event_date``, ``event_time`` (HH:MM:SS) and ``event_hour``."""
    df = df.withColumn("event_ts", local_time(tsp, tz, within))
    return df.withColumns(
        {
            "event_date": F.to_date("event_ts"),
            "event_time": F.concat_ws(
                ":",
                _two_digits(F.hour("event_ts")),
                _two_digits(F.minute("event_ts")),
                _two_digits(F.second("event_ts")),
            ),
            "event_hour": F.hour("event_ts").cast("int"),
        }
    )
