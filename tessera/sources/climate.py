"""Weather-station registry and daily temperature readings."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.sources.checked import Checked

MIN_F, MAX_F = -500.0, 500.0


def station_key(stn: Column | str = "stn", wban: Column | str = "wban") -> Column:
    """``stn`` (empty when null), then ``~wban`` when ``wban`` is present.

    ('01','7') -> '01~7', ('01', null) -> '01', (null,'7') -> '~7', (null, null) -> ''.
    """
    s = F.col(stn) if isinstance(stn, str) else stn
    w = F.col(wban) if isinstance(wban, str) else wban
    return F.concat(F.coalesce(s, F.lit("")), F.when(w.isNotNull(), F.concat(F.lit("~"), w)).otherwise(F.lit("")))


def to_celsius(temp_f: Column | str = "temp_f") -> Column:
    """``(f - 32) / 9 * 5``, in that order."""
    f = F.col(temp_f) if isinstance(temp_f, str) else temp_f
    return (f - F.lit(32.0)) / F.lit(9.0) * F.lit(5.0)


def valid_date(year: Column, month: Column, day: Column) -> Column:
    """True when (year, month, day) is a real calendar date."""
    in_range = year.between(1, 9999) & month.between(1, 12) & (day >= 1)
    first = F.make_date(year, month, F.lit(1))
    return F.coalesce(in_range & (day <= F.dayofmonth(F.last_day(F.when(in_range, first)))), F.lit(False))


def parse_stations(raw: DataFrame) -> Checked:
    """``(station_key, lat, lon)`` of stations with both coordinates non-null
    and non-zero; the others are set aside.  Repeats are kept as they are."""
    keyed = raw.select(
        station_key().alias("station_key"), F.col("lat").try_cast("double").alias("lat"),
        F.col("lon").try_cast("double").alias("lon"),
    )
    usable = F.coalesce((F.col("lat") != 0) & (F.col("lon") != 0), F.lit(False))
    return Checked(keyed.where(usable), keyed.where(~usable))


class Readings(NamedTuple):
    """Valid readings, readings with impossible dates, and out-of-range rows."""

    valid: DataFrame
    bad_dates: DataFrame
    out_of_range: DataFrame


def parse_readings(raw: DataFrame) -> Readings:
    """``(station_key, reading_date, temp_c, received_at)`` per kept reading.

    Readings outside -500..500 °F (the 9999.9 marker included) are dropped and
    counted; kept readings whose date does not exist are quarantined.
    """
    y, m, d = F.col("year"), F.col("month"), F.col("day")
    in_range = F.coalesce(F.col("temp_f").between(MIN_F, MAX_F), F.lit(False))
    staged = raw.select(
        station_key().alias("station_key"), "stn", "wban", "year", "month", "day", "temp_f", "received_at",
        in_range.alias("_in_range"), valid_date(y, m, d).alias("_real_date"),
    )
    kept = staged.where("_in_range")
    valid = kept.where("_real_date").select(
        "station_key",
        F.when(F.col("_real_date"), F.make_date(y, m, d)).alias("reading_date"),
        to_celsius().alias("temp_c"),
        "received_at",
    )
    bad = kept.where(~F.col("_real_date")).select(
        "station_key", "stn", "wban", "year", "month", "day", "temp_f", "received_at",
        F.lit("impossible date").alias("reason"),
    )
    dropped = staged.where(~F.col("_in_range")).drop("_in_range", "_real_date")
    return Readings(valid, bad, dropped)
