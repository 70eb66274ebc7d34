"""Column expressions shared by the cleaning chains, the checks and the reports.

All are built-in Spark expressions, so they stay inside whole-stage codegen.
Bounds, labels and thresholds are arguments with the production values as
defaults.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


def col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


@dataclass(frozen=True)
class Box:
    """An inclusive latitude/longitude rectangle."""

    lat_min: float
    lat_max: float
    lon_min: float
    lon_max: float

    def contains(self, lat: Column | str, lon: Column | str) -> Column:
        lat, lon = col(lat), col(lon)
        return lat.between(self.lat_min, self.lat_max) & lon.between(self.lon_min, self.lon_max)


# The service area chain A keeps: the city's bounding box, in degrees.
CITY_BOX = Box(-23.0, -22.7, -43.8, -43.1)
# Any position on Earth; chain B keeps these.
WORLD_BOX = Box(-90.0, 90.0, -180.0, 180.0)
# The wider region the coordinate integrity check accepts.
REGION_BOX = Box(-24.0, -22.0, -44.0, -42.0)

# Speed band labels of chain A, then of chain B.
BANDS_A = ("Parado", "Lento", "Normal", "Rápido", "Desconhecido")
BANDS_B = ("parado", "lento", "moderado", "rapido")
# Period of day labels, morning to small hours, for chain A and for chain B.
PERIODS_A = ("Manhã", "Tarde", "Noite", "Madrugada")
PERIODS_B = ("manha", "tarde", "noite", "madrugada")


def nan_to_null(c: Column | str) -> Column:
    """NaN speeds carry no information; make them NULL so they band as unknown."""
    c = col(c)
    return F.when(~F.isnan(c), c)


def speed_band_a(speed: Column | str, slow_max: float = 20.0, normal_max: float = 50.0) -> Column:
    """0 stopped; (0, 20] slow; (20, 50] normal; above fast; negative or NULL unknown."""
    s = col(speed)
    stopped, slow, normal, fast, unknown = BANDS_A
    return (F.when(s == 0, stopped)
            .when((s > 0) & (s <= slow_max), slow)
            .when((s > slow_max) & (s <= normal_max), normal)
            .when(s > normal_max, fast)
            .otherwise(unknown))


def speed_band_b(speed: Column | str, slow_below: float = 20.0, moderate_below: float = 40.0) -> Column:
    """0 stopped; else below 20 slow (negatives too); below 40 moderate; the rest,
    NULL and NaN included, fast."""
    s = col(speed)
    stopped, slow, moderate, fast = BANDS_B
    return (F.when(s == 0, stopped)
            .when(s < slow_below, slow)
            .when(s < moderate_below, moderate)
            .otherwise(fast))


def period_of_day(ts: Column | str, labels: tuple[str, str, str, str] = PERIODS_A) -> Column:
    """Hours 6-11, 12-17, 18-23 and the rest (NULL included), in the session zone."""
    hour = F.hour(col(ts))
    morning, afternoon, night, small_hours = labels
    return (F.when(hour.between(6, 11), morning)
            .when(hour.between(12, 17), afternoon)
            .when(hour.between(18, 23), night)
            .otherwise(small_hours))


def ts_text(ts: Column | str) -> Column:
    """Timestamp as text the way Spark prints it (UTC session): trailing zeros of
    the fraction dropped."""
    return col(ts).cast("string")


def row_hash(capture_ts: Column | str, vehicle_id: Column | str,
             lat: Column | str, lon: Column | str) -> Column:
    """Hex MD5 of capture time, id, latitude and longitude texts, no separator;
    NULL if any part is NULL."""
    return F.md5(F.concat(ts_text(capture_ts), col(vehicle_id),
                          col(lat).cast("string"), col(lon).cast("string")))


def record_hash(vehicle_id: Column | str, capture_ts: Column | str) -> Column:
    """Hex MD5 of id, '_' and capture time text; NULL if either is NULL."""
    return F.md5(F.concat(col(vehicle_id), F.lit("_"), ts_text(capture_ts)))


def whole_minutes_between(a: Column | str, b: Column | str) -> Column:
    """Whole minutes from ``b`` to ``a``, truncated toward zero."""
    micros = F.unix_micros(col(a)) - F.unix_micros(col(b))
    return (micros / F.lit(60_000_000)).cast("long")


def whole_seconds_between(start: Column | str, end: Column | str) -> Column:
    """Whole seconds from ``start`` to ``end``, truncated toward zero."""
    micros = F.unix_micros(col(end)) - F.unix_micros(col(start))
    return (micros / F.lit(1_000_000)).cast("long")


def pct(part: Column | str, whole: Column | str, places: int = 2) -> Column:
    """round(part / whole * 100, places); NULL when ``whole`` is 0 or NULL."""
    return F.round(F.try_divide(col(part), col(whole)) * 100, places)


def ratio(part: Column | str, whole: Column | str, places: int = 2) -> Column:
    return F.round(F.try_divide(col(part), col(whole)), places)


def count_where(cond: Column) -> Column:
    """Rows where ``cond`` is true, as a bigint (0 for an empty group)."""
    return F.count(F.when(cond, F.lit(1)))
