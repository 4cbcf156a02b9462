"""Column expressions used by the feature build and the reports.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation; none is a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000

# Customer states that make up the Southeast region.
SOUTHEAST_STATES = ("SP", "RJ", "MG", "ES")
SOUTHEAST, REST_OF_COUNTRY = "Sudeste", "Resto del país"

# Months of the high season: November, December, January.
HIGH_SEASON_MONTHS = (11, 12, 1)

# Plausible coordinate box of the country; points outside are data errors.
LAT_RANGE = (-34.0, 6.0)
LNG_RANGE = (-74.0, -32.0)

EARTH_RADIUS_KM = 6371.0


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def floor_days(start: str | Column, end: str | Column) -> Column:
    """Whole days from start to end, floored toward minus infinity.

    Works on exact microsecond spans, unlike ``datediff`` (calendar days) or
    ``timestampdiff`` (truncates toward zero). Null when either end is null.
    """
    span = F.unix_micros(col(end).cast("timestamp")) - F.unix_micros(col(start).cast("timestamp"))
    return F.floor(span / F.lit(float(MICROS_PER_DAY))).cast("long")


def late_flag(delivered: str | Column, estimated: str | Column) -> Column:
    """Null when not delivered, 1.0 when delivered after the estimate, else 0.0."""
    later = F.coalesce(col(delivered) > col(estimated), F.lit(False))
    return F.when(col(delivered).isNull(), F.lit(None).cast("double")).otherwise(later.cast("double"))


def safe_ratio(numerator: str | Column, denominator: str | Column) -> Column:
    """numerator / denominator, null when the denominator is 0 or null."""
    return F.try_divide(col(numerator), F.nullif(col(denominator), F.lit(0)))


def review_binary(score: str | Column) -> Column:
    """0 for 1-2 stars, 1 for 4-5 stars, null otherwise."""
    s = col(score)
    return F.when(s <= 2, F.lit(0)).when(s >= 4, F.lit(1)).cast("int")


def star_polarity(score: str | Column) -> Column:
    """'negativo' for 1-2, 'neutro' for 3, 'positivo' for 4-5, null for null."""
    s = col(score)
    return F.when(s <= 2, "negativo").when(s == 3, "neutro").when(s >= 4, "positivo")


def region_of_state(state: str | Column) -> Column:
    return F.when(col(state).isin(*SOUTHEAST_STATES), SOUTHEAST).otherwise(REST_OF_COUNTRY)


def in_country_box(lat: str | Column, lng: str | Column) -> Column:
    """True when both coordinates lie in the box, bounds included."""
    return F.coalesce(
        col(lat).between(*LAT_RANGE) & col(lng).between(*LNG_RANGE),
        F.lit(False),
    )


def haversine_km(lat1, lng1, lat2, lng2) -> Column:
    """Great-circle distance in km; null when any coordinate is null."""
    p1, p2 = F.radians(col(lat1)), F.radians(col(lat2))
    dphi = p2 - p1
    dlmb = F.radians(col(lng2)) - F.radians(col(lng1))
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb / 2), 2)
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.least(F.lit(1.0), F.sqrt(a)))


def high_season(ts: str | Column) -> Column:
    return F.month(col(ts)).isin(*HIGH_SEASON_MONTHS).cast("int")


def same_value(a: str | Column, b: str | Column) -> Column:
    """1 when both are non-null and equal, else 0."""
    return F.coalesce(col(a) == col(b), F.lit(False)).cast("int")


#: White space of all kinds: line breaks, tabs, non-breaking spaces, separators.
SPACE = r"[\s\x1C-\x1F]"


def trim_space(c: str | Column) -> Column:
    """Without white space of any kind at either end."""
    return F.regexp_replace(col(c), f"(?U)^{SPACE}+|{SPACE}+$", "")


def collapse_spaces(c: str | Column) -> Column:
    return F.trim(F.regexp_replace(col(c), f"(?U){SPACE}+", " "))
