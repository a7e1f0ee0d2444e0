"""Air quality index: particulate bands on a 1-10 scale.

Two scales are in use.  The main scale has lower-inclusive PM10 bands and
closed integer PM2.5 bands with gaps between them, so a PM2.5 of 11.5 has no
band and a reading without any band scores NULL.  The snapshot scale has
gap-free bands that include their upper limit and scores missing, zero or
negative values 0.  The band limits follow the UK DEFRA daily air quality
index.

A band is ``(score, low, high, low_closed, high_closed)``; ``high`` None means
no upper limit.  Expressions are generated from these tables, so Catalyst
sees plain CASE chains that fold and compile like hand-written SQL.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F


class Band(NamedTuple):
    score: int
    low: float
    high: float | None
    low_closed: bool
    high_closed: bool


def _lower_inclusive(limits: list[float]) -> list[Band]:
    """Bands [a, b) over consecutive limits; the last finite band is closed."""
    bands = []
    for i in range(len(limits) - 1):
        last = i == len(limits) - 2
        bands.append(Band(i + 1, limits[i], limits[i + 1], True, last))
    bands.append(Band(len(limits), limits[-1], None, False, False))
    return bands


def _upper_inclusive(limits: list[float]) -> list[Band]:
    """Bands (a, b] over consecutive limits, then everything above the last."""
    bands = [Band(i + 1, limits[i], limits[i + 1], False, True) for i in range(len(limits) - 1)]
    bands.append(Band(len(limits), limits[-1], None, False, False))
    return bands


# Main scale, PM10 band edges in µg/m³: [0,17) [17,34) [34,51) [51,59) [59,67)
# [67,76) [76,84) [84,92) [92,100] and above 100.
PM10_BANDS: list[Band] = _lower_inclusive([0, 17, 34, 51, 59, 67, 76, 84, 92, 100])

# Main scale, PM2.5 closed integer ranges in µg/m³, then above 70.
PM25_BANDS: list[Band] = [
    Band(1, 0, 11, True, True),
    Band(2, 12, 23, True, True),
    Band(3, 24, 35, True, True),
    Band(4, 36, 41, True, True),
    Band(5, 42, 47, True, True),
    Band(6, 48, 53, True, True),
    Band(7, 54, 58, True, True),
    Band(8, 59, 64, True, True),
    Band(9, 65, 70, True, True),
    Band(10, 70, None, False, False),
]

# Snapshot scale, PM10 upper-inclusive edges: (0,16] (16,33] (33,50] (50,58]
# (58,66] (66,75] (75,83] (83,91] (91,100] and above 100.
PM10_UPPER_INCLUSIVE_BANDS: list[Band] = _upper_inclusive([0, 16, 33, 50, 58, 66, 75, 83, 91, 100])

# Snapshot scale, PM2.5 upper-inclusive edges: (0,11] (11,23] (23,35] (35,41]
# (41,47] (47,53] (53,58] (58,64] (64,70] and above 70.
PM25_UPPER_INCLUSIVE_BANDS: list[Band] = _upper_inclusive([0, 11, 23, 35, 41, 47, 53, 58, 64, 70])

# Category labels of the index: 1-3 Low, 4-6 Medium, 7-9 High, 10 Very High.
AQI_CATEGORIES: list[tuple[int, int, str]] = [
    (1, 3, "Low"),
    (4, 6, "Medium"),
    (7, 9, "High"),
    (10, 10, "Very High"),
]


def _in_band(v: Column, band: Band) -> Column:
    cond = v >= band.low if band.low_closed else v > band.low
    if band.high is not None:
        cond = cond & (v <= band.high if band.high_closed else v < band.high)
    return cond


def band_score(value: Column, bands: list[Band], otherwise: int | None = None) -> Column:
    """Score of the band holding ``value``; ``otherwise`` (NULL) when none does."""
    expr = None
    for band in bands:
        cond = _in_band(value, band)
        expr = F.when(cond, F.lit(band.score)) if expr is None else expr.when(cond, F.lit(band.score))
    default = F.lit(otherwise).cast("int") if otherwise is not None else F.lit(None).cast("int")
    return expr.otherwise(default).cast("int")


def pm10_band(pm10: Column) -> Column:
    """Main-scale PM10 band, 1..10 or NULL."""
    return band_score(pm10, PM10_BANDS)


def pm25_band(pm25: Column) -> Column:
    """Main-scale PM2.5 band, 1..10 or NULL (values in the gaps have none)."""
    return band_score(pm25, PM25_BANDS)


def aqi_index(pm10: Column, pm25: Column) -> Column:
    """Main-scale AQI: the worse of the two bands, NULL only if both are NULL."""
    return F.greatest(pm10_band(pm10), pm25_band(pm25))


def aqi_upper_inclusive(pm10: Column, pm25: Column) -> Column:
    """Snapshot-scale AQI 0..10: the worse band, missing or non-positive scoring 0."""
    return F.greatest(
        band_score(pm10, PM10_UPPER_INCLUSIVE_BANDS, otherwise=0),
        band_score(pm25, PM25_UPPER_INCLUSIVE_BANDS, otherwise=0),
    )


def aqi_category(aqi: Column, default: str | None = None) -> Column:
    """Category label of an AQI; NULL (or ``default``) outside 1..10."""
    expr = None
    for lo, hi, label in AQI_CATEGORIES:
        cond = aqi.between(lo, hi)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(default).cast("string"))


def good_air_flag(aqi: Column) -> Column:
    """1 for AQI 1-3 (good air), 0 otherwise, including NULL and 0."""
    return F.when(aqi.between(1, 3), F.lit(1)).otherwise(F.lit(0)).cast("int")
