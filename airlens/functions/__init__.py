"""Column expressions: text parsing, exact rounding and AQI scoring."""

from airlens.functions.aqi import (
    AQI_CATEGORIES,
    PM10_BANDS,
    PM10_UPPER_INCLUSIVE_BANDS,
    PM25_BANDS,
    PM25_UPPER_INCLUSIVE_BANDS,
    aqi_category,
    aqi_index,
    aqi_upper_inclusive,
    good_air_flag,
    pm10_band,
    pm25_band,
)
from airlens.functions.parse import (
    first_measurement,
    parse_number,
    parse_snapshot_time,
    parse_time,
    round_coordinate,
)

__all__ = [
    "AQI_CATEGORIES",
    "PM10_BANDS",
    "PM10_UPPER_INCLUSIVE_BANDS",
    "PM25_BANDS",
    "PM25_UPPER_INCLUSIVE_BANDS",
    "aqi_category",
    "aqi_index",
    "aqi_upper_inclusive",
    "first_measurement",
    "good_air_flag",
    "parse_number",
    "parse_snapshot_time",
    "parse_time",
    "pm10_band",
    "pm25_band",
    "round_coordinate",
]
