"""Parsing of the raw record text.

The feed delivers times, coordinates and concentrations as text.  Every
parser here returns NULL for text it cannot read instead of failing, since
Spark runs with ANSI mode on and a plain cast would abort the whole job on
one bad record.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Report times are exactly ``yyyy-MM-dd HH:mm:ss``; other forms are rejected.
TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"

# A plain decimal number: optional sign, digits with an optional fraction,
# optional exponent.  Text such as ``nan``, ``Infinity`` or ``1.5d`` is not a
# number.
NUMBER_PATTERN = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*\z"

# Snapshot files are named data_24h_YYYYMMDD_HHMM.json after their pull time.
SNAPSHOT_NAME_PATTERN = r"^data_24h_([0-9]{4})([0-9]{2})([0-9]{2})_([0-9]{2})([0-9]{2})\.json\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_time(text: Column | str) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` text as TIMESTAMP_NTZ, NULL for any other form.

    The pattern check comes first because the cast alone also accepts a date
    without a time or a ``T`` separator.  The cast rejects impossible dates
    and hour 24, and being zone-free it never shifts a time.
    """
    t = _col(text)
    return F.when(t.rlike(TIME_PATTERN), t.try_cast("timestamp_ntz"))


def parse_number(text: Column | str) -> Column:
    """Decimal text as DOUBLE; NULL unless it is a finite number."""
    t = _col(text)
    v = t.try_cast("double")
    finite = ~F.isnan(v) & (F.abs(v) != F.lit(float("inf")))
    return F.when(t.rlike(NUMBER_PATTERN) & finite, v)


def round_coordinate(text: Column | str, digits: int) -> Column:
    """Coordinate text read as a number and rounded half-up to ``digits``."""
    return F.round(parse_number(text), digits)


def parse_snapshot_time(file_name: Column | str) -> Column:
    """Pull time in a snapshot file name, as TIMESTAMP_NTZ with seconds 0."""
    name = _col(file_name)
    text = F.regexp_replace(name, SNAPSHOT_NAME_PATTERN, "$1-$2-$3 $4:$5:00")
    return F.when(name.rlike(SNAPSHOT_NAME_PATTERN), text.try_cast("timestamp_ntz"))


def first_measurement(
    values: Column | str, value_type: str, skip_null_text: bool = False
) -> Column:
    """Value text of the first array element whose ``value_type`` matches.

    The match is exact: case and spaces matter.  With ``skip_null_text`` an
    element whose value text is NULL is passed over.  NULL when the array is
    NULL or empty or has no such element.
    """

    def matches(x: Column) -> Column:
        hit = x["value_type"] == F.lit(value_type)
        return hit & x["value"].isNotNull() if skip_null_text else hit

    return F.get(F.filter(_col(values), matches), 0)["value"]
