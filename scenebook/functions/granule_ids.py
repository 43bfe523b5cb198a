"""Helpers for granule ids, such as SCN.S30.T24GUD.2025082T044140.v2.0, and the source ids they are derived from.

The accessors never raise, but their results are only meaningful for ids that pass `is_valid`.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    concat_ws,
    date_add,
    dayofyear,
    floor,
    lit,
    lpad,
    make_date,
    pmod,
    regexp_replace,
    rlike,
    substring,
    substring_index,
    unix_seconds,
    when,
)

from scenebook.functions import utc

# Platform and product version of every scene that passes through intake.
INTAKE_PLATFORM = "S30"
VERSION = "v2.0"

_LEAP_YEAR = (
    "(?:[0-9]{2}(?:0[48]|[2468][048]|[13579][26])|(?:0[48]|[2468][048]|[13579][26])00)"
)
_DAY_1_TO_365 = "(?!000)(?:[0-2][0-9]{2}|3[0-5][0-9]|36[0-5])"

# Matches a valid ordinal date (YYYYDDD) from year 1 onward.
YEAR_DAY_PATTERN = f"(?:(?!0000)[0-9]{{4}}{_DAY_1_TO_365}|{_LEAP_YEAR}366)"

_GRANULE_ID = (
    rf"^(?:[^.]*+\.){{3}}{YEAR_DAY_PATTERN}T{utc.CLOCK_PATTERN}\.[^.]*+\.[^.]*+\z"
)
_SOURCE_ID = rf"^(?:[^_]*+_){{2}}(?!0000)[0-9]{{8}}T{utc.CLOCK_PATTERN}(?:[^_]*+_){{3}}[^_.]*+(?:_|\z)"


def _split_part(text: Column | str, separator: str, position: int) -> Column:
    return substring_index(substring_index(text, separator, position), separator, -1)


def is_valid(granule_id: Column | str) -> Column:
    """Check that the id has six fields and the fourth is a valid YYYYDDDTHHMMSS timestamp. Null for a null id."""
    return rlike(granule_id, lit(_GRANULE_ID))


def product(granule_id: Column | str) -> Column:
    return substring_index(granule_id, ".", 1)


def platform(granule_id: Column | str) -> Column:
    return _split_part(granule_id, ".", 2)


def tile(granule_id: Column | str) -> Column:
    return _split_part(granule_id, ".", 3)


def zone(granule_id: Column | str) -> Column:
    """Extract the tile's two-digit longitude zone."""
    return substring(tile(granule_id), 2, 2)


def latitude_band(granule_id: Column | str) -> Column:
    """Extract the tile's latitude band letter."""
    return substring(tile(granule_id), 4, 1)


def version(granule_id: Column | str) -> Column:
    return substring_index(granule_id, ".", -2)


def parse_year_day(text: Column) -> Column:
    """Parse the leading YYYYDDD of a string as a date."""
    year = substring(text, 1, 4).try_cast("int")
    day_of_year = substring(text, 5, 3).try_cast("int")
    return date_add(make_date(year, lit(1), lit(1)), day_of_year - 1)


def acquisition_date(granule_id: Column | str) -> Column:
    return parse_year_day(_split_part(granule_id, ".", 4))


def acquisition_time(granule_id: Column | str) -> Column:
    return utc.combine_date_time(
        acquisition_date(granule_id), substring(_split_part(granule_id, ".", 4), 9, 6)
    )


def stamp(timestamp: Column | str) -> Column:
    """Format a timestamp as YYYYDDDTHHMMSS in UTC."""
    date = utc.day(timestamp)
    second_of_day = pmod(unix_seconds(timestamp), lit(86_400))
    year_day = F.year(date) * 1000 + dayofyear(date)
    hhmmss = (
        floor(second_of_day / 3600) * 10_000
        + floor(second_of_day / 60) % 60 * 100
        + second_of_day % 60
    )
    return concat(
        lpad(year_day.cast("string"), 7, "0"),
        lit("T"),
        lpad(hhmmss.cast("string"), 6, "0"),
    )


def build_granule_id(
    product: Column, platform: Column, tile: Column, timestamp: Column, version: Column
) -> Column:
    """Build a granule id from its fields."""
    return concat_ws(".", product, platform, tile, stamp(timestamp), version)


def source_id_of_key(object_key: Column | str) -> Column:
    """Return the object key's basename without its last extension. Leading dots do not start an extension."""
    return regexp_replace(
        substring_index(object_key, "/", -1), r"(?s)^(\.*+[^.].*)\.[^.]*\z", "$1"
    )


def source_time(source_id: Column | str) -> Column:
    """Return the scene's acquisition time, or null if the source id cannot be converted to a granule id.

    A valid source id has at least six fields. The third must start with a valid YYYYMMDDTHHMMSS timestamp, and the
    sixth must not contain a dot.
    """
    timestamp_str = _split_part(source_id, "_", 3)
    date_str = concat_ws(
        "-",
        substring(timestamp_str, 1, 4),
        substring(timestamp_str, 5, 2),
        substring(timestamp_str, 7, 2),
    )
    timestamp = utc.combine_date_time(
        date_str.try_cast("date"), substring(timestamp_str, 10, 6)
    )
    return when(rlike(source_id, lit(_SOURCE_ID)), timestamp)


def source_tile(source_id: Column | str) -> Column:
    return _split_part(source_id, "_", 6)
