"""Date and ISO 8601 conversions in an export's time zone.

Timestamps are passed as epoch values and converted only with explicit time zones, so results never
depend on the session time zone.
"""

import functools
import zoneinfo

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    call_function,
    concat,
    date_add,
    date_from_unix_date,
    floor,
    format_string,
    from_utc_timestamp,
    lit,
    overlay,
    pmod,
    regexp_extract,
    rpad,
    split,
    substring,
    timestamp_add,
    timestamp_millis,
    timestamp_seconds,
    to_utc_timestamp,
    try_reflect,
    unix_date,
    unix_millis,
    unix_seconds,
    when,
)

MINUTE_MS = 60_000
HOUR_MS = 3_600_000
DAY_MS = 86_400_000
DAY_S = 86_400

# Arrival timestamps have at most 13 digits.
MAX_EPOCH_MS = 10**13 - 1

_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_HOUR_MINUTE_PATTERN = r"(?:[01]\d|2[0-3]):[0-5]\d"
_ISO_INSTANT_PATTERN = rf"\A{_DATE_PATTERN}T{_HOUR_MINUTE_PATTERN}:[0-5]\d(?:\.\d{{1,6}})?(?:Z|[+-]{_HOUR_MINUTE_PATTERN})\z"

# IANA names that Spark accepts although java.time.ZoneId.of does not.
_SHORT_ZONE_IDS = ("EST", "HST", "MST")


@functools.cache
def _iana_names() -> str:
    return ",".join(sorted(zoneinfo.available_timezones()))


def is_valid_timezone(name: Column) -> Column:
    """Return whether the name is an IANA time zone that Spark supports. UTC offsets are rejected."""
    is_java_zone = try_reflect(lit("java.time.ZoneId"), lit("of"), name).isNotNull()
    is_iana_zone = array_contains(split(lit(_iana_names()), ","), name)
    return is_iana_zone & (is_java_zone | name.isin(*_SHORT_ZONE_IDS))


def floor_div(dividend: Column, divisor: int) -> Column:
    """Perform exact integer division, rounding towards negative infinity."""
    return call_function("div", dividend - pmod(dividend, lit(divisor)), lit(divisor))


def parse_strict_date(text: Column) -> Column:
    """Parse a valid date in exactly YYYY-MM-DD format; return null for anything else."""
    return when(text.rlike(rf"\A{_DATE_PATTERN}\z"), text.try_cast("date"))


def utc_day(epoch_ms: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(floor_div(epoch_ms, DAY_MS).cast("int"))


def _wall_clock_ms(epoch_ms: Column, zone: Column) -> Column:
    return unix_millis(from_utc_timestamp(timestamp_millis(epoch_ms), zone))


def local_day(epoch_ms: Column, zone: Column) -> Column:
    """Return the date of a timestamp in the given time zone."""
    return utc_day(_wall_clock_ms(epoch_ms, zone))


def day_start_s(day: Column, zone: Column) -> Column:
    """Return the start of a day in the given time zone as epoch seconds, even if a clock change skips midnight."""
    midnight = timestamp_seconds(unix_date(day).cast("long") * DAY_S)
    return unix_seconds(to_utc_timestamp(midnight, zone))


def floor_to_day_ms(epoch_ms: Column, zone: Column) -> Column:
    """Truncate a timestamp to the latest local day boundary at or before it.

    Windows start and end on day boundaries, so the result falls in exactly the same windows as the
    timestamp, and messages can be pre-aggregated by day before being joined to windows. The next day
    is checked first because some time zones have set their clocks back across midnight.
    """
    day = local_day(epoch_ms, zone)
    next_day_start_ms = day_start_s(date_add(day, 1), zone) * 1000
    return when(next_day_start_ms <= epoch_ms, next_day_start_ms).otherwise(
        day_start_s(day, zone) * 1000
    )


def local_iso(epoch_ms: Column, zone: Column) -> Column:
    """Format a timestamp as ISO 8601 with the zone's numeric offset, including fractional seconds if nonzero."""
    local_ms = _wall_clock_ms(epoch_ms, zone)
    epoch = lit("1970-01-01").cast("timestamp_ntz")
    local_text = timestamp_add("MILLISECOND", local_ms, epoch).cast("string")
    millis = pmod(epoch_ms, lit(1000))
    offset_minutes = floor_div(F.abs(local_ms - epoch_ms), MINUTE_MS)
    return concat(
        overlay(substring(local_text, 1, 19), lit("T"), 11),
        when(millis == 0, "").otherwise(format_string(".%03d000", millis)),
        when(local_ms < epoch_ms, "-").otherwise("+"),
        format_string("%02d:%02d", floor(offset_minutes / 60), offset_minutes % 60),
    )


def iso_instant_us(text: Column) -> Column:
    """Parse an ISO 8601 timestamp with an offset or ``Z`` to epoch microseconds; return null for anything else.

    A plain cast would assume a time zone when the offset is missing, which could misorder reports.
    """

    def parse_two_digits(position: int) -> Column:
        return substring(text, position, 2).cast("long")

    epoch_days = unix_date(substring(text, 1, 10).try_cast("date")).cast("long")
    local_s = (
        epoch_days * DAY_S
        + parse_two_digits(12) * 3600
        + parse_two_digits(15) * 60
        + parse_two_digits(18)
    )
    sign = when(substring(text, -6, 1) == "-", -1).otherwise(1)
    offset_s = when(text.endswith("Z"), 0).otherwise(
        sign * (parse_two_digits(-5) * 3600 + parse_two_digits(-2) * 60)
    )
    micros = rpad(regexp_extract(text, r"\.(\d+)", 1), 6, "0").cast("long")
    return when(
        text.rlike(_ISO_INSTANT_PATTERN), (local_s - offset_s) * 1_000_000 + micros
    )
