"""UTC time arithmetic on epoch seconds and ``TIMESTAMP_NTZ`` values.

Spark's standard conversions use the session time zone, which shifts timestamps that fall in a
daylight saving gap. These functions use offsets from the epoch instead.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from wickwork.config import DAY, HOUR, MICROS_PER_SECOND, MINUTE
from wickwork.functions.numbers import floor_div

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_HOUR_MINUTE_PATTERN = r"([01]\d|2[0-3]):[0-5]\d"
_ISO_BOUND_PATTERN = rf"\A\d{{4}}-\d\d-\d\d(T{_HOUR_MINUTE_PATTERN}:[0-5]\d(Z|[+-]{_HOUR_MINUTE_PATTERN})?)?\z"


def from_micros(micros: Column) -> Column:
    return F.expr(_EPOCH) + F.expr("INTERVAL '0.000001' SECOND") * micros


def from_seconds(seconds: Column) -> Column:
    """Convert integer epoch seconds to a UTC timestamp."""
    return from_micros(seconds.cast("long") * MICROS_PER_SECOND)


def from_fractional_seconds(seconds: Column) -> Column:
    """Convert epoch seconds stored as a double to a UTC timestamp, rounded to the nearest microsecond."""
    whole_seconds = F.floor(seconds)
    micros = F.rint((seconds - whole_seconds) * MICROS_PER_SECOND).cast("long")
    return from_micros(whole_seconds * MICROS_PER_SECOND + micros)


def to_micros(timestamp: Column) -> Column:
    seconds = (timestamp - F.expr(_EPOCH)).cast("decimal(19,6)")
    return (seconds * MICROS_PER_SECOND).cast("long")


def day_of(seconds: Column) -> Column:
    return F.date_from_unix_date(floor_div(seconds, DAY).cast("int"))


def hour_of_day(seconds: Column) -> Column:
    return F.pmod(floor_div(seconds, HOUR), F.lit(24)).cast("int")


def is_weekend(seconds: Column) -> Column:
    return F.weekday(day_of(seconds)) >= 5


def format_iso_timestamp(timestamp: Column) -> Column:
    """Text like ``2025-11-17T00:00:00+00:00``, with six decimals only if there is a fraction."""
    text = F.replace(timestamp.cast("string"), F.lit(" "), F.lit("T"))
    padded = F.when(
        text.contains("."), F.rpad(text, len("2025-11-17T00:00:00.000000"), "0")
    )
    return F.concat(padded.otherwise(text), F.lit("+00:00"))


def parse_iso(text: Column) -> Column:
    """Parse ``YYYY-MM-DD`` or ``YYYY-MM-DDThh:mm:ss`` to epoch seconds. Return null for any other input.

    The time may end in ``Z`` or an offset such as ``+05:30``, and defaults to UTC.
    """

    def parse_two_digits(position: int) -> Column:
        return F.coalesce(
            F.nullif(F.substring(text, position, 2), F.lit("")), F.lit("0")
        ).try_cast("long")

    midnight = F.unix_date(F.substring(text, 1, 10).try_cast("date")).cast("long") * DAY
    seconds_of_day = (
        parse_two_digits(12) * HOUR
        + parse_two_digits(15) * MINUTE
        + parse_two_digits(18)
    )
    sign = F.when(F.substring(text, 20, 1) == "-", -1).otherwise(1)
    utc_offset = sign * (parse_two_digits(21) * HOUR + parse_two_digits(24) * MINUTE)
    return F.when(
        text.rlike(_ISO_BOUND_PATTERN), midnight + seconds_of_day - utc_offset
    )
