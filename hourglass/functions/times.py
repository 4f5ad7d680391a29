"""Time parsing and UTC calendar parts that never depend on session settings.

``to_date``, ``hour`` and ``date_trunc`` follow the session time zone, and the
datetime parser can raise under ANSI mode or the legacy parser policy.  These
helpers work on epoch microseconds instead, so a result is the same in every
session.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted creation-time text: date, literal T, time, optional 1-6 fraction
# digits, then Z or a +HH:mm / -HH:mm offset.  Nothing before or after.
EVENT_TIME_REGEX = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?(Z|[+-][0-9]{2}:[0-9]{2})$"

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 86_400_000_000


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_event_time(text) -> Column:
    """Creation-time text to a timestamp instant, or NULL.

    The text must match ``EVENT_TIME_REGEX`` exactly; blank, padded or otherwise
    malformed text and impossible dates give NULL.  The offset in the text fixes
    the instant, so the session zone plays no part, and ``try_make_timestamp``
    never raises.
    """
    t = _col(text)
    zulu = t.endswith("Z")
    zone = F.when(zulu, F.lit("UTC")).otherwise(F.substring(t, -6, 6))
    seconds = F.substring(t, 18, F.length(t) - F.when(zulu, 18).otherwise(23)).try_cast("decimal(8,6)")
    parsed = F.try_make_timestamp(
        F.substring(t, 1, 4).cast("int"), F.substring(t, 6, 2).cast("int"),
        F.substring(t, 9, 2).cast("int"), F.substring(t, 12, 2).cast("int"),
        F.substring(t, 15, 2).cast("int"), seconds, zone)
    return F.when(t.rlike(EVENT_TIME_REGEX) & (F.substring(t, 18, 2) < "60"), parsed)


def _whole(micros: Column, unit: int) -> Column:
    """Whole units in ``micros``, rounded down, in whole numbers throughout."""
    return F.call_function("div", micros - F.pmod(micros, F.lit(unit)), F.lit(unit))


def unix_day(ts) -> Column:
    """Whole days since 1970-01-01 in UTC (floor, so earlier times are negative)."""
    return _whole(F.unix_micros(_col(ts)), MICROS_PER_DAY).cast("int")


def utc_date(ts) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(unix_day(ts))


def utc_hour_start(ts) -> Column:
    """The timestamp truncated to its whole UTC hour."""
    micros = F.unix_micros(_col(ts))
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(MICROS_PER_HOUR)))


def hour_index(ts) -> Column:
    """Whole hours since 1970-01-01T00:00Z, as a long."""
    return _whole(F.unix_micros(_col(ts)), MICROS_PER_HOUR)


def utc_hour_of_day(ts) -> Column:
    return F.pmod(hour_index(ts), F.lit(24)).cast("int")


def iso_weekday(ts) -> Column:
    """ISO day of week in UTC, 1 Monday to 7 Sunday (1970-01-01 was a Thursday)."""
    return (F.pmod(unix_day(ts) + 3, F.lit(7)) + 1).cast("int")


# Archive names are <yyyy-MM-dd>-<H>.json with an unpadded hour.
ARCHIVE_NAME_REGEX = r"^([0-9]{4}-[0-9]{2}-[0-9]{2})-([0-9]{1,2})\.json$"


def archive_hour_index(source_file) -> Column:
    """Hours since the epoch of the UTC hour an archive covers, from its name."""
    name = _col(source_file)
    day = F.regexp_extract(name, ARCHIVE_NAME_REGEX, 1)
    hour = F.regexp_extract(name, ARCHIVE_NAME_REGEX, 2).try_cast("int")
    midnight = F.try_make_timestamp(F.substring(day, 1, 4).cast("int"), F.substring(day, 6, 2).cast("int"),
                                    F.substring(day, 9, 2).cast("int"), F.lit(0), F.lit(0),
                                    F.lit(0).cast("decimal(8,6)"), F.lit("UTC"))
    ok = name.rlike(ARCHIVE_NAME_REGEX) & (hour < 24)
    return F.when(ok, hour_index(midnight) + hour)


def archive_hour_start(source_file) -> Column:
    return F.timestamp_micros(archive_hour_index(source_file) * MICROS_PER_HOUR)
