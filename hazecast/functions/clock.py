"""UTC timestamp arithmetic, independent of the session time zone and the system clock."""

from datetime import UTC, date, datetime, time, timedelta
from zoneinfo import available_timezones

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)

# Source feeds send placeholder dates such as year 1, which overflow Python's date arithmetic.
MIN_TIMESTAMP = datetime(1600, 1, 1, tzinfo=UTC)
MAX_TIMESTAMP = datetime(9000, 1, 1, tzinfo=UTC)


def from_micros(micros: int) -> datetime:
    """Convert epoch microseconds to a datetime clamped to [``MIN_TIMESTAMP``, ``MAX_TIMESTAMP``]."""
    elapsed = timedelta(microseconds=micros)
    return EPOCH + min(max(elapsed, MIN_TIMESTAMP - EPOCH), MAX_TIMESTAMP - EPOCH)


def in_time_range(ts: Column, since: datetime, until: datetime) -> Column:
    """Check whether ``ts`` is between ``since`` and ``until``, inclusive.

    ``since <= MIN_TIMESTAMP`` or ``until >= MAX_TIMESTAMP`` leaves that side unbounded.
    """
    meets_lower_bound = F.lit(True) if since <= MIN_TIMESTAMP else ts >= since
    return (
        meets_lower_bound
        if until >= MAX_TIMESTAMP
        else meets_lower_bound & (ts <= until)
    )


def start_of_day(day: date) -> datetime:
    """Return midnight UTC at the start of ``day``."""
    return datetime.combine(day, time.min, UTC)


def _units_since_epoch(ts: Column, micros_per_unit: int) -> Column:
    micros = F.unix_micros(ts)
    return F.call_function(
        "div", micros - F.pmod(micros, micros_per_unit), F.lit(micros_per_unit)
    )


def utc_date(ts: Column) -> Column:
    """Return the timestamp's UTC date."""
    return F.date_from_unix_date(_units_since_epoch(ts, MICROS_PER_DAY).cast("int"))


def utc_hour(ts: Column) -> Column:
    """Return the timestamp's UTC hour of day, from 0 to 23."""
    return F.pmod(_units_since_epoch(ts, MICROS_PER_HOUR), 24).cast("int")


def floor_to_hour(ts: Column) -> Column:
    """Truncate the timestamp to the start of its UTC hour."""
    return F.timestamp_micros(_units_since_epoch(ts, MICROS_PER_HOUR) * MICROS_PER_HOUR)


def add_hours(ts: Column, hours: Column | int) -> Column:
    """Add elapsed hours to the timestamp. ``hours`` may be negative."""
    return F.timestamp_micros(F.unix_micros(ts) + F.lit(hours) * MICROS_PER_HOUR)


def hours_between(start: Column, end: Column) -> Column:
    """Return the elapsed time from ``start`` to ``end`` in fractional hours."""
    return (F.unix_micros(end) - F.unix_micros(start)) / MICROS_PER_HOUR


def get_supported_timezones(spark: SparkSession) -> set[str]:
    """Return the IANA time zone names supported by both Python and the session's JVM."""
    java = spark._jvm.java
    jvm_zone_ids = java.lang.String.join(
        ",", java.time.ZoneId.getAvailableZoneIds()
    ).split(",")
    return available_timezones().intersection(jvm_zone_ids)


def to_local_time(ts: Column, timezone: Column) -> Column:
    """Convert the timestamp to local time in ``timezone``, as a ``TIMESTAMP_NTZ``."""
    epoch = F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    utc_ntz = F.timestamp_add("MICROSECOND", F.unix_micros(ts), epoch)
    return F.convert_timezone(F.lit("UTC"), timezone, utc_ntz)
