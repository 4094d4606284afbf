"""Event time parsing and the two text renderings of a time.

Payload times are ISO-8601 local times: a date, ``T`` or one space, a time
of day, an optional fraction of one to six digits and an optional ``Z`` or
``+HH:MM``/``-HH:MM`` offset.  A time without an offset is UTC.  Any other
text (words, epoch numbers, day-first dates, empty text) is not an event
time and becomes NULL; parsing never raises, so one bad message cannot stop
a stream.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted event time text, anchored at both ends.
EVENT_TIME_PATTERN = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}"
    r"(\.[0-9]{1,6})?(Z|[+-][0-9]{2}:[0-9]{2})?\z"
)
_ZONE_SUFFIX = r"(Z|[+-][0-9]{2}:[0-9]{2})\z"

WIRE_FORMAT = "yyyy-MM-dd'T'HH:mm:ss"
REPORT_FORMAT = "yyyy-MM-dd HH:mm:ss"


def parse_event_time(raw: Column) -> Column:
    """Payload time text -> TIMESTAMP, or NULL when the text is not accepted.

    A missing offset is made explicit as ``Z`` before the cast, so the result
    does not depend on the session time zone.  Impossible dates and times
    (February 30th, hour 24) also give NULL.
    """
    zoned = F.when(raw.rlike(_ZONE_SUFFIX), raw).otherwise(F.concat(raw, F.lit("Z")))
    return F.when(raw.rlike(EVENT_TIME_PATTERN), zoned.try_cast("timestamp"))


def wire_time(ts: Column) -> Column:
    """TIMESTAMP -> the producers' wire text, in the session zone (UTC).

    ``yyyy-MM-ddTHH:mm:ss``, then ``.ffffff`` only when the microsecond part
    is nonzero.  NULL stays NULL.  ``parse_event_time`` reads it back exactly.
    """
    micros = F.pmod(F.unix_micros(ts), F.lit(1_000_000))
    whole = F.date_format(ts, WIRE_FORMAT)
    fraction = F.concat(F.lit("."), F.lpad(micros.cast("string"), 6, "0"))
    return F.when(micros == 0, whole).otherwise(F.concat(whole, fraction))


def report_time(ts: Column) -> Column:
    """TIMESTAMP -> ``yyyy-MM-dd HH:mm:ss`` (fraction cut off) or ``N/A``."""
    return F.coalesce(F.date_format(ts, REPORT_FORMAT), F.lit("N/A"))


def slice_start(micros: Column, width_us: int) -> Column:
    """Start (in epoch microseconds) of the ``width_us``-wide slice holding ``micros``.

    Slices are aligned to the epoch and computed in exact integer
    arithmetic, also before 1970; slice starts order like the slices.
    """
    return micros - F.pmod(micros, F.lit(width_us))
