"""Event-time helpers (Spark SQL expression text).

Source systems store instants as epoch milliseconds (UTC). Tables store
TIMESTAMP_NTZ wall-clock values: source event times are shown in the
operator's local zone, while staging times and the processing clock stay UTC.
All conversions are independent of the Spark session time zone.
"""

from __future__ import annotations

import datetime as _dt

from sirocco.functions.json_fields import lit
from sirocco.settings import LOCAL_ZONE

# Range of epoch milliseconds a table timestamp can hold: years 0001 to 9999.
MIN_MS = -62135596800000
MAX_MS = 253402300799999

EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def ntz_from_millis(ms: str) -> str:
    """UTC wall clock of epoch milliseconds as TIMESTAMP_NTZ; null when out of range."""
    return (
        f"CASE WHEN ({ms}) BETWEEN {MIN_MS} AND {MAX_MS} "
        f"THEN timestampadd(MILLISECOND, ({ms}), {EPOCH_NTZ}) END"
    )


def local_from_millis(ms: str, zone: str = LOCAL_ZONE) -> str:
    """Z(ms): local wall clock of a UTC epoch-millisecond instant, as TIMESTAMP_NTZ.

    Uses the zone's rules (daylight saving included), never a fixed offset.
    """
    return f"convert_timezone('UTC', {lit(zone)}, {ntz_from_millis(ms)})"


def millis_of_ntz(ts: str) -> str:
    """Epoch milliseconds of a UTC wall-clock TIMESTAMP_NTZ."""
    return f"timestampdiff(MILLISECOND, {EPOCH_NTZ}, {ts})"


def ntz_literal(value: _dt.datetime) -> str:
    """A Python datetime (UTC wall clock) as a TIMESTAMP_NTZ literal."""
    return f"TIMESTAMP_NTZ'{value.replace(tzinfo=None).isoformat(sep=' ')}'"


def zero_to_null(ts: str) -> str:
    """Null for the epoch itself (a zero time in the source means unknown)."""
    return f"CASE WHEN {ts} != {EPOCH_NTZ} THEN {ts} END"


_ISO_INSTANT = (
    "^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}(:[0-9]{2}([.][0-9]{1,9})?)?"
    "(Z|[+-][0-9]{2}:?[0-9]{2})$"
)

_ISO_PATTERN = "yyyy-MM-dd'T'HH:mm[:ss][.SSSSSSSSS]XXX"


def iso_instant_to_millis(s: str) -> str:
    """Strict ISO-8601 instant (date, time and zone ``Z`` or an offset) to epoch ms.

    Bare dates, digit-only text, blanks and impossible dates give null.
    """
    normalized = (
        f"regexp_replace(regexp_replace({s}, 'Z$', '+00:00'), "
        f"'([+-][0-9]{{2}})([0-9]{{2}})$', '$1:$2')"
    )
    parsed = f"try_to_timestamp({normalized}, {lit(_ISO_PATTERN)})"
    return f"CASE WHEN {s} RLIKE {lit(_ISO_INSTANT)} THEN unix_millis({parsed}) END"
