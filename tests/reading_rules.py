"""Plain-Python statements of the lake's reading rules, for brute-force comparison.

They cover the text forms clicks carry; Spark's own casts are the
implementation, these are an independent check written from the rules.
"""

import json
import math
import re
from datetime import date, datetime, timedelta, timezone

_DECIMAL = re.compile(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?[dDfF]?")
_HEX = re.compile(r"[+-]?0[xX]([0-9a-fA-F]+\.?[0-9a-fA-F]*|\.[0-9a-fA-F]+)[pP][+-]?\d+[dDfF]?")
_SPECIAL = {
    "inf": math.inf,
    "+inf": math.inf,
    "infinity": math.inf,
    "+infinity": math.inf,
    "-inf": -math.inf,
    "-infinity": -math.inf,
    "nan": math.nan,
}
_SIGNED_SPECIAL = {"+NaN": math.nan, "-NaN": math.nan, "-Infinity": -math.inf}


def revenue(cost):
    """A cost text read as a double, or None."""
    if cost is None:
        return None
    text = cost.strip()
    if text.lower() in _SPECIAL:
        return _SPECIAL[text.lower()]
    if text in _SIGNED_SPECIAL:
        return _SIGNED_SPECIAL[text]
    if _DECIMAL.fullmatch(text):
        return float(text.rstrip("dDfF"))
    if _HEX.fullmatch(text):
        return float.fromhex(text.rstrip("dDfF"))
    return None


_DATE = re.compile(r"(\d{4})(?:-(\d{1,2})(?:-(\d{1,2})(?:[T ].*)?)?)?", re.DOTALL)


def written_date(event_time):
    """The calendar date written at the start of an event-time text, or None."""
    if event_time is None:
        return None
    match = _DATE.fullmatch(event_time.strip())
    if not match:
        return None
    year, month, day = (int(part) if part else 1 for part in match.groups())
    try:
        return date(year, month, day)
    except ValueError:
        return None


_STAMP = re.compile(
    r"(\d{4})-(\d{1,2})-(\d{1,2})(?:[T ](\d{1,2}):(\d{1,2})(?::(\d{1,2})(?:\.(\d{1,9}))?)?"
    r"(Z|[+-]\d{2}:\d{2})?)?"
)
_TIME_ONLY = re.compile(r"T?(\d{1,2}):(\d{1,2})(?::(\d{1,2})(?:\.(\d{1,9}))?)?")


def instant(event_time, today):
    """The UTC instant (naive) an event-time text denotes, or None.

    Covers ISO dates with an optional time, fraction and ``Z`` or ``+hh:mm``
    zone, and a time of day alone, which falls on ``today``.
    """
    if event_time is None:
        return None
    text = event_time.strip()
    match = _STAMP.fullmatch(text)
    if match:
        y, mo, d, h, mi, s, frac, zone = match.groups()
        try:
            base = datetime(int(y), int(mo), int(d), int(h or 0), int(mi or 0), int(s or 0))
        except ValueError:
            return None
        micros = int((frac or "").ljust(6, "0")[:6] or 0)
        value = base + timedelta(microseconds=micros)
        if zone and zone != "Z":
            sign = 1 if zone[0] == "+" else -1
            value -= sign * timedelta(hours=int(zone[1:3]), minutes=int(zone[4:6]))
        return value
    match = _TIME_ONLY.fullmatch(text)
    if match:
        h, mi, s, frac = match.groups()
        micros = int((frac or "").ljust(6, "0")[:6] or 0)
        try:
            clock = datetime.combine(today, datetime.min.time()).replace(
                hour=int(h), minute=int(mi), second=int(s or 0), microsecond=micros
            )
        except ValueError:
            return None
        return clock
    return None


def utc_today():
    return datetime.now(timezone.utc).date()


def click_fields(payload):
    """The text fields of a well-formed JSON object payload; None if not one.

    Only string and null values are returned; other JSON values are left out.
    """
    try:
        parsed = json.loads(payload)
    except ValueError:
        return None
    if not isinstance(parsed, dict):
        return None
    return {key: value for key, value in parsed.items() if value is None or isinstance(value, str)}
