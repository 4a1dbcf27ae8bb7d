"""Time parsing for log records."""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# RFC 3339 date-time: date, 'T', time with 0 to 9 fraction digits, then 'Z' or an offset.
RFC3339_PATTERN = r"[0-9]{4}-[0-9]{2}-[0-9]{2}[Tt][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?([Zz]|[+-]([01][0-9]|2[0-3]):[0-5][0-9])"

DEFAULT_NOW = dt.datetime(2025, 3, 15, 0, 0, 0)


def parse_rfc3339(text: Column) -> Column:
    """RFC 3339 text to TIMESTAMP_NTZ holding UTC; NULL when it is not one.

    Fractions beyond microseconds are truncated and offsets are applied.
    Relies on the session time zone being UTC (see ``session.configure``).
    """
    ok = text.rlike(rf"\A{RFC3339_PATTERN}\z")
    lower_case = text.contains("t") | text.contains("z")
    as_ltz = F.when(lower_case, F.upper(text)).otherwise(text).try_cast("timestamp")
    # Casts know offsets of up to 18 hours only; further ones are subtracted here.
    local = F.concat(F.upper(F.substring(text, F.lit(1), F.length(text) - 6)), F.lit("Z")).try_cast("timestamp")
    minutes = F.substring(text, -5, 2).try_cast("int") * 60 + F.substring(text, -2, 2).try_cast("int")
    ahead = F.when(F.substring(text, -6, 1) == "-", -minutes).when(F.substring(text, -6, 1) == "+", minutes)
    shifted = F.timestamp_micros(F.unix_micros(local) - ahead.cast("bigint") * 60_000_000)
    return F.when(ok, F.coalesce(as_ltz, shifted).cast("timestamp_ntz"))


def rfc3339_literal(value: str) -> dt.datetime | None:
    """Parse an RFC 3339 string on the driver into a naive UTC datetime; None if invalid."""
    if not isinstance(value, str) or not re.fullmatch(RFC3339_PATTERN, value):
        return None
    text = value.upper()
    main, _, rest = text.partition(".")
    frac = ""
    if rest:
        digits = re.match(r"\d+", rest).group(0)
        frac = digits[:6].ljust(6, "0")
        tz = rest[len(digits):]
    else:
        m = re.search(r"(Z|[+-]\d{2}:\d{2})$", main)
        tz = m.group(1)
        main = main[: m.start()]
    try:
        base = dt.datetime.strptime(main, "%Y-%m-%dT%H:%M:%S")
    except ValueError:
        return None
    if frac:
        base = base.replace(microsecond=int(frac))
    if tz != "Z":
        sign = 1 if tz[0] == "+" else -1
        hours, minutes = int(tz[1:3]), int(tz[4:6])
        base = base - sign * dt.timedelta(hours=hours, minutes=minutes)
    return base


def as_timestamp_literal(value) -> dt.datetime:
    """A driver-side timestamp parameter: datetime, or RFC 3339 / ISO text."""
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None) if value.tzinfo is None else (
            value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        )
    parsed = rfc3339_literal(value)
    if parsed is not None:
        return parsed
    return dt.datetime.fromisoformat(str(value))
