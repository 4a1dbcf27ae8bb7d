"""A plain-Python model of the log semantics, used to check the Spark jobs row by row.

It is deliberately simple and slow: it reads every line with Python's
``json`` module and applies the rules directly.
"""

from __future__ import annotations

import datetime as dt
import json
import re

WHITESPACE = " \t\n\r\x0b\x0c"
RFC3339 = re.compile(r"^(\d{4})-(\d{2})-(\d{2})[Tt](\d{2}):(\d{2}):(\d{2})(\.(\d{1,9}))?([Zz]|([+-])(\d{2}):(\d{2}))$")


def _no_constants(name):
    raise ValueError(f"not JSON: {name}")


def parse_line(line: str):
    """(reason, record) of a raw line; (None, None) for a blank line."""
    text = line[:-1] if line.endswith("\r") else line
    text = text.strip(WHITESPACE)
    if not text:
        return None, None
    decoder = json.JSONDecoder(parse_constant=_no_constants)
    try:
        value, end = decoder.raw_decode(text)
    except (json.JSONDecodeError, ValueError):
        return "not_json", None
    if text[end:].strip(WHITESPACE):
        return "trailing_text", None
    if not isinstance(value, dict):
        return "not_object", None
    return "ok", (text, value)


def json_text(value):
    """Text of a JSON value: strings unquoted, others compact JSON, null as None."""
    if value is None:
        return None
    if isinstance(value, str):
        return value
    return json.dumps(value, separators=(",", ":"), ensure_ascii=False)


def parse_time(value):
    if not isinstance(value, str):
        return None
    m = RFC3339.match(value)
    if not m:
        return None
    y, mo, d, h, mi, s = (int(m.group(i)) for i in range(1, 7))
    frac = (m.group(8) or "")[:6].ljust(6, "0")
    try:
        t = dt.datetime(y, mo, d, h, mi, s, int(frac))
    except ValueError:
        return None
    if m.group(9) not in ("Z", "z"):
        sign = 1 if m.group(10) == "+" else -1
        t -= sign * dt.timedelta(hours=int(m.group(11)), minutes=int(m.group(12)))
    return t


def service_of(path: str):
    parts = [p for p in path.split("/") if p]
    return parts[1] if len(parts) > 1 else None


def build_log(rows, mappings):
    """The log table and quarantine from (path, line_no, line) rows."""
    keys = {m[0]: (m[1], m[2], m[3]) for m in mappings}
    valid, bad = [], []
    for path, line_no, line in rows:
        reason, rec = parse_line(line)
        if reason is None:
            continue
        if reason != "ok":
            bad.append((path, line_no, reason, line))
            continue
        text, obj = rec
        ts_k, lv_k, msg_k = keys.get(service_of(path), ("ts", "level", "msg"))
        valid.append((path, line_no, parse_time(obj.get(ts_k)), json_text(obj.get(lv_k)), json_text(obj.get(msg_k)), text))
    valid.sort(key=lambda r: (r[0].encode("utf-8"), r[1]))
    logs = [(i + 1,) + r for i, r in enumerate(valid)]
    return logs, bad


def field(raw: str, key: str):
    return json_text(json.loads(raw).get(key))
