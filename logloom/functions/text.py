"""Report formatting: timestamps by layout pattern, text forms, fixed widths."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Go reference-time tokens a layout may use, with their Spark datetime pattern.
GO_TOKENS = [
    ("2006", "yyyy"),
    (".000000", ".SSSSSS"),
    (".000", ".SSS"),
    ("Jan", "MMM"),
    ("Mon", "EEE"),
    ("PM", "a"),
    ("01", "MM"),
    ("02", "dd"),
    ("15", "HH"),
    ("03", "hh"),
    ("04", "mm"),
    ("05", "ss"),
]

# Go layout tokens that are not supported; a layout using one is rejected.
UNSUPPORTED_GO_TOKENS = [
    "January", "Monday", "MST", "Z07:00:00", "Z07:00", "Z0700", "Z07",
    "-07:00:00", "-070000", "-07:00", "-0700", "-07", ".999999999", ".999999",
    ".999", ".000000000", ",000", ",999", "002", "__2", "_2", "06", "pm",
    "1", "2", "3", "4", "5",
]


class LayoutFormatError(ValueError):
    """A time layout with a token that has no Spark equivalent here."""


def go_layout_to_spark(layout: str) -> str:
    """Translate a Go time layout (``15:04:05.000``) to a Spark pattern (``HH:mm:ss.SSS``).

    Supported tokens map to pattern letters; other characters are quoted
    literals. Fractions are truncated, not rounded.
    """
    out: list[str] = []
    literal: list[str] = []

    def flush():
        if literal:
            text = "".join(literal).replace("'", "''")
            out.append(f"'{text}'")
            literal.clear()

    supported = dict(GO_TOKENS)
    tokens = sorted([*supported, *UNSUPPORTED_GO_TOKENS], key=len, reverse=True)
    i = 0
    while i < len(layout):
        # The longest token decides, so that January is not read as Jan and some text.
        token = next((t for t in tokens if layout.startswith(t, i)), None)
        if token is None:
            literal.append(layout[i])
            i += 1
        elif token in supported:
            flush()
            out.append(supported[token])
            i += len(token)
        else:
            raise LayoutFormatError(f"unsupported time layout token {token!r} in {layout!r}")
    flush()
    return "".join(out)


def value_to_string(c: Column) -> Column:
    """Any value as report text; NULL becomes the empty string."""
    return F.coalesce(c.cast("string"), F.lit(""))


def format_timestamp(c: Column, layout: str | None) -> Column:
    """A timestamp formatted with a Go layout; NULL or an empty layout give ``value_to_string``."""
    if not layout:
        return value_to_string(c)
    pattern = go_layout_to_spark(layout)
    return F.coalesce(F.date_format(c, pattern), F.lit(""))


def fixed_width(text: Column, width: int) -> Column:
    """Right-pad with spaces or cut to exactly ``width`` characters; 0 leaves the text as is."""
    if not width:
        return text
    return F.rpad(text, int(width), " ")
