"""Parsing of forecast payload text, in JSON or Python-literal spelling.

A payload maps "time" and each metric to a list of equal length.  The text is
parsed JVM-side with from_json: single quotes are accepted by the JSON reader,
bare None and nan tokens are rewritten to null first, and every list is read as
array<string> so one odd element (NaN, 'n/a', a bad date) nulls that element
only, not the whole list.  Elements are typed afterwards.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from gustline.config import METRICS, TIME_KEY

CORRUPT = "_unparsed"

# A bare Python None or nan token followed by a list or map delimiter.  Only a
# lookahead: a lookbehind makes the scan several times slower on long payloads.
_NONE_TOKEN = r"\b(?:None|nan)(?=\s*[,\]}])"
_ISO_DATE = r"^\d{4}-\d{2}-\d{2}$"


def payload_schema(metrics=METRICS) -> str:
    fields = [f"`{TIME_KEY}` array<string>"] + [f"`{m}` array<string>" for m in metrics]
    return ", ".join(fields + [f"`{CORRUPT}` string"])


def parse_daily(text: Column, metrics=METRICS) -> Column:
    """Struct of array<string> lists, plus _unparsed holding text that isn't a payload."""
    cleaned = F.regexp_replace(text, _NONE_TOKEN, "null")
    return F.from_json(
        cleaned,
        payload_schema(metrics),
        {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT, "allowNonNumericNumbers": "true"},
    )


def payload_lists(parsed: Column, metrics=METRICS) -> list[Column]:
    """The time list followed by the metric lists of a parsed payload."""
    return [parsed.getField(TIME_KEY)] + [parsed.getField(m) for m in metrics]


def payload_ok(parsed: Column, metrics=METRICS) -> Column:
    """True when the text parsed, holds at least one list, and all present lists
    have the same length."""
    sizes = [F.size(c) for c in payload_lists(parsed, metrics)]
    present = [F.when(c.isNotNull(), s) for c, s in zip(payload_lists(parsed, metrics), sizes)]
    hi = F.greatest(*present)
    lo = F.least(*present)
    return F.coalesce(parsed.isNotNull() & parsed.getField(CORRUPT).isNull() & hi.isNotNull() & (hi == lo), F.lit(False))


def to_date_strict(s: Column) -> Column:
    """A yyyy-MM-dd text as a date; anything else, or an impossible date, is NULL."""
    return F.when(s.rlike(_ISO_DATE), F.try_to_date(s, "yyyy-MM-dd"))


def to_number(s: Column) -> Column:
    """An element as a double; NULL for null, NaN or text that isn't a number."""
    return F.nanvl(s.try_cast("double"), F.lit(None).cast("double"))
