"""Column expressions for rating lines ``uid::mid::rating[::epoch_seconds[::...]]``.

Everything is a built-in expression (split, regex match, try_cast), so parsing runs in
whole-stage codegen and a malformed line can never fail a batch.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SEPARATOR = "::"
# Field grammar: integers are ASCII digits with an optional sign; a rating may add a
# decimal part of at least one digit.  No white space or other characters are allowed.
# Patterns end with \z (end of input), since Java's $ also matches before a final newline.
INT_PATTERN = r"^[+-]?[0-9]+\z"
DECIMAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?\z"
# A whole well-formed line: uid::mid::rating, then optionally '::' and anything at all.
LINE_PATTERN = r"(?s)^[+-]?[0-9]+::[+-]?[0-9]+::[+-]?[0-9]+(\.[0-9]+)?(::.*)?\z"
# Fields beyond the fourth are never read, so the split stops there.
MAX_FIELDS = 5
# Largest epoch second for an event time: what a timestamp's 64-bit microseconds can hold, with
# a day to spare for the end of the window around it.
MAX_EPOCH_SECONDS = (2**63 - 1) // 1_000_000 - 86_400


def fields(value: Column) -> Column:
    """The first four fields of the line (the rest stays in a fifth element); empty fields kept."""
    return F.split(value, SEPARATOR, MAX_FIELDS)


def field(parts: Column, i: int) -> Column:
    """Field ``i`` (1-based) or NULL when the line is shorter."""
    return F.try_element_at(parts, F.lit(i))


def int32_field(text: Column) -> Column:
    """The field as a 32-bit integer, NULL unless it matches the integer grammar and fits."""
    return F.when(text.rlike(INT_PATTERN), text.try_cast("int"))


def rating_field(text: Column) -> Column:
    """The field as a double, NULL unless it matches the decimal grammar."""
    return F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))


def event_time(parts: Column, received_at: Column) -> Column:
    """Field 4 read as Unix seconds when it is a base-10 integer in range, else ``received_at``."""
    f4 = field(parts, 4)
    secs = F.when(f4.rlike(INT_PATTERN), f4.try_cast("long"))
    in_range = secs.isNotNull() & (F.abs(secs) <= F.lit(MAX_EPOCH_SECONDS))
    return F.when(in_range, F.timestamp_seconds(secs)).otherwise(received_at)


def well_formed(value: Column, parts: Column) -> Column:
    """The line parses: one anchored match of the whole line, then the 32-bit range checks."""
    return (
        value.rlike(LINE_PATTERN)
        & field(parts, 1).try_cast("int").isNotNull()
        & field(parts, 2).try_cast("int").isNotNull()
    )


def reject_reason(value: Column, parts: Column) -> Column:
    """Why a line cannot be parsed, or NULL when it parses.

    The first that applies: 'missing_field' (fewer than three fields, or one of the first
    three empty), 'bad_uid', 'bad_mid', 'bad_rating'.  Well-formed lines are recognised by
    one regular-expression match; the per-field checks run only for the rest.
    """
    f1, f2, f3 = field(parts, 1), field(parts, 2), field(parts, 3)
    missing = (F.size(parts) < 3) | (f1 == "") | (f2 == "") | (f3 == "")
    return (
        F.when(well_formed(value, parts), F.lit(None).cast("string"))
        .when(missing, F.lit("missing_field"))
        .when(int32_field(f1).isNull(), F.lit("bad_uid"))
        .when(int32_field(f2).isNull(), F.lit("bad_mid"))
        .when(rating_field(f3).isNull(), F.lit("bad_rating"))
    )


def utc_date(ts: Column) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))
