"""Casts that never raise: an unparsable cell becomes NULL instead of failing the job.

Spark runs with ANSI mode on, so a plain ``cast`` of dirty text raises; these use ``try_cast`` and
strict patterns so that every cell is either a valid value or NULL.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# year-month-day hour:minute:second with one space; every field but the year may be unpadded.
_FORMAT = "yyyy-M-d H:m:s"
_STAMP = r"^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2}) ([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_timestamp(c: Column | str) -> Column:
    """Parse 'Y-M-D h:m:s' text into ``timestamp_ntz``.

    Anything else is NULL: 'T' separators, fractions, date-only text, surrounding spaces, fields
    of three digits, and impossible moments such as 02-30, 25:61 or second 60.  The pattern check
    fixes the shape; the zone-free parse gives the local time, so the result does not depend on
    the session zone (a moment in a daylight-saving gap is kept as written).
    """
    c = _col(c)
    fmt = F.lit(_FORMAT)
    valid = c.rlike(_STAMP) & F.try_to_timestamp(c, fmt).isNotNull()
    return F.when(valid, F.to_timestamp_ntz(c, fmt))


def timestamp_literal(value) -> Column:
    """A zone-free timestamp as written, whatever the time zone of the machine or session."""
    return F.lit(None if value is None else str(value)).cast("timestamp_ntz")


# A plain number with an optional exponent; a type suffix, hexadecimals and Infinity are text.
_NUMBER = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"


def parse_double(c: Column | str) -> Column:
    """Text to double ('1e3' is 1000); text that is no finite number ('2d', '0x10p0') is NULL."""
    c = _col(c)
    d = c.try_cast("double")
    return F.when(c.rlike(_NUMBER) & (F.abs(d) < float("inf")), d)


def parse_int(c: Column | str) -> Column:
    """Whole-number text to int ('2.0' is 2); fractions, text and out-of-range values are NULL."""
    d = parse_double(c)
    return F.when((d == F.floor(d)) & (F.abs(d) <= 2147483647), d.cast("int"))


# A plain decimal number with a point: optional sign, digits, optional fraction.
_DECIMAL = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*$"


def parse_decimal(c: Column | str, precision: int = 12, scale: int = 2) -> Column:
    """Text to an exact decimal ('1.299,90', 'abc' and 'NaN' are NULL)."""
    c = _col(c)
    return F.when(c.rlike(_DECIMAL), c.try_cast(f"decimal({precision},{scale})"))


def cast_numeric(c: Column | str, type_name: str) -> Column:
    """Cast text to 'int', 'double' or 'decimal(p,s)' without raising (unparsable -> NULL)."""
    t = type_name.strip().lower()
    if t in ("int", "integer"):
        return parse_int(c)
    if t == "double":
        return parse_double(c)
    m = re.fullmatch(r"decimal\((\d+),\s*(\d+)\)", t)
    if m:
        return parse_decimal(c, int(m.group(1)), int(m.group(2)))
    raise ValueError(f"unsupported numeric type {type_name!r}")
