"""Column expressions for splitting and typing raw log lines.

Log and text lines are split the way ``String.split`` does on the JVM:
leading and interior empty fields are kept, trailing empty fields are
dropped, an empty line is one empty field and a line made only of
separators has no fields at all.  Numbers are strict: an optional sign and
ASCII digits that fit in a signed 64-bit integer; anything else (spaces,
fractions, full-width digits, overflow) is not a number.

Everything here is a built-in expression, so it stays inside whole-stage
code generation and never leaves the JVM.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# An optional sign followed by ASCII digits, anchored at both ends of the value.
STRICT_INTEGER = r"\A[+-]?[0-9]+\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_fields(c: Column | str, sep: str) -> Column:
    """Split ``c`` on the single character ``sep`` with JVM ``split`` rules.

    ``""`` gives ``[""]``; a value made only of ``sep`` gives ``[]``;
    otherwise trailing separators are removed and the rest is split,
    keeping leading and interior empty fields.  A null value gives null.
    """
    c = _col(c)
    trimmed = F.rtrim(c, F.lit(sep))
    return (
        F.when(c == F.lit(""), F.array(F.lit("")))
        .when(trimmed == F.lit(""), F.array().cast("array<string>"))
        .otherwise(F.split(trimmed, re.escape(sep), -1))
    )


def strict_long(c: Column | str) -> Column:
    """Parse a strict signed 64-bit integer; null when the text is not one."""
    c = _col(c)
    return F.when(c.rlike(STRICT_INTEGER), c.try_cast("bigint"))


def is_strict_long(c: Column | str) -> Column:
    """True when ``c`` holds a strict signed 64-bit integer (false for null)."""
    return F.coalesce(strict_long(c).isNotNull(), F.lit(False))


def field(fields: Column | str, i: int) -> Column:
    """Field ``i`` counted from 0; negative ``i`` counts from the end (-1 is the last).

    Out-of-range positions give null instead of an error.
    """
    fields = _col(fields)
    if i >= 0:
        return F.get(fields, i)
    return F.try_element_at(fields, F.lit(i))


def base_name(path: Column | str) -> Column:
    """Text after the last ``/``; the whole path when it has none."""
    return F.substring_index(_col(path), "/", -1)


def parent_dir(path: Column | str) -> Column:
    """Text before the last ``/``; the empty string when there is none."""
    path = _col(path)
    return F.when(F.instr(path, "/") > 0, F.regexp_extract(path, r"\A(.*)/[^/]*\z", 1)).otherwise(F.lit(""))


def date_folder(path: Column | str) -> Column:
    """First path component of the form ``yyyy-mm-dd`` as a string, else null."""
    found = F.regexp_extract(_col(path), r"(?:\A|/)([0-9]{4}-[0-9]{2}-[0-9]{2})(?:/|\z)", 1)
    return F.when(found != F.lit(""), found)


def epoch_day(seconds: Column | str) -> Column:
    """UTC calendar date of an epoch-seconds value, independent of the session time zone."""
    return F.date_from_unix_date(floor_div(seconds, 86400).try_cast("int"))


def floor_div(c: Column | str, d: int) -> Column:
    """Integer ``floor(c / d)`` for a positive ``d``: exact for every bigint and never overflows."""
    c = _col(c)
    divisor = F.lit(d).cast("bigint")
    return F.when(c >= 0, F.call_function("div", c, divisor)).otherwise(
        -F.call_function("div", -(c + F.lit(1)), divisor) - F.lit(1)
    )


def _or_fail(value: Column, message: str) -> Column:
    return F.when(value.isNull(), F.raise_error(F.lit(message))).otherwise(value)


def checked_sum(c: Column | str) -> Column:
    """Sum of bigints that raises if the total lies beyond 64 bits, whatever the order of rows and the ANSI setting."""
    total = F.sum(_col(c).cast("decimal(19,0)"))
    fits = total.between(F.lit(-(2**63)), F.lit(2**63 - 1))
    return F.when(~fits, F.raise_error(F.lit("sum beyond signed 64 bits"))).otherwise(total.try_cast("bigint"))


def checked_add(a: Column | str, b: Column | str) -> Column:
    """``a + b`` for non-null bigints; raises on 64-bit overflow instead of wrapping."""
    return _or_fail(F.try_add(_col(a), _col(b)), "sum beyond signed 64 bits")


def checked_multiply(a: Column | str, b: Column | str) -> Column:
    """``a * b`` for non-null bigints; raises on 64-bit overflow instead of wrapping."""
    return _or_fail(F.try_multiply(_col(a), _col(b)), "product beyond signed 64 bits")


def evaluate_once(df: DataFrame) -> DataFrame:
    """Compute every column of ``df`` once per row before later filters use them.

    Catalyst pushes a filter below the projection that defines its columns by
    copying their expressions into the condition, and filters get no
    common-subexpression elimination, so a parse (split, regexes, casts)
    would run once per reference.  A one-element ``inline`` is a generator
    that filters cannot cross, while the projection beneath it still shares
    common subexpressions.
    """
    return df.select(F.inline(F.array(F.struct(*df.columns))))
