"""Scalar column expressions: lenient casts, year tokens and literal text tests.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation and never leave the JVM.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def lenient_float(c: Column | str) -> Column:
    """Text to a 32-bit float; malformed text (``n/a``, ``1,234.5``, empty) gives NULL.

    A number is written in decimal digits, with a point or an exponent if need be.
    The type letters of program code (``5f``, ``12D``), which a cast would accept, do
    not make one. ``try_cast`` keeps the behaviour independent of the session's ANSI
    setting.
    """
    text = _col(c)
    return F.when(~text.cast("string").rlike("[0-9.][dDfF]\\s*$"), text.try_cast("float"))


def lenient_int(c: Column | str) -> Column:
    """Text or number to a 32-bit integer; anything that is not a whole number gives NULL."""
    return _col(c).cast("string").try_cast("int")


def lenient_long(c: Column | str) -> Column:
    """Text or number to a 64-bit integer; anything that is not a whole number gives NULL."""
    return _col(c).cast("string").try_cast("long")


def is_number(c: Column | str) -> Column:
    """True where the text reads as a 32-bit float (NULL text is not a number)."""
    return lenient_float(c).isNotNull()


def utc_date(c: Column | str) -> Column:
    """Calendar date in UTC of a timestamp, whatever the session time zone is."""
    return F.to_date(F.to_utc_timestamp(_col(c), F.current_timezone()))


def year_tokens(c: Column | str) -> Column:
    """The ``-``-separated tokens of a year code as integers (NULL where a token is not one).

    ``'2003-2006'`` gives ``[2003, 2006]``: a range yields its two ends only, never
    the years between them. An integer input is handled like its text.
    """
    return F.transform(F.split(_col(c).cast("string"), "-"), lambda t: t.try_cast("int"))


def year_span(c: Column | str, first: int, last: int) -> Column:
    """Like :func:`year_tokens`, but a two-token integer range yields every year it covers.

    ``'2003-2006'`` gives ``[2003, 2004, 2005, 2006]``; a reversed range is expanded
    from its smaller to its larger end. Of a range, only years from ``first`` to
    ``last`` are built, however far its ends lie apart. Anything else keeps its tokens.
    """
    toks = year_tokens(c)
    a, b = toks[0], toks[1]
    two_ints = (F.size(toks) == 2) & a.isNotNull() & b.isNotNull()
    low, high = F.greatest(F.least(a, b), F.lit(first)), F.least(F.greatest(a, b), F.lit(last))
    span = F.when(low <= high, F.sequence(low, F.greatest(low, high))).otherwise(F.array().cast("array<int>"))
    return F.when(two_ints, span).otherwise(toks)


def starts_with_any(c: Column | str, prefixes: Iterable[str]) -> Column:
    """True where the text starts with any of the literal, case-sensitive prefixes."""
    col = _col(c)
    tests = [col.startswith(p) for p in prefixes]
    return reduce(lambda x, y: x | y, tests, F.lit(False))


def ends_with_any(c: Column | str, suffixes: Iterable[str]) -> Column:
    """True where the text ends with any of the literal, case-sensitive suffixes."""
    col = _col(c)
    tests = [col.endswith(s) for s in suffixes]
    return reduce(lambda x, y: x | y, tests, F.lit(False))


def contains_any(c: Column | str, parts: Iterable[str]) -> Column:
    """True where the text contains any of the literal, case-sensitive substrings."""
    col = _col(c)
    tests = [col.contains(p) for p in parts]
    return reduce(lambda x, y: x | y, tests, F.lit(False))
