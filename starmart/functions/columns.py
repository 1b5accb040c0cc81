"""Scalar column functions used across the warehouse jobs.

All of them are built from Spark's own functions, so they stay inside
whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

OPEN_END = "9999-12-31"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def full_name(first, last) -> Column:
    """First and last name joined by one space; NULL when either part is NULL."""
    return F.concat(_col(first), F.lit(" "), _col(last))


def field_code(c) -> Column:
    """Unambiguous text encoding of one value: ``<length>:<text>``, NULL as ``-``."""
    text = _col(c).cast("string")
    return F.coalesce(F.concat(F.length(text).cast("string"), F.lit(":"), text), F.lit("-"))


def row_hash(columns: Sequence) -> Column:
    """Lower-case hex MD5 over the encoded values of ``columns``.

    Each value is length-prefixed, so ``('ab','c')`` and ``('a','bc')`` differ,
    NULL differs from empty text and a single column works.
    """
    if not columns:
        raise ValueError("row_hash needs at least one column")
    return F.md5(F.concat(*[field_code(c) for c in columns]))


def date_key(d) -> Column:
    """A date as the integer ``yyyyMMdd``."""
    d = _col(d)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def parse_date(text, pattern: str = "d/M/yyyy", lenient: bool = True) -> Column:
    """Text to date; with ``lenient`` an impossible date gives NULL instead of an error."""
    if lenient:
        return F.try_to_date(_col(text), pattern)
    return F.to_date(_col(text), pattern)


def line_subtotal(price, quantity, discount) -> Column:
    """``price × quantity × (1 − discount)`` rounded half up to cents, as decimal(20,2)."""
    raw = _col(price) * _col(quantity).cast("decimal(10,0)") * (F.lit(1) - _col(discount))
    return F.round(raw, 2).cast("decimal(20,2)")


def format_business_key(prefix: str, n, width: int) -> Column:
    """Prefix plus a zero-padded number; a wider number is kept whole, never cut."""
    return F.format_string(f"{prefix}%0{int(width)}d", _col(n).cast("long"))


def split_full_name(name) -> tuple[Column, Column]:
    """Split at the first run of white space after removing leading white space.

    Returns ``(first_word, rest)``; ``rest`` is NULL when there is no white space.
    """
    trimmed = F.regexp_replace(_col(name), r"^\s+", "")
    first = F.regexp_extract(trimmed, r"^(\S*)", 1)
    has_gap = trimmed.rlike(r"\s")
    rest = F.when(has_gap, F.regexp_replace(trimmed, r"^\S*\s+", ""))
    first = F.when(trimmed.isNotNull(), first)
    return first, rest


def draw(seed, field: str, row_id) -> Column:
    """A repeatable pseudo-random non-negative integer below 2**32.

    The first eight hex digits of ``md5('<seed>:<field>:<row id>')``; it depends
    only on its inputs, never on partitioning or execution order.
    """
    text = F.concat(F.lit(f"{seed}:{field}:"), _col(row_id).cast("string"))
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("long")


def null_safe_differs(left: Sequence, right: Sequence) -> Column:
    """True when any pair differs, NULL counting as equal to NULL only."""
    conds = [~_col(a).eqNullSafe(_col(b)) for a, b in zip(left, right, strict=True)]
    out = conds[0]
    for c in conds[1:]:
        out = out | c
    return out
