"""Lenient parsing of landed text into numbers.

Landed files carry numbers as text with junk mixed in (``-``, blanks,
``1,200``).  A value counts as a number when its trimmed text is a plain
decimal or scientific literal; integral forms such as ``12.0`` and ``1e3``
are whole numbers, while ``1.5`` is *fractional* -- a fact some jobs use to
reject a whole file.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space trimmed from the edges of landed text: the Unicode White_Space
# code points (tabs, line breaks, no-break and typographic spaces) and the
# four separator controls U+001C..U+001F.
WHITE_SPACE = "".join(map(chr, [
    0x0009, 0x000A, 0x000B, 0x000C, 0x000D, 0x001C, 0x001D, 0x001E, 0x001F, 0x0020,
    0x0085, 0x00A0, 0x1680, 0x2000, 0x2001, 0x2002, 0x2003, 0x2004, 0x2005, 0x2006,
    0x2007, 0x2008, 0x2009, 0x200A, 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]))
# A plain number: optional sign, digits with an optional fraction, optional exponent.
_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c) -> Column:
    """Trim leading and trailing white space of any kind (NULL stays NULL).

    ``btrim`` over a fixed character set is a plain scan in generated code,
    far cheaper per row than a regular expression."""
    return F.btrim(_col(c), F.lit(WHITE_SPACE))


def blank_to_null(c) -> Column:
    """NULL for NULL, empty or all-space text; otherwise the value unchanged."""
    col = _col(c)
    return F.when(strip(col) != "", col)


def is_number_text(text) -> Column:
    """True when already-trimmed text is a plain number literal."""
    return _col(text).rlike(_NUMBER)


def number(c) -> Column:
    """Trimmed text as ``decimal(38,9)``; NULL when blank or not a number."""
    text = strip(c)
    return F.when(text.rlike(_NUMBER), text.try_cast("decimal(38,9)"))


def is_fractional(c) -> Column:
    """True when the text is a number with a non-zero fractional part."""
    value = number(c)
    return F.coalesce(value != F.floor(value), F.lit(False))


def whole_of(value) -> Column:
    """A parsed decimal as ``bigint`` when it is integral, else NULL."""
    value = _col(value)
    return F.when(value == F.floor(value), value.try_cast("bigint"))


def whole_number(c) -> Column:
    """The text as ``bigint`` when it is an integral number, else NULL."""
    return whole_of(number(c))


def real_number(c) -> Column:
    """The text as ``double`` when it is a number, else NULL."""
    return number(c).cast("double")
