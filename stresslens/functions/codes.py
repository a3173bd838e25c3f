"""Column expressions for raw survey text.

Every survey answer arrives as text.  These helpers turn that text into clean
codes and numbers with built-in Spark expressions only, so they stay inside
whole-stage code generation and run on the executors.

Conventions shared by every job:

* white space is stripped from both ends (tabs too, unlike ``trim``);
* a code written like ``1.0`` reads as ``1``;
* a cell that is null or empty after stripping is *blank* and becomes null;
* an amount parses only when it is a plain decimal: optional minus, digits,
  optional point followed by digits.  Anything else (``n/a``, ``-``,
  ``1.234,50``, ``NaN``) is null, never an error and never NaN.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PLAIN_DECIMAL = r"^-?[0-9]+(\.[0-9]+)?$"
WHOLE_NUMBER = r"^-?[0-9]+$"
WHITE_SPACE = " \t\n\x0b\f\r"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: str | Column) -> Column:
    """Remove white space (spaces, tabs, line breaks) from both ends."""
    return F.btrim(_col(c).cast("string"), F.lit(WHITE_SPACE))


def is_blank(c: str | Column) -> Column:
    """True when the cell is null or empty after stripping white space."""
    return F.coalesce(strip_ws(c) == F.lit(""), F.lit(True))


def clean_code(c: str | Column) -> Column:
    """Survey code: stripped, ``1.0`` read as ``1``, blank as null."""
    t = strip_ws(c)
    return F.when(t.rlike(r"^[0-9]+\.0$"), F.substring_index(t, ".", 1)).when(t != F.lit(""), t)


def plain_decimal(c: str | Column) -> Column:
    """Parse a stripped plain decimal number to double; anything else is null."""
    t = strip_ws(c)
    return F.when(t.rlike(PLAIN_DECIMAL), t.cast("double"))


def whole_number(c: str | Column) -> Column:
    """Parse a stripped whole number to bigint; anything else, or one too large, is null."""
    t = strip_ws(c)
    return F.when(t.rlike(WHOLE_NUMBER), t.try_cast("bigint"))


def code_in(c: str | Column, codes: list[str] | tuple[str, ...]) -> Column:
    """True when the cleaned code is one of ``codes``; blank never matches."""
    return F.coalesce(clean_code(c).isin(list(codes)), F.lit(False))


def parent_id(child_id: str | Column, radix: int = 100) -> Column:
    """Parent key embedded in a child key: floor division by ``radix``.

    ``div`` truncates toward zero, so subtract ``pmod`` first; this is the
    floor for negative ids as well.
    """
    c = _col(child_id)
    return ((c - F.pmod(c, F.lit(radix))) / F.lit(radix)).cast("bigint")


def half_even(c: str | Column, places: int = 0) -> Column:
    """Round half to even (banker's rounding), as Python's ``round``."""
    return F.bround(_col(c), places)
