"""Column expressions that read numbers out of feed text without raising."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Optional sign, digits, optional fraction; white space around is allowed.
DECIMAL_TEXT = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*$"
# Optional sign and digits only.
INTEGER_TEXT = r"^\s*[+-]?[0-9]+\s*$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_decimal_text(c: Column | str) -> Column:
    """True when the text is a plain decimal number; null text gives false."""
    return F.coalesce(_col(c).rlike(DECIMAL_TEXT), F.lit(False))


def decimal_integer_part(c: Column | str) -> Column:
    """Integer part of a decimal text ('25.0' gives 25); other text gives null."""
    c = _col(c)
    digits = F.regexp_extract(c, r"^\s*([+-]?[0-9]+)", 1)
    return F.when(is_decimal_text(c), F.when(digits == "", 0).otherwise(digits.try_cast("int")))


def decimal_double(c: Column | str) -> Column:
    """A decimal text as a double; 'NaN', 'x', empty or null give null."""
    c = _col(c)
    return F.when(is_decimal_text(c), F.trim(c).try_cast("double"))


def integer_code(c: Column | str) -> Column:
    """A digit code as an int ('007' gives 7); other text gives null."""
    c = _col(c)
    return F.when(F.coalesce(c.rlike(INTEGER_TEXT), F.lit(False)), F.trim(c).try_cast("int"))


def safe_ratio(num: Column, den: Column) -> Column:
    """num / den where a zero denominator counts as 1."""
    return num / F.when(den == 0, F.lit(1.0)).otherwise(den)
