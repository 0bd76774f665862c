"""Column expressions that turn delivered text fields into typed values.

Every expression is a built-in Spark function (no Python per row). The
regular expressions anchor with ``\\A`` and ``\\z``: Java's ``$`` would also
accept a value ending in a line break.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DIGITS = r"\A[0-9]+\z"
SIGNED_INTEGER = r"\A[+-]?[0-9]+\z"
DECIMAL_NUMBER = r"\A[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)\z"


def is_digits(text: Column) -> Column:
    """True when the text is ASCII digits alone: no sign, space or point."""
    return F.coalesce(text.rlike(DIGITS), F.lit(False))


def digits_value(text: Column, type_name: str = "int") -> Column:
    """The number when the text is ASCII digits alone, else null; '07' is 7."""
    return F.when(is_digits(text), text.try_cast(type_name))


def is_signed_integer(text: Column) -> Column:
    """True when the text, trimmed of spaces, is an optionally signed integer."""
    return F.coalesce(F.trim(text).rlike(SIGNED_INTEGER), F.lit(False))


def signed_integer_value(text: Column, type_name: str = "bigint") -> Column:
    """The integer of a space-trimmed, optionally signed integer text, else null."""
    trimmed = F.trim(text)
    return F.when(trimmed.rlike(SIGNED_INTEGER), trimmed.try_cast(type_name))


def decimal_value(text: Column) -> Column:
    """The number of a plain decimal text such as '1', '1.5' or '.5', else null.

    A decimal comma ('1,5') or any other text is null.
    """
    trimmed = F.trim(text)
    return F.when(trimmed.rlike(DECIMAL_NUMBER), trimmed.try_cast("double"))
