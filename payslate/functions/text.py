"""Parse and normalize numbers and codes stored as text, following the payroll system's rules."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def integer_text(text: Column) -> Column:
    """Parse ``text`` as a 32-bit integer, ignoring surrounding spaces. Return 0 if blank and null if invalid."""
    return F.when(text.rlike(r"\A *[+-]?[0-9]+ *\z"), text.try_cast("int")).when(
        F.trim(text) == "", 0
    )


def plain_id(token: Column) -> Column:
    """Parse ``token`` as an id in canonical decimal form. Return null for ``' 28'``, ``'028'`` and non-numeric text."""
    value = token.try_cast("bigint")
    return F.when(value.cast("string") == token, value)


def canonical_code(code: Column | str) -> Column:
    """Normalize a code, rule kind or abbreviation for comparison: upper case, no trailing spaces."""
    return F.upper(F.rtrim(code))


def code_sort_key(code: Column) -> Column:
    """Build a ``(canonical, raw)`` struct that sorts by canonical code, with the raw text as a tiebreaker.

    A null code produces a struct of nulls, which sorts before every other code.
    """
    return F.struct(canonical_code(code).alias("canonical"), code.alias("raw"))
