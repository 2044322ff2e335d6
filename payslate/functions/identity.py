"""Expressions for tax ids and the personal attributes reported in a declaration."""

from itertools import cycle

from pyspark.sql import Column
from pyspark.sql import functions as F

# The payroll system stores "true" as -1.
TRUE_FLAG = -1
# The document type of the national tax id (RUT).
TAX_ID_TYPE = 1

# Tax id modulo-11 checksum: digit weights from right to left, and the check character for each remainder.
_CHECK_WEIGHTS = (2, 3, 4, 5, 6, 7)
_CHECK_CHARACTERS = "0K987654321"
MAX_TAX_ID_DIGITS = 12


def split_tax_id(tax_id: Column) -> tuple[Column, Column]:
    """Return the text before the first hyphen (null if no hyphen) and the last character, with no cleanup or validation."""
    body = F.when(tax_id.contains("-"), F.substring_index(tax_id, "-", 1))
    return body, F.substring(tax_id, -1, 1)


def check_character(digits: Column) -> Column:
    """Compute the check character for a tax id body of up to twelve ASCII digits."""
    padded = F.lpad(digits, MAX_TAX_ID_DIGITS, "0")
    position_weights = zip(range(MAX_TAX_ID_DIGITS, 0, -1), cycle(_CHECK_WEIGHTS))
    weighted_sum = sum(
        F.substring(padded, pos, 1).try_cast("int") * weight
        for pos, weight in position_weights
    )
    return F.substring(F.lit(_CHECK_CHARACTERS), weighted_sum % 11 + 1, 1)


def decode_sex(flag: Column) -> Column:
    """Return ``M`` for ``TRUE_FLAG`` and ``F`` for any other value, including null."""
    return F.when(flag == TRUE_FLAG, "M").otherwise("F")


def flag_foreign_national(is_home_country: Column) -> Column:
    """Return 0 for the home nationality and 1 for any other, including unknown."""
    return F.when(is_home_country == TRUE_FLAG, 0).otherwise(1)
