"""Person identity attributes for declaration lines: names, tax ids, nationality and health contract."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payslate.functions.identity import TAX_ID_TYPE
from payslate.functions.text import canonical_code
from payslate.operators.lookups import broadcast_if_small, filter_by_ids
from payslate.operators.skew import NO_HOT_KEYS, HotKeys, salted_join

# Abbreviation of the document type that stores private health contract numbers.
HEALTH_CONTRACT = "FUN"


def select_tax_ids(documents: DataFrame) -> DataFrame:
    """Return ``ternro, nrodoc`` for all tax id documents, without validating the number."""
    return documents.filter(F.col("tidnro") == TAX_ID_TYPE).select("ternro", "nrodoc")


def join_person_identity(
    persons: DataFrame, documents: DataFrame, hot_keys: HotKeys = NO_HOT_KEYS
) -> DataFrame:
    """Inner-join persons to their tax id rows.

    A person with no tax id cannot be declared and is dropped; a person with two appears twice.
    """
    return salted_join(
        persons, select_tax_ids(documents), ["ternro"], NO_HOT_KEYS, hot_keys
    )


def join_nationality(persons: DataFrame, nationalities: DataFrame) -> DataFrame:
    """Add the home-country flag ``nacionaldefault``, null for an unknown nationality."""
    return persons.join(broadcast_if_small(nationalities), "nacionalnro", "left").drop(
        "nacionalnro"
    )


def lookup_document_type(document_types: DataFrame, abbreviation: str) -> DataFrame:
    """Return the ``tidnro`` of every document type with this abbreviation, ignoring case and trailing spaces."""
    return document_types.filter(
        canonical_code("tidsigla") == canonical_code(F.lit(abbreviation))
    ).select("tidnro")


def join_health_document(
    persons: DataFrame, documents: DataFrame, document_types: DataFrame
) -> DataFrame:
    """Add ``health_contract``: the person's highest health contract number, or null."""
    contracts = filter_by_ids(
        documents, lookup_document_type(document_types, HEALTH_CONTRACT), "tidnro"
    )
    return persons.join(
        contracts.groupBy("ternro").agg(F.max("nrodoc").alias("health_contract")),
        "ternro",
        "left",
    )
