"""Audits of employee identity: tax id validation and duplicate person detection."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payslate.functions.identity import MAX_TAX_ID_DIGITS, check_character, split_tax_id
from payslate.operators.components import connected_components
from payslate.operators.identity import select_tax_ids
from payslate.operators.similarity import find_pairs_one_edit_apart
from payslate.operators.skew import HotKeys, salted_join
from payslate.session import checkpoint
from payslate.sources.tables import scan_payroll_tables


def check_tax_ids(documents: DataFrame) -> DataFrame:
    """Validate each person's distinct tax ids, ignoring dots and spaces. Add the expected check character and verdict."""
    normalized = F.col("normalized")
    body, actual_check_char = split_tax_id(normalized)
    well_formed = normalized.rlike(rf"\A[0-9]{{1,{MAX_TAX_ID_DIGITS}}}-[0-9K]\z")
    verdict = (
        F.when(normalized.isNull() | (normalized == ""), "missing")
        .when(~normalized.contains("-"), "no_hyphen")
        .when(F.isnull("expected_dv"), "bad_form")
        .when(actual_check_char != F.col("expected_dv"), "bad_check")
        .otherwise("ok")
    )
    return (
        select_tax_ids(documents)
        .filter(F.isnotnull("ternro"))
        .distinct()
        .withColumn("normalized", F.translate("nrodoc", "k. ", "K"))
        .withColumn("expected_dv", F.when(well_formed, check_character(body)))
        .withColumn("verdict", verdict)
    )


def find_similar_persons(persons: DataFrame) -> DataFrame:
    """Return all pairs of persons whose full names are within edit distance 1, ignoring case and surrounding spaces.

    Matching runs on distinct names. Matches are then joined back to persons, salting the most common names for skew.
    """
    surname, second_surname, given_names = (
        F.nullif(F.upper(F.trim(column)), F.lit(""))
        for column in ("terape", "terape2", "ternom")
    )
    person_names = persons.filter(surname.isNotNull() & given_names.isNotNull()).select(
        "ternro", F.concat_ws(" ", surname, second_surname, given_names).alias("text")
    )
    distinct_names = checkpoint(
        person_names.groupBy("text").agg(
            F.min("ternro").alias("id"), F.count("*").alias("n_bearers")
        )
    )
    exact_matches = distinct_names.filter("n_bearers > 1").selectExpr(
        "text", "text AS other_text", "0 AS distance"
    )
    fuzzy_matches = find_pairs_one_edit_apart(
        distinct_names.select("id", "text")
    ).withColumn("distance", F.lit(1))

    hot_keys = HotKeys.find(person_names, "text", spread_by=["ternro"])
    # Force a sort-merge join: names compress so well that Spark would broadcast all persons based on file size.
    person_names = person_names.hint("merge")
    partial_pairs = salted_join(
        person_names, exact_matches.unionByName(fuzzy_matches), ["text"], hot_keys
    )
    return (
        salted_join(
            person_names,
            partial_pairs.selectExpr(
                "ternro AS partner", "other_text AS text", "distance"
            ),
            ["text"],
            hot_keys,
        )
        .filter("distance = 1 OR ternro < partner")
        .selectExpr(
            "least(ternro, partner) AS ternro_a",
            "greatest(ternro, partner) AS ternro_b",
            "distance",
        )
    )


def build_identity_clusters(documents: DataFrame) -> DataFrame:
    """Cluster document holders by transitively shared documents, returning each one's cluster id and cluster size.

    The cluster id is its lowest person id. Document numbers are compared case-insensitively on their ASCII letters
    and digits; empty and all-zero numbers are ignored as placeholders. Each holder is linked only to the document's
    lowest holder id, so a widely shared document adds at most one edge per row.
    """
    documents = documents.filter(F.isnotnull("ternro"))
    normalized_number = F.upper(F.regexp_replace("nrodoc", "[^0-9A-Za-z]", ""))
    person_docs = documents.filter(
        F.isnotnull("tidnro") & F.col("nrodoc").rlike("[1-9A-Za-z]")
    ).select("ternro", F.concat_ws(":", "tidnro", normalized_number).alias("document"))
    shared_docs = (
        person_docs.groupBy("document")
        .agg(
            F.min("ternro").alias("first_holder"), F.max("ternro").alias("last_holder")
        )
        .filter("first_holder < last_holder")
    )
    edges = salted_join(
        person_docs,
        shared_docs,
        ["document"],
        HotKeys.find(person_docs, "document", spread_by=["ternro"]),
    )
    members = connected_components(edges.select("ternro", "first_holder")).toDF(
        "ternro", "cluster_id"
    )

    cluster_sizes = members.groupBy("cluster_id").agg(
        (F.count("*") + 1).alias("cluster_size")
    )
    members_with_size = salted_join(
        members,
        cluster_sizes,
        ["cluster_id"],
        HotKeys.find(members, "cluster_id", spread_by=["ternro"]),
    )
    return (
        documents.select("ternro")
        .distinct()
        .join(
            members_with_size.unionByName(
                cluster_sizes.withColumn("ternro", F.col("cluster_id"))
            ),
            "ternro",
            "left",
        )
        .selectExpr(
            "ternro",
            "coalesce(cluster_id, ternro) AS cluster_id",
            "coalesce(cluster_size, 1) AS cluster_size",
        )
    )


def audit_tax_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Validate the format and check character of every tax id."""
    return check_tax_ids(scan_payroll_tables(spark, folder).documents)


def similar_person_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Find possible duplicate employees by exact or fuzzy match on full name."""
    return find_similar_persons(scan_payroll_tables(spark, folder).persons)


def person_identity_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster person records that are linked by shared identity documents."""
    return build_identity_clusters(scan_payroll_tables(spark, folder).documents)
