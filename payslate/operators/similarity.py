"""Find pairs of strings at edit distance 1 using only equi-joins."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def find_pairs_one_edit_apart(texts: DataFrame) -> DataFrame:
    """Return each ``text, other_text`` pair at edit distance 1 once, given distinct, non-empty ``id, text`` rows.

    Each string is expanded into its single-character deletion variants. Two strings differ by a substitution if
    their variants at the same position match, and by an insertion if a variant of one equals the other. A variant is
    shared by at most one string per alphabet character, all of which are true matches. Variants are shuffled as hashes,
    and candidates are verified against the full strings. Hashing all variants is quadratic in string length, which
    suits names but not documents.

    All joins are forced to sort-merge. Spark estimates the variants to be no larger than the input and would broadcast them.
    """
    text, position = F.col("text"), F.col("place")
    variant_hash = F.xxhash64(F.overlay(text, F.lit(""), position, 1)).alias("rest")
    variants = texts.withColumn(
        "place", F.explode(F.sequence(F.lit(1), F.length(text)))
    ).select("id", "place", variant_hash)
    variants = variants.hint("merge")
    texts = texts.hint("merge")
    substitutions = variants.join(
        variants.withColumnRenamed("id", "other_id"), ["rest", "place"]
    ).filter("id < other_id")
    insertions = variants.join(
        texts.select(F.col("id").alias("other_id"), F.xxhash64(text).alias("rest")),
        "rest",
    )
    return (
        substitutions.unionByName(insertions)
        .selectExpr("least(id, other_id) AS id", "greatest(id, other_id) AS other_id")
        .distinct()
        .join(texts, "id")
        .join(texts.selectExpr("id AS other_id", "text AS other_text"), "other_id")
        .filter(F.levenshtein("text", "other_text", 1) == 1)
        .select("text", "other_text")
    )
