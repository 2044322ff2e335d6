"""Predefined jobs that each run one operator, with default parameters, on the full tables in a folder."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from payslate.llm.bpe import Tokeniser
from payslate.llm.frames import read_table, normalise_whitespace
from payslate.llm.jaccard_join import link_near_duplicates
from payslate.llm.mixing import mix_sources
from payslate.llm.quality import assess_quality
from payslate.llm.secret_scan import SECRET_PATTERNS, SecretScanner
from payslate.llm.shards import read_shards, write_shards
from payslate.llm.substring_dedup import remove_repeats
from payslate.llm.toxicity import fit_toxicity_model
from payslate.session import new_workspace_path

_FOLDS = 5


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode each document, returning its token count and hashes of the token ids and decoded bytes."""
    tokens = Tokeniser.load().encode_and_decode("text").alias("tokens")
    encoded = (
        read_table(spark, folder, "documents")
        .select("doc_id", tokens)
        .select("doc_id", "tokens.*")
    )
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's match count per secret pattern, a hash of those spans, and all secret spans as text."""
    documents = read_table(spark, folder, "documents")
    scanned = documents.select(
        "doc_id", SecretScanner.fit(documents).find("text").alias("spans")
    )

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return scanned.select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in SECRET_PATTERNS
        ),
        F.sha2(format_spans(filter_spans(*SECRET_PATTERNS)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document for toxicity, holding out the labels of one fifth of the documents for evaluation."""
    documents = read_table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % _FOLDS == 0
    model = fit_toxicity_model(
        documents, read_table(spark, folder, "labels").filter(~held_out)
    )
    scored = documents.select(
        "doc_id", held_out.alias("held_out"), model.score("text").alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's class of near duplicates, and with how many documents it shares 0.8 of its five-word shingles."""
    return link_near_duplicates(read_table(spark, folder, "documents"))


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Sample a mixture the size of the corpus, with more evenly weighted sources."""
    return mix_sources(
        read_table(spark, folder, "documents"), keep=["doc_id", "source"]
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Count the words in each document that duplicate an earlier 20-word passage, and hash the remaining words."""
    deduplicated = remove_repeats(
        read_table(spark, folder, "documents"), keep=["doc_id"]
    )
    text_hash = F.sha2(normalise_whitespace("text"), 256)
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", text_hash.alias("kept_sha256")
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality metrics, its probability of being good, and whether it passes the filter."""
    return assess_quality(read_table(spark, folder, "documents"), keep=["doc_id"])


def training_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Write the corpus as token shards, then read back each sequence's location and a hash of its tokens."""
    output_path = new_workspace_path(spark, "shards")
    write_shards(read_table(spark, folder, "documents"), output_path, Tokeniser.load())
    return (
        read_shards(spark, output_path)
        .withColumn("tokens_sha256", F.sha2("tokens", 256))
        .drop("tokens")
    )
