"""Corpus preprocessing pipeline: quality filtering, deduplication, secret masking, source mixing and tokenisation.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All stages except the
last return only the columns of ``documents``. Empty input produces empty output at every stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payslate.llm.bpe import Tokeniser
from payslate.llm.frames import materialise, read_table, to_valid_utf8
from payslate.llm.jaccard_join import drop_near_duplicates
from payslate.llm.mixing import mix_sources
from payslate.llm.quality import assess_quality
from payslate.llm.secret_scan import SecretScanner

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the documents that pass the quality rules. Documents with null or empty text are dropped."""
    return assess_quality(docs, keep=COLUMNS).filter("kept").select(*COLUMNS)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping the lowest id in each group. Identical rows are reduced to one."""
    return drop_near_duplicates(docs.select(*COLUMNS))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask secrets in every document and recompute ``n_chars``. Null text stays null."""
    masked = docs.select(*COLUMNS).withColumn(
        "text", SecretScanner.fit(docs).mask("text")
    )
    return masked.withColumn("n_chars", F.length("text").cast("long"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample large sources and upsample small ones, roughly preserving the total word count."""
    return mix_sources(docs.select(*COLUMNS)).select(*COLUMNS)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise each document, returning token ids, token end offsets in bytes and a round-trip decoding check."""
    encoded = docs.select(
        *COLUMNS, Tokeniser.load().encode_and_decode("text").alias("tokens")
    )
    return encoded.select(
        *("doc_id", "lang", "source"),
        F.size("tokens.ids").cast("long").alias("n_tokens"),
        F.col("tokens.ids").alias("token_ids"),
        F.col("tokens.ends").alias("token_ends"),
        (F.col("tokens.decoded") == to_valid_utf8("text").cast("binary")).alias(
            "decodes_to_text"
        ),
    )


STAGES = [
    ("quality_rules", keep_good),
    ("near_duplicates", deduplicate),
    ("secret_scan", mask_secrets),
    ("source_mixing", mix),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the pipeline on the ``documents`` table in ``sf_dir``, materialising intermediate results as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = materialise(stage(spark, docs, sf_dir), name)
    return STAGES[-1][1](spark, docs, sf_dir)
