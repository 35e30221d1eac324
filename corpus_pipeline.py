"""Corpus preprocessing pipeline: toxicity filtering, near-deduplication, PII masking, source mixing and tokenization.

Every stage takes (spark, docs, sf_dir), where ``sf_dir`` is the data directory. All stages except the last preserve
the input schema. See each operator's docstring for how it handles nulls, duplicates and empty text. Empty input
produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, size

from tickloom.llm import recipe
from tickloom.llm.mixing import mix
from tickloom.llm.pii import mask_pii
from tickloom.llm.simhash import drop_near_duplicates
from tickloom.llm.tables import read_documents
from tickloom.llm.toxicity import filter_toxic_documents
from tickloom.workspace import materialize


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model trained on the labels in ``sf_dir``. Null text is scored as empty."""
    return filter_toxic_documents(
        docs, recipe.train_toxicity_model(spark, sf_dir), recipe.TOXICITY_THRESHOLD
    )


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per SimHash cluster, choosing the lowest ID. Null and blank texts form a single cluster."""
    return drop_near_duplicates(docs, recipe.SHINGLE_WORDS, recipe.SIMHASH_RADIUS)


def mask_identifiers(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with a placeholder for its type. No rows are dropped, and null text stays null."""
    return mask_pii(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target size, preserving IDs. Documents with no words are dropped."""
    return mix(docs, recipe.default_mix_config())


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return doc_id, source, n_tokens, token_ids and a lossless round-trip flag. Null text is treated as empty."""
    round_trip = recipe.load_default_tokenizer(spark).round_trip("text")
    return docs.select("doc_id", "source", "text", round_trip.alias("trip")).select(
        "doc_id",
        "source",
        size("trip.ids").cast("bigint").alias("n_tokens"),
        col("trip.ids").alias("token_ids"),
        (col("trip.decoded") == coalesce("text", lit(""))).alias("is_lossless"),
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("simhash_near_dedup", remove_near_copies),
    ("pii", mask_identifiers),
    ("source_mixing", mix_sources),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``. Each stage's output is materialized as Parquet in the shared
    directory, so losing an executor never triggers recomputation of an earlier stage.
    """
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
