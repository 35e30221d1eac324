"""Settings and models shared by the predefined queries and the corpus pipeline."""

import os

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import col, crc32

from tickloom.llm.bpe import Tokenizer
from tickloom.llm.mixing import MixConfig, round_robin_weights
from tickloom.llm.tables import read_corpus
from tickloom.llm.toxicity import ToxicityModel, fit_toxicity

SHINGLE_WORDS = 3
SIMHASH_RADIUS = 2
TOXICITY_THRESHOLD = 0.5
VOCABULARY_FILE = "byte_bpe_50k.json"


def is_held_out() -> Column:
    """Return whether a document is in the 20% holdout set, whose labels are never used for training."""
    return crc32(col("doc_id").cast("string").cast("binary")) % 5 == 0


def train_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    train_labels = read_corpus(spark, data_dir, "labels").filter(~is_held_out())
    return fit_toxicity(read_corpus(spark, data_dir, "documents"), train_labels)


def default_mix_config() -> MixConfig:
    """Return the default mix: round-robin weights 3, 1 and 2, 150% of the input word count, and at most two epochs."""
    return MixConfig(round_robin_weights([3, 1, 2]), volume=1.5, max_epochs=2)


def load_default_tokenizer(
    spark: SparkSession, tokenizer_dir: str | None = None
) -> Tokenizer:
    """Load the byte-level BPE tokenizer from ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return Tokenizer(
        spark,
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE),
    )
