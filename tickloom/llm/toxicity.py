"""Toxicity scoring with a factorization machine over hashed terms.

The model captures pairwise term interactions, so it can learn that an insult and a group name are toxic
together even when neither is toxic alone. Sampling, term hashing and feature selection run in Spark. The model
is fitted locally on the feature indices, and scoring is a single pass with no shuffle.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    broadcast,
    coalesce,
    col,
    count_if,
    desc,
    greatest,
    lit,
    log,
    octet_length,
    split,
    transform,
    when,
    xxhash64,
)

from tickloom.llm.arrays import SubstringHashes, to_code_points, slice_by_cost
from tickloom.llm.batches import CHUNK_SIZE, chunked_arrow_udf, iter_text_chunks
from tickloom.llm.columns import bounded_sample
from tickloom.llm.factorization import (
    FactorizationMachine,
    TrainingConfig,
    fit_factorization_machine,
)
from tickloom.workspace import materialize

# Word prefixes also count as terms, so the model generalizes across different forms of a word.
STEM_LENGTHS = range(3, 8)
# Each term gets one feature per count threshold, to distinguish occasional from repeated use.
TERM_COUNT_THRESHOLDS = (1, 2, 4)
# Critical value at p = 0.01: a term independent of the label exceeds it 1% of the time.
G_TEST_CRITICAL_VALUE = 6.63

_TERM_COUNT_BATCH_SIZE = 8 * CHUNK_SIZE
_MIN_SENTENCE_BYTES = 40


def _hash_terms(texts: Sequence[str | None]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (text indices, term hashes) arrays covering every term occurrence in the texts, including repeats."""
    chunks = [
        (row, chunk.lower())
        for row, text in enumerate(texts)
        for _, chunk in iter_text_chunks(text or "")
    ]
    for batch_slice in slice_by_cost(
        np.array([len(chunk) for _, chunk in chunks], np.int64), CHUNK_SIZE
    ):
        code_points, chunk_offsets = to_code_points(
            [chunk for _, chunk in chunks[batch_slice]]
        )
        word_boundaries = np.flatnonzero(
            np.diff(np.strings.isalnum(code_points.view("U1")), prepend=False)
        )
        starts = word_boundaries[::2]
        lengths = word_boundaries[1::2] - word_boundaries[::2]
        words_per_chunk = np.diff(
            np.searchsorted(starts, chunk_offsets), append=len(starts)
        )
        rows = np.repeat(
            np.array([row for row, _ in chunks[batch_slice]], np.int64), words_per_chunk
        )
        hashes = SubstringHashes(code_points)
        yield rows, hashes(starts, starts + lengths)
        for stem_length in STEM_LENGTHS:
            eligible = np.flatnonzero(lengths >= stem_length)
            rows = rows[eligible]
            starts = starts[eligible]
            lengths = lengths[eligible]
            yield rows, ~hashes(starts, starts + stem_length)


def _extract_features(
    texts: pa.Array, terms: pd.Index
) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted (text indices, feature indices). Each feature marks one of ``terms`` reaching a count threshold."""
    packed_pairs = [np.empty(0, np.int64)]
    for rows, hashes in _hash_terms(texts.to_pylist()):
        term_ids = terms.get_indexer(hashes)
        in_vocabulary = np.flatnonzero(term_ids >= 0)
        packed_pairs.append(rows[in_vocabulary] << 32 | term_ids[in_vocabulary])
    pairs, counts = np.unique(np.concatenate(packed_pairs), return_counts=True)
    pair_indices, threshold_indices = np.nonzero(
        counts[:, None] >= TERM_COUNT_THRESHOLDS
    )
    return (
        pairs[pair_indices] >> 32,
        (pairs[pair_indices] & 0xFFFFFFFF) * len(TERM_COUNT_THRESHOLDS)
        + threshold_indices,
    )


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted factorization machine and the hashes of its selected terms."""

    terms: pd.Index
    machine: FactorizationMachine

    def score(self, text: Column | str) -> Column:
        """Return the probability that the full text is toxic. Null or empty text is scored as having no known terms."""

        def score_batch(texts: pa.Array) -> pa.Array:
            return pa.array(
                self.machine.forward(*_extract_features(texts, self.terms), len(texts))[
                    0
                ]
            )

        return chunked_arrow_udf(score_batch, "double")(text)


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each term's total and toxic document frequency, as partial aggregates before the shuffle."""
    for batch in batches:
        for batch_slice in slice_by_cost(
            pc.binary_length(batch["text"]).to_numpy(), _TERM_COUNT_BATCH_SIZE
        ):
            examples = batch[batch_slice]
            rows, hashes = map(
                np.concatenate, zip(*_hash_terms(examples["text"].to_pylist()))
            )
            term_ids, terms = pd.factorize(hashes)
            pairs = pd.unique(rows << 32 | term_ids)
            term_ids, is_toxic = (
                pairs & 0xFFFFFFFF,
                examples["label"].to_numpy()[pairs >> 32] == 1,
            )
            counts = [
                np.bincount(ids, minlength=len(terms))
                for ids in (term_ids, term_ids[is_toxic])
            ]
            yield pa.record_batch([terms, *counts], ["term", "examples", "toxic"])


def _select_informative_terms(
    examples: DataFrame, max_terms: int, min_evidence: float
) -> pd.Index:
    """Select the terms most strongly associated with the label, using the G-test of independence."""
    n_examples, n_toxic = examples.agg(
        F.count("*"), count_if(col("label") == 1)
    ).first()

    def log_likelihood(successes: Column, trials: Column) -> Column:
        return sum(
            when(count > 0, count * log(count / trials)).otherwise(0.0)
            for count in (successes, trials - successes)
        )

    ll_with_term = log_likelihood(col("toxic"), col("examples"))
    ll_without_term = log_likelihood(
        n_toxic - col("toxic"), n_examples - col("examples")
    )
    top_terms_df = (
        examples.mapInArrow(_count_terms, "term bigint, examples bigint, toxic bigint")
        .groupBy("term")
        .agg(F.sum("examples").alias("examples"), F.sum("toxic").alias("toxic"))
        .select(
            "term",
            (
                2
                * (
                    ll_with_term
                    + ll_without_term
                    - log_likelihood(lit(n_toxic), lit(n_examples))
                )
            ).alias("evidence"),
        )
        .where(greatest("evidence", lit(0.0)) >= min_evidence)
        .orderBy(desc("evidence"), "term")
        .limit(max_terms)
    )
    return pd.Index([row.term for row in top_terms_df.collect()], dtype=np.int64)


def _sample_labeled_docs(
    docs: DataFrame, labels: DataFrame, label_col: str, max_examples: int
) -> DataFrame:
    """Sample labelled documents by hash, broadcasting at most ``max_examples`` ids to avoid shuffling the text.

    Texts with the same minimum sentence hash are likely duplicates and are reduced to one example per label.
    Otherwise, every word in a heavily duplicated toxic text would appear toxic.
    """
    texts_df = docs.select("doc_id", coalesce("text", lit("")).alias("text"))
    sentences = F.filter(
        split("text", r"\."),
        lambda sentence: octet_length(sentence) >= _MIN_SENTENCE_BYTES,
    )
    dedup_key = coalesce(
        array_min(transform(sentences, lambda sentence: xxhash64(sentence))),
        xxhash64("text"),
    )
    candidates_df = (
        labels.where(col(label_col).isNotNull())
        .groupBy("doc_id")
        .agg(F.max((col(label_col).cast("double") >= 0.5).cast("int")).alias("label"))
        .join(texts_df.select("doc_id", dedup_key.alias("family")), "doc_id")
        .groupBy("family", "label")
        .agg(F.min("doc_id").alias("doc_id"))
        .select("doc_id", "label")
    )
    sampled_df = bounded_sample(
        materialize(candidates_df, "toxicity-labels"), max_examples, "doc_id"
    )
    return texts_df.join(broadcast(sampled_df.distinct()), "doc_id")


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "toxic",
    max_examples: int = 20_000,
    max_terms: int = 8_192,
    min_evidence: float = G_TEST_CRITICAL_VALUE,
    training: TrainingConfig = TrainingConfig(),
) -> ToxicityModel:
    """Fit a toxicity model on ``docs`` (doc_id, text) and ``labels`` (doc_id and ``label_col``, which is 0 or 1).

    Training uses a deterministic sample of at most ``max_examples`` labelled documents and a vocabulary of at most
    ``max_terms`` terms whose G statistic is at least ``min_evidence``. A term that matters only through interactions
    and is equally frequent in both classes is selected only when ``min_evidence`` is 0.

    Rows with a null id or label are skipped, and null text is treated as empty. An id with conflicting labels counts
    as toxic. With no examples, every text scores 1/3; with a single class, all scores fall on that class's side of 0.5.
    """
    examples = _sample_labeled_docs(docs, labels, label_col, max_examples)
    terms = _select_informative_terms(examples, max_terms, min_evidence)

    def featurize_batch(texts: pa.Array) -> pa.Array:
        rows, features = _extract_features(texts, terms)
        return pa.ListArray.from_arrays(
            np.searchsorted(rows, np.arange(len(texts) + 1)), features.astype(np.int32)
        )

    # Duplicate ids can produce more rows than sampled ids, so apply the limit to the rows as well.
    training_table = (
        examples.select(
            "doc_id",
            "label",
            chunked_arrow_udf(featurize_batch, "array<int>")("text").alias("features"),
        )
        .orderBy(xxhash64("doc_id"), "features")
        .limit(max_examples)
        .toArrow()
    )
    offsets = np.cumsum(
        [0, *pc.list_value_length(training_table["features"]).to_numpy()]
    )
    features = pc.list_flatten(training_table["features"]).to_numpy()
    n_features = len(terms) * len(TERM_COUNT_THRESHOLDS)
    return ToxicityModel(
        terms,
        fit_factorization_machine(
            offsets, features, training_table["label"].to_numpy(), n_features, training
        ),
    )


def filter_toxic_documents(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Keep the rows of ``docs`` whose ``text`` has a toxicity score below ``threshold``, preserving all columns."""
    return docs.where(model.score("text") < threshold)
