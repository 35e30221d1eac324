"""Mix sources to target weights using pivotal sampling (dependent rounding).

A source sampled at 1.4 times its word count needs an expected 1.4 copies of each document. Independent Bernoulli
sampling of each 0.4 would miss the target by about the square root of the document count. Instead, weight is randomly
transferred between two fractions at a time until one is 0 or 1, preserving their word-weighted sum and each expected
value (Deville and Tillé, "Unequal Probability Sampling Without Replacement Through a Splitting Method", 1998). Each
node of a reduction tree passes its one remaining fraction to its parent, so tasks stay small for any source size.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import count
from math import ceil

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    create_map,
    desc,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    regexp_count,
    row_number,
    sequence,
    struct,
    try_divide,
    try_element_at,
    when,
    xxhash64,
)

from tickloom.llm.columns import hash_bucket, hash_fraction, unique_column_name
from tickloom.workspace import materialize

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


@dataclass(frozen=True)
class MixConfig:
    """Settings for a mix of ``volume`` times the input word count, allocated across sources by ``weight``.

    ``weight`` is an expression over one row per source, with the columns ``source`` and ``source_size``; see
    :func:`weights_by_source` and :func:`round_robin_weights`, or use ``pow(source_size, 0.5)`` for temperature
    sampling. Each source is capped at ``max_epochs`` times its word count, and any excess is redistributed to the
    other sources by weight.
    """

    weight: Column
    volume: float = 1.0
    max_epochs: int = 2
    seed: int = 0
    fan_in: int = 1_024

    def __post_init__(self):
        if self.volume < 0 or self.max_epochs < 1 or self.fan_in < 2:
            raise ValueError(
                "A recipe needs volume >= 0, max_epochs >= 1 and fan_in >= 2."
            )


def weights_by_source(weights: Mapping[str, float], others: float = 0.0) -> Column:
    """Look up weights by source name, defaulting to ``others`` for unlisted or null sources."""
    weight_map = create_map(
        *(
            lit(item)
            for source, weight in weights.items()
            for item in (source, float(weight))
        )
    )
    return coalesce(try_element_at(weight_map, col("source")), lit(float(others)))


def round_robin_weights(weights: Sequence[float]) -> Column:
    """Assign weights round-robin to sources sorted in code point order, nulls last."""
    source_index = row_number().over(Window.orderBy(asc_nulls_last("source"))) - 1
    return lit([float(weight) for weight in weights])[source_index % len(weights)]


def _compute_source_targets(source_stats: DataFrame, config: MixConfig) -> DataFrame:
    """Compute target word counts by closed-form water-filling, given one row per source.

    Sources saturate in order of capacity / weight. Assuming the first k are saturated gives a lower bound
    on the words per unit of weight, and the correct k maximises that bound.
    """
    weight = greatest(col("weight").cast("double"), lit(0.0))
    capacity = when(
        weight > 0, col("source_size") * float(config.max_epochs)
    ).otherwise(0.0)
    saturation_window = Window.orderBy(try_divide(capacity, weight), "source")
    first = Window.unboundedPreceding
    last = Window.unboundedFollowing
    budget = F.sum("source_size").over(
        saturation_window.rowsBetween(first, last)
    ) * float(config.volume)
    saturated_words = coalesce(
        F.sum(capacity).over(saturation_window.rowsBetween(first, -1)), lit(0.0)
    )
    reverse_window = Window.orderBy(
        desc(try_divide(capacity, weight)), desc("source")
    ).rowsBetween(first, 0)
    words_per_weight = coalesce(F.max("level").over(Window.partitionBy()), lit(0.0))
    return (
        source_stats.withColumn("weight", config.weight)
        .withColumn(
            "level",
            try_divide(budget - saturated_words, F.sum(weight).over(reverse_window)),
        )
        .select(
            *source_stats.columns,
            least(capacity, weight * words_per_weight).alias("target"),
        )
    )


def pivotal_sample(
    fractions: Sequence[float], weights: Sequence[float], draws: Sequence[float]
) -> list[float]:
    """Round all but one fraction to 0 or 1, preserving the weighted sum and, for uniform ``draws``, each mean."""
    probs, pivot = list(fractions), 0
    for i in range(1, len(probs)):
        mass = probs[pivot] * weights[pivot] + probs[i] * weights[i]
        upper = min(1.0, mass / weights[pivot])
        lower = max(0.0, (mass - weights[i]) / weights[pivot])
        winner, loser = (
            (pivot, i)
            if draws[i] * (upper - lower) < probs[pivot] - lower
            else (i, pivot)
        )
        if mass >= weights[winner]:
            probs[winner], probs[loser], pivot = (
                1.0,
                min(1.0, (mass - weights[winner]) / weights[loser]),
                loser,
            )
        else:
            probs[winner], probs[loser], pivot = mass / weights[winner], 0.0, winner
    return probs


def _pivotal_sample_node(node: pa.Table) -> pa.Table:
    # Process the largest units first, so the remaining fraction tends to belong to a small one.
    node = node.sort_by([("words", "descending"), ("tie", "ascending")])
    probs = pivotal_sample(
        *(node[name].to_pylist() for name in ("fraction", "words", "draw"))
    )
    return node.drop_columns(["fraction", "draw"]).append_column(
        "fraction", pa.array(probs, pa.float64())
    )


def _select_rounded_up_units(
    fractions: DataFrame, max_source_rows: int, config: MixConfig
) -> DataFrame:
    """Return the units that get an extra copy. Each source's final fraction is rounded to the nearest integer."""
    n_leaves = F.ceil(col("source_rows") / config.fan_in)
    pending = fractions.withColumns(
        {"node": hash_bucket(n_leaves, "unit"), "tie": xxhash64("unit")}
    )
    selected = fractions.select("unit").limit(0)
    level_width = max_source_rows
    for level in count():
        nodes = pending.withColumn(
            "draw", hash_fraction(lit(config.seed), lit(level), "unit")
        )
        sampled = materialize(
            nodes.groupBy("source", "node").applyInArrow(
                _pivotal_sample_node, pending.schema
            ),
            "pivots",
        )
        level_width = ceil(level_width / config.fan_in)
        if level_width <= 1:
            return selected.union(sampled.filter("fraction >= 0.5").select("unit"))
        selected = selected.union(sampled.filter("fraction = 1").select("unit"))
        parent = expr(f"node div {config.fan_in}")
        pending = sampled.filter("fraction > 0 AND fraction < 1").withColumn(
            "node", parent
        )


def _sampling_unit_key() -> Column:
    """Build the key that groups rows with the same source, id and text into one sampling unit."""
    return struct("source", "doc_id", xxhash64("text").alias("text_hash"))


def _build_mix_plan(docs: DataFrame, config: MixConfig) -> DataFrame:
    word_count = coalesce(regexp_count("text", lit(WORD_PATTERN)), lit(0)).cast(
        "bigint"
    )
    doc_sizes = materialize(
        docs.select(_sampling_unit_key().alias("unit"), word_count.alias("size")),
        "sizes",
    )
    source_stats = doc_sizes.groupBy(col("unit.source").alias("source")).agg(
        F.sum("size").alias("source_size"), F.count("*").alias("source_rows")
    )
    targets = materialize(_compute_source_targets(source_stats, config), "targets")
    join_condition = col("unit.source").eqNullSafe(col("source"))
    epochs = when(col("size") > 0, try_divide("target", "source_size")).otherwise(0.0)

    fractions = (
        doc_sizes.groupBy("unit")
        .agg(F.sum("size").alias("size"))
        .join(targets, join_condition)
        .select(
            "unit",
            "source",
            "source_rows",
            col("size").alias("words"),
            (epochs % 1).alias("fraction"),
        )
        .filter("fraction > 0")
    )
    rounded_up = _select_rounded_up_units(
        fractions, targets.agg(F.max("source_rows")).first()[0] or 0, config
    )
    copies = floor(epochs) + coalesce("extra", lit(0))
    return (
        doc_sizes.join(rounded_up.withColumn("extra", lit(1)), "unit", "left")
        .join(targets, join_condition)
        .select("unit", "size", "source_size", "target", copies.alias("copies"))
    )


def plan_mix(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return the sampling plan for each row of ``docs`` (doc_id, source, text): doc_id, source, size (word count),
    source_size, target (the source's target word count) and copies (the number of copies in the mix).

    Each source's sampled word count differs from its target by at most half of its largest document. Copy counts
    depend only on the rows and the seed, not on order or partitioning, so reruns and task retries are deterministic.

    Null sources and ids are treated as ordinary values. Text that is null or has no words has size 0 and is never
    sampled, nor is a source with a null or zero weight. Rows with the same source, id and text are sampled as one
    larger document and get the same number of copies. Other columns are ignored, and empty input gives empty output.
    """
    return _build_mix_plan(docs, config).select(
        "unit.doc_id", "unit.source", "size", "source_size", "target", "copies"
    )


def mix(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Replicate each row of ``docs`` by its copy count from :func:`plan_mix`, preserving all columns."""
    unit_col = unique_column_name(docs, "unit")
    copies_col = unique_column_name(docs, "copies")
    copy_counts = (
        _build_mix_plan(docs, config)
        .filter("copies > 0")
        .select("unit", "copies")
        .distinct()
        .toDF(unit_col, copies_col)
    )
    return (
        docs.withColumn(unit_col, _sampling_unit_key())
        .join(materialize(copy_counts, "copies"), unit_col)
        .withColumn(copies_col, explode(sequence(lit(1), col(copies_col))))
        .drop(unit_col, copies_col)
    )
