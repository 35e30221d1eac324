"""Predefined queries, each of which applies one operator to a full table in a data directory."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    col,
    concat_ws,
    expr,
    floor,
    lit,
    lower,
    lpad,
    sha2,
    size,
    sort_array,
    struct,
    transform,
)

from tickloom.llm import recipe
from tickloom.llm.chat import render_perspectives
from tickloom.llm.columns import is_finite_vector
from tickloom.llm.mixing import plan_mix
from tickloom.llm.pii import DETECTORS, detect_pii_spans
from tickloom.llm.range_join import cluster_by_cosine
from tickloom.llm.secret_examples import generate_training_examples
from tickloom.llm.secret_scan import RULES, TAGGED, fit_secret_tagger
from tickloom.llm.simhash import cluster_by_simhash
from tickloom.llm.tables import read_corpus, read_documents
from tickloom.llm.top_k import top_k_inner_products
from tickloom.llm.warc import index_archives, read_warc, write_warc
from tickloom.workspace import new_work_dir


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's word count in the default mix, including repeats, along with its source's target."""
    plan = plan_mix(read_documents(spark, sf_dir), recipe.default_mix_config())
    sampled_words = col("size") * col("copies")
    return plan.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words.alias("taken"),
        "source",
        "copies",
    )


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's toxicity probability and whether its label was held out from training."""
    score = recipe.train_toxicity_model(spark, sf_dir).score("text")
    return (
        read_documents(spark, sf_dir)
        .select("doc_id", recipe.is_held_out().alias("held_out"), score.alias("score"))
        .withColumn(
            "predicted", (col("score") >= recipe.TOXICITY_THRESHOLD).cast("int")
        )
    )


def warc_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all pages to WARC archives and read back each page's payload size, digest and record type."""
    pages = read_corpus(spark, sf_dir, "pages")
    warc_dir = new_work_dir(spark, "warc")
    write_warc(pages, warc_dir)
    page_id, refers_to = (
        col(name).cast(pages.schema["page_id"].dataType)
        for name in ("page_id", "refers_to")
    )
    records = index_archives(read_warc(spark, warc_dir)).records
    return records.select(
        page_id, "payload_bytes", "payload_digest", "record_type", refers_to
    )


def bpe_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    round_trip = recipe.load_default_tokenizer(spark).round_trip("text", packed=True)
    return (
        read_documents(spark, sf_dir)
        .select("doc_id", round_trip.alias("trip"))
        .select(
            "doc_id",
            expr("length(trip.ids) div 4").alias("n_tokens"),
            sha2("trip.ids", 256).alias("ids_sha256"),
            sha2("trip.decoded", 256).alias("decoded_sha256"),
        )
    )


def embedding_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each vector's neighbour count at cosine >= 0.9, its cluster, and whether deduplication keeps it."""
    return cluster_by_cosine(read_corpus(spark, sf_dir, "embeddings"), threshold=0.9)


def chat_perspectives(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Render every conversation with each of its speakers as the assistant, including loss masks."""
    return render_perspectives(read_corpus(spark, sf_dir, "conversations"))


def simhash_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash and its near-duplicate cluster."""
    clusters = cluster_by_simhash(
        read_documents(spark, sf_dir), recipe.SHINGLE_WORDS, recipe.SIMHASH_RADIUS
    )
    return clusters.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def personal_data_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report PII per document: counts and a digest of the unobfuscated spans, plus a list of all spans."""
    detections = read_documents(spark, sf_dir).select(
        "doc_id", detect_pii_spans("text").alias("spans")
    )
    return _build_span_report(detections, list(DETECTORS), [], order=("place", "start"))


def secret_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report secrets per document: counts and a digest of rule matches, plus a list of rule and tagger spans."""
    tagger = fit_secret_tagger(
        generate_training_examples(read_corpus(spark, sf_dir, "documents"))
    )
    detections = read_documents(spark, sf_dir).select(
        "doc_id", tagger.secrets("text").alias("spans")
    )
    return _build_span_report(
        detections, list(RULES), [TAGGED], order=("start", "place")
    )


def nearest_by_inner_product(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top 20 other vectors by inner product for every twentieth id, after quantising to steps of 1/64."""
    quantised = transform("embedding", lambda x: floor(x.cast("double") * 64))
    finite_vectors = read_corpus(spark, sf_dir, "embeddings").filter(
        is_finite_vector("embedding")
    )
    vectors = finite_vectors.select("vec_id", quantised.alias("embedding"))
    return top_k_inner_products(
        vectors.filter("vec_id % 20 = 0").withColumnRenamed("vec_id", "query_id"),
        vectors,
        k=20,
    )


def _build_span_report(
    detections: DataFrame,
    rule_kinds: list[str],
    other_kinds: list[str],
    order: Sequence[str],
) -> DataFrame:
    """Summarise spans per document. Span lists are comma-separated ``kind:start:end`` entries sorted by ``order``,
    where ``place`` is the kind's position in ``rule_kinds + other_kinds``."""

    def format_spans(spans: Column) -> Column:
        def to_sortable_struct(span: Column) -> Column:
            sort_keys = {
                "place": array_position(lit(rule_kinds + other_kinds), span["kind"]),
                "start": span["start"],
            }
            label = concat_ws(":", span["kind"], span["start"], span["end"])
            return struct(
                *(sort_keys[name].alias(name) for name in order),
                span["end"].alias("end"),
                label.alias("label"),
            )

        return array_join(
            sort_array(transform(spans, to_sortable_struct))["label"], ","
        )

    def count_spans(kind: str) -> Column:
        return (
            size(F.filter(rule_spans, lambda span: span["kind"] == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    rule_spans = F.filter("spans", lambda span: span["by_rule"])
    digest = sha2(format_spans(rule_spans), 256).alias("base_sha256")
    return detections.select(
        "doc_id",
        *map(count_spans, rule_kinds),
        digest,
        format_spans(col("spans")).alias("spans"),
    )
