"""Tests for the built-in queries and the corpus pipeline. All addresses and credentials are synthetic."""

import os
import struct
from hashlib import sha256

import duckdb
import pytest
import tokenizers
from pyspark.sql.functions import lit

import corpus_pipeline
from tests.llm.support import frame, with_clashes
from tests.support import assert_rows_equal
from tickloom.llm import queries, statements
from tickloom.llm.recipe import VOCABULARY_FILE
from tickloom.llm.tables import read_corpus
from tickloom.workspace import materialize


@pytest.fixture(scope="module")
def library():
    return tokenizers.Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    )


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.warc_round_trip, statements.WARC_ROUND_TRIP_SQL),
        (queries.embedding_duplicates, statements.EMBEDDING_DUPLICATES_SQL),
        (queries.nearest_by_inner_product, statements.NEAREST_BY_INNER_PRODUCT_SQL),
    ],
    ids=["warc", "embedding duplicates", "inner products"],
)
def test_query_matches_reference_sql(spark, data_root, query, sql):
    sf_dir = f"{data_root}/sf0.001"
    with duckdb.connect() as conn:
        for name in ("pages", "embeddings"):
            conn.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{sf_dir}/{name}.parquet'"
            )
        expected = conn.sql(sql).to_arrow_table()
    result = query(spark, sf_dir)
    assert result.columns == expected.column_names
    assert_rows_equal(result, expected)


def test_predicts_toxicity_on_held_out_documents(spark, data_root):
    sf_dir = f"{data_root}/sf0.1"
    scores = queries.toxicity_scores(spark, sf_dir).where("held_out")
    rows = scores.join(read_corpus(spark, sf_dir, "labels"), "doc_id").toPandas()
    assert rows.predicted[rows.toxic == 1].mean() > 0.85
    assert rows.predicted[rows.toxic == 0].mean() < 0.01


def test_reports_return_spans_and_digests_in_expected_format(spark, tmp_path, library):
    text = f"192.0.2.1 k@example.com k[at]example.org {'a' * 24} secret={'b' * 24}"
    frame(spark, [(1, text, "a"), (2, None, None)]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    empty_digest = sha256().hexdigest()

    rule_spans = b"email:10:23,ip:0:9"
    all_spans = "email:10:23,email:24:40,ip:0:9"
    expected = [
        (1, 1, 1, 0, 0, sha256(rule_spans).hexdigest(), all_spans),
        (2, 0, 0, 0, 0, empty_digest, ""),
    ]
    assert_rows_equal(queries.personal_data_report(spark, str(tmp_path)), expected)

    expected = [
        (1, 1, 0, 2, sha256(b"hex:41:65,assign:66:97,hex:73:97").hexdigest()),
        (2, 0, 0, 0, empty_digest),
    ]
    assert_rows_equal(
        queries.secret_report(spark, str(tmp_path)).drop("spans"), expected
    )

    ids = library.encode(text).ids
    digests = [
        sha256(data).hexdigest()
        for data in (struct.pack(f"<{len(ids)}I", *ids), text.encode())
    ]
    assert_rows_equal(
        queries.bpe_round_trip(spark, str(tmp_path)),
        [(1, len(ids), *digests), (2, 0, empty_digest, empty_digest)],
    )


def test_pipeline_filters_toxicity_deduplicates_and_masks_emails(
    spark, data_root, library
):
    sf_dir = f"{data_root}/sf0.01"
    result = corpus_pipeline.run(spark, sf_dir)
    assert result.where("NOT is_lossless OR n_tokens != size(token_ids)").count() == 0
    labeled_df = (
        result.groupBy("doc_id", "token_ids")
        .count()
        .join(read_corpus(spark, sf_dir, "labels"), "doc_id", "left")
    )
    rows = labeled_df.toPandas()
    texts = [library.decode(ids) for ids in rows.token_ids]
    assert set(rows["count"]) == {1, 2}
    assert len(set(texts)) == len(texts) > 600
    assert rows.toxic.mean() < 0.02
    assert any("<EMAIL>" in text for text in texts) and not any(
        "@" in text for text in texts
    )


@pytest.mark.parametrize("is_empty", [False, True])
def test_stages_handle_edge_case_rows_and_preserve_schema(spark, data_root, is_empty):
    rows = [
        (1, None, None),
        (2, "", "a"),
        (None, "k@example.com", None),
        (3, "xy " * 200_000, "b"),
    ]
    input_df = with_clashes(
        frame(spark, [] if is_empty else 2 * rows).withColumn(
            "n_chars", lit(None).cast("long")
        )
    )
    docs = input_df
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_df.dtypes
        docs = materialize(stage(spark, docs, f"{data_root}/sf0.001"), name)
    assert {row.doc_id for row in docs.select("doc_id").collect()} == (
        set() if is_empty else {None, 3}
    )
