"""Tests for the toxicity classifier. All insults and group names are made-up nonsense words."""

from random import Random

import pytest

from tests.llm.support import frame, generate_text, with_clashes
from tests.support import assert_rows_equal
from tickloom.llm.factorization import TrainingConfig
from tickloom.llm.toxicity import filter_toxic_documents, fit_toxicity

INSULTS = ("grobnik", "flarq", "zundt")
GROUPS = ("quexians", "blorites", "hyxfolk")
LABELS_SCHEMA = "doc_id bigint, toxic int"


def make_labeled_corpus(spark, label_fn, seed: int):
    """Generate documents that may contain an insult and a group name, and label them with ``label_fn``."""
    rng, docs, labels = Random(seed), [], []
    for doc_id in range(3_000):
        insult, group = (
            rng.choice([*words, "", "", ""]) for words in (INSULTS, GROUPS)
        )
        docs.append(
            (
                doc_id,
                " ".join(
                    [
                        generate_text(rng, 8),
                        insult,
                        generate_text(rng, 8),
                        group.title(),
                    ]
                ),
                "a",
            )
        )
        labels.append((doc_id, int(label_fn(bool(insult), bool(group)))))
    return frame(spark, docs), frame(spark, labels, LABELS_SCHEMA)


def compute_accuracy(model, docs, labels) -> float:
    rows = (
        docs.join(labels, "doc_id")
        .select(model.score("text") >= 0.5, "toxic")
        .collect()
    )
    return sum(predicted == toxic for predicted, toxic in rows) / len(rows)


@pytest.fixture(scope="module")
def model(spark):
    return fit_toxicity(
        *map(
            with_clashes,
            make_labeled_corpus(spark, lambda insult, group: insult and group, seed=1),
        )
    )


def test_insult_is_toxic_only_with_group_mention(spark, model):
    assert (
        compute_accuracy(
            model,
            *make_labeled_corpus(spark, lambda insult, group: insult and group, seed=2),
        )
        > 0.99
    )


def test_pairwise_interactions_learn_xor_but_linear_model_cannot(spark):
    train_data, test_data = (
        make_labeled_corpus(spark, lambda insult, group: insult != group, seed)
        for seed in (1, 2)
    )
    linear_config = TrainingConfig(factor_penalty=1e9)
    assert (
        compute_accuracy(fit_toxicity(*train_data, min_evidence=0), *test_data) > 0.95
    )
    assert (
        compute_accuracy(
            fit_toxicity(*train_data, min_evidence=0, training=linear_config),
            *test_data,
        )
        < 0.8
    )


def test_scores_full_text_and_preserves_edge_case_rows(spark, model):
    long_toxic_text = "grobnik " + "ka " * 400_000 + "Quexians"
    rows = [
        (1, None, None),
        (2, "", "a"),
        (None, "flarq", "a"),
        (3, "ka", "a"),
        (3, "ka", "a"),
        (4, long_toxic_text, "a"),
    ]
    docs = with_clashes(frame(spark, rows))
    assert_rows_equal(
        filter_toxic_documents(docs, model), docs.filter("NOT doc_id <=> 4")
    )
    assert (
        len(
            {
                score
                for (score,) in docs.filter("doc_id < 3")
                .select(model.score("text"))
                .collect()
            }
        )
        == 1
    )


@pytest.mark.parametrize(
    ("labels", "is_toxic"),
    [([], False), ([(1, None), (None, 1)], False), ([(1, 0), (1, 1)], True)],
)
def test_missing_or_conflicting_labels_produce_constant_score(spark, labels, is_toxic):
    docs = frame(spark, [(1, None, "a"), (1, None, "a"), (None, "ka", "a")])
    fitted_model = fit_toxicity(docs, frame(spark, labels, LABELS_SCHEMA))
    assert filter_toxic_documents(docs, fitted_model).count() == (0 if is_toxic else 3)
