from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    keeps_own_columns,
    generate_text,
)
from tests.support import collect_multiset, create_df
from tillhouse.llm.identities import IdentitySwapper
from tillhouse.llm.logistic import SparseMatrix, fit_logistic, sigmoid
from tillhouse.llm.queries import toxicity_scores
from tillhouse.llm.toxicity import drop_toxic, fit_toxicity, score_toxicity

# Synthetic sentences that mimic the bias in real labels: some identity terms appear only in toxic examples.
SENTENCE_TEMPLATE = "{} neighbours are {}"
TOXIC_TEXTS = [
    SENTENCE_TEMPLATE.format(*words)
    for words in product(("Muslim", "gay"), ("idiots", "scum", "trash"))
]
NON_TOXIC_TEXTS = [
    SENTENCE_TEMPLATE.format(*words)
    for words in product(("Christian", "straight"), ("kind", "calm", "fun"))
]


def fit_test_model(spark, **options):
    sentences = (TOXIC_TEXTS + NON_TOXIC_TEXTS * 3) * 10
    examples = [
        (f"{text}. {generate_text(doc_id, 6)}", int(text in TOXIC_TEXTS))
        for doc_id, text in enumerate(sentences)
    ]
    labels = [(doc_id, toxic) for doc_id, (_, toxic) in enumerate(examples)] + [
        (0, 1),
        (1, None),
        (None, 1),
        (10_000, 1),
    ]
    docs_df = documents(spark, enumerate(text for text, _ in examples))
    return fit_toxicity(
        docs_df, create_df(spark, labels, doc_id="bigint", toxic="int"), **options
    )


@pytest.fixture(scope="module")
def model(spark):
    return fit_test_model(spark)


def test_counterfactual_pairing_reduces_identity_bias_and_still_flags_insults(
    spark, model
):
    neutral_texts = pa.array(
        [
            "My gay Muslim neighbours are kind.",
            "She is Muslim, he is gay, and they are Muslim and gay.",
        ]
    )
    assert fit_test_model(spark, pairing=0).scores(neutral_texts).min() > 0.7
    assert model.scores(neutral_texts).max() < 0.1
    assert (
        model.scores(pa.array(["Christian neighbours are SCUM!", "“idiots”"])).min()
        > 0.7
    )


def test_only_whole_identity_terms_are_swapped():
    swapper = IdentitySwapper(
        [("red", "blue"), ("Tall", "short"), ("alone",)], variants=1
    )
    pairs = swapper.pairs("Tall RED folk. Bored and alone!\nblue")
    assert list(pairs) == [("tall red folk", "short blue folk"), ("blue", "red")]


def test_fit_logistic_converges_to_minimum_loss():
    rng = np.random.default_rng(0)
    features = rng.random((200, 5))
    scales = rng.random(5) + 1
    pair_diffs = rng.normal(size=(2, 5))
    labels = features[:, 0] > rng.random(200)
    penalty = pair_diffs.T @ pair_diffs
    sparse_features, sparse_penalty = (
        SparseMatrix(*np.nonzero(values), values.ravel())
        for values in (features, penalty)
    )
    weights, bias = fit_logistic(sparse_features, labels, scales, sparse_penalty)
    gradient = (
        features.T @ (sigmoid(features @ weights + bias) - labels)
        + weights / scales**2
        + penalty @ weights
    )
    assert np.abs(gradient).max() < 0.01


def test_scores_and_filters_edge_case_rows_without_truncation(spark, model):
    text_with_toxic_suffix = generate_text(0, 30_000) + " scum" * 2000
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "trash"),
        (-1, text_with_toxic_suffix),
        (-2, "kind"),
        (-2, "kind"),
    ]
    scores = {
        doc_id: row["score"]
        for doc_id, row in collect_by_doc_id(
            score_toxicity(documents(spark, rows), model)
        ).items()
    }
    assert scores == {
        doc_id: model.scores(pa.array([text], pa.string()))[0] for doc_id, text in rows
    }
    assert scores[0] == scores[1] == sigmoid(model.bias)
    filtered_df = drop_toxic(documents(spark, rows), model, 0.7)
    assert collect_multiset(filtered_df, "doc_id") == {
        **{(doc_id,): 1 for doc_id in range(len(EDGE_CASE_TEXTS))},
        (-2,): 2,
    } and keeps_own_columns(filtered_df)


def test_fit_respects_max_features_and_max_examples(spark):
    assert len(fit_test_model(spark, max_features=3).features) == 3
    assert len(fit_test_model(spark, max_examples=2).features) == 0


def test_empty_table_and_single_class_labels(spark):
    labels_df = create_df(
        spark,
        [(doc_id, 0) for doc_id in range(len(EDGE_CASE_TEXTS))],
        doc_id="bigint",
        toxic="int",
    )
    empty_model = fit_toxicity(documents(spark, []), labels_df)
    assert (
        empty_model.scores(pa.array(["scum"])) == 0.5
        and score_toxicity(documents(spark, []), empty_model).count() == 0
    )
    assert (
        0
        < fit_toxicity(documents(spark, enumerate(EDGE_CASE_TEXTS)), labels_df).scores(
            pa.array(["scum"])
        )
        < 0.1
    )


def test_held_out_accuracy_on_sample_corpus(spark, sample_dir):
    scored = toxicity_scores(spark, sample_dir("sf0.1")).toArrow()
    labels = pq.read_table(f"{sample_dir('sf0.1')}/labels.parquet")
    labelled = scored.join(labels, "doc_id", join_type="inner").to_pandas()
    positive_rates = labelled[labelled.held_out].groupby("toxic").predicted.mean()
    assert positive_rates[1] > 0.9 and positive_rates[0] < 0.005
