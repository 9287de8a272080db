import numpy as np
import pyarrow as pa
import pytest

from signalyard.llm import plans
from signalyard.llm.labellers import (
    ABSTAIN,
    GOOD,
    JUNK,
    LABELLING_FUNCTIONS,
    TextProfile,
    fit_label_model,
)
from signalyard.llm.quality import (
    classify_quality,
    filter_by_quality,
    train_quality_model,
)
from tests.llm.support import assert_extra_columns_preserved, documents

# This text and the junk samples derived from it are synthetic test data.
PROSE = (
    "The river runs past the old mill, and in spring it floods the meadow. Farmers move their"
    " sheep to the hill before that happens. When the water has gone, they find fresh grass and a"
    " few stranded fish. Children carry those back in buckets, which takes most of a day."
)


@pytest.fixture(scope="module")
def corpus(spark, medium_data):
    return plans.read_table(spark, medium_data, "documents")


@pytest.fixture(scope="module")
def model(corpus):
    return train_quality_model(corpus.filter("doc_id % 2 = 0"), sample_docs=400)


@pytest.mark.parametrize(
    "text, accuser",
    [
        (PROSE.replace(" ", "$$$ "), "symbols"),
        (PROSE.upper(), "capitals"),
        (PROSE.replace(" ", " | "), "no letters"),
        ("buy " * 60, "stutter"),
        (f"{PROSE}\n" * 5, "echoes"),
    ],
)
def test_labelling_functions_flag_targeted_junk_but_not_prose(text, accuser):
    profile = TextProfile(pa.array([PROSE, None, text, "Hi"]))
    votes = {
        labeller.name: labeller.votes(profile).tolist()
        for labeller in LABELLING_FUNCTIONS
    }
    assert votes[accuser] == [GOOD, ABSTAIN, JUNK, ABSTAIN]
    assert all(labeller_votes[0] == GOOD for labeller_votes in votes.values())


def test_label_model_recovers_accuracies_without_ground_truth():
    rng = np.random.default_rng(0)
    good_accuracy = np.linspace(0.99, 0.9, 10)
    junk_accuracy = np.linspace(0.3, 0.5, 10)
    is_good = rng.random((100_000, 1)) < 0.7
    is_correct = rng.random((len(is_good), 10)) < np.where(
        is_good, good_accuracy, junk_accuracy
    )
    votes = np.where(is_correct == is_good, GOOD, JUNK) * (
        rng.random(is_correct.shape) < 0.9
    )

    model = fit_label_model(*np.unique(votes, axis=0, return_counts=True))
    assert model.good_share == pytest.approx(0.7, abs=0.01)
    assert model.accuracy_on_good == pytest.approx(good_accuracy, abs=0.01)
    assert model.accuracy_on_junk == pytest.approx(junk_accuracy, abs=0.015)


def test_held_out_predictions_match_labels(spark, medium_data, corpus, model):
    labels = plans.read_table(spark, medium_data, "labels")
    labelled = corpus.filter("doc_id % 2 = 1").join(labels, "doc_id")
    predictions = classify_quality(labelled, model).selectExpr(
        "quality", "int(kept) AS kept"
    )
    keep_rates = dict(predictions.groupBy("quality").avg("kept").collect())
    assert keep_rates[1] >= 0.99 and keep_rates[0] <= 0.1


def test_handles_edge_case_rows(spark, corpus, model):
    good_docs = filter_by_quality(corpus, model).dropDuplicates(["text"]).collect()
    blank_rows = [(0, None), (1, ""), (2, " \n")]
    valid_rows = [
        (3, PROSE),
        (3, PROSE),
        (None, PROSE),
        (4, "\n".join(doc.text for doc in good_docs)),
    ]
    docs = documents(spark, blank_rows + valid_rows).selectExpr("*", "'stale' AS kept")
    result = classify_quality(docs, model).collect()
    assert [row.kept for row in result] == [False] * 3 + [True] * 4
    assert [row.quality_score for row in result[:6]] == [0] * 3 + [
        result[3].quality_score
    ] * 3
    assert_extra_columns_preserved(result)
    assert filter_by_quality(docs, model).collect() == docs.collect()[3:]


@pytest.mark.parametrize(
    "texts", [[], [None, ""], [PROSE, PROSE[:120], "Short one.", None]]
)
def test_drops_only_blank_texts_from_clean_corpus(spark, texts):
    docs = documents(spark, enumerate(texts))
    filtered = filter_by_quality(docs, train_quality_model(docs))
    assert [row.text for row in filtered.collect()] == [text for text in texts if text]
