"""A document quality classifier trained with weak supervision, requiring no labelled data.

Heuristic labelling functions vote on every document, and Spark counts the distinct vote patterns
(at most 3**n for n functions). A label model fitted to those counts converts votes into
probabilities, which serve as soft targets for a linear scorer on hashed features. The scorer also
covers texts on which the labelling functions abstain, and is the only model needed for inference.
"""

from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, count, lit, pmod, xxhash64

from signalyard.llm.arrays import (
    to_list_array,
    hash_pairs,
    hash_strings,
    list_lengths,
    parent_indices,
    slice_by_bytes,
)
from signalyard.llm.documents import use_small_batches
from signalyard.llm.labellers import (
    LABELLING_FUNCTIONS,
    LabellingFunction,
    LabelModel,
    TextProfile,
    fit_label_model,
    sigmoid,
)

FEATURE_BITS = 18

_EXAMPLE_SCHEMA = "lot long, target double, slots array<int>, values array<float>"
_SHAPE_RUN_PATTERN = "(a)a+|(AA)A+|(x)x+|(0)0+"
_SAMPLE_HASH_RANGE = 2**62
_L2_PENALTY = 1e-5
_TRAINING_STEPS = 120


class SparseFeatures(NamedTuple):
    """A sparse feature matrix in coordinate (COO) format, with one row per text."""

    rows: np.ndarray
    slots: np.ndarray
    values: np.ndarray

    def times(self, weights: np.ndarray, row_count: int) -> np.ndarray:
        return np.bincount(self.rows, weights[self.slots] * self.values, row_count)


class QualityModel(NamedTuple):
    """The label model, kept for inspection, and the scorer's weights."""

    labels: LabelModel
    weights: np.ndarray


def train_quality_model(
    docs: DataFrame,
    labelling_functions: Sequence[LabellingFunction] = LABELLING_FUNCTIONS,
    sample_docs: int = 20_000,
    sample_words: int = 1_500_000,
) -> QualityModel:
    """Fit the label model on the votes for all documents, then train the scorer on a sample.

    Documents are sampled by a hash of id and text. The sample has at most ``sample_docs`` whole
    documents, or fewer if the expected word count would exceed ``sample_words``. Texts without
    words are excluded from training; if no examples remain, every text with words scores 0.5.
    """
    use_small_batches(docs.sparkSession)
    vote_patterns, counts, word_count = _count_vote_patterns(docs, labelling_functions)
    label_model = fit_label_model(vote_patterns, counts)

    def build_examples(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in slice_by_bytes(batch["text"]):
                profile = TextProfile(batch["text"][chunk])
                rows, feature_indices, values = _extract_features(profile)
                order = np.argsort(rows, kind="stable")
                feature_counts = np.bincount(rows)
                columns = {
                    "lot": batch["lot"][chunk],
                    "target": label_model.posterior(
                        _build_label_matrix(profile, labelling_functions)
                    ),
                    "slots": to_list_array(
                        feature_indices[order].astype(np.int32), feature_counts
                    ),
                    "values": to_list_array(
                        values[order].astype(np.float32), feature_counts
                    ),
                }
                yield pa.record_batch(columns).filter(profile.word_counts > 0)

    fraction = min(
        1, sample_docs / max(counts.sum(), 1), sample_words / max(word_count, 1)
    )
    hashed_docs = docs.select(
        pmod(xxhash64("doc_id", "text"), lit(_SAMPLE_HASH_RANGE)).alias("lot"), "text"
    )
    sample = hashed_docs.filter(
        col("lot") < int(fraction * _SAMPLE_HASH_RANGE)
    ).mapInArrow(build_examples, _EXAMPLE_SCHEMA)
    sample = sample.dropDuplicates(["lot"]).orderBy("lot").limit(sample_docs)
    return QualityModel(label_model, _fit_scorer(sample.toArrow()))


def quality_score(text: Column, model: QualityModel) -> Column:
    """Return the probability that the full text is high quality. Texts without words score 0."""
    weights = model.weights.astype(np.float32)

    @arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for chunk in slice_by_bytes(texts):
                profile = TextProfile(texts[chunk])
                log_odds = _extract_features(profile).times(
                    weights, len(profile.word_counts)
                )
                yield pa.array(np.where(profile.word_counts > 0, sigmoid(log_odds), 0))

    return score(text)


def classify_quality(
    docs: DataFrame, model: QualityModel, min_score: float = 0.5
) -> DataFrame:
    """Add a ``quality_score`` column and a ``kept`` flag for scores of at least ``min_score``.

    Null, empty and blank texts score 0, and long texts are not truncated. Scores depend only on
    the text and need no shuffle: duplicate rows and null ids are preserved, and identical texts
    get the same score. Empty input produces empty output. Existing ``quality_score`` and ``kept``
    columns are overwritten; all other columns pass through.
    """
    use_small_batches(docs.sparkSession)
    scored = docs.withColumn("quality_score", quality_score(col("text"), model))
    return scored.withColumn("kept", col("quality_score") >= min_score)


def filter_by_quality(
    docs: DataFrame, model: QualityModel, min_score: float = 0.5
) -> DataFrame:
    """Return the rows that ``classify_quality`` would flag as ``kept``, without adding columns."""
    use_small_batches(docs.sparkSession)
    return docs.filter(quality_score(col("text"), model) >= min_score)


def _build_label_matrix(
    profile: TextProfile, labelling_functions: Sequence[LabellingFunction]
) -> np.ndarray:
    return np.column_stack([lf.votes(profile) for lf in labelling_functions])


def _count_vote_patterns(
    docs: DataFrame, labelling_functions: Sequence[LabellingFunction]
) -> tuple[np.ndarray, np.ndarray, int]:
    """Return the distinct vote patterns, the text count for each, and the total word count."""

    def compute_votes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in slice_by_bytes(batch["text"]):
                profile = TextProfile(batch["text"][chunk])
                label_matrix = _build_label_matrix(profile, labelling_functions)
                vote_lists = to_list_array(
                    label_matrix.ravel(),
                    np.full(len(label_matrix), len(labelling_functions)),
                )
                yield pa.record_batch(
                    {"votes": vote_lists, "words": profile.word_counts}
                )

    pattern_stats = sorted(
        docs.select("text")
        .mapInArrow(compute_votes, "votes array<byte>, words long")
        .groupBy("votes")
        .agg(count("*").alias("texts"), F.sum("words").alias("words"))
        .collect()
    )
    vote_patterns = np.array([row.votes for row in pattern_stats]).reshape(
        -1, len(labelling_functions)
    )
    return (
        vote_patterns,
        np.array([row.texts for row in pattern_stats]),
        sum(row.words for row in pattern_stats),
    )


def _extract_features(profile: TextProfile) -> SparseFeatures:
    """Extract hashed words, word shapes and shape bigrams, plus a bias term and repetition ratios.

    Values are square roots of frequencies relative to the text's word count, so each feature
    group has an L2 norm of at most 1 regardless of text length.
    """
    collapsed_shapes = pc.replace_substring_regex(
        profile.outlines, _SHAPE_RUN_PATTERN, r"\1\2\3\4"
    )
    shape_hashes = ~hash_strings(collapsed_shapes)[profile.outline_of_word]
    entries = []
    for hashes in (
        profile.hashes,
        shape_hashes,
        hash_pairs(shape_hashes, profile.previous(shape_hashes)),
    ):
        rows, feature_indices, counts = profile.tally(hashes, FEATURE_BITS)
        entries.append((rows, feature_indices, counts / profile.word_counts[rows]))

    all_rows = np.arange(len(profile.word_counts))
    dense_features = (
        np.ones(len(all_rows)),
        profile.share(profile.stutters()),
        profile.echo_share(),
    )
    entries += [
        (all_rows, np.full(len(all_rows), index), ratios)
        for index, ratios in enumerate(dense_features)
    ]
    rows, feature_indices, ratios = map(np.concatenate, zip(*entries))
    return SparseFeatures(rows, feature_indices, np.sqrt(ratios))


def _fit_scorer(examples: pa.Table) -> np.ndarray:
    """Fit a logistic regression to soft targets using Nesterov accelerated gradient descent."""
    weights = lookahead = np.zeros(2**FEATURE_BITS)
    if not len(examples):
        return weights
    targets = examples["target"].to_numpy()
    rows = parent_indices(list_lengths(examples["slots"]))
    feature_indices = pc.list_flatten(examples["slots"]).to_numpy().astype(np.int64)
    values = pc.list_flatten(examples["values"]).to_numpy()
    features = SparseFeatures(rows, feature_indices, values)

    # The loss curvature is bounded by a quarter of the mean squared norm of the feature vectors.
    step_size = 4 * len(targets) / float(values @ values)
    for step in range(_TRAINING_STEPS):
        errors = (sigmoid(features.times(lookahead, len(targets))) - targets) / len(
            targets
        )
        gradient = (
            np.bincount(feature_indices, errors[rows] * values, len(weights))
            + _L2_PENALTY * lookahead
        )
        weights, prev_weights = lookahead - step_size * gradient, weights
        lookahead = weights + step / (step + 3) * (weights - prev_weights)
    return weights
