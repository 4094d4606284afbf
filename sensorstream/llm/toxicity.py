"""Toxicity scores from a sparse logistic regression trained with FTRL-proximal.

A text is read as the set of its words, word pairs and pairs with one word left
out between them, each hashed to one of ``DIMENSIONS`` coordinates.  FTRL-proximal
gives every coordinate its own learning rate and keeps at exactly zero those that
the L1 penalty outweighs, so the model is small and its size is bounded by the
number of coordinates.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorstream.llm.words import LETTERS_AND_DIGITS, by_text, mix, seeds, word_hashes

DIMENSION_BITS = 20
DIMENSIONS = 1 << DIMENSION_BITS
# Coordinate that every text has.
BIAS = 0

# Learning rate and its smoothing, L1 and L2 penalty, passes over the rows.
ALPHA, BETA, L1, L2, EPOCHS = 3.0, 1.0, 6.0, 0.0, 6
# The model is fitted in one task, on at most so many labelled documents, chosen by a hash of their id.
MOST_TRAINING_ROWS = 20_000

_FACTORS = seeds(4, 5_000) | np.uint64(1)


def train_toxicity(documents: DataFrame, labels: DataFrame, most_rows: int = MOST_TRAINING_ROWS) -> DataFrame:
    """Learn weights from labelled documents.

    ``documents`` has ``doc_id`` and ``text``, ``labels`` has ``doc_id`` and
    ``toxic`` (1 or 0); rows with a null in ``doc_id`` or ``toxic`` teach nothing,
    null texts count as empty.  Returns ``feature, weight`` for the coordinates
    whose weight is not zero; without labelled rows there are none.
    """
    chosen = labels.where("doc_id is not null and toxic is not null").select("doc_id", F.col("toxic").cast("double").alias("toxic"))
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(most_rows)
    rows = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    rows = rows.select("toxic", "text", F.xxhash64("doc_id", F.lit("order")).alias("position"))
    return rows.groupBy().applyInArrow(_learn, "feature int, weight double")


def score_toxicity(documents: DataFrame, weights: DataFrame) -> DataFrame:
    """Score every document: ``doc_id`` and ``score`` from 0 to 1, likelier toxic if higher.

    Returns a row per row of ``documents``.  Null and empty texts get the score
    that the model gives a text without words.
    """
    dense = np.zeros(DIMENSIONS)
    model = weights.toArrow()  # at most one row per coordinate
    dense[model.column("feature").to_numpy()] = model.column("weight").to_numpy()
    shared = documents.sparkSession.sparkContext.broadcast(dense)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weight = shared.value
        for part, texts in by_text(batches, "text"):
            text, feature = _features(texts, weight != 0)
            total = weight[BIAS] + np.bincount(text, weight[feature], minlength=len(texts))
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(_probability(total))], ["doc_id", "score"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(score, f"doc_id {kind}, score double")


def _features(texts: pa.Array, wanted: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """The distinct coordinates of each text, as text numbers and coordinates in order."""
    words, begin = word_hashes(texts, LETTERS_AND_DIGITS)
    owner = np.repeat(np.arange(len(texts)), np.diff(begin))
    found = [(owner, words)]
    for gap, first, second in ((1, 0, 1), (2, 2, 3)):
        together = owner[gap:] == owner[:-gap]
        found.append((owner[gap:][together], (words[:-gap] * _FACTORS[first] + words[gap:] * _FACTORS[second])[together]))
    keys = []
    for text, hashed in found:
        feature = (mix(hashed) >> np.uint64(64 - DIMENSION_BITS)).astype(np.int64)
        keep = feature != BIAS
        if wanted is not None:
            keep &= wanted[feature]
        keys.append(text[keep] * DIMENSIONS + feature[keep])
    keys = np.unique(np.concatenate(keys))
    return keys >> DIMENSION_BITS, keys & (DIMENSIONS - 1)


def _probability(total: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def _learn(rows: pa.Table) -> pa.Table:
    """Run FTRL-proximal over the rows in a fixed random order."""
    rows = rows.sort_by([("position", "ascending"), ("toxic", "ascending"), ("text", "ascending")])
    toxic = rows.column("toxic").to_numpy()
    examples = []
    for part, texts in by_text(iter(rows.select(["text"]).to_batches()), "text"):
        text, feature = _features(texts)
        cuts = np.searchsorted(text, np.arange(1, len(texts)))
        examples += [np.append(x, BIAS).astype(np.int32) for x in np.split(feature, cuts)]
    gradients, squares = np.zeros(DIMENSIONS), np.zeros(DIMENSIONS)
    for _ in range(EPOCHS):
        for feature, label in zip(examples, toxic):
            z, n = gradients[feature], squares[feature]
            weight = _weights(z, n)
            error = _probability(weight.sum()) - label
            root, grown = np.sqrt(n), n + error * error
            gradients[feature] = z + error - (np.sqrt(grown) - root) / ALPHA * weight
            squares[feature] = grown
    weight = _weights(gradients, squares)
    feature = np.flatnonzero(weight)
    return pa.table({"feature": pa.array(feature.astype(np.int32)), "weight": pa.array(weight[feature])})


def _weights(gradients: np.ndarray, squares: np.ndarray) -> np.ndarray:
    shrunk = np.sign(gradients) * np.maximum(np.abs(gradients) - L1, 0)
    return -shrunk / ((BETA + np.sqrt(squares)) / ALPHA + L2)
