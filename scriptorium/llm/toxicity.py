"""Toxicity scores from a sparse logistic regression.

The model sees hashed words, word pairs and pairs with one word between.  It is
fitted with the FTRL-proximal method (McMahan et al., 2013): each coordinate
has its own learning rate, and the L1 term holds the weight of every feature
without steady evidence at exactly zero.  The few weights left are broadcast,
and documents are scored in place.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .features import fit_in_task, labelled_sample, row_features
from .textbytes import WordFinder, letters_and_digits, text_blocks

BITS = 20
#: Words, neighbouring pairs, and pairs that skip a word, as (size, gap).
GRAMS = [(1, 1), (2, 1), (2, 2)]
#: Most labelled documents that the fit takes.
SAMPLE_ROWS = 20_000


def ftrl(labels: np.ndarray, rows: list[np.ndarray], alpha: float = 1.0, beta: float = 1.0, l1: float = 4.0,
         l2: float = 0.1, epochs: int = 3) -> tuple[np.ndarray, float]:
    """Weights (one per slot) and intercept of the regression of ``labels`` on
    the presence of features."""
    z, n = np.zeros(1 << BITS), np.zeros(1 << BITS)
    share = min(max(labels.mean(), 1e-3), 1 - 1e-3) if len(labels) else 0.5
    bias, seen = float(np.log(share / (1 - share))), 1.0
    for _ in range(epochs):
        for label, slots in zip(labels.tolist(), rows, strict=True):
            own, past = z[slots], n[slots]
            root = np.sqrt(past)
            weight = np.where(np.abs(own) > l1, (np.sign(own) * l1 - own) / ((beta + root) / alpha + l2), 0.0)
            gradient = 1 / (1 + np.exp(-np.clip(bias + weight.sum(), -30, 30))) - label
            square = gradient * gradient
            z[slots] = own + gradient - (np.sqrt(past + square) - root) / alpha * weight
            n[slots] = past + square
            seen += square
            bias -= alpha * gradient / np.sqrt(seen)
    weights = np.where(np.abs(z) > l1, (np.sign(z) * l1 - z) / ((beta + np.sqrt(n)) / alpha + l2), 0.0)
    return weights.astype(np.float32), bias


def fit(docs: DataFrame, labels: DataFrame, text: str = "text", id: str = "doc_id", label: str = "toxic",
        where: Column | None = None, sample_rows: int = SAMPLE_ROWS) -> tuple[np.ndarray, float]:
    """Fit the model to at most ``sample_rows`` of the labelled documents that
    ``where`` (a condition on ``labels``) admits.  Without any labelled
    document every score is 0.5."""

    def featurise(offsets, data):
        words = WordFinder(letters_and_digits()).find(offsets, data)
        row, slot = row_features(words, GRAMS, BITS)
        order = np.argsort(row, kind="stable")
        parts = np.split(slot[order], np.searchsorted(row[order], np.arange(1, len(offsets) - 1)))
        return [np.unique(x) for x in parts]

    def learn(targets, rows):
        weights, bias = ftrl(targets, rows)
        return np.float32(bias).tobytes() + weights.tobytes()

    texts = docs.select(F.col(id).alias("doc"), F.col(text).alias("text"))
    sample = labelled_sample(texts, labels.withColumnRenamed(id, "doc"), "doc", label, sample_rows,
                             F.lit(True) if where is None else where)
    model = np.frombuffer(fit_in_task(sample, featurise, learn), np.float32)
    return model[1:], float(model[0])


def score(docs: DataFrame, model: tuple[np.ndarray, float], text: str = "text", into: str = "toxicity") -> DataFrame:
    """Add ``into``, the probability that a text is toxic.  Null and empty texts
    get the probability of a text without any known feature."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def judge(texts: pa.Array) -> pa.Array:
        weights, bias = shared.value
        finder, out = WordFinder(letters_and_digits()), np.full(len(texts), bias)
        for first, offsets, data in text_blocks(texts):
            row, slot = row_features(finder.find(offsets, data), GRAMS, BITS)
            used = np.flatnonzero(weights[slot])
            pairs = np.unique(row[used].astype(np.int64) << BITS | slot[used])
            np.add.at(out, first + (pairs >> BITS), weights[pairs & (1 << BITS) - 1])
        return pa.array(1 / (1 + np.exp(-np.clip(out, -30, 30))))

    return docs.withColumn(into, judge(F.col(text)))
