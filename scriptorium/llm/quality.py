"""Quality grades from an ordinal cumulative-link regression.

One weight vector over hashed text features gives each text a position on a
line, and ordered thresholds cut the line into grades (the proportional odds
model).  A text's expected grade and the probability of reaching a given grade
follow from its position.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .features import fit_in_task, labelled_sample
from .textbytes import WordFinder, Words, mix, not_white, text_blocks

BITS = 18
SAMPLE_ROWS = 20_000
#: Upper ends of the shares of a text's words at which a feature changes slot.
SHARES = np.array([0.02, 0.1, 0.4])


def style_features(words: Words, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``(row, slot)`` of the features of a block, each once per row.

    They describe form, not topic: how words end (the last two bytes), whether
    a word repeats the one before, and the magnitude of the word count.  A
    feature has a slot for each range of its share of the words.
    """
    counts = words.counts()
    owner = np.repeat(np.arange(len(counts)), counts)
    last = data[words.ends - 1].astype(np.uint64)
    before = data[np.maximum(words.ends - 2, words.starts)].astype(np.uint64)
    again = np.flatnonzero((words.hashes[1:] == words.hashes[:-1]) & (owner[1:] == owner[:-1])) + 1
    rows = np.concatenate([owner, owner[again]]).astype(np.int64)
    kinds = np.concatenate([before << np.uint64(8) | last, np.full(len(again), 1 << 16, np.uint64)]).astype(np.int64)
    pairs, number = np.unique(rows << 20 | kinds, return_counts=True)
    rows, kinds = pairs >> 20, pairs & (1 << 20) - 1
    level = np.searchsorted(SHARES, number / counts[rows], "right")
    size = np.ceil(np.log2(counts + 1)).astype(np.int64)
    rows = np.concatenate([rows, np.arange(len(counts))])
    kinds = np.concatenate([kinds << 2 | level, (1 << 22) + size]).astype(np.uint64)
    return rows, (mix(kinds + np.uint64(1)) >> np.uint64(64 - BITS)).astype(np.int32)


def _above(x):
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def cumulative_link(grades: np.ndarray, rows: list[np.ndarray], levels: int, rate: float = 0.3, l2: float = 1e-4,
                    epochs: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Weights and ordered thresholds for ``grades`` 0 to ``levels`` - 1, by
    stochastic gradient steps with a rate for each coordinate."""
    weights, past = np.zeros(1 << BITS), np.full(1 << BITS, 1e-2)
    below = np.cumsum(np.bincount(grades, minlength=levels) + 1.0)
    cuts = np.log(below[:-1] / (below[-1] - below[:-1]))
    cut_past = np.ones(levels - 1)
    for _ in range(epochs):
        for grade, slots in zip(grades.tolist(), rows, strict=True):
            place = weights[slots].sum()
            upper = _above(cuts[grade] - place) if grade < levels - 1 else 1.0
            lower = _above(cuts[grade - 1] - place) if grade else 0.0
            slope = (1 - upper - lower) + l2 * weights[slots]
            past[slots] += slope * slope
            weights[slots] -= rate * slope / np.sqrt(past[slots])
            step, share = np.zeros(levels - 1), max(upper - lower, 1e-6)
            if grade < levels - 1:
                step[grade] = -upper * (1 - upper) / share
            if grade:
                step[grade - 1] = lower * (1 - lower) / share
            cut_past += step * step
            cuts = np.maximum.accumulate(cuts - rate * step / np.sqrt(cut_past))
    return weights.astype(np.float32), cuts.astype(np.float32)


@dataclass
class GradeModel:
    """Feature weights and the thresholds between neighbouring grades."""

    weights: np.ndarray
    cuts: np.ndarray


def fit(docs: DataFrame, labels: DataFrame, levels: int = 2, text: str = "text", id: str = "doc_id",
        label: str = "quality", where: Column | None = None, sample_rows: int = SAMPLE_ROWS) -> GradeModel:
    """Fit grades 0 to ``levels`` - 1 on at most ``sample_rows`` of the labelled
    documents that ``where`` (a condition on ``labels``) admits.  Grades
    outside the range count as the nearest inside."""

    def featurise(offsets, data):
        words = WordFinder(not_white()).find(offsets, data)
        row, slot = style_features(words, data)
        order = np.argsort(row, kind="stable")
        return np.split(slot[order], np.searchsorted(row[order], np.arange(1, len(offsets) - 1)))

    def learn(grades, rows):
        weights, cuts = cumulative_link(np.clip(grades, 0, levels - 1), rows, levels)
        return cuts.tobytes() + weights.tobytes()

    texts = docs.select(F.col(id).alias("doc"), F.col(text).alias("text"))
    sample = labelled_sample(texts, labels.withColumnRenamed(id, "doc"), "doc", label, sample_rows,
                             F.lit(True) if where is None else where)
    model = np.frombuffer(fit_in_task(sample, featurise, learn), np.float32)
    return GradeModel(model[levels - 1 :], model[: levels - 1])


def grade(docs: DataFrame, model: GradeModel, text: str = "text", into: str = "grade") -> DataFrame:
    """Add ``into``, a struct of ``expected`` (the expected grade) and
    ``reaches``, the probabilities of grade 1 or more, 2 or more, and so on.
    Null and empty texts are graded as texts of no words."""
    shared = docs.sparkSession.sparkContext.broadcast((model.weights, model.cuts))

    @F.arrow_udf("expected double, reaches array<double>")
    def judge(texts: pa.Array) -> pa.Array:
        weights, cuts = shared.value
        finder, place = WordFinder(not_white()), np.zeros(len(texts))
        for first, offsets, data in text_blocks(texts):
            rows, slots = style_features(finder.find(offsets, data), data)
            place[first : first + len(offsets) - 1] = np.bincount(rows, weights[slots], len(offsets) - 1)
        reaches = _above(place[:, None] - cuts[None, :].astype(float))
        ends = pa.array(np.arange(len(texts) + 1) * len(cuts), pa.int32())
        tails = pa.ListArray.from_arrays(ends, pa.array(reaches.ravel()))
        return pa.StructArray.from_arrays([pa.array(reaches.sum(axis=1)), tails], ["expected", "reaches"])

    return docs.withColumn(into, judge(F.col(text)))
