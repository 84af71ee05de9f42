"""Hashed text features and labelled samples for the text classifiers."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .textbytes import Words, text_blocks


def row_features(words: Words, grams: list[tuple[int, int]], bits: int) -> tuple[np.ndarray, np.ndarray]:
    """``(row, slot)`` of every n-gram in ``grams`` (size, gap) of a block of
    texts, hashed into 2**bits slots.  Repeats are kept."""
    rows, slots = [], []
    owner = np.repeat(np.arange(len(words.first) - 1), words.counts())
    for size, gap in grams:
        at, hashes = words.ngrams(size, gap)
        rows.append(owner[at])
        slots.append((hashes >> np.uint64(64 - bits)).astype(np.int32))
    return np.concatenate(rows), np.concatenate(slots)


def labelled_sample(docs: DataFrame, labels: DataFrame, id: str, label: str, rows: int, where: Column) -> DataFrame:
    """At most ``rows`` labelled documents, drawn evenly by a hash of the id.

    Only ids and labels take part in the draw, so the broadcast side of the
    join with the texts is bounded by ``rows``.  Ids with several labels take
    the largest; null ids and labels are left out.
    """
    known = labels.where(where).where(F.col(id).isNotNull() & F.col(label).isNotNull())
    known = known.groupBy(F.col(id).alias("id")).agg(F.max(label).alias("label"))
    drawn = known.orderBy(F.xxhash64("id"), "id").limit(rows)
    return docs.join(F.broadcast(drawn), docs[id] == drawn["id"]).select("id", "label", *docs.columns)


def fit_in_task(sample: DataFrame, featurise, fit) -> bytes:
    """Features of the sample's texts (column ``text``) computed where they lie,
    and one task that fits a model to them.

    ``featurise(offsets, data)`` gives an int32 array for each row of a block;
    ``fit(labels, features)`` returns the model as bytes.
    """

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            slots = []
            for _, offsets, data in text_blocks(batch.column("text")):
                slots += [x.tobytes() for x in featurise(offsets, data)]
            columns = [batch.column("id"), batch.column("label").cast(pa.int32()), pa.array(slots, pa.binary())]
            yield pa.record_batch(columns, ["id", "label", "slots"])

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        labels, rows = [], []
        for batch in batches:
            labels += batch.column("label").to_pylist()
            rows += [np.frombuffer(x.as_py(), np.int32) for x in batch.column("slots")]
        yield pa.record_batch([pa.array([fit(np.array(labels, np.int64), rows)], pa.binary())], ["model"])

    rows = sample.select(F.col("id").cast("bigint").alias("id"), "label", "text")
    slots = rows.mapInArrow(spread, "id bigint, label int, slots binary")
    ordered = slots.repartition(1).sortWithinPartitions(F.xxhash64(F.lit(1), "id"), "id", "slots")
    model = ordered.mapInArrow(learn, "model binary").first()
    return bytes(model["model"]) if model else fit(np.zeros(0, np.int64), [])
