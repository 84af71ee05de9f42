"""Draws the documents that look most like a target collection.

Data selection by importance resampling (Xie et al., 2023): word n-grams are
hashed into a fixed number of buckets, and each bucket's gain is the log ratio of
its share in the target to its share in all documents.  A document's weight is
the mean gain of its n-grams.  Gumbel noise is added before the highest scores
are taken, which draws without replacement in proportion to the weights.

Words come from a splitting rule of the tokenizers library, with their places in
the text.  Each pair of places a few words apart spans one n-gram.
"""

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import materialize
from .ordering import running_total

#: What stands between words: ASCII other than digits and lower-case letters.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Characters of a text that are split into words at once.
PART = 1 << 20


def _parts(text: str) -> Iterator[str]:
    """The text in parts of bounded length that end between words, if it has any ends."""
    low = 0
    while low < len(text):
        high = min(low + PART, len(text))
        while high < len(text) and ("a" <= text[high] <= "z" or "0" <= text[high] <= "9" or text[high] >= "\x80"):
            high += 1
        yield text[low:high]
        low = high


def _features(docs: DataFrame, text: str, most: int, buckets: int, keep: list[Column]) -> DataFrame:
    """``keep`` with ``n_words`` and ``buckets_``, the bucket of every run of 1 to
    ``most`` words, as little-endian uint32."""

    @F.arrow_udf("n_words bigint, buckets binary")
    def split(texts: pa.Array) -> pa.Array:
        from tokenizers import Regex, pre_tokenizers

        rule = pre_tokenizers.Split(Regex(BETWEEN_WORDS), "removed")
        numbers, out = [], []
        for value in texts:
            body = (value.as_py() or "").encode().lower().decode()
            words, found, last = 0, [], b""
            for part in _parts(body):
                places = rule.pre_tokenize_str(part)
                words += len(places)
                if most == 1:
                    found.append(np.array([zlib.crc32(w.encode()) for w, _ in places], np.uint32))
                    continue
                # words joined by one space, after the last ones of the part before
                own = [*last.split(), *(w.encode() for w, _ in places)]
                old, line = len(last.split()), b" ".join(own)
                stops = np.cumsum([len(w) + 1 for w in own]).tolist()
                starts = [0, *stops]
                for size in range(1, most + 1):
                    spans = range(max(old - size + 1, 0), len(own) - size + 1)
                    found.append(np.array([zlib.crc32(line[starts[k] : stops[k + size - 1] - 1]) for k in spans], np.uint32))
                last = b" ".join(own[1 - most :])
            numbers.append(words)
            out.append((np.concatenate(found) % np.uint32(buckets)).tobytes() if found else b"")
        return pa.StructArray.from_arrays([pa.array(numbers, pa.int64()), pa.array(out, pa.binary())], ["n_words", "buckets"])

    return docs.select(*keep, split(F.col(text)).alias("own_")).select("*", "own_.*").drop("own_")


def _histogram(features: DataFrame, buckets: int) -> np.ndarray:
    """How many n-grams fall into each bucket: one row per bucket and task is shuffled."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for own in batch.column(0):
                total += np.bincount(np.frombuffer(own.as_buffer(), np.uint32), minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.record_batch([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    rows = features.select("buckets").mapInArrow(count, "bucket bigint, n bigint")
    total = np.zeros(buckets, np.int64)
    for r in rows.groupBy("bucket").agg(F.sum("n").alias("n")).collect():  # at most one row per bucket
        total[r.bucket] = r.n
    return total


def bucket_gains(all_: np.ndarray, target: np.ndarray) -> np.ndarray:
    """1000 times the log of each bucket's share of the target over its share of
    all, with one more n-gram in every bucket, rounded down."""
    n = len(all_)
    ratio = (target + 1.0) * (all_.sum() + n) / ((all_ + 1.0) * (target.sum() + n))
    return np.floor(1000 * np.log(ratio)).astype(np.int64)


def resample(docs: DataFrame, target: DataFrame, share: float = 10, id: str = "doc_id", text: str = "text",
             target_text: str = "text", ngram: int = 1, buckets: int = 10_000, least_words: int = 20,
             seed: int = 2024) -> DataFrame:
    """Draw ``share`` per cent of the documents, those most like ``target``.

    Returns a row per document: its id, ``n_features`` (n-grams of 1 to ``ngram``
    words), ``weight`` (mean gain of these in thousandths, rounded down), ``score``
    (weight plus noise drawn from ``seed`` and the id) and ``rank``, from 1 for the
    highest score, null for those not drawn.  Ties go to the smaller id.

    Only documents of ``least_words`` words take part in the draw.  A null or empty
    text has no words and weight 0.  Documents without an id come last among equals.
    All documents and the whole target count for the gains.
    """
    known = materialize(_features(docs, text, ngram, buckets, [F.col(id).alias("id_")]))
    gains = docs.sparkSession.sparkContext.broadcast(
        bucket_gains(_histogram(known, buckets), _histogram(_features(target, target_text, ngram, buckets, []), buckets))
    )

    @F.arrow_udf("n_features bigint, weight bigint")
    def weigh(features: pa.Array) -> pa.Array:
        own = [np.frombuffer(x.as_buffer(), np.uint32) for x in features]
        weights = [int(gains.value[x].sum()) // len(x) if len(x) else 0 for x in own]
        return pa.StructArray.from_arrays([pa.array([len(x) for x in own], pa.int64()), pa.array(weights, pa.int64())], ["n_features", "weight"])

    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id_").cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    rows = known.select("id_", (F.col("n_words") >= least_words).alias("open_"), weigh("buckets").alias("own_"))
    rows = rows.select("id_", "open_", "own_.*", F.floor(-1000 * F.log(-F.log(uniform))).alias("noise_"))
    rows = materialize(rows.withColumn("score", F.col("weight") + F.col("noise_")).drop("noise_"))
    drawn = int(rows.where("open_").count() * share // 100)
    order = [F.desc("open_"), F.desc("score"), F.asc_nulls_last("id_")]
    place = F.col("place_") + 1
    return running_total(rows, order, "place_").select(
        F.col("id_").alias(id), "n_features", "weight", "score", F.when(place <= drawn, place).alias("rank")
    )
