"""Turns raw documents into packed training sequences, stage by stage.

Each stage takes ``(spark, docs, root)``, where ``root`` is the folder of the
input tables, and works on what the stage before kept.  All but the last return
the columns of ``docs``.  Rows that a stage has no verdict on stay.
"""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scriptorium.llm import decontaminate, jaccard, packing, quality, toxicity
from scriptorium.session import materialize
from scriptorium.sources.tables import read_table

SEQUENCE = 2048


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that are toxic with a probability under 0.3."""
    model = toxicity.fit(docs, read_table(spark, root, "labels"))
    return toxicity.score(docs, model, into="toxicity_").where("toxicity_ < 0.3").select(*docs.columns)


def drop_poor(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents more likely of good quality than not."""
    model = quality.fit(docs, read_table(spark, root, "labels"))
    return quality.grade(docs, model, into="grade_").where("grade_.reaches[0] >= 0.5").select(*docs.columns)


def drop_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document, that with the smallest id, of each group of near copies."""
    groups = jaccard.similar_groups(docs)
    copies = groups.where("component_id != doc_id").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").dropDuplicates(["doc_id", "text"]).select(*docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without a passage of the benchmark.  Items of a few words are no
    passages: they occur in many clean documents."""
    found = decontaminate.find_overlaps(docs, read_table(spark, root, "benchmark"), into="overlap_")
    passage = F.exists("overlap_.runs", lambda run: run["last"] - run["first"] >= decontaminate.WINDOW)
    return found.where(~passage).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The token ids of each piece of each document (little-endian uint32), and where
    it stands in sequences of 2048 tokens.  The tokenizer's folder is taken from
    TOKENIZER_DIR."""
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    pieces = docs.select("doc_id", F.posexplode(packing.token_pieces("text", file, 0, SEQUENCE)).alias("piece", "own"))
    pieces = materialize(pieces.select("doc_id", "piece", "own.*", F.monotonically_increasing_id().alias("at")))
    # lengths are packed; the ids meet their places afterwards
    places = packing.pack(pieces.select("at", "length"), SEQUENCE).select("at", "sequence_id", "offset")
    return pieces.join(places, "at").drop("at")


STAGES = [
    ("toxicity", drop_toxic),
    ("quality classifier", drop_poor),
    ("n-gram Jaccard join", drop_copies),
    ("benchmark decontamination", drop_contaminated),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the documents of ``root``, each result written before the next."""
    docs = read_table(spark, root, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, root))
    return docs
