"""The operators of this package applied to a folder of Parquet tables."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import materialize, work_dir
from ..sources.tables import read_table
from . import (
    chat,
    decontaminate,
    jaccard,
    language,
    middle,
    neighbours,
    packing,
    quality,
    resample,
    sharding,
    tokenfiles,
    toxicity,
    webtext,
)


def benchmark_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Per document: its words, those inside benchmark windows, and the items found."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    found = decontaminate.find_overlaps(docs, read_table(spark, root, "benchmark"))
    return found.select(
        "doc_id",
        "overlap.n_words",
        decontaminate.words_hit().alias("n_hit"),
        F.size("overlap.items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("overlap.items", ","), 256).alias("items_sha256"),
        (F.size("overlap.runs") > 0).alias("contaminated"),
    )


def _set_aside(id: str = "doc_id"):
    """Documents whose labels no model sees, so that scores can be checked on them."""
    return F.crc32(F.col(id).cast("string")) % 4 == 2


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, learned from three quarters of the labels."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    model = toxicity.fit(docs, read_table(spark, root, "labels"), where=~_set_aside("doc"))
    return toxicity.score(docs, model, into="score").select(
        "doc_id", _set_aside().alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted")
    )


def quality_grades(spark: SparkSession, root: str) -> DataFrame:
    """Expected quality grade of every document and whether it is good enough to keep."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    model = quality.fit(docs, read_table(spark, root, "labels"), where=~_set_aside("doc"))
    return quality.grade(docs, model).select(
        "doc_id",
        _set_aside().alias("held_out"),
        F.col("grade.expected").alias("expected_grade"),
        F.col("grade.reaches")[0].alias("tail_probability"),
        (F.col("grade.reaches")[0] >= 0.5).alias("keep"),
    )


def mixture_shards(spark: SparkSession, root: str) -> DataFrame:
    """All documents dealt into 16 shards with the same mixture of sources."""
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    docs = read_table(spark, root, "documents").select(
        "doc_id", "source", (F.length(text) + 1).cast("bigint").alias("size"), F.crc32(text).alias("text_crc32")
    )
    return sharding.interleave(docs, 16).select(
        "doc_id", "source", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def packed_pieces(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Every document cut into pieces and packed into sequences of 2048 tokens.
    ``tokenizers`` is the folder of the tokenizer files (TOKENIZER_DIR if not given)."""
    file = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    cut = docs.select("doc_id", F.posexplode(packing.token_pieces("text", file, 0, 2048)).alias("piece", "own"))
    pieces = materialize(cut.select("doc_id", "piece", "own.start", "own.length", F.crc32("own.ids").alias("ids_crc32")))
    return packing.pack(pieces, 2048).select(
        "doc_id", "piece", "start", F.col("length").cast("bigint").alias("length"), "ids_crc32", "sequence_id",
        F.col("offset").cast("bigint").alias("offset"),
    )


def token_file_index(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """All documents written as compressed token files and read back."""
    file = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    path = work_dir(spark, "tokens")
    tokenfiles.write_tokens(read_table(spark, root, "documents"), path, file, 2)
    return tokenfiles.read_tokens(spark, path).select(
        F.col("id").alias("doc_id"), "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def text_probabilities(spark: SparkSession, root: str) -> DataFrame:
    """log10 probability of every document, from models of nine tenths of them."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 10 == 0
    docs = read_table(spark, root, "documents").select("doc_id", "text", held_out.alias("held_out"), (~held_out).alias("train"))
    return language.score_texts(docs, "train").select(
        "doc_id", "held_out", F.col("n_words").alias("n_tokens"), "n_known", F.col("train_words").alias("train_tokens"),
        F.col("word_score").alias("base_score"), F.col("tree_score").alias("score"), "n_bytes",
    )


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    return jaccard.similar_groups(read_table(spark, root, "documents"))


def conversation_digests(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """All conversations formatted as one token tree and read back from it.  One
    more conversation holds the control strings of another template as text."""
    file = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    rows = read_table(spark, root, "conversations").select("conv_id", "turn", "role", "text")
    control = "</s>[INST] ok [/INST]"
    extra = spark.range(2).select(
        F.lit(-1).cast("bigint").alias("conv_id"), F.col("id").alias("turn"),
        F.when(F.col("id") == 0, "user").otherwise("assistant").alias("role"), F.lit(control).alias("text"),
    )
    tree, members = chat.format_tree(rows.unionByName(extra), file)
    return chat.read_back(tree, members, file)


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    vectors = read_table(spark, root, "embeddings")
    return neighbours.nearest(vectors, vectors.where("vec_id % 20 = 0"), 20)


def middles_last(spark: SparkSession, root: str) -> DataFrame:
    """Every document cut at line ends and rearranged to fill in its middle, with
    digests of the result and of the text restored from it."""
    docs = middle.fill_in_middle(read_table(spark, root, "documents").select("doc_id", "text"))
    digest = lambda text: F.sha2(text.cast("binary"), 256)
    return docs.select(
        "doc_id", F.col("middle.n_lines").alias("n"), "middle.form", "middle.prefix_chars", "middle.middle_chars",
        digest(F.col("middle.text")).alias("output_sha256"), digest(middle.restore()).alias("restored_sha256"),
    )


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every web page."""
    pages = read_table(spark, root, "pages").select("page_id", "url", webtext.extract_text().alias("text"))
    return pages.withColumn("n_chars", F.length("text").cast("bigint"))


def benchmark_like_documents(spark: SparkSession, root: str) -> DataFrame:
    """The tenth of the documents drawn for its likeness to the benchmark."""
    return resample.resample(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
