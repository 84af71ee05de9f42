"""Formats conversations as a prefix tree of tokens.

Conversations that begin with the same turns share those turns: each is emitted
once, in depth-first order.  A turn carries its position ids and the token
ranges of its ancestors, which is all that it may attend to besides itself.

A turn is written ``<|turn|>role``, a line break, the text, ``<|end|>`` and a line
break.  Inside roles and texts a backslash is doubled and ``<|`` becomes
``<\\|``, so control strings in the data stay data and can be read back.
"""

import re
from collections.abc import Iterator
from hashlib import blake2b, sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import materialize
from .ordering import running_total
from .tokens import encoder

_TURN = re.compile(r"<\|turn\|>(.*?)\n(.*?)<\|end\|>\n", re.DOTALL)


def escape(text: str) -> str:
    return text.replace("\\", "\\\\").replace("<|", "<\\|")


def unescape(text: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], text, flags=re.DOTALL)


def _turns(rows: DataFrame, tokenizer: str) -> DataFrame:
    """One row per turn, in order within each conversation.  ``node`` stands for
    the turn and all before it, ``position`` for the tokens before it."""
    schema = (
        "conv bigint, depth bigint, node binary, position bigint, size bigint, ids binary, loss_from int, loss_to int"
    )

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, conv, chain, depth, position = encoder(tokenizer), None, b"", 0, 0
        for batch in batches:
            convs, _, roles, texts = (c.to_pylist() for c in batch.columns)
            parts = []
            for role, text in zip(roles, texts, strict=True):
                name = escape(role or "").replace("\n", "\\n")
                parts += [f"<|turn|>{name}\n", escape(text or ""), "<|end|>\n"]
            ids = [own[a:b] for _, ends, own in tokens.blocks(pa.array(parts, pa.string()))
                   for a, b in zip(ends.tolist(), ends.tolist()[1:], strict=False)]
            out = []
            for k, (own, role) in enumerate(zip(convs, roles, strict=True)):
                if own != conv:
                    conv, chain, depth, position = own, b"", 0, 0
                head, body, tail = ids[3 * k : 3 * k + 3]
                name = parts[3 * k].encode()
                chain = blake2b(chain + name + parts[3 * k + 1].encode(), digest_size=16).digest()
                size = len(head) + len(body) + len(tail)
                loss = (len(head), len(head) + len(body)) if role == "assistant" else (0, 0)
                out.append((conv, depth, chain, position, size, np.concatenate([head, body, tail]).tobytes(), *loss))
                depth, position = depth + 1, position + size
            kinds = [pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.binary(), pa.int32(), pa.int32()]
            columns = list(zip(*out, strict=True)) or [()] * len(kinds)
            yield pa.record_batch(
                [pa.array(c, t) for c, t in zip(columns, kinds, strict=True)], [x.split()[0] for x in schema.split(", ")]
            )

    ordered = rows.repartition("conv").sortWithinPartitions("conv", "turn", "role", "text")
    return ordered.mapInArrow(encode, schema)


def format_tree(conversations: DataFrame, tokenizer: str, conv: str = "conv_id", turn: str = "turn",
                role: str = "role", text: str = "text") -> tuple[DataFrame, DataFrame]:
    """``(tree, members)`` of all conversations.

    ``tree`` has a row per distinct turn in context: ``start`` (its place in the
    depth-first token order), ``position`` (its first position id), ``ids``
    (little-endian uint32), ``loss_from`` and ``loss_to`` (the tokens to learn,
    the text of assistant turns), ``ancestors`` (ranges ``start`` to ``stop`` of
    the tokens before it in its conversations) and ``owner``, the smallest
    conversation that holds it.  ``members`` lists for each conversation the
    ``runs`` of its tokens: owner, first position and number of tokens.

    Turns are ordered by ``turn``, then role and text.  Null roles and texts
    count as empty.  Rows without a conversation id belong to none and are left
    out.
    """
    rows = conversations.where(F.col(conv).isNotNull()).select(
        F.col(conv).cast("bigint").alias("conv"), F.col(turn).alias("turn"), F.col(role).alias("role"), F.col(text).alias("text")
    )
    turns = materialize(_turns(rows, tokenizer))
    owners = turns.groupBy("node").agg(F.min("conv").alias("owner"))
    owned = materialize(turns.drop("ids").join(owners, "node"))
    # owners never decrease along a conversation, so each has one run in it
    runs = owned.groupBy("conv", "owner").agg(
        F.min("depth").alias("depth"), F.min("position").alias("position"), F.sum("size").alias("size")
    )
    members = materialize(runs.groupBy("conv").agg(
        F.sort_array(F.collect_list(F.struct("position", "owner", "size", "depth"))).alias("runs")
    ))
    last = F.element_at("runs", -1)
    # after a segment come the branches off it, the deepest first
    order = F.transform("runs", lambda r: F.struct((-r["depth"]).alias("d"), r["owner"].alias("o")))
    segments = members.where(last["owner"] == F.col("conv")).select(
        F.col("conv").alias("owner"), order.alias("order"), last["size"].alias("length"),
        last["position"].alias("from"), "runs",
    )
    placed = materialize(running_total(segments, ["order"], "begin", "length").drop("order"))
    above = placed.select("owner", F.explode("runs").alias("run")).where("run.owner != owner")
    begins = placed.select(F.col("owner").alias("up"), "begin")
    above = above.join(begins, above["run.owner"] == begins["up"]).groupBy("owner").agg(
        F.sort_array(F.collect_list(F.struct(
            F.col("begin").alias("start"), (F.col("begin") + F.col("run.size")).alias("stop")
        ))).alias("above")
    )
    own = turns.select("conv", "node", "ids", "position", "loss_from", "loss_to").join(
        owners.withColumnRenamed("node", "same"), (F.col("node") == F.col("same")) & (F.col("conv") == F.col("owner"))
    )
    start = F.col("begin") + F.col("position") - F.col("from")
    before = F.when(start > F.col("begin"), F.array(F.struct(F.col("begin").alias("start"), start.alias("stop"))))
    none = F.expr("cast(array() as array<struct<start: bigint, stop: bigint>>)")
    tree = own.join(placed.drop("runs"), "owner").join(above, "owner", "left").select(
        start.alias("start"), "position", "ids", "loss_from", "loss_to",
        F.concat(F.coalesce("above", none), F.coalesce(before, none)).alias("ancestors"), "owner",
    )
    return materialize(tree), members


def read_back(tree: DataFrame, members: DataFrame, tokenizer: str) -> DataFrame:
    """Digests of every conversation, decoded from the tree: ``n_turns``;
    ``turns_sha256`` of role, line break, text, line break per turn; number of
    characters and digest of the text to learn; and length as formatted."""
    schema = (
        "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint"
    )

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decode, conv, state = encoder(tokenizer).tokenizer.decode_batch, None, None

        def done() -> list:
            return [conv, state[0], state[1].hexdigest(), state[2], state[3].hexdigest(), state[4]]

        names = [x.split()[0] for x in schema.split(", ")]
        for batch in batches:
            out = []
            ids = [np.frombuffer(x.as_py(), np.uint32) for x in batch.column("ids")]
            spans = zip(batch.column("loss_from").to_pylist(), batch.column("loss_to").to_pylist(), strict=True)
            whole = decode([x.tolist() for x in ids], skip_special_tokens=False)
            learned = decode([x[a:b].tolist() for x, (a, b) in zip(ids, spans, strict=True)], skip_special_tokens=False)
            for own, text, loss in zip(batch.column("conv").to_pylist(), whole, learned, strict=True):
                if own != conv:
                    if state:
                        out.append(done())
                    conv, state = own, [0, sha256(), 0, sha256(), 0]
                for role, body in _TURN.findall(text):
                    state[0] += 1
                    state[1].update(f"{unescape(role)}\n{unescape(body)}\n".encode())
                loss = unescape(loss)
                state[2] += len(loss)
                state[3].update(loss.encode())
                state[4] += len(text)
            if out:
                yield pa.record_batch([pa.array(c) for c in zip(*out, strict=True)], names)
        if state:
            yield pa.record_batch([pa.array([x]) for x in done()], names)

    runs = members.select("conv", F.explode("runs").alias("run")).select(
        "conv", F.col("run.owner").alias("of"), F.col("run.position").alias("low"), F.expr("run.position + run.size").alias("high")
    )
    parts = runs.join(tree, (F.col("of") == F.col("owner")) & (F.col("position") >= F.col("low")) & (F.col("position") < F.col("high")))
    parts = parts.select("conv", "position", "ids", "loss_from", "loss_to")
    return parts.repartition("conv").sortWithinPartitions("conv", "position").mapInArrow(digest, schema)
