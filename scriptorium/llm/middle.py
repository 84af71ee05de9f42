"""Rearranges documents for fill-in-the-middle training, and undoes it.

A document is cut at two line ends into prefix, middle and suffix, and the
middle moves to the end.  The cuts are drawn among the lines of the document, so
its lines must be counted first.  A rolling hash of the text decides where chunks
end: equal passages fall into equal chunks wherever they stand.  A worker counts
the lines and characters of each distinct chunk once and finds the counts of
repeated ones by their content.  Running sums of these counts give the size of
the document and the chunk that holds a cut, the only one searched for it.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .textbytes import mix, text_blocks
from .worker import shared

#: Marks before prefix, suffix and middle.
MARKERS = ("<P>", "<S>", "<M>")
#: A chunk ends where this many low bits of the hash are zero: every 512 bytes on average.
BITS = 9
#: Bytes of chunks that a worker remembers before it starts afresh.
REMEMBERED = 64 << 20


def chunk_ends(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Where chunks end, in order: by the hash of the 16 bytes before, never inside a
    character, and at each of ``starts``, the places where texts begin."""
    values = mix(np.arange(1, 257, dtype=np.uint64)).astype(np.uint32)
    hashes = values[data]
    for reach in (1, 2, 4, 8):  # hashes of twice as many bytes each time
        hashes[reach:] += hashes[:-reach] * np.uint32(pow(0x9E3779B1, reach, 1 << 32))
    ends = np.zeros(len(data) + 1, bool)
    ends[1:] = hashes >> np.uint32(32 - BITS) == 0
    ends[:-1] &= data & 0xC0 != 0x80
    ends[starts], ends[0], ends[len(data)] = True, False, len(data) > 0
    return np.flatnonzero(ends)


class ChunkCounts:
    """Line ends and characters of chunks, remembered by content."""

    def __init__(self):
        self.known: dict[bytes, tuple[int, int]] = {}
        self.size = 0

    def count(self, chunk: bytes) -> tuple[int, int]:
        found = self.known.get(chunk)
        if found is None:
            self.size += len(chunk)
            if self.size > REMEMBERED:
                self.known, self.size = {}, len(chunk)
            found = self.known[chunk] = chunk.count(b"\n"), len(chunk.decode())
        return found


class Lines:
    """The lines of one text, given as chunks."""

    def __init__(self, chunks: list[bytes], counts: ChunkCounts):
        self.chunks = chunks
        sums = np.array([(0, 0, 0), *((*counts.count(x), len(x)) for x in chunks)]).cumsum(axis=0)
        self.line_ends, self.chars, self.bytes = sums.T
        self.number = int(self.line_ends[-1]) + (bool(chunks) and not chunks[-1].endswith(b"\n"))

    def end(self, line: int) -> tuple[int, int]:
        """Characters and bytes before the end of so many lines."""
        if line == 0:
            return 0, 0
        if line > self.line_ends[-1]:
            return int(self.chars[-1]), int(self.bytes[-1])
        k = int(np.searchsorted(self.line_ends, line)) - 1
        at = 0
        for _ in range(line - int(self.line_ends[k])):
            at = self.chunks[k].index(b"\n", at) + 1
        return int(self.chars[k]) + len(self.chunks[k][:at].decode()), int(self.bytes[k]) + at


def fill_in_middle(docs: DataFrame, id: str = "doc_id", text: str = "text", into: str = "middle", seed: int = 7,
                   changed: int = 100, suffix_first: int = 50, markers: tuple[str, str, str] = MARKERS) -> DataFrame:
    """Add a column ``into`` with the rearranged text and how to read it.

    Its fields: ``text``; ``form``, which is ``psm`` (marked prefix, suffix and
    middle), ``spm`` (marked suffix, prefix and middle) or ``plain`` (the text as it
    is); ``n_lines``; and ``prefix_chars`` and ``middle_chars``, null if plain.

    Of 100 documents, ``changed`` are rearranged, ``suffix_first`` in a hundred of
    these as ``spm``.  All draws come from ``seed`` and the document's id, so a
    document is treated alike in every run.  A text that is empty or holds a marker
    stays plain.  A null text counts as empty, and a null id as an empty one.  A
    column that already has the name ``into`` is replaced.
    """
    for mark in markers:
        if not mark or any(mark[k:] == other[: len(mark) - k] for other in markers for k in range(1, len(mark))):
            raise ValueError("markers must not be empty or overlap each other")
    prefix, suffix, middle = (m.encode() for m in markers)
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id).cast("string"), F.lit(""))), 256)
    draws = F.array(*(F.conv(F.substring(digest, 8 * k + 1, 8), 16, 10).cast("bigint") for k in range(4)))

    @F.arrow_udf("text string, form string, n_lines bigint, prefix_chars bigint, middle_chars bigint")
    def arrange(texts: pa.Array, draws: pa.Array) -> pa.Array:
        counts = shared("chunk counts", ChunkCounts)
        drawn = draws.flatten().to_numpy().reshape(-1, 4)
        out, forms, lines, before, inside = [], [], [], [], []
        for row, offsets, data in text_blocks(texts):
            ends = chunk_ends(data, offsets)
            body, own = data.tobytes(), np.searchsorted(ends, offsets, "right")
            edges = [0, *ends.tolist()]
            for r in range(len(offsets) - 1):
                low, high = int(offsets[r]), int(offsets[r + 1])
                chunks = [body[edges[k] : edges[k + 1]] for k in range(own[r], own[r + 1])] if high > low else []
                found, whole = Lines(chunks, counts), body[low:high]
                h1, h2, h3, h4 = drawn[row + r].tolist()
                lines.append(found.number)
                if not whole or h3 % 100 >= changed or any(m in whole for m in (prefix, suffix, middle)):
                    out.append(whole), forms.append("plain"), before.append(None), inside.append(None)
                    continue
                (chars_a, a), (chars_b, b) = (found.end(k) for k in sorted((h1 % (found.number + 1), h2 % (found.number + 1))))
                parts = [prefix + whole[:a], suffix + whole[b:]]
                spm = h4 % 100 < suffix_first
                out.append(b"".join([*(reversed(parts) if spm else parts), middle, whole[a:b]]))
                forms.append("spm" if spm else "psm"), before.append(chars_a), inside.append(chars_b - chars_a)
        numbers = [pa.array(x, pa.int64()) for x in (lines, before, inside)]
        return pa.StructArray.from_arrays(
            [pa.array(out, pa.binary()).cast(pa.string()), pa.array(forms, pa.string()), *numbers],
            ["text", "form", "n_lines", "prefix_chars", "middle_chars"],
        )

    return docs.withColumn(into, arrange(F.col(text), draws))


def restore(arranged: str = "middle", markers: tuple[str, str, str] = MARKERS) -> Column:
    """The text before it was rearranged, from the fields ``text`` and ``form``."""
    text, form = F.col(f"{arranged}.text"), F.col(f"{arranged}.form")
    prefix, suffix, middle = markers

    def between(mark: str, following: str | None = None) -> Column:
        after = F.substring_index(text, mark, -1)
        return F.substring_index(after, following, 1) if following else after

    return (
        F.when(form == "psm", F.concat(between(prefix, suffix), between(middle), between(suffix, middle)))
        .when(form == "spm", F.concat(between(prefix, middle), between(middle), between(suffix, prefix)))
        .otherwise(text)
    )
