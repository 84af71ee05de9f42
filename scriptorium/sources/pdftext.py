"""Text extraction from PDF files as a per-file task with isolated failures.

The converter is supplied by the caller (any ``bytes -> str`` function, for
example a wrapper around an installed PDF tool).  :func:`literal_strings` is a
minimal converter for uncompressed content streams: it returns the literal
strings shown by ``Tj`` operators, one per line.
"""

import re
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame

_TJ = re.compile(rb"\((.*?)(?<!\\)\)\s*Tj", re.S)
_ESC = re.compile(rb"\\([nrtbf()\\]|[0-7]{1,3})")
_ESC_MAP = {b"n": b"\n", b"r": b"\r", b"t": b"\t", b"b": b"\b", b"f": b"\f", b"(": b"(", b")": b")", b"\\": b"\\"}


def _unescape(s: bytes) -> bytes:
    def sub(m):
        g = m.group(1)
        return _ESC_MAP.get(g) or bytes([int(g, 8) & 0xFF])

    return _ESC.sub(sub, s)


def literal_strings(pdf: bytes) -> str:
    """Literal ``Tj`` strings of a PDF, one per line; raises on a non-PDF."""
    if not pdf.startswith(b"%PDF-"):
        raise ValueError("not a PDF file")
    parts = [_unescape(m.group(1)).decode("utf-8", "replace") for m in _TJ.finditer(pdf)]
    return "\n".join(parts)


TEXT_DDL = "chunk_url string, pos int, member string, text string, error string"


def extract_text(files: DataFrame, converter: Callable[[bytes], str] = literal_strings) -> DataFrame:
    """Run ``converter`` over ``content`` of each file; a failure gives NULL
    text and the error message for that file only."""
    schema = pa.schema(
        [("chunk_url", pa.string()), ("pos", pa.int32()), ("member", pa.string()), ("text", pa.string()), ("error", pa.string())]
    )

    def run(batches):
        for batch in batches:
            d = batch.to_pydict()
            texts, errors = [], []
            for content in d["content"]:
                try:
                    texts.append(converter(content or b""))
                    errors.append(None)
                except Exception as exc:  # isolate the failure to this file
                    texts.append(None)
                    errors.append(f"{type(exc).__name__}: {exc}")
            yield pa.RecordBatch.from_pydict(
                {"chunk_url": d["chunk_url"], "pos": d["pos"], "member": d["member"], "text": texts, "error": errors},
                schema=schema,
            )

    return files.select("chunk_url", "pos", "member", "content").mapInArrow(run, TEXT_DDL)
