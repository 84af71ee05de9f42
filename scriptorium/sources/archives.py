"""Tar chunks of PDFs: unpack, publish and bundle inside Arrow-batched tasks.

Archive bytes never reach the driver.  Each task streams its archives with
``tarfile`` and emits members in record batches bounded by bytes; published
files and bundles are written through ``pyarrow.fs``, so any filesystem URI
that Arrow knows works as a destination.
"""

import bz2
import io
import posixpath
import re
import tarfile
import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.dataset as ds
from pyarrow import fs as pafs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import work_dir

# Upper bound on member bytes per emitted Arrow batch.
BATCH_BYTES = 64 << 20

MEMBER_SCHEMA = pa.schema(
    [
        ("chunk_url", pa.string()),
        ("pos", pa.int32()),
        ("member", pa.string()),
        ("length", pa.int64()),
        ("content", pa.binary()),
        ("error", pa.string()),
    ]
)
MEMBER_DDL = "chunk_url string, pos int, member string, length bigint, content binary, error string"


def _read_members(data: bytes, name_filter: Callable[[str], bool], content: bool = True):
    """All matching regular-file members of one tar, or raise if unreadable."""
    out = []
    with tarfile.open(fileobj=io.BytesIO(data), mode="r|*") as tf:
        for pos, m in enumerate(tf, start=1):
            if m.isfile() and name_filter(m.name):
                out.append((pos, m.name, m.size, tf.extractfile(m).read() if content else None))
    return out


def _unpack_batches(batches: Iterator[pa.RecordBatch], with_content: bool = True) -> Iterator[pa.RecordBatch]:
    rows, size = [], 0

    def flush():
        nonlocal rows, size
        cols = list(zip(*rows)) if rows else [[] for _ in MEMBER_SCHEMA]
        b = pa.RecordBatch.from_arrays([pa.array(c, t.type) for c, t in zip(cols, MEMBER_SCHEMA)], schema=MEMBER_SCHEMA)
        rows, size = [], 0
        return b

    for batch in batches:
        paths = batch.column("path").to_pylist()
        contents = batch.column("content")
        for i, path in enumerate(paths):
            data = contents[i].as_py()
            try:
                members = _read_members(data or b"", lambda n: ".pdf" in n, with_content)
            except (tarfile.TarError, EOFError, OSError, ValueError) as exc:
                rows.append((path, None, None, None, None, f"{type(exc).__name__}: {exc}"))
                continue
            for pos, name, length, content in members:
                rows.append((path, pos, name, length, content, None))
                size += len(content or b"")
                if size >= BATCH_BYTES:
                    yield flush()
    if rows:
        yield flush()


def unpack(archives: DataFrame) -> DataFrame:
    """Expand ``(path, content)`` tar rows into members whose name contains
    ``.pdf``: chunk_url, pos (1-based among all members), member, length,
    content, and ``error`` (set, with the other columns NULL, on one row per
    unreadable chunk).  A chunk that fails to read yields no members."""
    return archives.select("path", "content").mapInArrow(_unpack_batches, MEMBER_DDL)


def list_members(archives: DataFrame) -> DataFrame:
    """:func:`unpack` without the column ``content``: the bytes stay in the task."""
    listed = archives.select("path", "content").mapInArrow(lambda b: _unpack_batches(b, with_content=False), MEMBER_DDL)
    return listed.drop("content")


def members(unpacked: DataFrame) -> DataFrame:
    return unpacked.where(F.col("error").isNull()).drop("error")


def unreadable(unpacked: DataFrame) -> DataFrame:
    return unpacked.where(F.col("error").isNotNull()).select("chunk_url", "error")


# --- chosen members --------------------------------------------------------

#: Folders that a table of chosen members is dealt to, by the archive's url.
CHOICE_BUCKETS = 64


def _bucket(url: Column) -> Column:
    return F.pmod(F.xxhash64(url), F.lit(CHOICE_BUCKETS)).cast("int")


class Choices:
    """Chosen members (chunk_url, pos and more) in a table that tasks read archive by
    archive.

    A join would shuffle the archives to the choices.  Here each archive stays in the
    task that scans it, which looks up the few rows about it in shared storage.
    """

    def __init__(self, files: DataFrame):
        self.path = work_dir(files.sparkSession, "choices")
        ranged = files.withColumn("bucket", _bucket(F.col("chunk_url"))).repartitionByRange("bucket", "chunk_url", "pos")
        ranged.sortWithinPartitions("bucket", "chunk_url", "pos").write.partitionBy("bucket").parquet(self.path)
        #: one short row for each archive that has any
        self.urls = files.sparkSession.read.schema("chunk_url string").parquet(self.path).select(
            F.col("chunk_url").alias("path")
        ).distinct()

    def archives(self, archives: DataFrame) -> DataFrame:
        """The archives with chosen members: chunk_url, content and bucket."""
        held = archives.select("path", "content").join(F.broadcast(self.urls), "path", "left_semi")
        return held.select(F.col("path").alias("chunk_url"), "content", _bucket(F.col("path")).alias("bucket"))


def _chosen(path: str, batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, dict[int, dict], Iterator]]:
    """For each archive its url, its choices by position, and its members."""
    fs, folder = _filesystem(path)
    for batch in batches:
        for k in range(batch.num_rows):
            url, data, bucket = (batch.column(c)[k].as_py() for c in ("chunk_url", "content", "bucket"))
            table = ds.dataset(f"{folder}/bucket={bucket}", filesystem=fs, format="parquet")
            wanted = {r["pos"]: r for r in table.to_table(filter=ds.field("chunk_url") == url).to_pylist()}
            with tarfile.open(fileobj=io.BytesIO(data), mode="r|*") as tf:
                yield url, wanted, ((pos, tf.extractfile(m).read()) for pos, m in enumerate(tf, start=1) if pos in wanted)


def read_chosen(archives: DataFrame, choices: Choices, *columns: str) -> DataFrame:
    """The bytes of the chosen members: chunk_url, pos, ``columns`` of the choices (as
    text) and content.  Other members never leave the task that reads the archive."""
    path = choices.path

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for url, wanted, found in _chosen(path, batches):
            for pos, body in found:
                values = [url, pos, *(wanted[pos][c] for c in columns), body]
                yield pa.RecordBatch.from_pydict({c: [v] for c, v in zip(("chunk_url", "pos", *columns, "content"), values)}, schema)

    schema = pa.schema([("chunk_url", pa.string()), ("pos", pa.int32()), *((c, pa.string()) for c in columns), ("content", pa.binary())])
    fields = "".join(f"{c} string, " for c in columns)
    return choices.archives(archives).mapInArrow(read, f"chunk_url string, pos int, {fields}content binary")


# --- writing -------------------------------------------------------------

RECEIPT_DDL = "chunk_url string, pos int, dest_path string, bytes bigint, ok boolean, attempts int, error string"
RECEIPT_SCHEMA = pa.schema(
    [
        ("chunk_url", pa.string()),
        ("pos", pa.int32()),
        ("dest_path", pa.string()),
        ("bytes", pa.int64()),
        ("ok", pa.bool_()),
        ("attempts", pa.int32()),
        ("error", pa.string()),
    ]
)

MAX_ATTEMPTS = 3


def storage_uri(uri: str) -> str:
    """``uri`` as Arrow names it: Spark's ``s3a://`` and ``s3n://`` are ``s3://``."""
    return re.sub(r"^s3[an]://", "s3://", uri)


SCHEMES = ("file", "s3", "gs", "gcs", "hdfs", "viewfs", "abfs", "abfss")


def check_prefix(uri: str) -> None:
    """Raise when files cannot be written under ``uri``, before any job starts."""
    scheme = re.match(r"([A-Za-z][A-Za-z0-9+.-]*):", storage_uri(uri))
    if scheme and scheme.group(1).lower() not in SCHEMES:
        raise ValueError(f"cannot write files to {uri!r}; known schemes are {', '.join(SCHEMES)}")


def _filesystem(uri: str):
    return pafs.FileSystem.from_uri(storage_uri(uri))


def write_object(uri: str, data: bytes, attempts: int = MAX_ATTEMPTS, opener=None) -> tuple[bool, int, str | None]:
    """Write ``data`` to ``uri`` with up to ``attempts`` tries; (ok, tries, error)."""
    err = None
    for n in range(1, attempts + 1):
        try:
            if opener is not None:
                out = opener(uri)
            else:
                fs, path = _filesystem(uri)
                parent = posixpath.dirname(path)
                if parent:
                    fs.create_dir(parent, recursive=True)
                out = fs.open_output_stream(path)
            with out as f:
                f.write(data)
            return True, n, None
        except Exception as exc:  # each attempt is isolated; the last error is reported
            err = f"{type(exc).__name__}: {exc}"
    return False, attempts, err


def write_members(archives: DataFrame, choices: Choices, opener=None) -> DataFrame:
    """Unpack archives and write each chosen member to its ``dest_path``, in one pass.

    One receipt per file; a member that is not there gets one with ``ok`` false.
    ``opener(uri)`` may replace the filesystem (it must return a writable
    context manager); a failed write is tried three times in all.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for url, wanted, found in _chosen(path, batches):
            dests = {pos: r["dest_path"] for pos, r in wanted.items()}
            out = []
            for pos, body in found:
                dest = dests.pop(pos)
                out.append((url, pos, dest, len(body), *write_object(dest, body, opener=opener)))
            out += [(url, pos, dest, 0, False, 0, "no such member") for pos, dest in dests.items()]
            columns = [pa.array(c, f.type) for c, f in zip(zip(*out), RECEIPT_SCHEMA)]
            yield pa.RecordBatch.from_arrays(columns, schema=RECEIPT_SCHEMA)

    path = choices.path
    return choices.archives(archives).mapInArrow(write, RECEIPT_DDL)


BUNDLE_DDL = "group_id string, path string, n_files bigint"


def write_bundles(files: DataFrame, dest: str, replace: bool = False) -> DataFrame:
    """Pack files into one bzip2 tar per ``group_id`` at ``dest + group_id + '.tbz'``.

    Input rows: group_id, basename, chunk_url, pos, content.  Each group is
    shuffled to one task and streamed into its tar in basename order; for a
    basename staged twice only the latest in (chunk_url, pos) order is kept.
    An existing bundle is left as it is, so a month is bundled only once, unless
    ``replace`` asks for a complete new one in its place.
    """
    ordered = files.repartition("group_id").sortWithinPartitions(
        "group_id", "basename", F.col("chunk_url").desc(), F.col("pos").desc()
    )

    def run(batches):
        state = {"group": None, "tar": None, "raw": None, "bz": None, "n": 0, "last": None, "skip": False, "path": None, "part": None}
        done = []

        def close():
            if state["group"] is None:
                return
            if state["tar"] is not None:
                state["tar"].close()
                state["bz"].close()
                state["raw"].close()
                fs, p = _filesystem(state["path"])
                fs.move(state["part"], p)
            done.append((state["group"], state["path"], state["n"]))

        def open_group(g):
            path = f"{dest}{g}.tbz"
            fs, p = _filesystem(path)
            state.update(group=g, n=0, last=None, path=path, tar=None, raw=None)
            if not replace and fs.get_file_info(p).type != pafs.FileType.NotFound:
                state["skip"] = True
                return
            state["skip"] = False
            parent = posixpath.dirname(p)
            if parent:
                fs.create_dir(parent, recursive=True)
            # only a finished bundle gets its name, so a retry starts afresh
            state["part"] = f"{p}.{uuid.uuid4().hex}.part"
            state["raw"] = fs.open_output_stream(state["part"])
            state["bz"] = bz2.BZ2File(state["raw"], "wb")
            state["tar"] = tarfile.open(fileobj=state["bz"], mode="w|")

        for batch in batches:
            d = batch.to_pydict()
            for g, base, content in zip(d["group_id"], d["basename"], d["content"]):
                if g != state["group"]:
                    close()
                    open_group(g)
                if base == state["last"]:
                    continue
                state["last"] = base
                state["n"] += 1
                if state["skip"]:
                    continue
                info = tarfile.TarInfo(f"{g}/{base}")
                info.size = len(content or b"")
                state["tar"].addfile(info, io.BytesIO(content or b""))
        close()
        if done:
            g, p, n = zip(*done)
            yield pa.RecordBatch.from_pydict(
                {"group_id": list(g), "path": list(p), "n_files": list(n)},
                schema=pa.schema([("group_id", pa.string()), ("path", pa.string()), ("n_files", pa.int64())]),
            )

    return ordered.select("group_id", "basename", "chunk_url", "pos", "content").mapInArrow(run, BUNDLE_DDL)


def read_bundle(uri: str) -> list[tuple[str, bytes]]:
    """Members of a written bundle (for checks and restores)."""
    fs, p = _filesystem(uri)
    with fs.open_input_stream(p) as f:
        data = bz2.decompress(f.read())
    with tarfile.open(fileobj=io.BytesIO(data), mode="r:") as tf:
        return [(m.name, tf.extractfile(m).read()) for m in tf if m.isfile()]
