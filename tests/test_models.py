"""The subject classifier and corpus coverage against plain-Python versions."""

import io
import math
import tarfile
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
import regex

import brute
from conftest import data_root
from scriptorium.plans import corpus


@pytest.mark.parametrize("sf", ["odd", "sf0.01"])
def test_corpus_coverage_matches_python(spark, sf):
    root = data_root(sf)
    apapers, _ = brute.arxiv_catalog(root)
    files = set()
    for r in pq.read_table(f"{root}/pdf_archives.parquet").to_pylist():
        try:
            with tarfile.open(fileobj=io.BytesIO(r["content"]), mode="r:*") as tf:
                files |= {m.name.rsplit("/", 1)[-1] for m in tf.getmembers() if m.isfile() and ".pdf" in m.name}
        except tarfile.TarError:
            pass
    mirror = set()
    for r in brute.rows(root, "mirror_listing"):
        line = r["line"]
        if line.endswith(".pdf") and "pdfs/" in line:
            mirror.add(line.rsplit("pdfs/", 1)[1][:-4])
    texts = {r["path"].rsplit("/", 1)[1] for r in brute.rows(root, "pdf_texts") if r["text"] is not None and "/" in r["path"]}
    want = Counter()
    for p in apapers:
        flat = p[0].replace("/", "")
        want[(p[0], flat + ".pdf" in files, flat in mirror, flat + ".pdf" in texts)] += 1
    assert Counter(tuple(r) for r in corpus.corpus_coverage(spark, root).collect()) == want
