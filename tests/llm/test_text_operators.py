"""Text operators against brute force, exact round trips and held-out labels.

All texts, conversations and ratings here are made up for the tests.
"""

import hashlib
import math
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from scriptorium.llm import (
    chat, decontaminate, jaccard, language, neighbours, packing, quality, sharding, tokenfiles, toxicity,
)

ODD = [None, "", " ", "\n\t", "One", "one two", "É́ ﷺ ‮x\x1c!", "a  b   c\t\td ", "don't, ,'s x.|'re", "　a 　", "<|endoftext|>"]
SYLLABLES = ["ta", "re", "mi", "lo", "su", "ne", "ka", "vi"]


def prose(rng, n):
    return " ".join("".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(n))


def table(spark, texts, **more):
    """Documents with a clashing extra column for every name that operators add."""
    rows = [(k, t, "x", "y") for k, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, shard string, source string")


def tokenizer(name="byte_bpe_50k.json"):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_benchmark_windows_match_brute_force(spark):
    rng = random.Random(1)
    items = [prose(rng, 25), prose(rng, 12), "tare milo", prose(rng, 10), "", None]
    texts = [*ODD, prose(rng, 400)]
    for k in range(40):
        own = rng.choice(items[:4]).split()
        cut = rng.randrange(len(own))
        texts.append(f"{prose(rng, k)}, {' '.join(own[cut:]).upper()}; {' - '.join(own)} {prose(rng, 5)}")
    bench = spark.createDataFrame([*enumerate(items), (1, items[1])], "item_id bigint, text string")
    got = {}
    for size in (10, 250_000):  # several broadcast sets, and one
        found = decontaminate.find_overlaps(table(spark, texts), bench, into="shard", set_windows=size)
        rows = found.select("doc_id", "shard.*", decontaminate.words_hit("shard").alias("hit")).collect()
        got[size] = {r.doc_id: (r.n_words, r.hit, r.items) for r in rows}
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    want = {}
    for k, text in enumerate(texts):
        words, hit, names = split(text), set(), set()
        for name, item in enumerate(items):
            own = split(item)
            for a in range(max(len(own) - 10, 0) + 1 if own else 0):
                w = own[a : a + 10]
                for i in range(len(words) - len(w) + 1):
                    if words[i : i + len(w)] == w:
                        hit.update(range(i, i + len(w)))
                        names.add(str(name))
        want[k] = (len(words), len(hit), sorted(names))
    assert got[10] == want and got[250_000] == want
    clean = decontaminate.find_overlaps(table(spark, ["x " + items[0] + " z", None]), bench)
    assert [r[0] for r in clean.select(decontaminate.remove_runs()).collect()] == ["x  z", None]


def test_toxicity_and_quality_hold_out(spark):
    rng = random.Random(2)
    texts, labels = [], []
    for k in range(900):
        bad = k % 5 == 0
        own = prose(rng, 60).split()
        if bad:
            own[rng.randrange(60)] = rng.choice(["grumblefoo", "snarkbar"])
        grade = k % 3
        texts.append(" ".join(w + "%%%" if j % 10 < 5 * (2 - grade) else w for j, w in enumerate(own)))
        labels.append((k, int(bad), grade))
    docs, marks = table(spark, texts + ODD), spark.createDataFrame(labels, "doc_id bigint, toxic int, quality int")
    model = toxicity.fit(docs, marks, where=F.col("doc") < 600)
    scores = {r.doc_id: r.shard for r in toxicity.score(docs, model, into="shard").collect()}
    right = [(scores[k] >= 0.3) == bool(bad) for k, bad, _ in labels[600:]]
    assert np.mean(right) > 0.97 and all(0 <= s <= 1 for s in scores.values()) and len(scores) == len(texts) + len(ODD)
    assert np.count_nonzero(model[0]) < 2000
    grades = quality.fit(docs, marks, levels=3, where=F.col("doc") < 600)
    assert grades.cuts[0] <= grades.cuts[1]
    found = {r.doc_id: r.grade for r in quality.grade(docs, grades).collect()}
    assert np.mean([round(found[k].expected) == g for k, _, g in labels[600:]]) > 0.95
    assert all(r.reaches[0] >= r.reaches[1] for r in found.values())
    none = toxicity.fit(docs, marks.where("false"))
    assert {r.toxicity for r in toxicity.score(docs, none).collect()} == {0.5}


def test_similar_groups_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(jaccard, "BLOCK", 20)  # clusters of several blocks
    rng = random.Random(3)
    shared, texts = prose(rng, 60), [*ODD, "one two", "ONE  two"]
    for size in (12, 60, 150):
        for _ in range(3):
            seed = prose(rng, size).split()
            for _ in range(25):
                own = list(seed)
                for _ in range(rng.choice([0, 0, 1, 2, size // 30])):
                    own[rng.randrange(size)] = prose(rng, 1)
                texts.append(" ".join(own))
    texts += [f"{shared} {prose(rng, 10)}" for _ in range(40)] + [prose(rng, 80) for _ in range(30)]
    nameless = table(spark, [texts[-1], texts[20], None]).withColumn("doc_id", F.lit(None).cast("bigint"))
    rows = jaccard.similar_groups(table(spark, texts).union(nameless).coalesce(3)).collect()
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in rows if r.doc_id is not None}
    sets = []
    for t in texts:
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        sets.append({tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    label = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            common = len(sets[a] & sets[b])
            if common and 100 * common >= 80 * len(sets[a] | sets[b]) and label[a] != label[b]:
                low, high = sorted((label[a], label[b]))
                label = [low if x == high else x for x in label]
    assert got == {k: (len(sets[k]), label[k]) for k in range(len(texts))}
    without = sorted((r.n_shingles, r.component_id) for r in rows if r.doc_id is None)
    assert without == [(n, None) for n in sorted([0, len(sets[-1]), len(sets[20])])]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_token_files_round_trip(spark, tmp_path, monkeypatch, name):
    monkeypatch.setattr(tokenfiles, "BLOCK_IDS", 3000)
    rng = random.Random(4)
    texts = [*ODD, *(prose(rng, rng.randint(1, 900)) for _ in range(60)), "la " * 9000, "a<|endoftext|> b<|ENDOFTEXT|>", " <|endoftext|>" * 3]
    path = str(tmp_path / "ids")
    tokenfiles.write_tokens(table(spark, texts), path, tokenizer(name), 2)
    rows = sorted(tokenfiles.read_tokens(spark, path).collect())
    plain = Tokenizer.from_file(tokenizer(name))
    want = [plain.encode(t or "", add_special_tokens=False).ids + [2] for t in texts]
    assert [np.frombuffer(r.ids, np.uint32).tolist() for r in rows] == want
    assert [r.start for r in rows] == [sum(map(len, want[:k])) for k in range(len(want))]
    part = spark.read.parquet(path).where("part = 0").agg(F.sum("n_ids")).first()[0]
    flat = [i for x in want for i in x][:part]
    for a, b in ((0, 1), (part // 3, part // 2), (part - 5, part)):
        assert tokenfiles.read_range(spark, path, 0, a, b).tolist() == flat[a:b]


def test_packing_is_gapless_and_near_the_lower_bound(spark):
    rng = random.Random(5)
    lengths = [rng.choice([rng.randint(0, 2048), rng.randint(1, 200)]) for _ in range(3000)]
    pieces = spark.createDataFrame(list(enumerate(lengths)), "id bigint, length int")
    for island in (300, 20_000):
        bins = defaultdict(list)
        for r in packing.pack(pieces, 2048, island=island).collect():
            bins[r.sequence_id].append((r.offset, r.length))
        assert sorted(n for own in bins.values() for _, n in own) == sorted(lengths)
        for own in bins.values():
            at = 0
            for offset, n in sorted(own):
                assert offset == at
                at += n
            assert at <= 2048
        assert len(bins) <= -(-sum(lengths) // 2048) * 1.01 + 1
    assert packing.pack(pieces.where("false"), 2048).count() == 0
    texts = [*ODD, "la " * 5000, "special <|endoftext|> token"]
    plain = Tokenizer.from_file(tokenizer())
    for r in table(spark, texts).select("doc_id", packing.token_pieces("text", tokenizer(), 0, 64).alias("p")).collect():
        want = plain.encode(texts[r.doc_id] or "", add_special_tokens=False).ids + [0]
        assert [i for x in r.p for i in np.frombuffer(x.ids, np.uint32)] == want
        assert [x.length for x in r.p][1:] == [64] * (-(-len(want) // 64) - 1)
        assert [x.start for x in r.p] == [sum(x.length for x in r.p[:k]) for k in range(len(r.p))]


def test_crossover_packs_no_looser_than_best_fit_of_sorted_items(monkeypatch):
    rng, calls = random.Random(15), []
    cross = packing.crossed
    monkeypatch.setattr(packing, "crossed", lambda *args: calls.append(1) or cross(*args))
    sizes = [min(int(rng.lognormvariate(6, 1)) + 1, 2048) for _ in range(4000)]
    found = packing.evolve(sizes, 2048, [], np.random.default_rng(0))
    plain = packing.Packing(2048)
    plain.best_fit(sorted(range(len(sizes)), key=lambda i: -sizes[i]), sizes)
    assert calls and len(found.groups) <= len(plain.groups)
    assert sorted(i for g in found.groups for i in g) == list(range(len(sizes)))
    assert [2048 - sum(sizes[i] for i in g) for g in found.groups] == found.room and min(found.room) >= 0


def test_shards_hold_the_mixture(spark):
    docs = spark.createDataFrame([(k % 900, "big" if k % 3 else None) for k in range(1003)], "doc_id bigint, source string")
    rows = sharding.interleave(docs.withColumn("slot", F.lit("old")), 7).collect()
    shards = defaultdict(list)
    for r in rows:
        shards[r.shard].append(r)
    assert len(rows) == 1003 and {len(x) for x in shards.values()} == {143, 144}
    assert all(sorted(r.slot for r in x) == list(range(len(x))) for x in shards.values())
    assert max(abs(sum(r.source is None for r in x) - 335 / 7) for x in shards.values()) <= 2
    assert sharding.interleave(docs.where("false"), 7).count() == 0


def test_language_models_score_texts(spark):
    rng = random.Random(6)
    texts = [*ODD, *(prose(rng, 80) for _ in range(201)), "zq xw vj " * 20]  # 12 and the last are not trained on
    docs = table(spark, texts).withColumn("train", F.col("doc_id") % 4 != 0)
    rows = {r.doc_id: r for r in language.score_texts(docs, "train").collect()}
    assert len(rows) == len(texts) and all(r.tree_score < 0 for r in rows.values())
    bits = {k: -r.tree_score / max(r.n_bytes, 1) for k, r in rows.items()}
    assert bits[12] < 0.6 < bits[len(texts) - 1]
    # over all next bytes, the predictions after one context add up to 1
    grams = np.int64(0x61742074610000) + np.arange(256)
    rows = pa.table({"kind": np.where(grams % 3, 2, 0), "key": grams, "n": grams % 7 + 1})
    found = language._subtree(rows)
    odds = np.array(found["odds"].to_pylist()[:256], np.float32)
    top = language._top(found.slice(256))
    assert np.isclose((10 ** language._predict(grams.view(np.uint64), odds, top)).sum(), 1)


@pytest.mark.parametrize("most", [20, 2_000_000])
def test_language_models_match_brute_force(spark, monkeypatch, most):
    monkeypatch.setattr(language, "RUNS", most)  # with runs and words joined as rows, and without
    monkeypatch.setattr(language, "FREQUENT", most // 4)
    rng = random.Random(9)
    # the byte after "same-" depends on the one before it
    texts = [*ODD, *(" ".join(rng.choice(["asame-x", "bsame-y"]) for _ in range(20)) for _ in range(20)), prose(rng, 30)]
    split = [re.sub(b"[A-Z]", lambda m: m[0].lower(), (t or "").encode()) + b"\xff" for t in texts]
    tree = defaultdict(lambda: [0, 0])

    def nodes(text, i):
        context = (b"\xff" * 6 + text)[i : i + 6]
        for k in range(8):
            yield [(context[6 - d :], k, text[i] >> (8 - k)) for d in range(7)], text[i] >> (7 - k) & 1

    for k, text in enumerate(split):
        for i in range(len(text) if k % 4 else 0):
            for path, bit in nodes(text, i):
                for node in path:
                    tree[node][bit] += 1
    kt = {x: math.lgamma(a + 0.5) + math.lgamma(b + 0.5) - math.lgamma(a + b + 1) - math.log(math.pi) for x, (a, b) in tree.items()}
    below, mixed = defaultdict(float), {}
    for node in sorted(tree, key=lambda x: -len(x[0])):
        mixed[node] = kt[node] if len(node[0]) == 6 else np.logaddexp(kt[node], below[node]) - math.log(2)
        if node[0]:
            below[node[0][1:], *node[1:]] += mixed[node]
    want = []
    for text in split:
        total = 0
        for i in range(len(text)):
            for path, bit in nodes(text, i):
                p = None
                for node in reversed([x for x in path if x in tree] or path[:1]):
                    own = (tree[node][bit] + 0.5) / (sum(tree[node]) + 1) if node in tree else 0.5
                    weight = 1 if p is None else 1 / (1 + math.exp(min(below[node] - kt[node], 60)))
                    p = weight * own + (1 - weight) * (p or 0)
                total += math.log10(p)
        want.append(total)
    docs = table(spark, texts).withColumn("train", F.col("doc_id") % 4 != 0)
    got = {r.doc_id: r for r in language.score_texts(docs, "train").collect()}
    assert np.allclose([got[k].tree_score for k in range(len(texts))], want, rtol=1e-5)
    words = [[*re.findall(rb"[^\x20\x09-\x0D]+", t[:-1]), "end"] for t in split]
    seen = Counter(w for k, own in enumerate(words) if k % 4 for w in own)
    below = seen.total() + 0.1 * (len(seen) + 1)
    for k, own in enumerate(words):
        assert (got[k].n_words, got[k].n_known, got[k].train_words) == (len(own), sum(w in seen for w in own), seen.total())
        assert math.isclose(got[k].word_score, sum(math.log10((seen[w] + 0.1) / below) for w in own), rel_tol=1e-9)


def test_chat_tree_round_trip(spark):
    rng = random.Random(7)
    texts = ["hi", "", None, "a\\b <|end|>\n<|turn|>user\nx", "\\", "<|", "</s>[INST] ok [/INST]", "é\n"]
    rows = []
    for conv in range(60):  # made-up chats that often begin alike
        for turn in range(rng.randint(1, 6)):
            rows.append((conv, turn, ["user", "assistant", None, "a\nb"][turn % 2 if rng.random() < 0.9 else rng.randrange(4)], rng.choice(texts[: 2 + turn * 2])))
    talk = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string")
    tree, members = chat.format_tree(talk, tokenizer())
    got = {r.conv_id: r for r in chat.read_back(tree, members, tokenizer()).collect()}
    by, contexts = defaultdict(list), set()
    for conv, _, role, text in sorted(rows, key=lambda r: r[:2]):
        by[conv].append((role or "", text or ""))
        contexts.add(tuple(by[conv]))
    for conv, own in by.items():
        learned = "".join(t for r, t in own if r == "assistant")
        assert got[conv].turns_sha256 == hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in own).encode()).hexdigest()
        assert (got[conv].loss_chars, got[conv].loss_sha256) == (len(learned), hashlib.sha256(learned.encode()).hexdigest())
    nodes = sorted(tree.collect(), key=lambda r: r.start)
    assert len(nodes) == len(contexts)
    at = 0
    for r in nodes:
        assert r.start == at and r.position == sum(a.stop - a.start for a in r.ancestors)
        assert all(a.stop <= r.start for a in r.ancestors)
        at += len(r.ids) // 4


@pytest.mark.parametrize("cell,grouped", [(20_000, False), (150, False), (150, True)])
def test_neighbours_match_brute_force(spark, monkeypatch, cell, grouped):
    monkeypatch.setattr(neighbours, "CELL", cell)  # one cell, and several
    rng = np.random.default_rng(8)
    points = np.concatenate([rng.normal(size=(1500, 16)), np.tile(rng.normal(size=16), (300, 1))])
    if grouped:
        points[:1500] = 0.05 * points[:1500] + np.repeat(rng.normal(size=(15, 16)), 100, axis=0)
    rows = [(k, [float(x) for x in p]) for k, p in enumerate(points)]
    rows += [(9001, None), (9002, [0.0] * 16), (9003, [float("nan")] * 16), (None, [1.0] * 16), (9004, [None] * 16)]
    vectors = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")
    found = defaultdict(list)
    for r in neighbours.nearest(vectors, vectors.where("vec_id % 20 = 0"), 20).collect():
        found[r.query_id].append((r.rank, r.vec_id, r.score))
    hit = 0
    for q, own in found.items():
        scores = (points * points[q]).sum(axis=1)
        assert [x[0] for x in sorted(own)] == list(range(1, 21)) and q not in {x[1] for x in own}
        assert all(np.isclose(s, scores[v]) for _, v, s in own)
        assert [(-s, v) for _, v, s in sorted(own)] == sorted((-s, v) for _, v, s in own)
        scores[q] = -np.inf
        hit += len({*np.lexsort((np.arange(len(points)), -scores))[:20].tolist()} & {x[1] for x in own})
    assert len(found) == 90 and hit >= 0.95 * 20 * 90
    assert neighbours.nearest(vectors.where("false"), vectors.where("false"), 5).count() == 0


def test_a_common_vector_is_dealt_to_several_cells():
    rng = np.random.default_rng(9)
    points = np.concatenate([rng.normal(size=(600, 8)), np.tile(rng.normal(size=8), (400, 1)) + np.arange(400)[:, None] * 1e-13])
    assert np.bincount(neighbours.Cells(points, 3).find(points)).max() < 2 * len(points) / 8
