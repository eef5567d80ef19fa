"""Merkle proofs, importance resampling and vector groups against brute force. All rows here are made up."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib

import numpy as np

from riskloom.llm import embedding_duplicates, manifest, target_sampling

CAPITALS = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
FIELDS = "doc_id long, source string, lang string, n_chars long, text string"


def _hash(*values):
    return hashlib.sha256("".join(values).encode()).hexdigest()


def _leaf(row):
    return _hash(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row])


def _documents():
    rng = random.Random(4)
    rows = [(i, rng.choice(["web", None]), rng.choice(["en", "en", "en", "é", None]), rng.choice([None, i]), rng.choice(["Straße ÄB", "", None, "Plain Text " * i])) for i in range(90)]
    return rows + [(500, "web", "lone", 1, "Only One"), (7, "web", "en", 3, "same"), (7, "web", "en", 3, "same"), (None, None, None, None, None)]


def test_manifest_equals_brute_force(spark):
    rows = _documents()
    docs = spark.createDataFrame([(*r, "x", 0) for r in rows], FIELDS + ", tree string, place int")
    got = manifest.manifest(docs)
    groups = {}
    for r in rows:
        groups.setdefault(r[2], []).append((r[0] is not None, r[0] or 0, _leaf(r)))
    level = []
    for lang in sorted(groups, key=lambda v: (v is not None, (v or "").encode())):
        nodes = [leaf for *_, leaf in sorted(groups[lang])]
        while len(nodes) > 1:
            nodes = [_hash(*nodes[i : i + 8]) for i in range(0, len(nodes), 8)]
        level += nodes
    (root,) = [_hash(*level)]
    got = got.select("record.*", "leaf", "root", manifest.fold(got["leaf"], got["path"]).alias("folded")).collect()
    assert sorted(r.leaf for r in got) == sorted(map(_leaf, rows))
    assert {(r.root, r.folded) for r in got} == {(root, root)}
    assert manifest.manifest(docs.limit(0)).count() == 0
    lone = manifest.manifest(docs.where("lang = 'lone'")).first()
    assert lone.root == lone.leaf == lone.subroot and lone.path == []


def test_manifest_finds_changed_texts(spark, tmp_path):
    docs = spark.createDataFrame(_documents()[:91], FIELDS)
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    for r, (doc_id, *_, text) in zip(manifest.tampered_documents(spark, str(tmp_path)).orderBy("doc_id").collect(), _documents()):
        changed = zlib.crc32(str(doc_id).encode()) % 3 == 0 and text is not None and text.translate(CAPITALS) != text
        assert r.doc_id == doc_id and r.verified == (not changed)


def test_resampling_equals_plain_sums(spark):
    rng = random.Random(8)
    words = [f"w{i}" for i in range(60)] + ["ÉCOLE", "x-y", "日本"]
    rows = [(i, " ".join(rng.choice(words) for _ in range(rng.choice([0, 5, 19, 20, 60, 400])))) for i in range(120)]
    rows += [(900, None), (901, "same " * 5000), (902, rows[3][1]), (903, "\x00\n\t")]
    target = [(" ".join(rng.choice(words[:10]) for _ in range(50)),), (None,)]
    docs = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, weight int")
    for run in (1, 2):
        got = target_sampling.resampled(docs, spark.createDataFrame(target, "text string"), run=run, buckets=500).collect()

        def runs(text):
            found = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(CAPITALS))
            return len(found), [zlib.crc32(" ".join(found[i : i + n]).encode()) % 500 for n in range(1, run + 1) for i in range(len(found) - n + 1)]

        s, t = np.zeros(500, int), np.zeros(500, int)
        for _, text in rows:
            np.add.at(s, runs(text)[1], 1)
        for (text,) in target:
            np.add.at(t, runs(text)[1], 1)
        gain = [math.floor(1000 * math.log((int(t[b]) + 1) * (int(s.sum()) + 500) / ((int(s[b]) + 1) * (int(t.sum()) + 500)))) for b in range(500)]
        want = {}
        for i, text in rows:
            h = int(hashlib.sha256(f"2024:{i}".encode()).hexdigest()[:8], 16)
            n, found = runs(text)
            weight = sum(gain[b] for b in found)
            want[i] = [n, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))]
        fit = sorted((i for i in want if want[i][0] >= 20), key=lambda i: (-want[i][3], i))
        rank = {i: k + 1 for k, i in enumerate(fit[: len(fit) * 10 // 100])}
        assert {r.doc_id: tuple(r)[1:] for r in got} == {i: (*w[1:], rank.get(i)) for i, w in want.items()}


def test_resampling_of_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    some = spark.createDataFrame([(1, "a b c"), (None, "d")], "doc_id long, text string")
    assert target_sampling.resampled(none, some.select("text")).count() == 0
    assert {(r.doc_id, r["rank"]) for r in target_sampling.resampled(some, none.select("text")).collect()} == {(1, None), (None, None)}


def test_vector_groups_equal_brute_force(spark, monkeypatch):
    rng = np.random.default_rng(6)
    rows = []
    for size, label in ((20, 1), (20, 2), (3, 1)):
        for _ in range(6):
            middle = rng.normal(size=size)
            rows += [(label, (3 * (middle + rng.normal(size=size) * s)).astype(np.float32)) for s in (0, 0, 0.05, 0.08, 0.1, 0.12, 0.15, 0.2)]
    middle = rng.normal(size=20)
    rows += [(1, (middle + rng.normal(size=20) * s).astype(np.float32)) for s in [0.03] * 60 + [0.12] * 60]
    rows = [(i, [float(x) for x in v], label) for i, (label, v) in enumerate(rows)]
    odd = [None, [], [0.0] * 20, [float("nan")] * 20, [float("inf")] + [1.0] * 19, [None] + [1.0] * 19]
    rows += [(1000 + i, v, 1) for i, v in enumerate(odd)] + [(2000, rows[0][1], None), (2001, rows[0][1], None), (2002, rows[0][1], 7)]
    want = {i: [0, i] for i, *_ in rows}
    links = [(a[0], b[0]) for a in rows[:-9] for b in rows[:-9] if a[0] != b[0] and a[2] == b[2] and len(a[1]) == len(b[1]) and np.dot(a[1], b[1]) >= 0.98 * np.linalg.norm(a[1]) * np.linalg.norm(b[1])]
    for a, _ in links:
        want[a][0] += 1
    for _ in rows:
        before = {i: w[1] for i, w in want.items()}
        for a, b in links:
            want[a][1] = min(want[a][1], want[b][1])
        if before == {i: w[1] for i, w in want.items()}:
            break
    vectors = spark.createDataFrame([(*r, 0, "x") for r in rows], "vec_id long, embedding array<float>, label int, node int, root string")
    for room in (2048, 25):  # with little room, large cells are dealt out and large groups are cut into rings
        monkeypatch.setattr(embedding_duplicates, "ROOM", room)
        got = embedding_duplicates.near_vectors(vectors).collect()
        assert {r.vec_id: [r.n_links, r.component_id] for r in got} == want
        assert all(r.kept == (r.vec_id == r.component_id) for r in got) and len(got) == len(rows)
    assert embedding_duplicates.near_vectors(vectors.limit(0)).count() == 0
