"""Source mixing, importance resampling and hard negatives, against plain recomputation."""

import hashlib
import math
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from flagforge.llm import importance, jobs
from flagforge.llm.hard_negatives import hard_negatives
from flagforge.llm.mixing import cyclic_weights, mix
from flagforge.llm.top_k import integer_vectors


def mixed(rows):
    by_source = defaultdict(list)
    for r in rows:
        by_source[r["source"]].append(r)
    return by_source


def make_documents(spark, rows, extra=("lang", "size", "target")):
    """Rows of ``doc_id, source, text``, with columns named like those the operators add."""
    return spark.createDataFrame([(*r, *["x"] * len(extra)) for r in rows],
                                 "doc_id long, source string, text string, " + ", ".join(f"{c} string" for c in extra))


def test_mix_meets_the_targets(spark):
    rng = np.random.default_rng(3)
    counts = {"a": 3000, "b": 200, "é": 60, "z": 300, None: 250}
    rows, n = [], 0
    for source, k in counts.items():
        for size in np.minimum(rng.lognormal(3, 1.2, k), 2000).astype(int):
            rows.append((n, source, " w\t" * size))
            n += 1
    rows += [(n, "a", None), (n + 1, "a", ""), (0, "a", rows[0][2]), (None, "b", "one two")]
    docs = make_documents(spark, rows)
    got = mix(docs).join(docs.select("doc_id", "source", F.length("text").alias("l")).distinct(), "doc_id").collect()
    total, weights = sum(r["size"] for r in got), dict(zip(["a", "b", "z", "é", None], [1, 2, 3, 1, 2], strict=True))
    limits = {s: 3 * sum(r["size"] for r in m) for s, m in mixed(got).items()}
    targets, open_ = {}, dict(weights)
    while True:  # share by weight, fix what exceeds its limit, share the rest again
        level = (total - sum(targets.values())) / sum(open_.values())
        above = [s for s, w in open_.items() if w * level > limits[s]]
        if not above:
            break
        for s in above:
            targets[s] = limits[s]
            del open_[s]
    targets |= {s: w * level for s, w in open_.items()}
    for source, members in mixed(got).items():
        assert members[0]["target"] == pytest.approx(targets[source], rel=1e-3)  # the row without an id is missing here
        assert sum(r["taken"] for r in members) == pytest.approx(targets[source], rel=0.02)
        assert all(r["taken"] in [k * r["size"] for k in range(4)] and r["source_size"] * 3 == pytest.approx(limits[source], abs=9)
                   for r in members)
    key = lambda df: sorted(map(str, df.collect()))
    first = key(mix(docs))
    assert len(first) == len(rows)
    assert first == key(mix(docs.repartition(7))) != key(mix(docs, seed=1))


def test_every_document_can_be_drawn(spark):
    docs = make_documents(spark, [(i, "ab"[i % 2], "w " * (1 + i % 9)) for i in range(400)])
    taken = Counter()
    for seed in range(3):
        taken.update(r["doc_id"] for r in mix(docs, seed=seed).filter("copies > 0 AND target < source_size").collect())
    assert len(taken) > 180  # of the 200 documents whose source gives away a third of its words each time
    assert 0.6 < sum(taken.values()) / 600 < 0.73


def test_the_last_document_may_exceed_a_gap(spark):
    rows = [(i, "a", "w " * 85) for i in range(10)] + [(10 + i, "b", "w " * 10) for i in range(35)]
    taken = Counter()
    for r in mix(make_documents(spark, rows)).collect():
        taken[r["doc_id"] < 10] += r["taken"]
    assert taken == {True: 425, False: 800}  # the target of the first is 400: 425 is nearer than 340


def test_mix_of_few_documents(spark):
    one = make_documents(spark, [(1, None, "a b c")])
    assert [tuple(r) for r in mix(one).collect()] == [(1, 3, 3, 3.0, 1, 3)]
    empty = make_documents(spark, [(1, "a", None), (2, "b", " ")])
    assert {tuple(r) for r in mix(empty).collect()} == {(1, 0, 0, 0.0, 0, 0), (2, 0, 0, 0.0, 0, 0)}
    assert mix(one.limit(0)).count() == 0


def test_weights_repeat_in_code_point_order(spark):
    names = [None, "b", "B", "𝄞", "￿", "a"]
    got = cyclic_weights(spark.createDataFrame([(s,) for s in names], "source string"))
    assert dict(map(tuple, got.collect())) == {"B": 1, "a": 2, "b": 3, "￿": 1, "𝄞": 2, None: 3}


def features(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return words, [" ".join(words[i:i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)]


def resampled(docs, target, percent, min_words):
    """Plain recomputation of the draw; rows are ``(doc_id, text)``."""
    bucket = lambda f: zlib.crc32(f.encode()) % 10_000
    s, t = (Counter(bucket(f) for x in texts for f in features(x)[1]) for texts in ([x for _, x in docs], target))
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * (s.total() + 10_000) / ((s[b] + 1) * (t.total() + 10_000))))
    out, able = {}, []
    for i, text in docs:
        words, found = features(text)
        weight = sum(gain(bucket(f)) for f in found)
        h = int(hashlib.sha256(f"42:{i}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        out[i] = [i, len(found), weight, score, None]
        able += [(-score, i)] if len(words) >= min_words else []
    for rank, (_, i) in enumerate(sorted(able)[:percent * len(able) // 100], 1):
        out[i][4] = rank
    return sorted(map(tuple, out.values()))


def test_resampling_matches_plain_recomputation(spark):
    rng = np.random.default_rng(9)
    vocabulary = ["salt", "Tree", "ÉTÉ", "x9", "漢字", "a" * 31, "b" * 32, "c" * 100, "the", "of", "Q"] + [f"w{i}" for i in range(60)]
    text = lambda k: "".join(w + rng.choice([" ", "\n", "--", "_", "\x7f"]) for w in rng.choice(vocabulary, k))
    docs = [(i, text(rng.integers(0, 60))) for i in range(600)] + [(700, None), (701, ""), (702, "d" * 5000 + " " + text(3000))]
    docs += [(800 + i, docs[5][1]) for i in range(9)]
    target = [text(30), None, "salt tree salt"]
    frame = spark.createDataFrame([(i, t, 7) for i, t in docs], "doc_id long, text string, score int").repartition(5)
    items = spark.createDataFrame([(t,) for t in target], "text string")
    got = importance.resample(frame, items, percent=5, min_words=20)
    assert sorted(map(tuple, got.collect())) == resampled(docs, target, 5, 20)
    nobody = importance.resample(frame.limit(0), items, percent=5, min_words=20)
    assert nobody.columns == got.columns and nobody.count() == 0
    odd = spark.createDataFrame([(None, "a b"), (3, "a b"), (3, "a b")], "doc_id long, text string")
    ranks = [(r["doc_id"], r["rank"]) for r in importance.resample(odd, items, percent=50, min_words=1).collect()]
    assert sorted(ranks, key=str) == [(3, 1), (3, None), (None, None)]


@pytest.mark.parametrize("k", [1, 40, 1999, 2000])
def test_cutoff_is_the_exact_row(spark, k):
    rng = np.random.default_rng(k)
    rows = list(zip(rng.integers(0, 30, 2000).tolist(), range(2000), strict=True))
    keys = spark.createDataFrame(rows, "score long, doc_id long").repartition(6)
    assert importance.cutoff(keys, k, sorted_keys=5) == sorted(rows, key=lambda r: (-r[0], r[1]))[k - 1]


def mined(rows, anchors):
    """All windows by sorting all scores; rows are ``(id, label, whole numbers)``."""
    out = []
    for a, label, v in rows:
        if a not in anchors:
            continue
        scored = sorted((-int(np.dot(v, w)), i, other) for i, other, w in rows if i != a)
        for p, i, _ in [s for s in scored if s[2] == label][:5]:
            near = [(n, j) for n, j, other in scored if other != label and -80 * p <= -100 * n <= -100 * p]
            out += [(a, i, r, j, -p, -n) for r, (n, j) in enumerate(near[:5], 1)]
    return sorted(out)


def test_hard_negatives_match_sorted_scores(spark):
    rng = np.random.default_rng(5)
    x = rng.integers(-90, 260, size=(900, 6))
    x[200:260] = x[7]  # equal vectors tie
    x[300:320] = -x[0]
    labels = rng.choice(4, 900, p=[0.7, 0.1, 0.1, 0.1])
    labels[100] = 9  # an anchor without positives
    rows = [(i, int(k), v.tolist()) for i, (k, v) in enumerate(zip(labels, x, strict=True))]
    vectors = spark.createDataFrame(rows, "vec_id long, label int, v array<long>").withColumn("score", F.lit("x"))
    got = hard_negatives(vectors, vectors.filter("vec_id % 50 = 0"))
    assert sorted(map(tuple, got.collect())) == mined(rows, set(range(0, 900, 50)))
    assert hard_negatives(vectors.limit(0), vectors.limit(0)).count() == 0
    assert hard_negatives(vectors, vectors.limit(0)).count() == 0


def test_jobs_use_their_settings(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").collect()
    items = [r["text"] for r in spark.read.parquet(f"{small_dir}/benchmark.parquet").collect()]
    assert sorted(map(tuple, jobs.draw_benchmark_like(spark, small_dir).collect())) == \
        resampled([(r["doc_id"], r["text"]) for r in docs], items, 5, 20)
    vectors = [r for r in spark.read.parquet(f"{small_dir}/embeddings.parquet").collect() if r["label"] is not None]
    rows = [(r["vec_id"], (r["label"] + 1) % 10 if r["vec_id"] % 7 == 0 else r["label"],
             np.floor(256 * np.array(r["embedding"], float)).astype(int)) for r in vectors]
    assert sorted(map(tuple, jobs.mine_hard_negatives(spark, small_dir).collect())) == mined(rows, {r[0] for r in rows if r[0] % 100 == 0})
    got = {r["doc_id"]: r for r in jobs.mix_documents(spark, small_dir).collect()}
    assert all(got[r["doc_id"]]["size"] == len(re.findall(r"[^\x20\x09-\x0D]+", r["text"] or "")) for r in docs)
    assert sum({r["source_size"]: r["target"] for r in got.values()}.values()) == pytest.approx(sum(r["size"] for r in got.values()), rel=0.2)
