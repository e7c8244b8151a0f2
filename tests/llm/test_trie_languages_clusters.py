"""The prefix trie, language identification and clustering, on small invented rows."""

from __future__ import annotations

import hashlib
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from stationkit.llm import centroids, jobs, languages, prefix_trie

TURNS = "conv_id long, turn long, role string, text string, depth int, key string"


def brute_force_trie(made: dict[int, tuple]) -> set[tuple]:
    members: dict[tuple, list[int]] = {}
    for c, turns in made.items():
        for d in range(len(turns) + 1):
            members.setdefault(turns[:d], []).append(c)
    out = set()
    for node, convs in members.items():
        below = [x for x in members if x[: len(node)] == node]
        parents = {y[:-1] for y in below if y}
        ends = ",".join(str(c) for c in sorted(convs) if made[c] == node)
        out.add((
            min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs),
            sum(len(x) == len(node) + 1 for x in below), sum(x not in parents for x in below),
            sum((len(members[x]) - 1) * len(x[-1][1].split()) for x in below if x), hashlib.sha256(ends.encode()).hexdigest(),
        ))
    return out


@pytest.mark.parametrize("shard_turns", [10**6, 60, 7])
def test_trie_equals_brute_force(spark, shard_turns):
    # Invented turns: half of the conversations are one text, others end within it or leave it.
    rng = np.random.default_rng(4)
    made = {c: tuple(("user", f"say {t} {'x ' * t}") for t in range(4)) for c in range(60)}
    for c in range(60, 120):
        made[c] = tuple((str(r), f"w{r} {t}") for t, r in enumerate(rng.integers(0, 3, rng.integers(1, 6))))
        if c % 3 == 0:
            made[c] = made[0][: c % 4 + 1] + made[c]
    made[500], made[501] = made[0][:2], (("", ""), ("", ""))
    rows = [(c, t, role or None, text or None, 0, "k") for c, turns in made.items() for t, (role, text) in enumerate(turns)]
    made[502], made[503] = (), ()
    df = spark.createDataFrame(rows + [(None, 1, "a", "b", 0, "k")], TURNS)
    ids = spark.createDataFrame([(c,) for c in made] + [(None,)], "conv_id long")
    found = prefix_trie.prefix_trie(df, ids, shard_turns).collect()
    assert len(found) == len(set(found)) and {tuple(r) for r in found} == brute_force_trie(made)


def test_trie_of_nothing(spark):
    assert prefix_trie.prefix_trie(spark.createDataFrame([], TURNS)).collect() == []


def test_queue_keeps_order_when_it_spills():
    numbers = [int(x) for x in np.random.default_rng(5).permutation(1000)]
    queue = prefix_trie.SpillingQueue(most=30)
    for x in numbers[:700]:
        queue.push((x, "m"))
    smallest = sorted(numbers[:700])
    assert queue.pop((smallest[0] + 5000,)) is None
    assert [queue.pop((x,))[0] for x in smallest[:300]] == smallest[:300]
    for x in numbers[700:]:
        queue.push((x, "m"))
    rest = sorted(smallest[300:] + numbers[700:])
    assert [queue.pop((x,))[0] for x in rest] == rest and queue.pop(()) is None


def test_languages_of_held_out_documents(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    found = jobs.document_languages(spark, folder)
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet"))
    assert found.count() == docs.count()
    rows = found.join(docs, "doc_id").where("held_out and lang is not null").select("lang", "lang_pred").collect()
    assert len(rows) > 100 and np.mean([r.lang == r.lang_pred for r in rows]) > 0.97


def test_languages_of_odd_texts(spark):
    # Made-up words of two languages; a third is known from one document only.
    rng = np.random.default_rng(6)
    say = lambda letters: " ".join("".join(rng.choice(list(letters), 5)) for _ in range(80))
    rows = [(i, say("abcde"), "aa", 1.0) for i in range(20)] + [(i, say("vwxyz"), "zz", 1.0) for i in range(20, 30)]
    rows += [(30, "ほげほげ ほげほげ ほげ", "jj", 1.0), (31, None, "aa", 1.0), (32, say("abcde"), None, 1.0), (33, "", "zz", 1.0)]
    model = languages.learned(spark.createDataFrame(rows, "doc_id long, text string, lang string, score double"))
    assert model.languages == ["aa", "zz", "jj"]
    long = "abcde " * 400_000 + "vwxyz " * 100_000
    texts = [None, "", "12 34 !?", "abcd", "vwxy wxyz", "ほげほげ", "q", long, say("xyz").upper()]
    df = spark.createDataFrame(list(enumerate(texts)), "id long, text string")
    found = {r.id: (r.lang_pred, r.score) for r in languages.with_language(df, model, ["id"]).collect()}
    assert [found[i][0] for i in range(9)] == ["und", "und", "und", "aa", "zz", "jj", "aa", "aa", "zz"]
    assert all(0 <= s <= 1 for _, s in found.values()) and found[3][1] > 0.9
    none = languages.learned(df.where("false").withColumn("lang", F.lit("x")))
    assert none.languages == [] and languages.identified("abc", none) == ("und", 0.0)


def test_bytes_for_more_than_eight_languages(spark):
    alphabets = ["ab", "cd", "ef", "gh", "ij", "kl", "mn", "op", "qr", "st"]
    rows = [(f"{a[0]}{a[1]}{a[0]} {a[1]}{a[1]}{a[0]} " * 20, f"l{i}") for i, a in enumerate(alphabets)]
    model = languages.learned(spark.createDataFrame(rows, "text string, lang string"))
    assert [languages.identified(a * 3, model)[0] for a in alphabets] == [f"l{i}" for i in range(10)]


def brute_force_clusters(ids, vectors, k, rounds):
    ints = [[int(np.floor(64 * float(x))) for x in v] for v in vectors]
    order = sorted(range(len(ids)), key=lambda i: hashlib.sha256(f"1:{ids[i]}".encode()).hexdigest())
    centres = [ints[i] for i in order[:k]]
    far = lambda v, c: sum((a - b) ** 2 for a, b in zip(v, c))
    place = lambda v: min(range(len(centres)), key=lambda j: (far(v, centres[j]), j))
    for _ in range(rounds):
        at = [place(v) for v in ints]
        for j in set(at):
            own = [v for v, a in zip(ints, at) if a == j]
            centres[j] = [sum(x) // len(own) for x in zip(*own)]
    at = [place(v) for v in ints]
    d = [far(v, centres[a]) for v, a in zip(ints, at)]
    digest = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centres]
    return {(i, a, x, sum(y for y, b in zip(d, at) if b == a), sum(d), digest[a]) for i, a, x in zip(ids, at, d)}


def test_clusters_equal_brute_force(spark):
    rng = np.random.default_rng(7)
    vectors = rng.normal(size=(300, 64)).astype("f4") + rng.integers(-2, 3, (300, 1))
    vectors[50:150] = vectors[50]  # ties
    vectors[3] = 1e6 * np.sign(vectors[3])
    rows = [(i, v.tolist(), 0) for i, v in enumerate(vectors)]
    odd = [(900, None, 0), (901, [float("nan")] * 64, 0), (902, [None] * 64, 0), (903, [1.0] * 63, 0), (904, [float("inf")] * 64, 0), (None, [1.0] * 64, 0)]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, cluster int")
    clipped = np.clip(vectors, -(2**18), 2**18)
    assert {tuple(r) for r in centroids.clusters(df).collect()} == brute_force_clusters(range(300), clipped, 16, 3)
    few = df.where("vec_id < 3 or vec_id > 300")
    assert {tuple(r) for r in centroids.clusters(few).collect()} == brute_force_clusters(range(3), clipped[:3], 16, 3)
    assert centroids.clusters(df.where("false")).count() == 0


def test_transform_keeps_distances():
    h = centroids.hadamard(64)
    assert (h @ h.T == 64 * np.eye(64)).all() and (h[0] == 1).all()
