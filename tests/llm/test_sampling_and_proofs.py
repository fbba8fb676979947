"""SimHash groups, importance resampling and dataset manifests against plain versions."""

import hashlib
import math
import random
import re
from collections import Counter, defaultdict
from itertools import combinations
from zlib import crc32

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from ratecard.llm import simhash
from ratecard.llm.importance import RunTable, draw_alike
from ratecard.llm.jobs import verify_documents
from ratecard.llm.simhash import fingerprint_links, simhash_groups


def lowered(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def plain_simhash(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered(text))
    runs = [words[i : i + 4] for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(" ".join(run).encode(), 42) for run in runs]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def components(nodes, linked):
    """The smallest node that each node is connected to."""
    least = {n: n for n in nodes}

    def find(n):
        while least[n] != n:
            n = least[n]
        return n

    for a, b in combinations(nodes, 2):
        if linked(a, b):
            a, b = sorted((find(a), find(b)))
            least[b] = a
    return {n: find(n) for n in nodes}


def test_simhash_groups_equal_all_pairs(docs, rows, nothing):
    expected = {r[0]: plain_simhash(r[1]) for r in rows}
    group = components(sorted(i for i in expected if i is not None), lambda a, b: (expected[a] ^ expected[b]).bit_count() <= 4)
    found = simhash_groups(docs).collect()
    assert len(found) == len(rows)
    assert all((int(r.fingerprint, 16), r.component_id) == (expected[r.doc_id], group.get(r.doc_id)) and len(r.fingerprint) == 16 for r in found)
    assert len(set(group.values())) < len(group) - 20
    assert simhash_groups(nothing).count() == 0


@pytest.mark.parametrize("crowd", [simhash.CROWD, 30])
def test_crowded_and_calm_shards_connect_the_same_fingerprints(spark, monkeypatch, crowd):
    monkeypatch.setattr(simhash, "CROWD", crowd)
    monkeypatch.setattr(simhash, "VISITS", 5000)  # several searches for each batch
    rand = random.Random(8)
    flip = lambda code, n: code ^ sum(1 << b for b in rand.sample(range(64), n))
    centre = rand.getrandbits(64)
    codes = {flip(centre, rand.randint(0, 6)) for _ in range(300)} | {rand.getrandbits(64) for _ in range(200)}
    for code in list(codes)[:100]:
        codes.add(flip(code, rand.randint(3, 5)))
    expected = components(sorted(codes), lambda a, b: (a ^ b).bit_count() <= 4)
    signed = lambda n: n - (1 << 64) if n >> 63 else n
    links = fingerprint_links(spark.createDataFrame([(signed(c),) for c in codes], "bits long").repartition(3)).collect()
    linked = {frozenset((r.a % 2**64, r.b % 2**64)) for r in links}
    assert components(sorted(codes), lambda a, b: frozenset((a, b)) in linked) == expected


def plain_features(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered(text))
    return [" ".join(words[i : i + n]).encode() for n in (1, 2, 3) for i in range(len(words) - n + 1)], len(words)


@pytest.mark.parametrize("batch_words", [200_000, 50])
def test_draw_equals_plain_counts(spark, docs, rows, nothing, monkeypatch, batch_words):
    monkeypatch.setattr("ratecard.llm.importance.BATCH_WORDS", batch_words)
    rows = [r for r in rows if len(r[1] or "") < 20000]
    docs = docs.where("text is null or length(text) < 20000")
    target = [(rows[i][1],) for i in range(0, 30, 3)] + [(None,), ("",)]
    buckets = lambda texts: Counter(crc32(f) % 10000 for t in texts for f in plain_features(t)[0])
    s, t = buckets(r[1] for r in rows), buckets(r[0] for r in target)
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * (s.total() + 10000) / ((s[b] + 1) * (t.total() + 10000))))
    expected, eligible = Counter(), []
    for doc_id, text, *_ in rows:
        features, n_words = plain_features(text)
        weight, score = sum(gain(crc32(f) % 10000) for f in features), None
        if doc_id is not None:
            h = int(hashlib.sha256(f"42:{doc_id}".encode()).hexdigest()[:8], 16)
            score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
            if n_words >= 20:
                eligible.append((-score, doc_id))
        expected[doc_id, len(features), weight, score] += 1
    found = draw_alike(docs, spark.createDataFrame(target, "text string"), percent=30).collect()
    assert Counter(tuple(r)[:4] for r in found) == expected
    drawn = sorted((r.rank, -r.score, r.doc_id) for r in found if r.rank)
    assert [r[1:] for r in drawn] == sorted(eligible)[: 30 * len(eligible) // 100] and [r[0] for r in drawn] == [*range(1, len(drawn) + 1)]
    assert draw_alike(nothing, nothing).count() == 0


def test_equal_keys_do_not_merge_different_runs(monkeypatch):
    monkeypatch.setattr("ratecard.llm.importance.xxhash.xxh64_intdigest", lambda word: 7)  # every word collides
    found = [b"same-start-a", b"same-start-b", b"same-start-a", b"x"]
    table = RunTable(found, np.zeros(4, int), np.ones(4, bool), np.arange(4, 0, -1))
    assert sorted(table.count[table.count > 0]) == [1] * 7 + [2]
    assert table.slot[0] == table.slot[2] != table.slot[1]


def plain_hash(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_tree(leaves):
    """The root, and for each leaf its siblings from the bottom up."""
    siblings, nodes = [[] for _ in leaves], [(leaf, [i]) for i, leaf in enumerate(leaves)]
    while len(nodes) > 1:
        runs = [nodes[i : i + 3] for i in range(0, len(nodes), 3)]
        for run in runs:
            for j, (_, below) in enumerate(run):
                for i in below:
                    siblings[i] += [h for k, (h, _) in enumerate(run) if k != j]
        nodes = [(plain_hash(*(h for h, _ in run)), [i for _, below in run for i in below]) for run in runs]
    return nodes[0][0], siblings


@pytest.mark.parametrize("levels", [1, 2, 7])
def test_manifest_equals_a_tree_built_at_once(spark, monkeypatch, levels):
    defaults = (3, levels)  # small blocks make several exchanges
    monkeypatch.setattr("ratecard.llm.jobs.merkle_proofs.__defaults__", defaults)
    sizes = {"a": 58, "é": 1, "b": 9, None: 20, "": 28, "Z": 4}
    rows = [(i * 7 % 1000, None if i % 9 == 0 else f"text\n{i} é", source, None, i) for i, source in enumerate(s for s, n in sizes.items() for _ in range(n))]
    part = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    leaf = lambda r, text: plain_hash(*map(part, (r[0], r[2], r[3], r[4], text)))
    trees = {s: sorted(r for r in rows if r[2] == s) for s in sorted(sizes, key=lambda s: (s is not None, (s or "").encode()))}
    subs = {s: plain_tree([leaf(r, r[1]) for r in of]) for s, of in trees.items()}
    root, tops = plain_tree([sub for sub, _ in subs.values()])
    expected = {}
    for (source, of), top in zip(trees.items(), tops):
        for r, own in zip(of, subs[source][1]):
            expected[r[0]] = (leaf(r, r[1]), subs[source][0], root, plain_hash(*own, *top))
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, n_chars long")
    copied = F.when(F.col("doc_id") % 2 == 0, F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text"))
    found = verify_documents(docs.withColumn("row", copied), "row").collect()
    assert {r.doc_id: tuple(r)[1:5] for r in found} == expected and len(found) == len(rows)
    texts = {r[0]: r[1] for r in rows}
    for r in found:
        assert r.verified == (r.folded_root == root) == (r.doc_id % 2 == 1 or texts[r.doc_id] is None)


def test_manifest_of_odd_rows(docs, rows, nothing):
    full = lambda d: d.withColumn("lang", F.lit(None).cast("string")).withColumn("n_chars", F.length("text"))
    found = verify_documents(full(docs), "text").collect()
    assert len(found) == len(rows) and all(r.verified for r in found) and len({r.root for r in found}) == 1
    assert verify_documents(full(nothing), "text").count() == 0
