"""Operations on documents against plain versions over all pairs or lines."""

import os
import random
from collections import Counter, defaultdict

import numpy as np
import tiktoken

from ratecard.llm.bpe import PATTERN, ByteBPE, Tokenizer, read_ranks
from ratecard.llm.fingerprints import fingerprint, fingerprint_edits, likeness
from ratecard.llm.line_dedup import drop_repeated_lines
from ratecard.llm.near_duplicates import near_duplicate_groups, superminhash
from ratecard.llm.words import WordHashes, mix

SPACES = " \t\n\v\f\r"


def words_of(text):
    for space in SPACES[1:]:
        text = (text or "").replace(space, " ")
    return "".join(c.lower() if c.isascii() else c for c in text).split(" ") if text.strip(" ") else []


def shingles_of(text):
    words = [w for w in words_of(text) if w]
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_texts_that_share_a_passage_or_were_edited_apart_equal_all_pairs(spark):
    """Many texts in the same buckets, on both sides of the threshold."""
    rand = random.Random(12)
    word = lambda: str(rand.randrange(10**6))
    common = [word() for _ in range(300)]
    texts = [" ".join(common)]
    for edits in (3, 6, 9, 14, 20):
        for _ in range(12):
            copy = list(common)
            for at in rand.sample(range(300), edits):
                copy[at] = word()
            texts.append(" ".join(copy))
    for own in (30, 60, 120):
        texts += [" ".join([*common, *(word() for _ in range(own))]) for _ in range(10)]
    sets = [shingles_of(t) for t in texts]
    component = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
                low, high = sorted((component[i], component[j]))
                component = [low if c == high else c for c in component]
    found = near_duplicate_groups(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), percent=80, bands=48, rows=3)
    assert {r.doc_id: r.component_id for r in found.collect()} == dict(enumerate(component))
    assert 5 < len(set(component)) < len(texts) - 20


def test_near_duplicates_equal_all_pairs(docs, rows):
    sets = {r[0]: shingles_of(r[1]) for r in rows if r[0] is not None}
    component = {i: i for i in sets}

    def top(i):
        while component[i] != i:
            i = component[i]
        return i

    for a in sets:
        for b in sets:
            common = len(sets[a] & sets[b])
            if a < b and common and 100 * common >= 80 * (len(sets[a]) + len(sets[b]) - common):
                low, high = sorted((top(a), top(b)))
                component[high] = low
    found = near_duplicate_groups(docs).collect()
    assert len(found) == len(rows)
    for row in found:
        if row.doc_id is None:
            assert row.kept and row.component_id is None
        else:
            assert (row.n_shingles, row.component_id, row.kept) == (len(sets[row.doc_id]), top(row.doc_id), top(row.doc_id) == row.doc_id)


def test_separately_edited_copies_are_one_group(spark):
    # Made-up words: each copy is similar enough to the original only, whose id is in the middle.
    rand = random.Random(5)
    original = [f"w{rand.randrange(10**6)}" for _ in range(500)]
    texts = []
    for i in range(300):
        words = list(original)
        for place in range(i % 60, 500, 72) if i != 150 else ():
            words[place] = f"new{i}x{place}"
        texts.append((i, " ".join(words)))
    found = near_duplicate_groups(spark.createDataFrame(texts, "doc_id long, text string"), percent=85).collect()
    assert len(found) == 300 and {r.component_id for r in found} == {0}


def test_superminhash_estimates_similarity():
    elements = mix(np.arange(3000, dtype=np.uint64))
    a, b = superminhash(elements[:2000], 256), superminhash(elements[1000:], 256)
    assert abs((a == b).mean() - 1 / 3) < 0.1


def test_repeated_lines_equal_a_plain_pass(docs, rows):
    key = lambda line: "".join(c.lower() if c.isascii() else c for c in line.strip(SPACES))
    holders = defaultdict(set)
    for doc_id, text, *_ in rows:
        for line in (text or "").split("\n") if doc_id is not None else ():
            holders[key(line)].add(doc_id)
    drops = lambda doc_id, line: doc_id is not None and len(key(line)) >= 10 and min(holders[key(line)]) < doc_id
    expected = Counter()
    for doc_id, text, source, row, number in rows:
        lines = (text or "").split("\n")
        kept = [line for line in lines if not drops(doc_id, line)]
        expected[(doc_id, "\n".join(kept), source, row, number, len(lines), len(lines) - len(kept))] += 1
    assert Counter((*r.row, r.n_lines, r.n_dropped) for r in drop_repeated_lines(docs).collect()) == expected


def test_encoding_equals_the_plain_library(spark, docs, rows):
    ranks = read_ranks()
    small_leaves = ByteBPE(ranks, leaf_chars=16)
    plain = tiktoken.Encoding("plain", pat_str=PATTERN, mergeable_ranks={t: r for r, t in small_leaves.tokens.items()}, special_tokens={})
    for text in [r[1] or "" for r in rows if len(r[1] or "") < 20000] + ["it's  1234\x85\x1c ok　 's", " " * 99, "日本語" * 50]:
        ids = small_leaves.encode(text)
        assert ids == plain.encode_ordinary(text)
        assert small_leaves.decode(ids) == text.encode()
    tokenizer = Tokenizer(spark, ranks)
    encoded = docs.select("text", tokenizer.encode("text").alias("ids")).select("*", tokenizer.decode("ids").alias("back"))
    for text, ids, back in encoded.collect():
        assert ids == plain.encode_ordinary(text or "") and bytes(back) == (text or "").encode()


def test_fingerprints_estimate_generalised_jaccard():
    hashes = WordHashes()
    a, b = "u v w x y z " * 3 + "a b c d", "u v w x y z " * 2 + "a b e f g"
    counts = Counter(a.split()), Counter(b.split())
    truth = (counts[0] & counts[1]).total() / (counts[0] | counts[1]).total()
    assert abs(likeness(fingerprint(hashes.of(a.encode())), fingerprint(hashes.of(b.encode()))) - truth) < 0.15


def test_likeness_of_edits_is_near_the_exact_one(docs):
    def exact(a, b):
        a, b = (Counter(w for w in words_of(t) if w) for t in (a, b))
        return (a & b).total() / (a | b).total() if a or b else 1.0

    found = fingerprint_edits(docs).collect()
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    errors = [r.near_edited - exact(texts[r.doc_id], r.edited) for r in found]
    assert max(map(abs, errors)) < 0.25 and sum(map(abs, errors)) / len(errors) < 0.05


def test_fingerprints_of_edits_follow_the_ids(docs, rows):
    found = fingerprint_edits(docs).toPandas().drop_duplicates("doc_id").set_index("doc_id").sort_index()
    texts = {r[0]: r[1] or "" for r in rows if r[0] is not None}
    ids = sorted(texts)
    assert list(found.index) == ids
    by_text = {}
    for doc_id, after in zip(ids, [*ids[1:], ids[0]]):
        text, row = texts[doc_id], found.loc[doc_id]
        half = len(text) // 2
        if doc_id != rows[4][0]:  # this document is there twice, and one of the two follows the other
            assert row.edited == text[: len(text) - half] + texts[after][:half]
        assert row.n_chars == len(text)
        assert by_text.setdefault(text, row.fingerprint) == row.fingerprint


def test_operations_accept_an_empty_table(spark, nothing):
    assert near_duplicate_groups(nothing).count() == 0
    assert drop_repeated_lines(nothing).count() == 0
    assert fingerprint_edits(nothing).count() == 0
    assert nothing.select(Tokenizer(spark, read_ranks(os.environ["TOKENIZER_DIR"])).encode("text")).count() == 0
