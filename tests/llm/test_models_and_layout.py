"""Models, sampling, sharding and search, on rows made up for the tests."""

import json
import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from ratecard.llm.language_model import PRIOR, score_texts, train_pair_model
from ratecard.llm.mixing import mix_documents, n_words, plan_mix, with_shards
from ratecard.llm.nearest import nearest_neighbours
from ratecard.llm.quality import WIDTH, encode, fit, quality_scorer, train_quality_model
from ratecard.llm.sharding import assign_shards
from ratecard.llm.tool_calls import link_tool_calls


def tokens_of(text):
    return [*(text or "").encode().lower().split(), b"\n"]


@pytest.mark.parametrize("most_words, most_pairs", [(2**20, 2**23), (300, 200), (1, 1)])
def test_scores_equal_exact_counts(docs, rows, most_words, most_pairs):
    """Whether counts are sent to the workers (first case), shuffled (last case), or some of both."""
    unseen = [(-1, "never seen " + rows[0][1], None, None, None), (-2, "twice new twice new", None, None, None)]
    texts = docs.union(docs.sparkSession.createDataFrame(unseen, docs.schema))
    counts, pairs = Counter(), Counter()
    for row in rows:
        counts.update(tokens_of(row[1]))
        pairs.update(zip([b"\n", *tokens_of(row[1])], tokens_of(row[1])))
    total, every = counts.total(), counts.total() + len(counts) + 1

    expected = defaultdict(list)
    for doc_id, text, *_ in rows + unseen:
        tokens = tokens_of(text)
        share = {t: (counts[t] + 1) / every for t in tokens}
        score = sum(math.log10((pairs[p] + PRIOR * share[p[1]]) / (counts[p[0]] + PRIOR)) for p in zip([b"\n", *tokens], tokens))
        expected[doc_id].append((len(tokens), sum(t in counts for t in tokens), total, sum(math.log10(share[t]) for t in tokens), score))
    found = score_texts(texts, F.coalesce(F.col("doc_id") >= 0, F.lit(True)), most_words, most_pairs).collect()
    assert Counter(r.doc_id for r in found) == Counter({k: len(v) for k, v in expected.items()})
    for row in found:
        *numbers, base, score = expected[row.doc_id][0]
        assert [row.n_tokens, row.n_known, row.train_tokens] == numbers
        assert math.isclose(row.base_score, base, rel_tol=1e-9)
        # The filter's levels are a factor of 1.5 apart.
        assert math.isclose(row.score, score, rel_tol=1e-9, abs_tol=0 if most_pairs == 1 else math.log10(1.5) * row.n_tokens)
    assert sum(r.score for r in found) > sum(r.base_score for r in found)


def test_pair_probabilities_add_up_but_for_false_hits(docs):
    model = train_pair_model(docs)
    share = np.r_[1, model.counts[1:] + 1] / (model.n_tokens + model.n_words + 1)
    words = np.r_[0, model.words]  # the first stands for every unseen word
    left = PRIOR / (model.counts - model.rounded_off + PRIOR)
    false_hits = []
    for before in range(1, len(words), 20):
        chain = np.stack([np.full(len(words), words[before]), words], 1).ravel()  # before, unseen, before, first word, ...
        gains = model.gains(chain, model.classes(chain))[0][1::2]
        own = np.r_[1, left[1:]]  # booked on the word itself, for the one after it
        excess = (share * 10**gains / own * left[before]).sum() - 1
        assert excess > -1e-9
        false_hits.append(excess * (model.counts + PRIOR)[before])
    assert np.mean(false_hits) < 0.005 * len(words)


def test_scores_without_training_text(docs, nothing):
    assert {r.score for r in score_texts(docs, F.lit(False)).collect()} == {0.0}
    assert score_texts(nothing, F.lit(True)).count() == 0


def test_mix_meets_its_targets(spark, docs, rows, nothing):
    docs = docs.where("text is null or length(text) < 20000")  # a source is off by up to a document's size
    size = n_words("row.text")
    taken = with_shards(docs, plan_mix(docs)).select("row.source", "source_size", "target", size.alias("size"), (size * F.size("shards")).alias("taken"))
    found = taken.groupBy("source").agg(F.first("target").alias("target"), F.sum("taken").alias("taken"), F.max(F.expr("taken - 3 * size")).alias("over"))
    found = {r.source: r for r in found.collect()}
    assert set(found) == {"a", "b", None} and all(r.over <= 0 for r in found.values())
    assert all(abs(r.taken - r.target) <= 0.05 * r.target + 5 for r in found.values())
    mixed = mix_documents(docs)
    assert mixed.columns == docs.columns
    assert Counter(mixed.collect()) == Counter(mix_documents(docs).collect())
    assert mix_documents(nothing).count() == 0


def test_shards_are_even_and_gapless(docs, rows, nothing):
    for key in ("doc_id", "row"):  # all rows but one share a value of the second
        slots = defaultdict(list)
        for r in assign_shards(docs, key, shards=7).collect():
            slots[r.shard].append(r.slot)
        assert set(slots) == set(range(7)) and sum(map(len, slots.values())) == len(rows)
        assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
        assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert assign_shards(nothing, "doc_id").count() == 0


def test_one_more_shard_moves_little_but_its_share(spark):
    keys = spark.range(6000)
    before, after = ({r.row.id: r.shard for r in assign_shards(keys, "id", shards).collect()} for shards in (11, 12))
    moved = [key for key in before if before[key] != after[key]]
    assert 1 / 12 <= len(moved) / len(before) < 1.7 / 12
    assert sum(after[key] == 11 for key in moved) > 0.6 * len(moved)


def test_quality_model_tells_unseen_noise_from_prose(spark, nothing):
    rand = random.Random(1)
    prose = lambda: " ".join(rand.choice(["the", "river", "was", "cold.", "We", "walked", "on"]) for _ in range(120))
    noise = lambda: "".join(rand.choice("xq#7$ %Z9\n") for _ in range(500))
    rows = [(i, noise() if i % 2 else prose(), 1 - i % 2) for i in range(300)] + [(None, None, None), (301, "", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    model = train_quality_model(docs, docs.where("doc_id < 200"))
    scored = docs.select("doc_id", "quality", quality_scorer(model)("text").alias("score")).collect()
    assert all(0 <= r.score <= 1 for r in scored)
    unseen = [r for r in scored if r.doc_id and 200 <= r.doc_id < 300]
    assert np.mean([(r.score >= 0.5) == r.quality for r in unseen]) > 0.95
    assert train_quality_model(nothing, docs) is None


def test_long_texts_keep_short_passages(monkeypatch):
    assert len(encode(b"a" * 600_000)) == 600_000 // 512
    whole = encode(b"ab, " * 40_000)
    monkeypatch.setattr("ratecard.llm.quality.SLICE_BYTES", 512 * 8)
    assert np.abs(encode(b"ab, " * 40_000)[:300] - whole[:300]).max() < 0.06
    assert encode(b"").shape == (1, whole.shape[1])


def test_gradients_follow_the_loss():
    rand = np.random.default_rng(2)
    bags, labels = [rand.normal(size=(n, WIDTH)) for n in (1, 5, 3)], np.array([1.0, 0.0, 1.0])
    model, starts, passages = fit(bags, labels, epochs=1), np.array([0, 1, 6]), np.concatenate(bags)

    def loss():
        score = model.forward(passages, starts)["score"]
        return -np.mean(labels * np.log(score) + (1 - labels) * np.log(1 - score))

    for name, gradient in model.gradients(passages, starts, labels).items():
        weight, at = model.weights[name], np.unravel_index(np.abs(gradient).argmax(), gradient.shape)
        weight[at] += 1e-5
        above = loss()
        weight[at] -= 2e-5
        assert math.isclose((above - loss()) / 2e-5, gradient[at], rel_tol=1e-3, abs_tol=1e-7)
        weight[at] += 1e-5


def test_neighbours_nearly_equal_a_full_search(spark):
    rand = np.random.default_rng(4)
    vectors = rand.normal(size=(1500, 24)).tolist()
    vectors[10:40] = [vectors[3]] * 30
    odd = [(1500, None), (1501, []), (1502, [0.0] * 24), (1503, [float("nan")] * 24), (1504, [None] * 24), (1505, [1.0, 2.0]), (None, vectors[0])]
    table = spark.createDataFrame([*enumerate(vectors), *odd], "vec_id long, embedding array<double>")
    found = defaultdict(list)
    for r in nearest_neighbours(table.where("vec_id % 50 = 0 or vec_id in (3, 1505)"), table).orderBy("query_id", "rank").collect():
        found[r.query_id].append((r.vec_id, r.score))
    unit = np.array(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
    hits = []
    for query in [*range(0, 1500, 50), 3]:
        score = unit @ unit[query]
        score[query] = -9
        best = sorted(range(1500), key=lambda i: (-round(score[i], 12), i))[:5]
        assert len(found[query]) == 5 and all(abs(score[i] - s) < 1e-12 for i, s in found[query])
        hits.append(len(set(best) & {i for i, _ in found[query]}) / 5)
    assert [i for i, _ in found[3]] == [10, 11, 12, 13, 14]
    assert np.mean(hits) >= 0.9 and set(found) == {*range(0, 1500, 50), 3}
    few = table.where("vec_id < 3")
    assert nearest_neighbours(few, few).count() == 6
    assert nearest_neighbours(table.where("vec_id < 0"), table).count() == 0


def test_tool_calls_are_linked_in_order(spark):
    schemas = {"add": {"type": "object", "properties": {"n": {"type": "integer", "minimum": 0}}, "required": ["n"], "additionalProperties": False}}
    # Calls and results made up for the test, with a chain, a circle and broken arguments.
    chain = [(1, i, f"c{i}", "add", f'{{"n": {i}}}', f"c{i - 1}" if i else None) for i in range(40)]
    calls = chain + [
        (2, 0, "x", "add", '{"n": 1}', "y"), (2, 1, "y", "add", '{"n": 1}', "x"), (2, 2, "bad", "add", '{"n": -1, "m": 0}', "gone"),
        (2, 3, "text", "add", "{n", None), (2, 4, "nan", "add", '{"n": NaN}', None), (2, 5, "tool", "other", "{}", None),
        (2, 6, "open", "add", '{"n": 2}', None), (2, 7, "text", "add", '{"n": 3}', None), (2, 8, None, "add", '{"n": 3}', None),
    ]
    results = [(c[0], c[1], c[2], "done") for c in calls if c[2] != "open"] + [(3, 0, "lost", "é")]
    calls = spark.createDataFrame(calls, "conv_id long, turn long, call_id string, name string, arguments string, parent_id string")
    results = spark.createDataFrame(results, "conv_id long, turn long, call_id string, result string")
    found = {(r.conv_id, r.call_id, r.status): r for r in link_tool_calls(calls, results, schemas).collect()}
    status = {key[:2]: key[2] for key in found if key[1] and key[2] != "repeated"}
    assert [key for key in found if key[2] == "repeated"] == [(2, "text", "repeated")]
    assert all(found[1, f"c{i}", "ok"].step == i for i in range(40))
    assert found[1, "c3", "ok"].line == '{"after":"c2","arguments":{"n":3},"id":"c3","name":"add","result":"done"}'
    assert [status[2, c] for c in ("x", "y", "bad", "text", "nan", "tool", "open")] == ["circular"] * 2 + ["invalid"] * 4 + ["unanswered"]
    assert found[2, "bad", "invalid"].errors == ["arguments.m is unknown", "arguments.n is below the minimum"]
    assert json.loads(found[3, "lost", "stray"].line) == {"id": "lost", "result": "é"}
    assert {(2, None, "unidentified"), (2, None, "stray")} <= set(found)
    assert link_tool_calls(calls.limit(0), results.limit(0), schemas).count() == 0


def test_any_arguments_give_a_line(spark):
    schemas = {"add": {"type": ["integer", "null"]}}
    texts = ["1", "null", "1e999", '"\\ud800"', "[" * 100_000, "true", "", None]  # made up, mostly broken
    calls = spark.createDataFrame([(1, i, f"c{i}", "add", text, None) for i, text in enumerate(texts)], "conv_id long, turn long, call_id string, name string, arguments string, parent_id string")
    results = spark.createDataFrame([(1, i, f"c{i}", "done") for i in range(len(texts))], "conv_id long, turn long, call_id string, result string")
    found = {r.turn: r for r in link_tool_calls(calls, results, schemas).collect()}
    assert [found[i].status for i in range(len(texts))] == ["ok"] * 2 + ["invalid"] * 6
    assert json.loads(found[2].line)["arguments"] == "1e999" and json.loads(found[0].line)["arguments"] == 1
    assert found[5].errors == ["arguments is not of type integer or null"]


def test_repeated_tool_calls_and_results_keep_their_rows(spark):
    # Calls and results made up for the test; two calls are equal in everything.
    calls = [(1, 0, "a", "add", "1", None), (1, 2, "b", "add", "2", "a"), (1, 4, "b", "add", "3", "b"), (1, 4, "b", "add", "3", "b"), (1, 6, "a", "add", "4", "gone")]
    results = [(1, 1, "a", "one"), (1, 3, "a", "two"), (1, 3, "a", "two"), (1, 5, "lost", "x"), (1, 7, "lost", "y")]
    calls = spark.createDataFrame(calls, "conv_id long, turn long, call_id string, name string, arguments string, parent_id string")
    results = spark.createDataFrame(results, "conv_id long, turn long, call_id string, result string")
    found = link_tool_calls(calls, results, {"add": {"type": "integer"}}).collect()
    again = '{"after":"b","arguments":3,"id":"b","name":"add"}'
    assert Counter((r.turn, r.step, r.status, r.line) for r in found) == Counter([
        (0, 0, "ok", '{"arguments":1,"id":"a","name":"add","result":"one"}'),
        (2, 1, "unanswered", '{"after":"a","arguments":2,"id":"b","name":"add"}'),
        (4, 2, "repeated", again), (4, 2, "repeated", again),
        (6, 0, "repeated", '{"after":"gone","arguments":4,"id":"a","name":"add"}'),
        (3, None, "repeated", '{"id":"a","result":"two"}'), (3, None, "repeated", '{"id":"a","result":"two"}'),
        (5, None, "stray", '{"id":"lost","result":"x"}'), (7, None, "stray", '{"id":"lost","result":"y"}'),
    ])
