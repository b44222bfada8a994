"""Joins, samples, shards and files against brute force; all rows are made up for the tests."""

import json
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from brickyard.llm import components, mixing, sharding, similar, token_files, tool_calls


def gram_sets(docs, n):
    for i, text in docs:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        yield i, {tuple(words[j:j + n]) for j in range(max(len(words) - n, 0) + 1)} if words else set()


def groups(docs, n, percent):
    sets = dict(gram_sets(docs, n))
    root = {i: i for i in sets}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a in sets:
        for b in sets:
            if a < b and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((find(a), find(b)))
                root[high] = low
    return {i: (len(s), find(i)) for i, s in sets.items()}


def edited_copies():
    rng, docs = random.Random(3), [None, "", "a", "A", "a b", "b a", " \t"]
    for size in (9, 14, 45, 130):
        base = [f"w{rng.randrange(900)}" for _ in range(size)]
        for _ in range(25):
            words = list(base)
            for _ in range(rng.choice([0, 1, 1, 2, 4])):
                words[rng.randrange(size)] = f"w{rng.randrange(900)}"
            docs.append(" ".join(words))
    return list(enumerate(docs))


@pytest.mark.parametrize("n, percent, size", [(3, 90, None), (5, 80, None), (3, 90, 10 ** 12)])
def test_similar_groups_match_all_pairs(spark, n, percent, size):
    docs = edited_copies()
    if size:  # as for a huge corpus: segments that also index subsets without one member
        assert any(b.deletions for b in similar.bands(percent, size)[:20])
    table = spark.createDataFrame(docs, "doc_id long, text string").repartition(3)
    found = similar.similar_groups(table, n, percent, documents=size)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found.collect()} == groups(docs, n, percent)


@pytest.mark.parametrize("n, percent", [(3, 90), (5, 80)])
def test_all_links_are_found(spark, n, percent):
    docs = edited_copies()
    sets = dict(gram_sets(docs, n))
    alike = {(a, b) for a in sets for b in sets if a != b and sets[a] and sets[b]
             and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])}
    table = spark.createDataFrame(docs, "doc_id long, text string").repartition(3)
    members, links = similar.similar_pairs(table, n, percent)
    rows = similar.with_link_counts(members, links).collect()
    linked = {(r.a, r.b) for r in links.collect()}
    found = {(x.doc_id, y.doc_id) for x in rows for y in rows if x.doc_id != y.doc_id and None not in (x.node, y.node)
             and (x.node == y.node or (min(x.node, y.node), max(x.node, y.node)) in linked)}
    assert found == alike
    assert {r.doc_id: r.n_links for r in rows} == {i: sum(a == i for a, _ in alike) for i in sets}
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == groups(docs, n, percent)


@pytest.mark.parametrize("percent", [80, 90])
def test_prefixes_allow_for_links_at_the_threshold(spark, percent):
    short, long = similar._prefixes(F.col("id"), F.col("id") * 2, percent)
    for size, early, most in spark.range(1, 5000).select("id", short, long).collect():
        allowed = size * (100 - percent) // percent + 1
        assert (early, most) == (min(2 * size - 2 * size * percent // (100 + percent), allowed), min(2 * size, allowed))


def test_components_of_a_long_chain(spark):
    edges = spark.range(1, 60).select(F.col("id").alias("a"), (F.col("id") - 1).alias("b"))
    edges = edges.unionByName(spark.createDataFrame([(100, 101), (5, 5)], "a long, b long"))
    assert {(r.node, r.root) for r in components.connected(edges).collect()} == {(i, 0) for i in range(60)} | {(100, 100), (101, 100)}


def test_mix_meets_its_targets(spark):
    rng = random.Random(1)
    docs = [(i, " ".join(["w"] * rng.choice([0, 1, 5, 40])), rng.choice(["a", "b", "b", "b", None])) for i in range(200)]
    docs += [(None, None, "a"), (3, "w w", "a"), (3, "w w", "a")]
    table = spark.createDataFrame(docs, "doc_id long, text string, source string")
    rows = mixing.mix_by_words(table).collect()
    again = mixing.mix_by_words(table.repartition(5)).collect()
    assert len(rows) == len(docs) and sorted(map(str, rows)) == sorted(map(str, again))
    mixed = mixing.mixed_documents(table)
    assert mixed.columns == table.columns
    copies = mixed.collect()
    for source in ("a", "b", None):
        own = [r for r in rows if r.source == source]
        # Documents stay whole, so the nearest that a source can end is half a document away.
        for total in (sum(r.taken for r in own), sum(len(r.text.split()) for r in copies if r.source == source)):
            assert abs(total - own[0].target) <= max(r.size for r in own) / 2 + 0.5
        assert all(r.taken in (0, r.size, 2 * r.size) for r in own)


def test_inclusion_follows_the_preference(spark):
    rows = spark.range(6000).select(F.col("id").alias("doc_id"), F.lit("a").alias("source"), F.lit(10).cast("long").alias("size"),
                                    (F.col("id") % 3 + 1).alias("factor"))
    targets = spark.createDataFrame([("a", 0, 60000, 18000.0)], "source string, source_no int, source_size long, target double")
    taken = mixing.mix(rows, targets, preference=F.col("factor")).filter("taken > 0").groupBy("factor").count()
    shares = {r["factor"]: r["count"] / 2000 for r in taken.collect()}
    # 30 % of all rows, shared out as 1 : 2 : 3.
    assert sum(shares.values()) == pytest.approx(0.9) and all(abs(shares[f] - 0.15 * f) < 0.04 for f in (1, 2, 3))


def planned_targets(sizes, weights=(3, 1, 2), share=1.5, most=2):
    """Target of each source, filled up step by step."""
    names = sorted((s for s in sizes if s is not None)) + [None] * (None in sizes)
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    full, left = set(), share * sum(sizes.values())
    while True:
        rest = left - sum(most * sizes[s] for s in full)
        among = sum(weight[s] for s in names if s not in full)
        over = {s for s in names if s not in full and rest * weight[s] / among > most * sizes[s]}
        if not over:
            return {s: most * sizes[s] if s in full else rest * weight[s] / among for s in names}
        full |= over


@pytest.mark.parametrize("sizes", [{"a": 10, "b": 500, "c": 90, "B": 7, None: 40}, {"x": 5}, {"a": 0, "b": 10, "ä": 30}])
def test_targets_match_filling_up_step_by_step(spark, sizes):
    found = mixing.source_targets(spark.createDataFrame(list(sizes.items()), "source string, source_size long")).collect()
    assert {r.source: r.target for r in found} == pytest.approx(planned_targets(sizes))


def test_mix_keeps_documents_whole(spark):
    texts = {(f"{s} {i}\n" + "word  " * (i * 7 % 90), s) for s in ("a", "b", "c") for i in range(40)}
    table = spark.createDataFrame([(i, *t) for i, t in enumerate(sorted(texts))], "doc_id long, text string, source string")
    mixed = {(r.text, r.source) for r in mixing.mixed_documents(table).collect()}
    assert mixed <= texts and {s for _, s in mixed} == {"a", "b", "c"}


def test_curve_visits_neighbours(spark):
    points = spark.range(1 << 9).select(*[F.shiftright("id", 3 * j).bitwiseAND(7).alias(f"c{j}") for j in range(3)])
    rows = sorted(points.withColumn("at", sharding.hilbert_index([F.col(f"c{j}") for j in range(3)], 3)).collect(), key=lambda r: r["at"])
    assert [r["at"] for r in rows] == list(range(1 << 9))
    assert all(sum(abs(x - y) for x, y in zip(a[:3], b[:3])) == 1 for a, b in zip(rows, rows[1:]))


def test_shards_are_even_and_narrow(spark):
    docs = spark.range(960).select("id", (F.col("id") % 16).cast("string").alias("x"), F.floor(F.col("id") / 60).alias("y"))
    docs = docs.unionByName(spark.createDataFrame([(None, None, None), (5, "a", None)], "id long, x string, y long"))
    rows = sharding.hilbert_shards(docs, ["x", "y"], ["id"], shards=16).collect()
    shards = [[r for r in rows if r.shard == s] for s in range(16)]
    assert {len(s) for s in shards} == {60, 61} and all(sorted(r.slot for r in s) == list(range(len(s))) for s in shards)
    assert sum(len({r.x for r in s}) for s in shards) / 16 < 7  # of 16 values
    assert sharding.hilbert_shards(docs.limit(0), ["x", "y"], ["id"]).count() == 0


@pytest.mark.parametrize("size", [1, 2, 3, 1000, 4097])
def test_permutation_is_one_to_one(size):
    assert sorted(token_files.permuted(np.arange(size), size, 5)) == list(range(size))


def test_files_hold_every_token_and_resume(spark, tmp_path):
    texts = [None, "", "é"] + ["abc" * i for i in range(40)]
    docs = spark.createDataFrame([(t,) for t in texts], "text string").repartition(3)
    as_bytes = lambda: lambda text: np.frombuffer(text.encode(), np.uint8).astype(np.uint16).tobytes()
    sequences = token_files.packed(docs, as_bytes, end=256, length=16)
    index = token_files.write_training_order(sequences, str(tmp_path / "files"), key=1, per_shard=10).orderBy("slot").collect()
    read = list(token_files.read_from(str(tmp_path / "files"), 0, 16, 10))
    assert [r.slot for r in index] == list(range(len(read)))
    assert [r.crc32 for r in index] == [zlib.crc32(s.tobytes()) for s in read]
    assert sorted(t for s in read for t in s if t != 256) == sorted(b for t in texts for b in (t or "").encode())
    assert [s.tolist() for s in token_files.read_from(str(tmp_path / "files"), 13, 16, 10)] == [s.tolist() for s in read[13:]]


def test_tool_calls_are_linked_ordered_and_checked(spark):
    calls = spark.createDataFrame([
        (1, 0, "b", "add", '{"y": 2, "x": "${a}"}'), (1, 1, "a", "add", '{"x":1,"y":2}'), (1, 2, "c", "add", '{"x":"1"}'),
        (1, 3, "d", "add", '{"x":"${e}","y":1}'), (1, 4, "e", "add", '{"x":"${d}","y":1}'), (1, 5, None, "none", "not JSON"),
    ], "conv_id long, turn int, call_id string, name string, arguments string")
    results = spark.createDataFrame([(1, 6, "a", "3"), (1, 7, "a", "later"), (1, 8, "z", "lost"), (None, 1, None, None)],
                                    "conv_id long, turn int, call_id string, content string")
    schemas = {"add": {"x": ("string", True), "y": ("integer", True)}}
    rows = {(r.conv_id, r.call_id, r.link): r for r in tool_calls.format_tool_calls(calls, results, schemas).collect()}
    assert len(rows) == 9 and '"later"' in rows[1, "a", "no_call"].json
    a, b = rows[1, "a", "linked"], rows[1, "b", "no_result"]
    assert (a.depth, b.depth) == (0, 1) and a.position < b.position
    assert a.problem == "x is no string" and b.problem is None
    assert a.json == '{"arguments":{"x":1,"y":2},"id":"a","name":"add","result":"3"}'
    assert b.json == '{"arguments":{"x":"${a}","y":2},"id":"b","name":"add"}'
    assert rows[1, "c", "no_result"].problem == "y is missing"
    assert rows[1, "d", "no_result"].depth is None and rows[1, "z", "no_call"].problem is None
    assert rows[1, None, "no_result"].problem == "arguments are no JSON object"
    assert rows[1, None, "no_result"].json == '{"arguments":"not JSON","name":"none"}'


def test_depths_match_a_plain_search(spark):
    rng = random.Random(3)
    needs = {("long", i): [i - 1] * (i > 0) for i in range(200)}
    for conv in range(12):  # made-up calls with none to three references, some of them in cycles
        for i in range(15):
            before = rng.sample(range(i), min(i, rng.choice([0, 1, 1, 2, 3])))
            needs[f"c{conv}", i] = before + ([rng.randrange(15)] if rng.random() < 0.04 else [])
    depth = {}
    while found := {k: 1 + max((depth[k[0], n] for n in ns), default=-1) for k, ns in needs.items()
                    if k not in depth and all((k[0], n) in depth for n in ns if n != k[1]) and k[1] not in ns}:
        depth |= found
    itself = {k for k, ns in needs.items() if k[1] in ns}
    rows = [(c, str(i), 0, i, " ".join("${%d}" % n for n in ns)) for (c, i), ns in needs.items()]
    calls = spark.createDataFrame(rows, "conv_id string, call_id string, occurrence long, turn int, arguments string")
    assert {(r.conv_id, int(r.call_id)): r.depth for r in tool_calls.depths(calls).collect()} == depth
    assert len(depth) < len(needs) and depth["long", 199] == 199 and not itself & set(depth)
    assert tool_calls.depths(calls.limit(0)).isEmpty()


def test_repeated_identifiers_keep_every_call_and_result(spark):
    calls = spark.createDataFrame([
        (1, 0, "a", "f", '{"v":1}'), (1, 0, "a", "f", '{"v":1}'), (1, 2, "b", "f", '{"v":"${a}"}'), (1, 4, "a", "f", '{"v":"${b}"}'),
        (1, 6, "a", "g", '{"v":"${a}"}'), (None, 0, "a", "f", "{}"), (None, 0, "a", "f", "{}"),
    ], "conv_id long, turn int, call_id string, name string, arguments string")
    results = spark.createDataFrame([(1, 1, "a", "one"), (1, 5, "a", "two"), (None, 1, "a", "x"), (None, 1, "a", "x")],
                                    "conv_id long, turn int, call_id string, content string")
    rows = tool_calls.format_tool_calls(calls, results, {}).collect()
    known = sorted((r for r in rows if r.conv_id == 1), key=lambda r: r.position)
    assert [(r.call_id, r.link, r.depth, json.loads(r.json).get("result")) for r in known] == [
        ("a", "linked", 0, "one"), ("b", "no_result", 1, None), ("a", "linked", 2, "two"), ("a", "no_result", 3, None)]
    assert sorted(r.link for r in rows if r.conv_id is None) == ["no_call"] * 2 + ["no_result"] * 2


def test_a_group_of_near_copies_makes_no_row_for_each_pair(spark, monkeypatch):
    rng, size = random.Random(5), 160
    base = [f"w{i}" for i in range(150)]
    docs = [(i, " ".join(base[:k] + [f"own{i}"] + base[k + 1:])) for i in range(size) for k in [rng.randrange(150)]]
    written = {}

    def counted(df, label):
        table = stage(df, label)
        written[label] = max(written.get(label, 0), table.count())
        return table

    stage = similar.stage
    for module in (similar, components):
        monkeypatch.setattr(module, "stage", counted)
    found = similar.similar_counts(spark.createDataFrame(docs, "doc_id long, text string"), 3, 90).collect()
    assert {(r.component_id, r.n_links) for r in found} == {(0, size - 1)}
    assert written["edges"] <= 2 * size and written["links"] <= size
    assert max(n for label, n in written.items() if label not in ("shared-subsets", "buckets", "placed", "hubs")) <= 2 * size


def test_copies_with_edits_of_their_own_are_not_compared_in_pairs(spark, monkeypatch):
    rng, size, made = random.Random(7), 300, []
    base = [f"w{i}" for i in range(150)]
    docs = [(0, " ".join(base))]
    for i in range(1, size):  # from links with the original to none with any
        places = set(rng.sample(range(150), rng.randrange(1, 9)))
        docs.append((i, " ".join(f"own{i}" if k in places else w for k, w in enumerate(base))))

    def counted(df, label):
        table = stage(df, label)
        if label == "pairs" and df.columns == ["a", "b"]:
            made.append(table.count())
        return table

    stage = similar.stage
    monkeypatch.setattr(similar, "stage", counted)
    found = similar.similar_groups(spark.createDataFrame(docs, "doc_id long, text string"), 5, 80).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == groups(docs, 5, 80)
    assert made and sum(made) <= size


def test_similar_sets_across_blocks(spark, monkeypatch):
    monkeypatch.setattr(similar, "BLOCK_SETS", 7)
    monkeypatch.setattr(similar, "FEW", 3)
    test_all_links_are_found(spark, 3, 90)
    docs = edited_copies()
    sets = dict(gram_sets(docs, 3))
    table = spark.createDataFrame(docs, "doc_id long, text string").repartition(3)
    assert {r.doc_id: r.n_links for r in similar.similar_counts(table, 3, 90).collect()} == {
        a: sum(a != b and bool(sets[a]) and 100 * len(sets[a] & sets[b]) >= 90 * len(sets[a] | sets[b]) for b in sets) for a in sets}
