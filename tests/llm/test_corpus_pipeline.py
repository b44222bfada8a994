"""The stages of the pipeline, alone and together; all documents are made up for the tests."""

import random

import pytest

import corpus_pipeline
from brickyard.llm import exact_dedup, mixing, similar

STAGES = dict(corpus_pipeline.STAGES)
COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"
FILTERS = ["quality rules", "exact dedup", "near-duplicate dedup", "source mixing"]


def made_up_documents():
    rng = random.Random(8)
    prose = lambda n: " ".join(rng.choice(["the", "and", "of", "to", "in", "a"]) if i % 3 == 0 else f"word{rng.randrange(3000)}" for i in range(n))
    docs = []
    for i in range(60):
        text = prose(rng.randrange(60, 160))
        docs += [text, text.replace(" ", "  "), text + " end"][:rng.choice([1, 1, 2, 3])]
    ids = rng.sample(range(1000), len(docs))
    rows = [(i, t, "en", rng.choice(["a", "b", None]), len(t)) for i, t in zip(ids, docs)]
    return rows + [rows[0], rows[0], (None, prose(80), None, "a", None), (2000, None, "en", "a", 0), (2001, "", None, None, None), (2002, "x", "en", "b", 1)]


def taken(df):
    return sorted(map(tuple, df.collect()), key=str)


@pytest.mark.parametrize("name", FILTERS)
def test_a_stage_gives_the_same_rows_on_any_layout(spark, name, tmp_path):
    table = spark.createDataFrame(made_up_documents(), COLUMNS)
    results = []
    for i, layout in enumerate((table.coalesce(1), table.repartition(7, "n_chars"), table.orderBy("text").repartition(3))):
        layout.write.parquet(f"{tmp_path}/{i}")
        results.append(taken(STAGES[name](spark, spark.read.parquet(f"{tmp_path}/{i}"), None)))
    assert results[0] == results[1] == results[2] and results[0]


def test_one_row_of_each_group_stays(spark):
    docs = made_up_documents()
    table = spark.createDataFrame(docs, COLUMNS).repartition(4)
    clean = lambda t: " ".join((t or "").split())
    smallest = {}
    for row in docs:
        key = clean(row[1])
        smallest[key] = min(smallest.get(key, row), row, key=lambda r: (r[0] is None, r[0] or 0))
    assert taken(exact_dedup.drop_copies(table)) == sorted(smallest.values(), key=str)
    near = taken(similar.drop_similar(table))
    groups = {r.doc_id: r.component_id for r in similar.similar_groups(table).collect() if r.doc_id is not None}
    assert {r[0] for r in near if r[0] is not None} == set(groups.values()) and len(near) == len(set(groups.values())) + 1


def test_a_mix_repeats_rows_and_keeps_them_whole(spark):
    docs = made_up_documents()
    mix = taken(mixing.mixed_documents(spark.createDataFrame(docs, COLUMNS)))
    assert set(mix) <= set(docs) and len(mix) > len(set(mix))


@pytest.mark.parametrize("name", FILTERS)
def test_stages_take_empty_tables_and_other_columns(spark, name):
    table = spark.createDataFrame(made_up_documents()[:9], COLUMNS).selectExpr("*", "1 as size", "2 as hash", "'x' as node", "3 as kept", "4 as row")
    assert STAGES[name](spark, table, None).columns == table.columns
    assert STAGES[name](spark, table.limit(0), None).isEmpty()


def test_the_whole_pipeline(spark, tiny_dir):
    ids = corpus_pipeline.run(spark, tiny_dir)
    assert ids.columns == ["doc_id", "source", "lang", "n_tokens", "token_ids"] and ids.where("n_tokens > 0").count() == ids.count() > 20
