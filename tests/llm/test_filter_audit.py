"""The filter audit against a simulation of every order; all rows are made up for the test."""

import re
from itertools import permutations
from math import factorial

import pytest

from brickyard.llm import filter_audit

WORD = r"[^\x20\x09-\x0D]+"


def made_up_documents():
    long = " ".join(f"w{i}" for i in range(60))
    texts = [None, "", "short", "short", long, long, long, long + " #", "A" * 90, " ".join(["again"] * 70), long.upper(),
             "\x0b".join(f"é{i}" for i in range(50)), " ".join(f"w{i % 33}" for i in range(50)), " ".join(f"w{i % 32}" for i in range(50))]
    return [(i * 7 % 29, t, [None, "a", "b"][i % 3]) for i, t in enumerate(texts)] + [(None, "short", "a"), (3, long, "c"), (3, long, "c")]


def failing(docs):
    for i, text, part in docs:
        text = text or ""
        words = re.findall(WORD, text)
        yield part or "", {
            "A": len(words) < 50, "B": 100 * len(set(words)) < 65 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text), "D": bool(re.search("[#$%&*|]", text)),
            "E": i is not None and any(j is not None and j < i and (t or "") == text for j, t, _ in docs)}


def simulated(rows, orders, lost):
    """rows: (part, fails, marks)."""
    out, shapley = {}, {}
    for part in {p for p, *_ in rows}:
        for order in orders:
            left = [r for r in rows if r[0] == part]
            all_rows = list(left)
            for step, f in enumerate(order, 1):
                removed = [r for r in left if r[1][f]]
                left = [r for r in left if not r[1][f]]
                unique = sum(r[1][f] and sum(r[1].values()) == 1 for r in all_rows)
                out[part, "".join(order), step] = [len(left), len(removed), sum(r[1][f] for r in all_rows) - len(removed), unique,
                                                   *[sum(r[2][m] for r in removed) for m in lost]]
                shapley[part, f] = shapley.get((part, f), 0) + len(removed)
    return {k: (*v, shapley[k[0], k[1][k[2] - 1]]) for k, v in out.items()}


def test_every_order_matches_a_simulation(spark):
    docs = made_up_documents()
    table = spark.createDataFrame(docs, "doc_id long, text string, source string").selectExpr("*", "'x' as part", "1 as A").repartition(3)
    rows = filter_audit.text_failures(table).withColumn("odd", filter_audit.F.col("id") % 2 == 1)
    found = {tuple(r)[:3]: tuple(r)[3:] for r in filter_audit.audit_filters(rows, "ABCDE", "part", ["odd"]).collect()}
    marked = [(p, f, {"odd": i is not None and i % 2 == 1}) for (i, _, _), (p, f) in zip(docs, failing(docs))]
    assert found == simulated(marked, list(permutations("ABCDE")), ["odd"])
    assert len(found) == 4 * 600


def test_filters_that_must_run_in_an_order(spark):
    made = [(i, bool(i & 1), bool(i & 2), None if i & 8 else bool(i & 4)) for i in range(16)]
    table = spark.createDataFrame(made, "id long, x boolean, y boolean, z boolean").selectExpr("*", "'p' as part")
    found = {tuple(r)[:3]: tuple(r)[3:] for r in filter_audit.audit_filters(table, "xyz", "part", first=[("z", "x")]).collect()}
    rows = [("p", {"x": x, "y": y, "z": bool(z)}, {}) for _, x, y, z in made]
    assert found == simulated(rows, [o for o in permutations("xyz") if o.index("z") < o.index("x")], [])


def test_path_counts():
    passing = filter_audit.path_counts(5)
    assert passing == {(s, f): factorial(s.bit_count()) * factorial(4 - s.bit_count())
                       for s in range(32) for f in range(5) if not s >> f & 1}


def test_empty_table_and_too_many_filters(spark):
    none = filter_audit.text_failures(spark.createDataFrame([], "doc_id long, text string, source string"))
    assert filter_audit.audit_filters(none, "ABCDE", "part").isEmpty()
    with pytest.raises(ValueError):
        filter_audit.audit_filters(none, "ABCDEABC", "part")
