"""Near-duplicate vectors against all pairs; the vectors are made up for the test."""

import numpy as np
import pytest

from brickyard.llm import similar_vectors as sv


def all_pairs(rows, cosine):
    """rows: (id, vector, label)."""
    def unit(v):
        if v is None or None in v or not len(v) or not np.all(np.isfinite(v)) or not np.any(v):
            return None
        x = np.array(v, float) / np.abs(v).max()
        return x / np.linalg.norm(x)
    units = [unit(v) for _, v, _ in rows]
    near = {i: [j for j, u in enumerate(units) if j != i and u is not None and units[i] is not None and len(u) == len(units[i])
                and rows[i][2] is not None and rows[i][2] == rows[j][2] and u @ units[i] >= cosine] for i in range(len(rows))}
    out = []
    for i, (name, _, _) in enumerate(rows):
        seen, todo = {i}, [i]
        while todo:
            for j in near[todo.pop()]:
                if j not in seen:
                    seen.add(j)
                    todo.append(j)
        least = min((rows[j][0] for j in seen if rows[j][0] is not None), default=None)
        out.append((name, len(near[i]), least, name is not None and name == least))
    return sorted(out, key=str)


def made_up_vectors(groups, noise, size=32, seed=1):
    rng = np.random.default_rng(seed)
    rows = []
    for count in groups:
        centre = rng.standard_normal(size)
        centre /= np.linalg.norm(centre)
        rows += [(centre + rng.standard_normal(size) * noise / size ** 0.5).tolist() for _ in range(count)]
    return [(int(i), v, int(i) % 2 if i % 11 else 0) for i, v in zip(rng.permutation(len(rows)), rows)]


@pytest.mark.parametrize("most", [None, 16])
def test_links_match_all_pairs(spark, most):
    rows = made_up_vectors([1] * 150 + [2, 3, 5, 8, 90], 0.1)
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int").repartition(3)
    found = sorted(map(tuple, sv.similar_vectors(table, most=most).collect()), key=str)
    assert found == all_pairs(rows, 0.98)
    assert max(n for _, n, _, _ in found) > 30 and min(n for _, n, _, _ in found) == 0


def test_pairs_right_at_the_threshold(spark):
    rng, rows = np.random.default_rng(3), []
    for i in range(600):
        a, b = rng.standard_normal((2, 48))
        a /= np.linalg.norm(a)
        b -= (a @ b) * a
        b /= np.linalg.norm(b)
        for k, cosine in enumerate((1, 0.98001)):
            rows.append((2 * i + k, (cosine * a + (1 - cosine ** 2) ** 0.5 * b).tolist(), 1))
    found = sv.similar_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int"))
    assert sum(r.n_links for r in found.collect()) >= 0.99 * len(rows)


def test_collisions_allow_for_the_recall():
    for vectors in (1, 10 ** 3, 10 ** 6, 10 ** 9):
        plan = sv.plan_for(vectors, 0.98)
        p = sv._same_cell(0.2, plan.width) ** plan.lines * sv.erf(sv.WINDOW / 2 ** 0.5)
        missed = sum(sv.comb(plan.tables, k) * p ** k * (1 - p) ** (plan.tables - k) for k in range(plan.collisions))
        assert missed <= 1 - sv.RECALL and plan.tables < 60


def test_tables_never_share_a_cell():
    units = np.random.default_rng(4).standard_normal((4000, 16))
    cells, _ = sv._places(units / np.linalg.norm(units, axis=1)[:, None], sv.plan_for(4000, 0.98))
    by_table = [set(column.tolist()) for column in cells.T]
    assert sum(map(len, by_table)) == len(set.union(*by_table))


def test_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    vectors = [None, [], [0.0, 0.0], [nan, 1.0], [1.0, inf], [1.0, None], [1.0, 0.0], [2.0, -0.0], [1e-200, 0.0], [1e300, 1e299], [1.0, 0.0, 0.0]]
    rows = [(i, v, 1) for i, v in enumerate(vectors)] + [(6, [1.0, 0.0], 1), (None, [1.0, 0.0], 1), (20, [1.0, 0.0], None), (21, [1.0, 0.0], None)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int").selectExpr("*", "1 as node", "2 as n_links")
    assert sorted(map(tuple, sv.similar_vectors(table).collect()), key=str) == all_pairs(rows, 0.98)
    assert sv.similar_vectors(table.limit(0)).isEmpty()
