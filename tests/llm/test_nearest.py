import random

import pytest

from tripwise.llm import nearest

ROWS = "id long, vector array<long>"


def _expected(vectors, questions, count):
    """Compares every question with every vector."""
    out = []
    for q, v in sorted({q: min(v for p, v in questions if p == q and v is not None) for q, v in questions if q is not None and v is not None}.items()):
        scores = sorted((-sum(a * b for a, b in zip(v, w)), i) for i, w in vectors if i is not None and w is not None and i != q)
        out += [(q, k, i, -s) for k, (s, i) in enumerate(scores[:count], 1)]
    return out


def _found(spark, vectors, questions, count):
    got = nearest.largest_products(spark.createDataFrame(vectors, ROWS).repartition(3), spark.createDataFrame(questions, ROWS), count)
    return sorted(tuple(r) for r in got.select("query_id", "rank", "vec_id", "score").collect())


@pytest.fixture
def small_groups(monkeypatch):
    for name, value in {"PIVOT_ROWS": 20, "GROUP_QUESTIONS": 15, "GROUP_VECTORS": 100, "_BLOCK": 32}.items():
        monkeypatch.setattr(nearest, name, value)


def test_answers_equal_comparing_all(spark, small_groups):
    r = random.Random(2)
    centres = [[r.randrange(-900, 900) for _ in range(3)] for _ in range(9)]
    vectors = [(7 * i, [c + r.randrange(-9, 9) for c in r.choice(centres)]) for i in range(500)]
    vectors += [(10_000 + i, vectors[0][1]) for i in range(90)]                        # many copies
    vectors += [(3, None), (None, [1, 2, 3]), (5, []), (6, [4]), (7, vectors[1][1]), (7, [1, 1, 1])]
    questions = [v for v in vectors if v[0] is not None and v[0] % 5 == 0] + [(1, [5, 5, 5, 5]), (2, [0, 0, 0]), (2, [0, 1, 0]), (4, None)]
    assert _found(spark, vectors, questions, 6) == _expected(vectors, questions, 6)


def test_distant_cells_stay_apart(spark, small_groups, monkeypatch):
    r = random.Random(4)
    vectors = [(i, [round(1000 * x) + r.randrange(5) for x in ((1, 0), (0, 1), (-1, 0), (0, -1))[i % 4]]) for i in range(800)]
    met, plan = [], nearest._plan
    monkeypatch.setattr(nearest, "_plan", lambda *a: met.append((plan(*a), a[2])) or met[-1][0])
    assert _found(spark, vectors, vectors[:40], 5) == _expected(vectors, vectors[:40], 5)
    (meet, groups), held = met[0]
    assert len(meet) < .7 * len(held) * len({g for _, g, *_ in groups})


def test_large_numbers_and_few_rows(spark):
    vectors = [(i, [3_000_000_000 - i % 2, i % 3]) for i in range(30)]
    assert _found(spark, vectors, vectors[:3], 8) == _expected(vectors, vectors[:3], 8)
    assert _found(spark, vectors[:1], vectors[:1], 8) == [] == _found(spark, [], vectors, 8) == _found(spark, vectors, [], 8)


def test_finite(spark):
    rows = spark.createDataFrame([([1.0, 2.0],), (None,), ([1.0, None],), ([float("nan")],), ([float("-inf")],), ([],)], "v array<float>")
    assert [r[0] for r in rows.select(nearest.finite(rows.v)).collect()] == [True, None, False, False, False, True]
