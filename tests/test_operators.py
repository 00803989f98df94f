import itertools
import random

from pyspark.sql import functions as F
from tripwise.operators.relational import assign_ids, sample_n, sequence_within
from tripwise.operators.maintenance import apply_changes


def brute_neighbors(items, k):
    by_user = {}
    for u, i in items:
        by_user.setdefault(u, set()).add(i)
    out = {}
    for u, su in by_user.items():
        scored = [(len(su & sv), v) for v, sv in by_user.items() if v != u and su & sv]
        scored.sort(key=lambda x: (-x[0], x[1]))
        out[u] = scored[:k]
    return out


def test_sequence_within_matches_window(spark):
    rows = [(1 if i % 3 else i % 11, i, i % 17) for i in range(3000)]  # user 1 holds most rows
    df = spark.createDataFrame(rows, "user_id long, id long, ts long")
    got = sequence_within(df, "user_id", [F.desc("ts"), F.desc("id")], partitions=6)
    from pyspark.sql import Window
    want = df.withColumn("seq", F.row_number().over(
        Window.partitionBy("user_id").orderBy(F.desc("ts"), F.desc("id"))).cast("long"))
    assert got.select("id", "seq").exceptAll(want.select("id", "seq")).count() == 0
    assert got.count() == 3000


def test_assign_ids_gap_free(spark):
    existing = spark.createDataFrame([(10,), (42,)], "hotel_id long")
    new = spark.createDataFrame([(f"x{i:03d}",) for i in range(250)], "xid string")
    ids = assign_ids(new, existing, "hotel_id", ["xid"]).orderBy("xid").collect()
    assert [r["hotel_id"] for r in ids] == list(range(43, 293))


def test_sample_n_laws(spark):
    users = spark.createDataFrame([(i % 300,) for i in range(900)], "user_id long")  # repeated rows
    a = {r[0] for r in sample_n(users, "user_id", 100, 42).collect()}
    b = {r[0] for r in sample_n(users.repartition(5), "user_id", 100, 42).collect()}
    c = {r[0] for r in sample_n(users, "user_id", 100, 43).collect()}
    assert len(a) == 100 and a == b and a != c
    assert sample_n(users, "user_id", 1000, 42).count() == 300


def test_apply_changes(spark):
    cur = spark.createDataFrame([(1, "a", 1.0, 3.0), (2, "b", 2.0, 3.5), (3, "c", 3.0, 4.0)],
                                "destination_id long, name string, popularity_score double, average_rating double")
    row_t = "struct<destination_id:bigint,name:string,popularity_score:double,average_rating:double>"
    changes = spark.createDataFrame([
        (1, "update", 1, None, 9.0, 4.9),
        (2, "delete", 2, None, None, None),
        (3, "insert", 3, (3, "dup", 0.0, 0.0), None, None),
        (4, "insert", 4, (4, "new", 5.0, 5.0), None, None),
        (5, "update", None, None, 1.0, 1.0),
        (6, "delete", 99, None, None, None),
        (7, "insert", 2, (2, "again", 6.0, 4.0), None, None),
    ], f"seq int, op string, destination_id long, row {row_t}, popularity_score double, average_rating double")
    got = {r["destination_id"]: tuple(r) for r in apply_changes(cur, changes).collect()}
    assert got == {1: (1, "a", 9.0, 4.9), 2: (2, "again", 6.0, 4.0), 3: (3, "c", 3.0, 4.0), 4: (4, "new", 5.0, 5.0)}
