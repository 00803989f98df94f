from pyspark.sql import functions as F

from tests.oracle import assert_same_rows, duck
from tripwise.operators import recommend
from tripwise.plans import batch
from tripwise.sources.tables import Tables
from tripwise.sql import statement


def test_matches_reference_sql(spark, sf001):
    got = batch.recommend_popular(spark, sf001).toPandas()
    want = duck(sf001).execute(statement("recommend_popular")).fetchdf()
    got = got[got.user_id.isin(set(want.user_id))]
    assert_same_rows(got, want)


def test_one_user_equals_batch_slice(spark, sf0001):
    t = Tables(spark, sf0001)
    full = recommend.recommend_popular(t).where("user_id = 7").orderBy("rank").collect()
    one = recommend.recommend_popular(t, spark.createDataFrame([(7,)], "user_id bigint")) \
        .orderBy("rank").collect()
    assert full == one


def test_ranks_gap_free_and_no_completed_place(spark, sf0001):
    t = Tables(spark, sf0001)
    r = recommend.recommend_popular(t)
    g = r.groupBy("user_id").agg(F.max("rank").alias("m"), F.count(F.lit(1)).alias("n"))
    assert g.where("m != n").count() == 0
    from tripwise.operators.history import visited
    assert r.join(visited(t, "completed"), ["user_id", "destination_id"]).count() == 0
