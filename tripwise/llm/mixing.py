"""Mixing sources to target weights by weighted sampling without replacement.

Every source gets a word budget. Whole passes over a source come first; the rest of its
budget goes to the documents with the largest keys u**(1/w), u a fixed random number of the
document and w its quality, until their sizes fill it. Such a selection is described by one
least key per source, so documents are chosen where they lie, without a shuffle of texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripwise.llm.work import packed, saved
from tripwise.session import BROADCAST_ROW_LIMIT

WEIGHTS = (5, 2, 1)   # of the sources in code point order, repeating
MOST_PASSES = 3       # a source is never used more often
STEPS = 4096          # key ranges whose sizes are summed before single documents are looked at
_ROOT = 1 / 8         # the ranges are equally wide for this power of the keys: none gets many documents, whatever their weights


def words(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def quality(text: Column, size: Column) -> Column:
    """Weight of a text (0.125 to 1): halved each for very few words, odd word lengths and many symbols."""
    length = F.coalesce(F.length(text), F.lit(0))
    symbols = F.coalesce(F.regexp_count(text, F.lit(r"[#$%&*{}<>|=@~^\\]")), F.lit(0))
    half = lambda odd: F.when(odd, 0.5).otherwise(1.0)
    return half(size < 20) * half(~(length / F.greatest(size, F.lit(1))).between(3, 14)) * half(symbols * 50 > length)


def targets(sizes: DataFrame) -> DataFrame:
    """Word budget of every source from (source, source_size): column ``target``.

    All words are shared by weight. A share stops at three times its source, and the
    excess is shared by weight among the others: the sources with the smallest limits per
    weight are the ones that stop, so running sums in that order give the final level.
    """
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in WEIGHTS]), (rank % len(WEIGHTS) + 1).cast("int"))
    every = Window.partitionBy()
    by_limit = Window.orderBy("reach", "source").rowsBetween(Window.unboundedPreceding, -1)
    known = (sizes.withColumn("weight", weight).withColumn("most", F.lit(float(MOST_PASSES)) * F.col("source_size"))
             .withColumn("reach", F.col("most") / F.col("weight")))
    left = F.sum("source_size").over(every) - F.coalesce(F.sum("most").over(by_limit), F.lit(0.0))
    level = left / (F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(by_limit), F.lit(0.0)))
    # Past the first source below its limit the running level only falls.
    final = F.max(F.when(F.col("reach") > F.col("level"), F.col("level"))).over(every)
    return (known.withColumn("level", level).withColumn("final", final)
            .select("source", "source_size", F.least("most", F.coalesce(F.col("final") * F.col("weight"), F.col("most"))).alias("target")))


def mix(docs: DataFrame) -> DataFrame:
    """``docs`` (doc_id, text, source) with columns size, source_size, target and copies.

    ``copies`` says how often the mix takes a document (0 to 3). A null text has size 0,
    null is a source of its own, and repeated rows are taken alike. Every run gives the
    same result.
    """
    size = words(F.col("text"))
    uniform = (F.xxhash64("doc_id", "text").bitwiseAND((1 << 52) - 1) + 0.5) / float(1 << 52)
    measured = (docs.withColumn("size", size)
                .withColumn("sample_key", F.pow(uniform, 1 / quality(F.col("text"), F.col("size")))))
    narrow = saved(measured.select("source", "size", "sample_key"), "mix-sizes")
    step = F.floor(F.pow("sample_key", F.lit(_ROOT)) * STEPS).alias("step")
    steps = narrow.groupBy("source", step).agg(F.sum("size").alias("size"))
    budget = targets(steps.groupBy("source").agg(F.sum("size").alias("source_size"))) \
        .withColumn("passes", F.least(F.lit(MOST_PASSES), F.floor(F.coalesce(F.expr("target / nullif(source_size, 0)"), F.lit(0.0)) + 1e-12))) \
        .withColumn("rest", F.greatest(F.lit(0.0), F.col("target") - F.col("passes") * F.col("source_size")))
    same = F.col("b.source").eqNullSafe(F.col("s.source"))
    falling = Window.partitionBy("b.source").orderBy(F.col("step").desc())
    edge = (steps.alias("s").join(budget.alias("b"), same)
            .withColumn("before", F.sum("size").over(falling) - F.col("size"))
            .where("before < rest and before + size >= rest")
            .select(F.col("b.source").alias("source"), "step", "before", "rest"))
    # Only the key range in which the budget runs out is looked at document by document.
    inside = (narrow.withColumn("step", step).alias("d")
              .join(edge.alias("e"), F.col("d.source").eqNullSafe(F.col("e.source")) & (F.col("d.step") == F.col("e.step")))
              .groupBy(F.col("e.source").alias("source"), "e.step", "before", "rest", "sample_key").agg(F.sum("d.size").alias("size")))
    upto = F.sum("size").over(Window.partitionBy("source").orderBy(F.col("sample_key").desc()))
    least = (inside.withColumn("fits", F.col("before") + upto - F.col("size") / 2 <= F.col("rest"))
             .groupBy("source").agg(F.coalesce(F.min(F.when(F.col("fits"), F.col("sample_key"))), F.pow((F.max("step") + 1) / STEPS, F.lit(1 / _ROOT))).alias("least")))
    plan = (budget.alias("b").join(least.alias("l"), F.col("b.source").eqNullSafe(F.col("l.source")), "left")
            .select(F.col("b.source").alias("plan_source"), "source_size", "target", "passes", F.coalesce("least", F.lit(2.0)).alias("least")))
    # One row per source, and texts stay where they are unless there are very many sources.
    plan = saved(plan, "mix-plan")
    return (measured.join(F.broadcast(plan) if plan.count() <= BROADCAST_ROW_LIMIT else plan, F.col("source").eqNullSafe(F.col("plan_source")))
            .withColumn("copies", (F.col("passes") + (F.col("sample_key") >= F.col("least")).cast("int")).cast("int"))
            .drop("plan_source", "passes", "least", "sample_key"))


def mixed(docs: DataFrame) -> DataFrame:
    """The mix itself: the rows of ``docs``, each as often as it is taken."""
    taken = mix(packed(docs, "doc_id", "text", "source")).where("copies > 0")
    return taken.withColumn("copies", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("row.*")
