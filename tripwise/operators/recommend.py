"""Recommenders: popularity, cold start, collaborative, hybrid, random,
routing, blending and explanations.

Ranked-list recommenders (popularity, top unvisited, cold start) never
pair a user with the whole catalog.  The catalog is ranked once; a user
who has visited v places can only lose v entries of a list, so the first
n + v entries (plus entries that tie after rounding) always contain the
user's top n.  Each user reads exactly that many list positions through an
equi-join on (list, position).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripwise.functions import lookups
from tripwise.functions.prefs import in_list, norm
from tripwise.functions.rand import uniform
from tripwise.operators.analytics import destination_popularity
from tripwise.operators.history import (history_depth, user_taste, visited, visited_feedback)
from tripwise.operators.neighbors import preference_value_items, shared_value_lists
from tripwise.operators.relational import pair_with_catalog, top_n
from tripwise.operators.scoring import best_hybrid, destination_affinity, neighbor_sums
from tripwise.session import materialize
from tripwise.sources.tables import Tables

# Two scores closer than this (relative to the largest raw value) may round
# to the same 6-place score, so ranked lists are read that far past the cut.
TIE_MARGIN = 2e-6

# Random scores are ranked in a band that holds this many times n places on average.
RANDOM_BAND = 4


def _targets(t: Tables, users: DataFrame | None) -> DataFrame:
    return t.user_ids() if users is None else users.select("user_id").distinct()


def popularity_raw(t: Tables) -> DataFrame:
    """raw = 0.6 avg_rating + 0.2 ln(1 + reviews) + 0.2 ln(1 + bookers), NULL as 0."""
    p = destination_popularity(t)
    raw = (F.lit(0.6) * F.coalesce("avg_rating", F.lit(0.0))
           + F.lit(0.2) * F.log1p("review_count") + F.lit(0.2) * F.log1p("booking_count"))
    return p.withColumn("raw", raw)


def _ranked_lists(dest: DataFrame, list_col, order, value_col: str | None, scale: float) -> DataFrame:
    """(list_key, pos, ext, destination_id, ...) with positions from 1 in ``order``.

    ``ext`` is the last position whose value lies within the tie margin of
    this position's value (equal to pos when ``value_col`` is None).
    """
    w = Window.partitionBy("list_key").orderBy(*order)
    out = dest.withColumn("list_key", list_col).withColumn("pos", F.row_number().over(w))
    if value_col is None:
        return out.withColumn("ext", F.col("pos"))
    # Values scaled to [0, 1] and quantized to 1e-9 so the frame offset is an integer;
    # one extra unit on each side absorbs the quantization.
    quantum = 1e-9
    scaled = F.floor(F.col(value_col) / F.lit(scale if scale > 0 else 1.0) / F.lit(quantum)).cast("long")
    frame = (Window.partitionBy("list_key").orderBy(scaled)
             .rangeBetween(-(int(TIE_MARGIN / quantum) + 2), Window.unboundedFollowing))
    return out.withColumn("ext", F.count(F.lit(1)).over(frame))


def _read_lists(requests: DataFrame, lists: DataFrame) -> DataFrame:
    """Rows of ``lists`` at positions 1..ext(k) for each (user_id, list_key, k) request."""
    sizes = lists.groupBy("list_key").agg(F.max("pos").alias("_len"))
    req = requests.join(F.broadcast(sizes), "list_key").withColumn(
        "pos", F.least(F.col("k"), F.col("_len")))
    req = req.join(F.broadcast(lists.select("list_key", "pos", F.col("ext").alias("_ext"))),
                   ["list_key", "pos"])
    req = req.select("user_id", "list_key", F.explode(F.sequence(F.lit(1), F.col("_ext"))).alias("pos"))
    return req.join(F.broadcast(lists.drop("ext")), ["list_key", "pos"])


# ------------------------------------------------------------ popularity
def recommend_popular(t: Tables, users: DataFrame | None = None, n: int = 10,
                      seed: int = 42) -> DataFrame:
    """The rows of :func:`popular_lists` without their origin."""
    return popular_lists(t, users, n, seed).drop("random")


def popular_lists(t: Tables, users: DataFrame | None = None, n: int = 10, seed: int = 42) -> DataFrame:
    """Climate-gated popularity ranking of places outside completed trips.

    Candidates are destinations the user has not completed a trip to; if
    more than n of them match the user's climates only matching ones stay.
    score = raw / the user's largest raw, rounded to 6 places; all-zero
    candidates get seeded uniform scores in [0.1, 0.9] instead (``random``).
    """
    targets = _targets(t, users)
    # Catalog-sized tables (one row per destination or list entry) are cached:
    # each is read by several broadcasts and branches below.
    dest = popularity_raw(t).join(
        t.catalog("destination_id", "climate_type"), "destination_id").select(
        "destination_id", "raw", norm("climate_type").alias("climate")).cache()
    scale = dest.agg(F.max("raw")).first()[0] or 0.0
    order = [F.desc("raw"), F.asc("destination_id")]
    all_list = _ranked_lists(dest, F.lit("*"), order, "raw", scale)
    clim_list = _ranked_lists(dest.where(F.col("climate").isNotNull()), F.col("climate"),
                              order, "raw", scale)
    lists = all_list.unionByName(clim_list).cache()
    sizes = clim_list.groupBy(F.col("list_key").alias("climate")).agg(F.count(F.lit(1)).alias("_size"))

    taste = user_taste(t).select("user_id", "climates")
    u = targets.join(taste, "user_id", "left").withColumn(
        "climates", F.coalesce(F.array_distinct("climates"), F.array().cast("array<string>")))
    vis = visited(t, "completed").join(
        dest.select("destination_id", "climate"), "destination_id")
    vis_u = (vis.join(u.select("user_id", "climates"), "user_id")
             .groupBy("user_id").agg(F.count(F.lit(1)).alias("_nv"),
                                     F.sum(in_list(F.col("climate"), F.col("climates"))).alias("_nvm")))
    matching = (u.select("user_id", F.explode("climates").alias("climate"))
                .join(F.broadcast(sizes), "climate").groupBy("user_id")
                .agg(F.sum("_size").alias("_m")))
    u = (u.join(vis_u, "user_id", "left").join(matching, "user_id", "left").na.fill(0, ["_nv", "_nvm", "_m"])
         .withColumn("gated", (F.col("_m") - F.col("_nvm")) > n)
         .withColumn("k", F.lit(n) + F.col("_nv")))

    gated_req = u.where("gated").select("user_id", "k", F.explode("climates").alias("list_key"))
    open_req = u.where(~F.col("gated")).select("user_id", "k", F.lit("*").alias("list_key"))
    cand = _read_lists(gated_req.unionByName(open_req), lists).select(
        "user_id", "destination_id", "raw", "climate")
    cand = cand.join(visited(t, "completed"), ["user_id", "destination_id"], "left_anti")
    cand = cand.join(u.select("user_id", "climates"), "user_id").withColumn(
        "climate_match", in_list(F.col("climate"), F.col("climates")))
    mx = F.max("raw").over(Window.partitionBy("user_id"))
    # Read by the ranked branch and the all-zero branch: computed once so both agree.
    scored = materialize(cand.withColumn("_max", mx))
    ranked = scored.where(F.col("_max") > 0).withColumn("score", F.round(F.col("raw") / F.col("_max"), 6))
    best = top_n(ranked, "user_id", [F.desc("score"), F.asc("destination_id")], n)

    # Users whose every candidate has raw 0: seeded uniform scores over all gated candidates.
    zero = scored.where(F.col("_max") <= 0).select("user_id").distinct().join(
        u.select("user_id", "climates", "gated"), "user_id")
    zcat = t["destinations"].select("destination_id", norm("climate_type").alias("climate"))
    zc = pair_with_catalog(zero, zcat, t.catalog_is_small)
    zc = zc.withColumn("climate_match", in_list(F.col("climate"), F.col("climates")))
    zc = zc.where(~F.col("gated") | (F.col("climate_match") == 1))
    zc = zc.join(visited(t, "completed"), ["user_id", "destination_id"], "left_anti")
    zc = zc.withColumn("score", F.round(uniform(seed, 0.1, 0.9, "user_id", "destination_id"), 6))
    rnd = top_n(zc, "user_id", [F.desc("score"), F.asc("destination_id")], n)
    cols = ["user_id", "rank", "destination_id", "score", "climate_match"]
    return best.select(*cols, F.lit(False).alias("random")).unionByName(rnd.select(*cols, F.lit(True).alias("random")))


def climate_candidates(t: Tables, users: DataFrame | None = None) -> DataFrame:
    """Destinations whose climate is preferred or NULL (all, for users with no climates)."""
    targets = _targets(t, users)
    taste = user_taste(t).select("user_id", "climates")
    u = targets.join(taste, "user_id", "left").withColumn(
        "climates", F.coalesce("climates", F.array().cast("array<string>")))
    cat = t["destinations"].select("destination_id", norm("climate_type").alias("climate"))
    # Users without climates take every destination: one explicit branch.
    none = pair_with_catalog(u.where(F.size("climates") == 0).select("user_id"), cat.select("destination_id"),
                             t.catalog_is_small).withColumn("preference_score", F.lit(0))
    some = u.where(F.size("climates") > 0).select("user_id", F.explode(F.array_distinct("climates")).alias("climate"))
    matched = some.join(F.broadcast(cat.where(F.col("climate").isNotNull())) if t.catalog_is_small
                        else cat.where(F.col("climate").isNotNull()), "climate") \
        .select("user_id", "destination_id", F.lit(1).alias("preference_score"))
    null_clim = pair_with_catalog(u.where(F.size("climates") > 0).select("user_id"),
                                  cat.where(F.col("climate").isNull()).select("destination_id"),
                                  t.catalog_is_small).withColumn("preference_score", F.lit(0))
    return none.unionByName(matched).unionByName(null_clim)


# ------------------------------------------------------- top unvisited
def top_unvisited(t: Tables, users: DataFrame | None = None, n: int = 20,
                  orders: tuple[str, ...] = ("rating", "bookers")) -> DataFrame:
    """Best places without a stay by the user (any status), by two orders."""
    targets = _targets(t, users)
    pop = destination_popularity(t).select("destination_id", "avg_rating", "booking_count")
    order_specs = {
        "rating": [F.desc_nulls_last("avg_rating"), F.desc("booking_count"), F.asc("destination_id")],
        "bookers": [F.desc("booking_count"), F.desc_nulls_last("avg_rating"), F.asc("destination_id")],
    }
    lists = None
    for name in orders:
        one = _ranked_lists(pop, F.lit(name), order_specs[name], None, 1.0)
        lists = one if lists is None else lists.unionByName(one)
    stays = visited(t, "hotel_any")
    nv = stays.groupBy("user_id").agg(F.count(F.lit(1)).alias("_nv"))
    req = (targets.join(nv, "user_id", "left")
           .select("user_id", (F.lit(n) + F.coalesce("_nv", F.lit(0))).alias("k")))
    req = req.select("user_id", "k", F.explode(F.array(*[F.lit(o) for o in orders])).alias("list_key"))
    cand = _read_lists(req, lists).join(stays, ["user_id", "destination_id"], "left_anti")
    best = top_n(cand, ["user_id", "list_key"], [F.asc("pos")], n)
    return best.select("user_id", F.col("list_key").alias("order_by"), "rank", "destination_id",
                       "avg_rating", "booking_count")


def recommend_cold_start(t: Tables, users: DataFrame | None = None, n: int = 20,
                         seed: int = 42) -> DataFrame:
    """Popularity top n from the best-rated places the user has not stayed at."""
    targets = _targets(t, users)
    rows = materialize(top_unvisited(t, targets, n, ("rating",)))
    w = Window.partitionBy("user_id")
    mb = F.max("booking_count").over(w)
    rows = rows.withColumn("b", F.when(mb > 0, F.col("booking_count") / mb).otherwise(F.col("booking_count")))
    rows = rows.withColumn("raw", F.col("b") + F.coalesce("avg_rating", F.lit(2.5)) / 5.0)
    mr = F.max("raw").over(w)
    rows = rows.withColumn("score", F.round(F.when(mr > 0, F.col("raw") / mr).otherwise(F.col("raw")), 6))
    best = top_n(rows.drop("rank"), "user_id", [F.desc("score"), F.asc("destination_id")], n)
    # Users with no candidate at all: seeded uniform scores over every place.
    empty = targets.join(rows.select("user_id").distinct(), "user_id", "left_anti")
    rnd = recommend_random(t, empty, n, 0.5, 0.98, seed)
    cols = ["user_id", "rank", "destination_id", "score"]
    return best.select(*cols).unionByName(rnd.select(*cols))


def recommend_random(t: Tables, users: DataFrame | None = None, n: int = 10, lo: float = 0.5,
                     hi: float = 0.98, seed: int = 42, candidates: DataFrame | None = None,
                     seen: DataFrame | None = None) -> DataFrame:
    """Seeded uniform scores in [lo, hi] per (user, destination); top n per user.

    Pairs in ``seen`` take no part. Scores are uniform, so a user's top n nearly always lie in
    a narrow band below ``hi``: only pairs in it are ranked. Users with fewer than n there
    have all their pairs ranked. Given ``candidates`` are ranked as they are.
    """
    def ranked(pairs: DataFrame) -> DataFrame:
        return top_n(pairs, "user_id", [F.desc("score"), F.asc("destination_id")], n).select(
            "user_id", "rank", "destination_id", "score")

    def scored(pairs: DataFrame, least: float | None = None) -> DataFrame:
        c = pairs.withColumn("score", uniform(seed, lo, hi, "user_id", "destination_id"))
        c = c if least is None else c.where(F.col("score") >= least)
        return c if seen is None else c.join(seen, ["user_id", "destination_id"], "left_anti")

    if candidates is not None:
        return ranked(scored(candidates))
    places = t["destinations"].select("destination_id")
    paired = lambda of: pair_with_catalog(of, places, t.catalog_is_small)
    targets, band = _targets(t, users), RANDOM_BAND * n / max(1, places.count())
    if band >= 1:
        return ranked(scored(paired(targets)))
    high = scored(paired(targets), hi - band * (hi - lo))
    enough = high.groupBy("user_id").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= n)
    few = materialize(targets.join(enough, "user_id", "left_anti"))
    return ranked(high.join(few, "user_id", "left_anti")).unionByName(ranked(scored(paired(few))))


def blend_popularity(scores: DataFrame, t: Tables, threshold: float = 0.1, n: int = 20) -> DataFrame:
    """Lift weak lists: for users whose best score is under ``threshold``, rows whose
    destination is among their top n unvisited by bookers get 0.7 score + 0.3 b."""
    best = scores.groupBy("user_id").agg(F.max("score").alias("_best"))
    weak = best.where(F.col("_best") < threshold).select("user_id")
    tops = top_unvisited(t, weak, n, ("bookers",))
    mb = F.max("booking_count").over(Window.partitionBy("user_id"))
    tops = tops.withColumn("b", F.when(mb > 0, F.col("booking_count") / mb)
                           .otherwise(F.col("booking_count"))).select("user_id", "destination_id", "b")
    j = scores.join(tops, ["user_id", "destination_id"], "left")
    blended = F.col("b").isNotNull()
    return j.select("user_id", "destination_id",
                    F.when(blended, F.lit(0.7) * F.col("score") + F.lit(0.3) * F.col("b"))
                    .otherwise(F.col("score")).alias("score"),
                    blended.alias("blended"))


# --------------------------------------------------------- collaborative
def recommend_collaborative(t: Tables, users: DataFrame | None = None, n: int = 20,
                            seed: int = 42) -> DataFrame:
    """Neighbor-only ranking: shared-value neighbors' weighted affinities.

    Only destinations touched by a neighbor's affinity can score above 0,
    so those are scored sparsely; the rest of the top n is filled with
    zero-score places by ascending id, read from an id-ordered list.
    """
    targets = _targets(t, users)
    stays = visited(t, "hotel_any").join(targets, "user_id", "left_semi")
    n_dest = t["destinations"].count() if not t.catalog_is_small else None
    nv = stays.groupBy("user_id").agg(F.count(F.lit(1)).alias("_nv"))
    cat_ids = t["destinations"].select("destination_id")
    total = cat_ids.count() if n_dest is None else n_dest
    # Users who stayed everywhere take all places as candidates.
    all_seen = nv.where(F.col("_nv") >= total).select("user_id")
    excl = stays.join(all_seen, "user_id", "left_anti")

    # Weighted affinities are multiples of 0.1. Whole tenths add up exactly in any order, so scores round alike in every run.
    ties = destination_affinity(t).withColumn("tenths", F.round(F.col("affinity_weighted") * 10))
    sums = neighbor_sums(shared_value_lists(t, 30, users), ties, "tenths")
    seen = excl.groupBy("user_id").agg(F.collect_list("destination_id").alias("seen"))
    left = F.filter(F.map_entries("sums"), lambda x: (x["value"] > 0) & ~F.coalesce(F.array_contains("seen", x["key"]), F.lit(False)))
    raw = sums.join(targets, "user_id", "left_semi").join(seen, "user_id", "left").select("user_id", left.alias("left"))
    raw = raw.select("user_id", "left", F.array_max("left.value").alias("most"))
    order = F.transform("left", lambda x: F.struct((-F.round(x["value"] / F.col("most"), 6)).alias("less"), x["key"].alias("destination_id")))
    first = raw.select("user_id", F.posexplode(F.slice(F.sort_array(order), 1, n))).select(
        "user_id", (F.col("pos") + 1).cast("int").alias("rank"), "col.destination_id", (-F.col("col.less")).alias("score"))
    # Sums that round to 0 are ordered with all other zeros, by id.
    # Read by the fill and fallback branches: computed once so all three agree.
    best = materialize(first.where(F.col("score") > 0))

    # Fill with zero-score candidates, smallest ids first.
    got = best.groupBy("user_id").agg(F.count(F.lit(1)).alias("_got"))
    fill_users = (targets.join(got, "user_id").where(F.col("_got") < n)
                  .join(nv, "user_id", "left").na.fill(0, ["_nv"])
                  .withColumn("k", F.lit(n) + F.col("_nv") + F.col("_got")))
    id_list = _ranked_lists(cat_ids, F.lit("id"), [F.asc("destination_id")], None, 1.0)
    fill = _read_lists(fill_users.select("user_id", "k", F.lit("id").alias("list_key")), id_list)
    fill = (fill.join(excl, ["user_id", "destination_id"], "left_anti")
            .join(best.select("user_id", "destination_id"), ["user_id", "destination_id"], "left_anti")
            .join(got, "user_id"))
    fill = top_n(fill, "user_id", [F.asc("destination_id")], n).where(
        F.col("rank") <= F.lit(n) - F.col("_got")).select(
        "user_id", (F.col("rank") + F.col("_got")).cast("int").alias("rank"), "destination_id",
        F.lit(0.0).alias("score"))

    # Users with no positive raw at all: seeded uniform scores over their candidates.
    none = targets.join(got, "user_id", "left_anti")
    rnd = recommend_random(t, none, n, 0.5, 0.98, seed, seen=excl)
    cols = ["user_id", "rank", "destination_id", "score"]
    return best.select(*cols).unionByName(fill.select(*cols)).unionByName(rnd.select(*cols))


# ----------------------------------------------------------------- hybrid
def recommend_hybrid(t: Tables, users: DataFrame | None = None, n: int = 10) -> DataFrame:
    return best_hybrid(t, users, n).select(
        "user_id", "rank", "destination_id", "score", "collaborative", F.col("content").cast("double").alias("content"), "item",
        F.col("flags").cast("double").alias("flags"))


# ----------------------------------------------------------------- routing
def route_users(t: Tables, users: DataFrame | None = None, min_interactions: int = 5) -> DataFrame:
    targets = _targets(t, users)
    vis = visited(t, "any").select("user_id").distinct().withColumn("has_visits", F.lit(True))
    taste = user_taste(t).select(
        "user_id", ((F.size("climates") > 0) | (F.size("activities") > 0)
                    | F.col("travel_style").isNotNull()).alias("has_preferences"))
    inter = t.interactions("user_id").groupBy("user_id").agg(F.count(F.lit(1)).alias("interaction_count"))
    # A user has a neighbor as soon as someone else holds one of its values.
    values = preference_value_items(t)
    common = values.groupBy("item").agg(F.count(F.lit(1)).alias("_holders")).where(F.col("_holders") > 1)
    nbrs = values.join(common, "item", "left_semi").select("user_id").distinct() \
        .withColumn("has_neighbors", F.lit(True))
    j = (targets.join(vis, "user_id", "left").join(taste, "user_id", "left")
         .join(inter, "user_id", "left").join(nbrs, "user_id", "left"))
    j = j.select("user_id", F.coalesce("has_visits", F.lit(False)).alias("has_visits"),
                 F.coalesce("has_preferences", F.lit(False)).alias("has_preferences"),
                 F.coalesce("interaction_count", F.lit(0)).cast("long").alias("interaction_count"),
                 F.coalesce("has_neighbors", F.lit(False)).alias("has_neighbors"))
    j = j.withColumn("enough_interactions",
                     F.col("has_visits") & (F.col("interaction_count") >= min_interactions))
    route = (F.when(F.col("has_visits") | F.col("has_preferences"), "hybrid")
             .when(F.col("has_neighbors"), "collaborative").otherwise("cold_start"))
    return j.withColumn("route", route).select(
        "user_id", "has_visits", "has_preferences", "interaction_count", "enough_interactions",
        "has_neighbors", "route")


def recommend_discover(t: Tables, users: DataFrame | None = None) -> DataFrame:
    """Route every user once, run the matching recommender on that user's
    branch only, then attach destination details after ranking."""
    routes = route_users(t, users).select("user_id", "route").cache()
    cols = ["user_id", "rank", "destination_id", "score"]
    hyb = recommend_hybrid(t, routes.where(F.col("route") == "hybrid"), 10).select(*cols)
    col = recommend_collaborative(t, routes.where(F.col("route") == "collaborative"), 20).select(*cols)
    cold = recommend_cold_start(t, routes.where(F.col("route") == "cold_start"), 20).select(*cols)
    allr = hyb.unionByName(col).unionByName(cold).join(routes, "user_id")
    details = t.catalog("destination_id", "name", "country", "climate_type")
    return allr.join(details, "destination_id", "left").select(
        "user_id", "route", "rank", "destination_id", "score", "name", "country", "climate_type")


# ---------------------------------------------------------- explanations
FACTORS = ["climate", "ratings", "similar_travelers", "popularity", "seasonality"]
# Display weights of the explanation factors, by whether history is limited.
LIMITED_WEIGHTS = [0.25, 0.15, 0.30, 0.15, 0.15]
FULL_WEIGHTS = [0.25, 0.20, 0.20, 0.20, 0.15]


def explanation_factors(t: Tables) -> DataFrame:
    """Fixed display weights beside recommendations; not related to any score."""
    h = history_depth(t)
    pairs = F.arrays_zip(F.array(*[F.lit(f) for f in FACTORS]),
                         F.when(F.col("limited_history"), F.array(*[F.lit(w) for w in LIMITED_WEIGHTS]))
                         .otherwise(F.array(*[F.lit(w) for w in FULL_WEIGHTS])))
    return h.select("user_id", "limited_history", F.explode(pairs).alias("_p")).select(
        "user_id", F.col("_p.0").alias("factor"), F.col("_p.1").cast("double").alias("weight"),
        "limited_history")


def explain_recommendations(t: Tables, users: DataFrame | None = None) -> DataFrame:
    """Readable reasons per user from climates, activities, style and history depth."""
    targets = _targets(t, users)
    taste = user_taste(t).select("user_id", "climates", "activities", "travel_style")
    h = history_depth(t).select("user_id", "visit_count", "limited_history")
    j = targets.join(taste, "user_id", "left").join(h, "user_id", "left")
    reasons = F.array_compact(F.array(
        F.when(F.size("climates") > 0,
               F.concat(F.lit("You prefer "), F.array_join("climates", ", "), F.lit(" climates"))),
        F.when(F.size("activities") > 0,
               F.concat(F.lit("You enjoy "), F.array_join("activities", ", "))),
        F.when(F.col("travel_style").isNotNull(),
               F.concat(F.lit("Matches your "), F.col("travel_style"), F.lit(" travel style"))),
        F.when(F.col("limited_history"),
               F.lit("Based on popular destinations, since your travel history is short"))
        .otherwise(F.concat(F.lit("Based on your "), F.col("visit_count").cast("string"),
                            F.lit(" past destinations")))))
    return j.select("user_id", F.posexplode(reasons).alias("position", "reason")).select(
        "user_id", (F.col("position") + 1).cast("int").alias("position"), "reason")


def apply_preference_weights(features: DataFrame, weights: DataFrame) -> DataFrame:
    """Scale indicator features by a user's stated weights.

    ``features`` holds (user_id, destination_id, feature, value) rows;
    ``weights`` holds (user_id, preference_type, preference_value, weight).
    A type maps to a feature name: destination_type and region give
    ``is_<value>``, climate gives ``climate_<value>``, budget gives
    ``cost_<value>``.  Unweighted features keep their value.
    """
    name = (F.when(F.col("preference_type").isin("destination_type", "region"),
                   F.concat(F.lit("is_"), norm("preference_value")))
            .when(F.col("preference_type") == "climate", F.concat(F.lit("climate_"), norm("preference_value")))
            .when(F.col("preference_type") == "budget", F.concat(F.lit("cost_"), norm("preference_value"))))
    w = (weights.select("user_id", name.alias("feature"), "weight").where(F.col("feature").isNotNull())
         .groupBy("user_id", "feature").agg(F.max("weight").alias("_w")))
    return (features.join(w, ["user_id", "feature"], "left")
            .withColumn("value", F.col("value") * F.coalesce("_w", F.lit(1.0))).drop("_w"))
