"""Batch queries over one data folder: each takes ``(spark, data_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripwise.operators import analytics, history, insights, neighbors, planning, recommend, scoring
from tripwise.sources.tables import Tables


def _t(spark: SparkSession, data_dir: str) -> Tables:
    return Tables(spark, data_dir)


# ---- dashboard and admin statistics
def popular_destinations(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.popular_destinations(_t(spark, data_dir))


def hotel_avg_spending(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.hotel_avg_spending(_t(spark, data_dir))


def seasonal_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.seasonal_bookings(_t(spark, data_dir))


def rating_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.rating_distribution(_t(spark, data_dir))


def name_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.name_frequencies(_t(spark, data_dir))


def name_diversity(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.name_diversity(_t(spark, data_dir))


def destinations_per_region(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.destinations_per_region(_t(spark, data_dir))


def top_destination_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.top_destination_countries(_t(spark, data_dir))


def frequent_hotel_names(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.frequent_hotel_names(_t(spark, data_dir))


def map_center(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.map_center(_t(spark, data_dir))


def inventory_by_destination(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.inventory_by_destination(_t(spark, data_dir))


def destination_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.destination_features(_t(spark, data_dir))


def trip_cost_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.trip_cost_estimates(_t(spark, data_dir))


def hotel_rate_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.hotel_rate_estimates(_t(spark, data_dir))


def valid_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.valid_coordinates(_t(spark, data_dir))


def user_picker_list(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.user_picker_list(_t(spark, data_dir))


def distinct_names(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.distinct_names(_t(spark, data_dir))


def sample_users(spark: SparkSession, data_dir: str) -> DataFrame:
    from tripwise.operators.relational import sample_n
    return sample_n(_t(spark, data_dir).users, "user_id", 100, 42)


def destination_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.destination_popularity(_t(spark, data_dir))


def approx_destination_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.approx_destination_popularity(_t(spark, data_dir))


def booking_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.booking_totals(_t(spark, data_dir))


def trip_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.trip_dates(_t(spark, data_dir))


# ---- user history
def user_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.user_profile(_t(spark, data_dir))


def user_ages(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.user_ages(_t(spark, data_dir))


def booking_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.booking_history(_t(spark, data_dir))


def recent_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.recent_bookings(_t(spark, data_dir))


def user_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.user_activity(_t(spark, data_dir))


def visited_destinations(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.visited_destinations(_t(spark, data_dir))


def history_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.history_depth(_t(spark, data_dir))


def positive_feedback(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.positive_feedback(_t(spark, data_dir))


def review_destinations(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.review_destinations(_t(spark, data_dir))


def destination_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.destination_interactions(_t(spark, data_dir))


def visited_feedback(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.visited_feedback(_t(spark, data_dir))


def positive_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.positive_signals(_t(spark, data_dir))


def pair_signal_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.signal_counts(_t(spark, data_dir))


# ---- neighbors and scores
def neighbors_by_preference(spark: SparkSession, data_dir: str) -> DataFrame:
    return neighbors.neighbors_by_preference(_t(spark, data_dir))


def neighbors_by_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return neighbors.neighbors_by_history(_t(spark, data_dir))


def neighbors_by_shared_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return neighbors.neighbors_by_shared_values(_t(spark, data_dir))


def merge_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    return neighbors.merge_neighbors(_t(spark, data_dir))


def destination_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    return scoring.destination_affinity(_t(spark, data_dir))


def preference_match(spark: SparkSession, data_dir: str) -> DataFrame:
    return scoring.preference_match(_t(spark, data_dir))


def item_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    return scoring.item_similarity(_t(spark, data_dir))


def collaborative_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return scoring.collaborative_scores(_t(spark, data_dir))


# ---- recommenders
def recommend_popular(spark: SparkSession, data_dir: str) -> DataFrame:
    return recommend.recommend_popular(_t(spark, data_dir))


def climate_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    return recommend.climate_candidates(_t(spark, data_dir))


def top_unvisited(spark: SparkSession, data_dir: str) -> DataFrame:
    return recommend.top_unvisited(_t(spark, data_dir))


def recommend_cold_start(spark: SparkSession, data_dir: str) -> DataFrame:
    return recommend.recommend_cold_start(_t(spark, data_dir))


def recommend_random(spark: SparkSession, data_dir: str) -> DataFrame:
    return recommend.recommend_random(_t(spark, data_dir))


def recommend_collaborative(spark: SparkSession, data_dir: str) -> DataFrame:
    return recommend.recommend_collaborative(_t(spark, data_dir))


def recommend_hybrid(spark: SparkSession, data_dir: str) -> DataFrame:
    return recommend.recommend_hybrid(_t(spark, data_dir))


def route_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return recommend.route_users(_t(spark, data_dir))


def explanation_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    return recommend.explanation_factors(_t(spark, data_dir))


def explain_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    return recommend.explain_recommendations(_t(spark, data_dir))


# ---- data quality
def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    from tripwise.operators import quality
    return quality.duplicate_keys(_t(spark, data_dir))


def orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    from tripwise.operators import quality
    return quality.orphan_references(_t(spark, data_dir))


def required_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    from tripwise.operators import quality
    return quality.required_nulls(_t(spark, data_dir))


def overlong_text(spark: SparkSession, data_dir: str) -> DataFrame:
    from tripwise.operators import quality
    return quality.overlong_text(_t(spark, data_dir))


# ---- place feed
def nearby_lodging(spark: SparkSession, data_dir: str) -> DataFrame:
    from tripwise.sources import places
    return places.nearby_lodging(_t(spark, data_dir))


# ---- model inputs
def training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    from tripwise.operators import ml
    return ml.training_set(_t(spark, data_dir))


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    from tripwise.operators import ml
    from tripwise.operators.relational import pair_with_catalog
    t = _t(spark, data_dir)
    pairs = pair_with_catalog(t.user_ids(), t.destinations.select("destination_id"), t.catalog_is_small)
    return ml.train_test_split(pairs)


def encode_features(spark: SparkSession, data_dir: str) -> DataFrame:
    from tripwise.operators import ml
    return ml.encode_features(_t(spark, data_dir))[0]


def prediction_features(spark: SparkSession, data_dir: str) -> DataFrame:
    from tripwise.operators import ml
    return ml.prediction_features(_t(spark, data_dir))


def preference_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    from tripwise.operators import ml
    return ml.preference_targets(_t(spark, data_dir))


def hotel_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    return insights.hotel_performance(_t(spark, data_dir))


def booking_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return insights.booking_attribution(_t(spark, data_dir))


def similar_destinations(spark: SparkSession, data_dir: str) -> DataFrame:
    return insights.similar_destinations(_t(spark, data_dir))


def room_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    return planning.room_availability(_t(spark, data_dir))


def search_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    return planning.search_demand(_t(spark, data_dir))
