"""Offline evaluation on small hand-computed tables."""

import datetime

import pytest

from tripwise.operators import evaluate, history
from tripwise.sources.tables import Tables

OLD, NEW = datetime.date(2023, 9, 30), datetime.date(2023, 10, 1)
MORE = {  # empty tables that the recommenders read as well
    "user_preferences": "preference_id long, user_id long, preferred_hotel_stars int, preferred_budget_category string, "
                        "preferred_activities string, preferred_climates string, travel_style string, maximum_flight_duration int",
    "tour_bookings": "tour_booking_id long, booking_id long, tour_id long, tour_date date, number_of_participants int",
    "tours": "tour_id long, destination_id long, name string",
}


def tables(spark, bookings, reviews=(), interactions=()):
    """``bookings`` holds (user_id, date, status, destination_id); hotel n stands in destination n."""
    rows = list(enumerate(bookings))
    frames = {
        "users": spark.createDataFrame([(u,) for u in (1, 2, 2, 3)], "user_id long"),
        "destinations": spark.createDataFrame([(d, "Dry", "Peru", "South") for d in range(1, 21)], "destination_id long, climate_type string, country string, region string"),
        "hotels": spark.createDataFrame([(d, d) for d in range(1, 21)], "hotel_id long, destination_id long"),
        "bookings": spark.createDataFrame([(i, u, day, s) for i, (u, day, s, _) in rows], "booking_id long, user_id long, booking_date date, booking_status string"),
        "hotel_bookings": spark.createDataFrame([(i, d) for i, (*_, d) in rows], "booking_id long, hotel_id long"),
        "reviews": spark.createDataFrame(list(reviews), "review_id long, user_id long, entity_type string, entity_id long, rating int, review_date date"),
        "user_interactions": spark.createDataFrame(list(interactions), "interaction_id long, user_id long, interaction_type string, "
                                                   "entity_type string, entity_id long, timestamp timestamp_ntz"),
    }
    return Tables(spark, frames=frames | {n: spark.createDataFrame([], schema) for n, schema in MORE.items()})


def test_targets_are_new_completed_trips(spark):
    t = tables(spark, [(1, OLD, "canceled", 5), (1, NEW, "completed", 5), (1, NEW, "completed", 6), (1, NEW, "completed", 6),
                       (2, NEW, "canceled", 7), (9, NEW, "completed", 8), (3, NEW, "completed", 9)])
    assert sorted(map(tuple, evaluate.new_trips(t, NEW).collect())) == [(1, 6), (3, 9)]


def test_later_bookings_change_only_targets(spark):
    past = [(2, OLD, "completed", d) for d in (1, 2, 3)] + [(3, OLD, "completed", 1)]
    liked = [(d, 2, "destination", d, 5, OLD) for d in range(1, 11)]
    one = evaluate.evaluate_recommenders(tables(spark, [*past, (1, NEW, "completed", 4)], liked)).collect()
    two = evaluate.evaluate_recommenders(tables(spark, [*past, (1, NEW, "completed", 4), (1, NEW, "completed", 20)], liked)).collect()
    got = {r.method: (r.users, r.targets, r.recommended, r.hits, r.recall) for r in one}
    assert got["popular"] == (1, 1, 10, 1, 1.0)  # ten rated places, of which the user takes one
    for a, b in zip(sorted(one), sorted(two)):
        assert (a.recommended, a.coverage, b.targets) == (b.recommended, b.coverage, 2)
    assert {r.method: r.recall for r in two}["popular"] == .5


def test_metrics_of_lists(spark):
    lists = spark.createDataFrame([("a", 1, 1), ("a", 1, 2), ("a", 2, 3), ("a", 9, 4)], "method string, user_id long, destination_id long")
    targets = spark.createDataFrame([(1, 2), (1, 5), (2, 7)], "user_id long, destination_id long")
    got = sorted(tuple(r) for r in evaluate.ranked_list_metrics(lists, targets, ["a", "b"], 30).collect())
    assert got == [("a", 2, 3, 3, 1, pytest.approx(1 / 3), pytest.approx(1 / 3), .5, .1), ("b", 2, 3, 0, 0, 0, 0, 0, 0)]


def test_signals_repeat_with_the_lines_of_a_booking(spark):
    t = tables(spark, [(1, OLD, "completed", 5), (2, OLD, "canceled", 6)], [(1, 2, "hotel", 7, 4, OLD), (2, 2, "hotel", 8, 3, OLD)],
               [(1, 3, "save", "destination", 9, datetime.datetime(2023, 1, 1)), (2, 3, "like", "destination", 9, datetime.datetime(2023, 1, 1))])
    t = t.with_frames(tours=spark.createDataFrame([(1, 3, "x")], MORE["tours"]),
                      tour_bookings=spark.createDataFrame([(k, 0, 1, OLD, 1) for k in range(3)], MORE["tour_bookings"]))
    got = sorted(map(tuple, history.positive_signals(t).collect()))
    assert got == [(1, 3, "tour")] * 3 + [(1, 5, "hotel")] * 3 + [(2, 7, "review"), (3, 9, "interaction")]
    assert sorted(map(tuple, history.signal_counts(t).collect())) == [(1, 3, 3), (1, 5, 3), (2, 7, 1), (3, 9, 1)]
