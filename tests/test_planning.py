"""Free rooms, named places, offers and forecasts on small tables made up for the tests."""

import datetime as dt

from tests.oracle import assert_same_rows, duck
from tripwise.operators import planning
from tripwise.plans import batch, jobs
from tripwise.sources.tables import Tables
from tripwise.sql import statement

D = dt.date


def test_rooms_change_only_where_numbers_do(spark):
    t = Tables(spark, frames={
        "bookings": spark.createDataFrame([(1, "completed"), (2, "canceled")], "booking_id long, booking_status string"),
        "hotels": spark.createDataFrame([(7, 1), (8, 3)], "hotel_id long, rooms_available int"),
        "hotel_bookings": spark.sql("""SELECT *, 1.00bd AS rate_per_night FROM VALUES
            (1L, 7L, date'2024-01-20', date'2024-02-03'), (1L, 7L, date'2024-02-03', date'2024-02-05'),
            (1L, 7L, date'2024-02-04', date'2024-02-06'), (1L, 7L, date'2025-01-31', date'2025-03-01'),
            (1L, 7L, date'2024-01-01', date'2024-02-01'), (2L, 8L, date'2024-02-04', date'2024-02-06')
            AS s(booking_id, hotel_id, check_in_date, check_out_date)""")})
    assert sorted(map(tuple, planning.room_availability(t).collect())) == [
        (7, D(2024, 2, 1), D(2024, 2, 3), 0), (7, D(2024, 2, 4), D(2024, 2, 4), -1), (7, D(2024, 2, 5), D(2024, 2, 5), 0),
        (7, D(2024, 2, 6), D(2025, 1, 30), 1), (7, D(2025, 1, 31), D(2025, 1, 31), 0), (8, D(2024, 2, 1), D(2025, 1, 31), 3)]


def test_longer_names_cover_shorter_ones(spark):
    names = ["kalo", "porto kalo", "kalo nord", "st. ive's", "'s end", "mü", "!!", "a b a"]
    texts = {"porto kalo": {"porto kalo"}, "porto kalo nord": {"porto kalo", "kalo nord"}, "porto kalo, kalo": {"porto kalo", "kalo"},
             "kalos xkalo kalo2": set(), "(kalo)": {"kalo"}, "hotels in st. ive's !!": {"st. ive's", "!!"}, "müü mu": set(), "in mü": {"mü"},
             "land 's end": {"'s end"}, "land's end": set(), "a b a b a": {"a b a"}, "": set(), "x!!y": set()}
    got = planning.named_places(spark.createDataFrame([(x,) for x in texts], "text string"),
                                spark.createDataFrame([(n,) for n in names], "name string")).collect()
    assert {(r.text, r.name) for r in got} == {(x, n) for x, found in texts.items() for n in found} and len(got) == 11


def test_odd_tables_match_reference_sql(spark, odd):
    for name in ("room_availability", "search_demand"):
        assert_same_rows(getattr(batch, name)(spark, odd).toPandas(), duck(odd).execute(statement(name)).fetchdf())


def test_offers_suit_the_user(spark, sf001):
    """Every offer equals a plain search through the hotels and tours of its destination."""
    t = Tables(spark, sf001)
    con = duck(sf001)
    hotels, tours = {}, {}
    last = lambda r: -r if r is not None and r == r else float("inf")
    for d, h, stars, rating, price in con.execute("SELECT destination_id, hotel_id, star_rating, average_rating, price_category FROM hotels").fetchall():
        hotels.setdefault(d, []).append((stars, last(rating), h, 100 * price.count("$")))
    for d, x, category, rating, price in con.execute("SELECT destination_id, tour_id, category, average_rating, price FROM tours").fetchall():
        tours.setdefault(d, []).append((last(rating), x, (category or "").strip().lower(), price))
    taste = {r.user_id: r for r in planning.current_preferences(t).collect()}
    rows = jobs.trip_offers(spark, sf001).collect()
    assert len(rows) > 1000 and any(r.hotel_id is None for r in rows) and any(len(r.tour_ids) > 1 for r in rows)
    for r in rows:
        likes = taste.get(r.user_id)
        stars, wanted = (likes.preferred_hotel_stars, {a.strip().lower() for a in likes.preferred_activities}) if likes else (None, set())
        best = min(((abs(s - stars) if stars is not None else 0, o, h, rate) for s, o, h, rate in hotels.get(r.destination_id, [])), default=(None,) * 4)
        assert (r.hotel_id, r.nightly_rate) == best[2:]
        chosen = sorted(x for x in tours.get(r.destination_id, []) if not wanted or x[2] in wanted)[:3]
        assert r.tour_ids == [x[1] for x in chosen] and r.tours_price == sum(x[3] for x in chosen)
    one = rows[0].user_id
    alone = planning.trip_offers(t, spark.createDataFrame([(one,)], "user_id long")).collect()
    assert sorted(alone) == sorted(r for r in rows if r.user_id == one)


def test_forecast_learns_from_the_past_only(spark, sf001):
    t = Tables(spark, sf001)
    rows = jobs.hotel_demand_forecast(spark, sf001).toPandas()
    test, live = rows[rows.actual.notna()], rows[rows.actual.isna()]
    assert len(test) == len(live) == 6 * t.destinations.count()
    assert (rows.forecast >= rows.booked).all() and rows.forecast.max() < float("inf")
    assert abs(test.forecast.sum() - test.actual.sum()) < abs(test.booked.sum() - test.actual.sum()) / 2
    nights, places = planning.hotel_demand(t), t.destinations.select("destination_id")
    past = planning.demand_forecast(nights.where("booked_month < '2023-07-01'"), places, planning.CUTOFFS[0])
    assert sorted(past.select("destination_id", "month", "forecast").collect()) == sorted(
        (r.destination_id, r.month, r.forecast) for r in test.itertuples())


def test_forecast_by_hand(spark):
    # Each month 10 nights are booked in the month before and 2 in the month itself.
    rows = [(1, D(2023, m, 1), D(2023, m - b, 1), n) for m in range(3, 10) for b, n in ((1, 10), (0, 2))]
    nights = spark.createDataFrame(rows, "destination_id long, month date, booked_month date, nights long")
    places = spark.createDataFrame([(1,), (2,)], "destination_id long")
    got = {(r.destination_id, r.month.month): (r.booked, r.forecast) for r in planning.demand_forecast(nights, places, D(2023, 9, 1)).collect()}
    assert got[1, 9] == (10, 12.0) and got[1, 10] == (0, 12.0) and got[2, 9] == (0, 0.0) and len(got) == 12
    assert planning.demand_forecast(nights.limit(0), places, D(2023, 9, 1)).agg({"forecast": "sum"}).first()[0] == 0
