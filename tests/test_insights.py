"""Hotel months, attribution, shared visitors and erasure on small tables worked out by hand."""

import datetime as dt
import tempfile

from tripwise.operators import insights, maintenance
from tripwise.sources import store
from tripwise.sources.tables import Tables

D = dt.date


def test_nights_belong_to_the_month_of_their_date(spark):
    t = Tables(spark, frames={
        "bookings": spark.createDataFrame([(1, "completed"), (2, "canceled")], "booking_id long, booking_status string"),
        "hotels": spark.createDataFrame([(7, 2), (8, 0)], "hotel_id long, rooms_available int"),
        "hotel_bookings": spark.sql("""SELECT * FROM VALUES
            (1L, 7L, date'2023-01-30', date'2023-03-02', 10.00bd), (1L, 8L, date'2023-01-31', date'2023-02-01', 5.00bd),
            (1L, 7L, date'2023-01-05', date'2023-01-05', 9.00bd), (2L, 7L, date'2023-01-05', date'2023-01-07', 9.00bd),
            (3L, 7L, date'2023-01-05', date'2023-01-07', 9.00bd)
            AS s(booking_id, hotel_id, check_in_date, check_out_date, rate_per_night)""")})
    got = {(r.hotel_id, r.month): (r.room_nights, float(r.revenue), r.average_rate, r.occupancy)
           for r in insights.hotel_performance(t).collect()}
    assert got == {(7, D(2023, 1, 1)): (2, 20.0, 10.0, 2 / 62), (7, D(2023, 2, 1)): (28, 280.0, 10.0, 0.5),
                   (7, D(2023, 3, 1)): (1, 10.0, 10.0, 1 / 62), (8, D(2023, 1, 1)): (1, 5.0, 5.0, None)}


def test_erasure_covers_lines_and_results_and_repeats_safely(spark):
    owned = {n: spark.createDataFrame([(1, 10), (2, 20), (2, 20), (None, 30)], "user_id long, booking_id long")
             for n in maintenance.OWNED_TABLES}
    lines = {n: spark.createDataFrame([(10, 1), (20, 2), (99, 3)], "booking_id long, line long") for n in maintenance.BOOKING_LINES}
    requests = spark.createDataFrame([(2,), (2,), (None,), (77,)], "user_id long")
    root, results = (tempfile.mkdtemp(prefix="run-", dir="/tmp") for _ in range(2))
    store.write_version({"top": owned["users"]}, results)
    first = {r.table_name: r[1:] for r in maintenance.erase_users(owned | lines, requests, root, {results: ["top"]}).collect()}
    assert first == {n: (4, 2, 2) for n in owned} | {n: (3, 1, 2) for n in lines}
    assert store.read_current(spark, results, "top").where("user_id = 2").isEmpty()
    stored = {n: store.read_current(spark, root, n) for n in first}
    again = maintenance.erase_users(stored, requests, root).collect()
    assert [r.rows_erased for r in again] == [0] * 7
