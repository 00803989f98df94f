"""tripwise: travel booking analytics and destination recommendations on Spark.

The library reads the ten operational travel tables (users, preferences,
destinations, hotels, tours, bookings, stays, tour lines, reviews and
interactions) plus two landed place-feed payloads, and answers every
analytics, data-quality, ingestion, model and recommendation job for all
users at once, as Spark DataFrame plans.

Subpackages:

* ``functions``  - column expressions (JSON preference lists, ages, lookups,
  seeded random numbers).
* ``operators``  - DataFrame operators (history, analytics, neighbors,
  scoring, recommenders, data quality, machine learning).
* ``sources``    - table loading, CSV and JDBC connectors, place-feed ingestion.
* ``plans``      - runnable batch jobs taking ``(spark, data_dir)``.
* ``streaming``  - Structured Streaming jobs over the interaction feed.
"""

__version__ = "0.1.0"
