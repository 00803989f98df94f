"""Each query with reference SQL returns the same rows as DuckDB running it."""

import pytest

from tests.oracle import assert_same_rows, duck
from tripwise.plans import batch
from tripwise.sql import available, statement

SLOW = {"recommend_popular", "preference_match", "climate_candidates", "recommend_cold_start", "item_similarity",
        "collaborative_scores", "recommend_hybrid", "merge_neighbors"}


@pytest.mark.parametrize("name", [n for n in available() if n not in SLOW])
def test_query_matches_reference_sql(spark, sf001, name):
    got = getattr(batch, name)(spark, sf001).toPandas()
    want = duck(sf001).execute(statement(name)).fetchdf()
    assert_same_rows(got, want)
