"""Each job with a DuckDB restatement is compared with it, on the sf0.01 tables and on
the small tables with nulls, repeated rows and repeated keys."""

import pytest

from aviary.compare import diff_rows
from aviary.plans import catalog_jobs, catalog_sql
from tests.conftest import duck


@pytest.mark.parametrize("name", ["facet_counts", "search_photos", "user_photo_stats"])
def test_time_handling_ignores_session_time_zone(spark, sf001, name):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        got = getattr(catalog_jobs, name)(spark, sf001).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    want = duck(sf001).execute(catalog_sql.ORACLE_SQL[name]).fetchall()
    assert diff_rows(got, want) is None, diff_rows(got, want)
