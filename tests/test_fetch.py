"""The fetcher against local files: one row per URL, bytes kept, failures reported."""

import time

import pytest

from aviary.compare import diff_rows
from aviary.operators.fetch import fetch_scheduled, fetch_urls, schedule_requests, store_fetched
from aviary.plans import catalog_jobs, picture_sql
from tests.conftest import duck


def test_fetch_local_files(spark, tmp_path):
    good = tmp_path / "a.jpg"
    good.write_bytes(b"\x89PNG made-up bytes for the test")
    rows = [("a.jpg", good.as_uri()), ("b.jpg", (tmp_path / "missing.jpg").as_uri()), ("c.jpg", "not a url")]
    req = spark.createDataFrame(rows, "key string, url string")
    got = {r.key: r for r in fetch_urls(req, fetchers=2, retries=1, backoff=0.0).collect()}
    assert set(got) == {"a.jpg", "b.jpg", "c.jpg"}
    assert got["a.jpg"].status == "ok" and got["a.jpg"].content == good.read_bytes()
    assert got["b.jpg"].status != "ok" and got["b.jpg"].content is None
    assert got["c.jpg"].status != "ok"
    store_fetched(fetch_urls(req, fetchers=1, backoff=0.0), str(tmp_path / "store"))
    assert spark.read.parquet(str(tmp_path / "store")).count() == 3


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_schedule_matches_restatement(spark, request, which):
    base = request.getfixturevalue(which)
    got = catalog_jobs.schedule_downloads(spark, base).collect()
    assert got and diff_rows(got, duck(base).execute(picture_sql.PENDING_DOWNLOADS_SQL).fetchall()) is None


def test_hosts_get_spaced_requests(spark, tmp_path):
    """One large host and some small ones, all made up; a schedule that starts everything at once is spaced too."""
    picture = tmp_path / "a.jpg"
    picture.write_bytes(b"\x89PNG made-up bytes for the test")
    plan = spark.createDataFrame([(f"{picture.as_uri()}?{i}",) for i in range(12)], "url string")
    none = spark.createDataFrame([], "url string, fetch_id long, fetched_at timestamp, status int, content binary")
    planned = schedule_requests(plan, none, 0.2)
    assert sorted(r.start_after for r in planned.collect()) == pytest.approx([0.2 * i for i in range(12)])
    rows = [(picture.as_uri(), "large" if i % 2 else f"small-{i % 3}", 0.0) for i in range(24)]
    sent = fetch_scheduled(spark.createDataFrame(rows, "url string, host string, start_after double"), 0.2, fetchers=4).collect()
    assert {r.status for r in sent} == {"ok"} and len(sent) == 24
    times = sorted(r.sent_at for r in fetch_scheduled(planned, 0.2, fetchers=4).collect())
    assert all(b - a >= 0.199 for a, b in zip(times, times[1:]))


def test_failed_requests_wait_together(spark, tmp_path):
    """Forty made-up URLs that fail wait half a second for their second attempt, not half a second each."""
    rows = [(str(i), (tmp_path / f"missing-{i}.jpg").as_uri()) for i in range(40)]
    requests = spark.createDataFrame(rows, "key string, url string")
    start = time.time()
    got = fetch_urls(requests, fetchers=1, retries=1, backoff=0.5).collect()
    assert sorted(r.key for r in got) == sorted(k for k, _ in rows) and {r.status for r in got} == {"URLError"}
    assert 0.5 <= time.time() - start < 15
