"""Fetching images by URL as a distributed job.

Requests run inside ``mapInPandas`` on executors, spread over a fixed number of
partitions (the number of concurrent fetchers), each with a timeout, a bounded
number of retries and a pause between requests, so a crawl can be throttled.
Every URL yields exactly one row with its status; a failed fetch never stops the job.
"""

from __future__ import annotations

import time
import urllib.error
import urllib.request

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, DoubleType, IntegerType, LongType, StringType, StructField, StructType

from aviary.functions.partitioning import global_positions
from aviary.session import ship_package
from aviary.sources.writers import write_images

FETCHED = StructType([StructField("key", StringType()), StructField("url", StringType()),
                      StructField("status", StringType()), StructField("http_status", IntegerType()),
                      StructField("length", LongType()), StructField("content", BinaryType())])


SPACING = 1.5  # seconds between two requests to one host
TRIED_TOGETHER = 1000  # requests of a task that wait for their next attempt together


def brought_picture() -> Column:
    """Whether a fetch (``status``, ``content``) is good: status 200, and bytes that start as a JPEG or PNG does."""
    start = F.hex(F.substring("content", 1, 4))
    return F.coalesce((F.col("status") == 200) & (start.startswith("FFD8FF") | (start == "89504E47")), F.lit(False))


def fetch_one(url: str, timeout: float, retries: int, backoff: float) -> tuple[str, int | None, bytes | None]:
    """(status, http status, bytes) of one URL; status is 'ok' or the last error's class."""
    last = "error"
    for attempt in range(retries + 1):
        try:
            with urllib.request.urlopen(url, timeout=timeout) as r:
                return "ok", getattr(r, "status", None), r.read()
        except urllib.error.HTTPError as exc:
            if exc.code < 500:
                return "http_error", exc.code, None
            last = "http_error"
        except (urllib.error.URLError, OSError, ValueError) as exc:
            last = type(exc).__name__
        if attempt < retries and backoff > 0:
            time.sleep(backoff * (attempt + 1))
    return last, None, None


def fetch_urls(requests: DataFrame, fetchers: int | None = None, timeout: float = 10.0, retries: int = 1,
               pause: float = 0.0, backoff: float = 0.5) -> DataFrame:
    """Fetch (key, url) rows; returns (key, url, status, http_status, length, content).

    ``fetchers`` tasks fetch at the same time, by default one for each core of the cluster. Each hands
    over an image before it fetches the next, so it holds one at a time. A failed request is repeated up to
    ``retries`` times, at least ``backoff`` seconds later; a task tries its other URLs before it waits for that.
    """
    ship_package(requests.sparkSession)

    def answers(requests):
        for attempt in range(retries + 1):
            if attempt and requests and backoff > 0:
                time.sleep(backoff * attempt)
            failed = []
            for key, url in requests:
                status, code, body = fetch_one(url, timeout, 0, 0)
                if status != "ok" and code is None and attempt < retries:
                    failed.append((key, url))
                else:
                    yield key, url, status, code, None if body is None else len(body), body
                if pause > 0:
                    time.sleep(pause)
            requests = failed

    def run(batches):
        for pdf in batches:
            pairs = list(zip(pdf["key"], pdf["url"]))
            for i in range(0, len(pairs), TRIED_TOGETHER):
                rows = []
                for row in answers(pairs[i:i + TRIED_TOGETHER]):
                    rows.append(row)
                    if row[-1] is not None:
                        yield pd.DataFrame(rows, columns=FETCHED.names)
                        rows = []
                if rows:
                    yield pd.DataFrame(rows, columns=FETCHED.names)

    spread = requests.select("key", "url").repartition(fetchers or requests.sparkSession.sparkContext.defaultParallelism, "key")
    return spread.mapInPandas(run, FETCHED)


def host_of(url: Column) -> Column:
    """The host and port of a URL in lower case; empty without '://'."""
    return F.lower(F.regexp_extract(url, "://([^/?#]*)", 1))


def schedule_requests(plan: DataFrame, fetches: DataFrame, spacing: float = SPACING) -> DataFrame:
    """When to request each planned ``url`` that still lacks its picture, in seconds from the start of a pass.

    A URL is done once a fetch brought a picture, and given up while its latest answer is 404. Every host gets
    its URLs one after another, those with fewer attempts first. The URLs of all hosts are numbered in one
    order, so no task has to hold all URLs of one host.
    """
    latest = F.max_by("status", F.struct("fetched_at", "fetch_id"))
    tried = fetches.groupBy("url").agg(F.count(F.lit(1)).alias("attempts"), latest.alias("latest"), F.max(brought_picture()).alias("done"))
    wanted = plan.groupBy("url").agg(F.count(F.lit(1)).alias("photos")).join(tried, "url", "left")
    pending = wanted.filter(~F.coalesce("done", F.lit(False)) & F.coalesce(F.col("latest") != 404, F.lit(True)))
    pending = pending.select("url", host_of(F.col("url")).alias("host"), "photos", F.coalesce("attempts", F.lit(0)).cast("long").alias("attempts"))
    placed = global_positions(pending, ["host", "attempts", "url"])
    first = placed.groupBy("host").agg(F.min("position").alias("first"))
    position = F.col("position") - F.col("first") + 1
    return placed.join(first, "host").select("url", "host", "photos", "attempts", position.alias("position"), ((position - 1) * F.lit(float(spacing))).alias("start_after"))


def fetch_scheduled(requests: DataFrame, spacing: float = SPACING, fetchers: int | None = None, timeout: float = 10.0) -> DataFrame:
    """Fetch (url, host, start_after) rows on schedule; adds ``sent_at``, in epoch seconds, to what ``fetch_urls`` returns.

    All requests to a host are sent by one task, never less than ``spacing`` seconds apart, however late the task
    is. Spacing limits a host anyway, so more tasks would not speed it up. A task that Spark repeats waits first,
    as the lost one may just have sent something. Keep speculative execution off.
    """
    ship_package(requests.sparkSession)
    columns = [*(f.name for f in FETCHED.fields), "sent_at"]

    def run(batches):
        start, last = time.time() + (spacing if TaskContext.get().attemptNumber() else 0), {}
        for pdf in batches:
            for url, host, after in zip(pdf["url"], pdf["host"], pdf["start_after"]):
                due = max(start + after, last.get(host, 0) + spacing)
                while (wait := due - time.time()) > 0:
                    time.sleep(wait)
                last[host] = time.time()
                status, code, body = fetch_one(url, timeout, 0, 0)
                yield pd.DataFrame([(url, url, status, code, None if body is None else len(body), body, last[host])], columns=columns)

    queues = requests.select("url", "host", "start_after").repartition(fetchers or requests.sparkSession.sparkContext.defaultParallelism, "host")
    return queues.sortWithinPartitions("start_after").mapInPandas(run, StructType([*FETCHED.fields, StructField("sent_at", DoubleType())]))


def store_fetched(fetched: DataFrame, path: str, partition_by: str | None = None) -> None:
    """Store fetched images as a keyed binary table (failures keep their status, no bytes)."""
    w = fetched.write.mode("errorifexists")
    if partition_by:
        w = w.partitionBy(partition_by)
    w.parquet(path)


def fetch_to_files(requests: DataFrame, directory: str, **fetch_args) -> None:
    """Fetch (key, url) rows and store each image as the file ``<directory>/<key>``; failed fetches leave no file."""
    write_images(fetch_urls(requests, **fetch_args), directory)


def fetch_tagged_images(catalog: DataFrame, pattern: str = "bird,", mode: str = "regex", **fetch_args) -> DataFrame:
    """Photos whose tags match, fetched from their download URL and keyed '<id>.jpg'."""
    from aviary.operators.photos import filter_photos_by_tag

    wanted = filter_photos_by_tag(catalog, pattern, mode).filter(F.col("download_url").isNotNull()).select(
        F.concat(F.col("photo_id").cast("string"), F.lit(".jpg")).alias("key"), F.col("download_url").alias("url"))
    return fetch_urls(wanted, **fetch_args)
