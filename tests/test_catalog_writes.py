"""Catalogue tables written to disk: idempotent ingest, quarantine, edit merging,
sketch accuracy and the feature sinks."""

import pytest
from pyspark.sql import functions as F

from aviary.compare import diff_rows
from aviary.operators import catalog as cat
from aviary.operators import features as fe
from aviary.operators import images as im
from aviary.operators import relations
from aviary.plans import catalog_jobs, catalog_sql
from aviary.sources.tables import read_table
from tests.conftest import duck


def test_ingest_twice_adds_nothing(spark, odd, tmp_path):
    dump = read_table(spark, odd, "photo_dump")
    first = cat.ingest_dump(dump, str(tmp_path / "catalog"), str(tmp_path / "quarantine"))
    again = cat.ingest_dump(dump, str(tmp_path / "catalog"), str(tmp_path / "quarantine"))
    assert again == {"added": 0, "rejected": 0}
    stored = spark.read.parquet(str(tmp_path / "catalog")).collect()
    assert first["added"] == len(stored)
    assert diff_rows(stored, catalog_jobs.ingest_photo_dump(spark, odd).collect()) is None
    rejects = spark.read.parquet(str(tmp_path / "quarantine"))
    assert rejects.count() == first["rejected"] == catalog_jobs.dump_rejects(spark, odd).count()
    lines = duck(odd).execute("SELECT count(*) FROM (SELECT DISTINCT file_name, line_no FROM photo_dump)").fetchone()[0]
    accepted = duck(odd).execute(
        catalog_sql.PHOTO_CATALOG_CTE + " SELECT count(*) FROM (SELECT DISTINCT file_name, line_no FROM accepted)").fetchone()[0]
    assert rejects.select("file_name", "line_no").distinct().count() + accepted == lines


def _fold(tags, title, desc, edits):
    seen = []
    for t in tags:
        if t not in seen:
            seen.append(t)
    n = 0
    for e in edits:
        n += 1
        new = list(e["tags"]) if e["tags"] is not None else []
        if e["op"] == "set_tags":
            seen = []
            for t in new:
                if t not in seen:
                    seen.append(t)
        elif e["op"] == "add_tags":
            for t in new:
                if t not in seen:
                    seen.append(t)
        elif e["op"] == "remove_tag":
            seen = [t for t in seen if t not in new]
        elif e["op"] == "set_meta":
            title = e["title"] if e["title"] is not None else title
            desc = e["description"] if e["description"] is not None else desc
        else:
            n -= 1
    return seen, title, desc, n


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_tag_edits_match_sequential_fold(spark, request, which):
    sf001 = request.getfixturevalue(which)
    con = duck(sf001)
    catalog = {r[0]: r for r in con.execute(
        catalog_sql.PHOTO_CATALOG_CTE + " SELECT photo_id, tags, title, description FROM catalog").fetchall()}
    edits = con.execute("SELECT photo_id, op, tags, title, description FROM tag_edits ORDER BY requested_at, edit_id").fetchdf()
    by_photo = {}
    for e in edits.to_dict("records"):
        if e["photo_id"] in catalog:
            by_photo.setdefault(e["photo_id"], []).append(e)
    want = []
    for pid, es in by_photo.items():
        tags, title, desc, n = _fold(catalog[pid][1], catalog[pid][2], catalog[pid][3], es)
        want.append((pid, tags, title, desc, n))
    got = catalog_jobs.apply_tag_edits(spark, sf001).collect()
    assert diff_rows(got, want) is None, diff_rows(got, want)


def test_upsert_keeps_untouched_rows(spark, sf001, tmp_path):
    catalog = catalog_jobs.ingest_photo_dump(spark, sf001)
    catalog.write.parquet(str(tmp_path / "v1"))
    changed = relations.apply_tag_edits(spark.read.parquet(str(tmp_path / "v1")), read_table(spark, sf001, "tag_edits"))
    relations.upsert_catalog(changed, str(tmp_path / "v1"), str(tmp_path / "v2"))
    v1 = spark.read.parquet(str(tmp_path / "v1"))
    v2 = spark.read.parquet(str(tmp_path / "v2"))
    assert v2.count() == v1.count()
    untouched = v1.join(changed.select("photo_id"), "photo_id", "left_anti")
    assert diff_rows(v2.join(changed.select("photo_id"), "photo_id", "left_anti").collect(), untouched.collect()) is None
    got = v2.join(changed.select("photo_id"), "photo_id").select("photo_id", "tags", "title", "description").collect()
    assert diff_rows(got, changed.drop("edits").collect()) is None


def test_tag_popularity_estimates(spark, sf001):
    exact = {r[0]: (r[1], r[2]) for r in duck(sf001).execute(
        catalog_sql.PHOTO_CATALOG_CTE
        + " SELECT tag, count(DISTINCT photo_id), count(DISTINCT user_id) FROM photo_tags GROUP BY tag").fetchall()}
    got = catalog_jobs.approx_tag_popularity(spark, sf001).collect()
    assert {r.tag for r in got} == set(exact)
    for r in got:
        for est, true in ((r.photos, exact[r.tag][0]), (r.owners, exact[r.tag][1])):
            assert est == true if true <= 100 else abs(est - true) <= 0.05 * true


def test_labelled_dataset_and_quarantine_partition_the_lines(spark, odd, tmp_path):
    parsed = fe.parse_feature_lines(read_table(spark, odd, "feature_lines"))
    fe.write_labelled(parsed, str(tmp_path / "ds"), str(tmp_path / "q"))
    valid = spark.read.parquet(str(tmp_path / "ds")).count()
    rejected = spark.read.parquet(str(tmp_path / "q")).count()
    assert valid + rejected == read_table(spark, odd, "feature_lines").count()


def test_keyed_feature_shards_round_trip(spark, sf001, tmp_path):
    hist = im.colour_histograms(read_table(spark, sf001, "image_files"))
    im.write_keyed_features(hist, str(tmp_path / "rgb64"))
    lines = spark.read.text(str(tmp_path / "rgb64")).withColumn("file_name", F.input_file_name())
    parsed = fe.parse_feature_lines(lines.select(
        F.regexp_replace("file_name", r"class=([^/]*)/[^/]*$", "$1/x.txt.gz").alias("file_name"),
        F.lit(0).cast("bigint").alias("line_no"), F.col("value").alias("line")))
    got = {r.key: r.features for r in parsed.collect()}
    want = {r.key: r.hist for r in hist.filter("error IS NULL").collect()}
    assert set(got) == set(want)
    assert all(max(abs(a - b) for a, b in zip(got[k], want[k])) == 0 for k in want)


def test_rejects_side_output_covers_every_file(spark, sf001, tmp_path):
    hist = im.colour_histograms(read_table(spark, sf001, "image_files"))
    im.write_with_quarantine(hist, str(tmp_path / "ok"), str(tmp_path / "bad"), "extract", ["class"])
    n = spark.read.parquet(str(tmp_path / "ok")).count() + spark.read.parquet(str(tmp_path / "bad")).count()
    assert n == read_table(spark, sf001, "image_files").count()


def test_tag_edits_hand_cases(spark):
    import datetime as dt

    # made-up catalogue rows and edit requests for the test
    catalog = spark.createDataFrame(
        [(1, ["a", "b", "a", "c"], "t1", "d1"), (2, ["x"], None, "d2"), (3, ["p", "q"], "t3", None), (4, [], "t4", "d4")],
        "photo_id long, tags array<string>, title string, description string")
    t = dt.datetime(2020, 1, 1)

    def at(h):
        return t + dt.timedelta(hours=h)

    edits = [
        (1, 1, "remove_tag", ["a"], None, None, at(1)), (2, 1, "add_tags", ["d", "a", "d"], None, None, at(2)),
        (3, 1, "add_tags", ["b"], None, None, at(3)), (4, 1, "set_meta", None, "T1", None, at(3)),
        (5, 2, "set_tags", ["y", "z", "y"], None, None, at(1)), (6, 2, "remove_tag", None, None, None, at(2)),
        (7, 2, "add_tags", ["x"], None, None, at(2)), (8, 2, "set_meta", None, None, "D2", at(4)),
        (9, 3, "remove_tag", ["p", "q"], None, None, at(1)), (10, 3, "set_tags", None, None, None, at(0)),
        (11, 9, "add_tags", ["ghost"], None, None, at(1)), (12, 1, "rename", ["z"], None, None, at(5)),
        (13, 4, "add_tags", ["m"], None, None, at(1)), (14, 4, "remove_tag", ["m"], None, None, at(1)),
    ]
    e = spark.createDataFrame(edits, "edit_id long, photo_id long, op string, tags array<string>, title string, "
                                     "description string, requested_at timestamp")
    got = {r.photo_id: (r.tags, r.title, r.description, r.edits) for r in relations.apply_tag_edits(catalog, e).collect()}
    cat_rows = {r.photo_id: r for r in catalog.collect()}
    want = {}
    for pid in (1, 2, 3, 4):
        es = sorted([dict(zip(["edit_id", "photo_id", "op", "tags", "title", "description", "requested_at"], x))
                     for x in edits if x[1] == pid], key=lambda d: (d["requested_at"], d["edit_id"]))
        want[pid] = _fold(cat_rows[pid].tags, cat_rows[pid].title, cat_rows[pid].description, es)
    assert got == {k: tuple(v) for k, v in want.items()}
    assert got[1][0] == ["b", "c", "d", "a"] and got[3][0] == [] and got[4][0] == []


def test_search_predicates_match_brute_force(spark, sf001):
    import datetime as dt

    from aviary.operators import photos

    con = duck(sf001)
    rows = con.execute(catalog_sql.PHOTO_CATALOG_CTE + " SELECT photo_id, user_id, date_uploaded, title, description, "
                       "user_tags, tags, date_taken, license, media_type FROM catalog").fetchall()
    owner = max({r[1] for r in rows if r[1]}, key=lambda u: sum(1 for r in rows if r[1] == u))
    catalog = catalog_jobs.ingest_photo_dump(spark, sf001)

    def has_text(r, t):
        return any(v is not None and t in v.lower() for v in (r[3], r[4], r[5]))

    cases = [
        (dict(owner=owner), lambda r: r[1] == owner),
        (dict(text="River"), lambda r: has_text(r, "river")),
        (dict(tags=[" Bird ", "sky"], tag_mode="all"), lambda r: {"bird", "sky"} <= {t.lower() for t in r[6]}),
        (dict(min_taken="2008-01-01 00:00:00", max_taken="2009-01-01 00:00:00"),
         lambda r: r[7] is not None and dt.datetime(2008, 1, 1) <= r[7] < dt.datetime(2009, 1, 1)),
        (dict(license="All Rights Reserved", media_type="video"), lambda r: r[8] == "All Rights Reserved" and r[9] == "video"),
    ]
    for args, keep in cases:
        got = {r.photo_id for r in photos.search_photos(catalog, **args).collect()}
        assert got == {r[0] for r in rows if keep(r)}, args


def test_exact_tag_filter_and_page_edges(spark, sf001):
    from aviary.operators import photos

    con = duck(sf001)
    rows = con.execute(catalog_sql.PHOTO_CATALOG_CTE + " SELECT photo_id, tags, media_type, date_uploaded FROM catalog").fetchall()
    catalog = catalog_jobs.ingest_photo_dump(spark, sf001)
    got = {r.photo_id for r in photos.filter_photos_by_tag(catalog, "bird", "exact").collect()}
    assert got == {r[0] for r in rows if r[2] == "photo" and "bird" in r[1]}
    n = sum(1 for r in rows if r[2] == "photo")
    first = photos.paginate_photos(catalog, per_page=7, page=1).orderBy("position").collect()
    assert [r.position for r in first] == list(range(1, 8)) and all(r.pages == -(-n // 7) for r in first)
    assert photos.paginate_photos(catalog, per_page=7, page=n // 7 + 2).count() == 0


def test_deep_pages_number_rows_like_early_pages(spark, sf001, monkeypatch):
    from aviary.operators import photos

    catalog = catalog_jobs.ingest_photo_dump(spark, sf001)
    early = photos.paginate_photos(catalog, per_page=40, page=4).collect()
    monkeypatch.setattr(photos, "DEEP_PAGE_ROWS", 0)
    deep = photos.paginate_photos(catalog, per_page=40, page=4).collect()
    assert early and diff_rows(early, deep) is None
