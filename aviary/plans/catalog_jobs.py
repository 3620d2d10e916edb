"""Catalogue jobs: each takes a session and the folder holding the input tables
and returns the job's result as a lazy DataFrame."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession

from aviary.operators import catalog as cat
from aviary.operators import fetch, mentions, photos, relations, text_index
from aviary.session import new_scratch_path
from aviary.sources.tables import read_table
from aviary.sources.writers import write_images, write_once


def load_catalog(spark: SparkSession, base: str, where: Column | None = None) -> DataFrame:
    """The de-duplicated photo catalogue derived from the metadata dump in ``base``, or the part for which ``where`` holds."""
    return cat.catalog_from_dump(read_table(spark, base, "photo_dump"), where)


def ingest_photo_dump(spark: SparkSession, base: str) -> DataFrame:
    """The de-duplicated catalogue built from the whole metadata dump."""
    return load_catalog(spark, base)


def dump_rejects(spark: SparkSession, base: str) -> DataFrame:
    """Dump lines that cannot be parsed, with file, line number and reason."""
    return cat.dump_rejects(cat.split_dump(read_table(spark, base, "photo_dump")))


def photo_urls(spark: SparkSession, base: str) -> DataFrame:
    """Image URLs of every catalogue photo for the size codes s, t, m, z and b."""
    return cat.photo_urls(cat.split_dump(read_table(spark, base, "photo_dump")))


def filter_photos_by_tag(spark: SparkSession, base: str, pattern: str = "bird,", mode: str = "regex") -> DataFrame:
    """Photos (not videos) whose tags match ``pattern``: a regex over the tag text, or an exact tag."""
    return photos.filter_photos_by_tag(load_catalog(spark, base, photos.has_tag(pattern, mode)), pattern, mode)


def search_photos(spark: SparkSession, base: str) -> DataFrame:
    """Photos tagged bird or sky, uploaded in 2010-2011, excluding videos."""
    wanted = {"tags": ["bird", "sky"], "tag_mode": "any", "min_upload": "2010-01-01 00:00:00",
              "max_upload": "2012-01-01 00:00:00", "media_type": "photo"}
    return photos.search_photos(load_catalog(spark, base, photos.matches_search(**wanted)), **wanted)


def search_photo_texts(spark: SparkSession, base: str, text: str = "feather", folder: str | None = None) -> DataFrame:
    """Photos whose title, description or tags hold ``text`` in any case, found by an index of character triples.

    The catalogue and its index are kept in ``folder``, where the next search finds them.
    """
    folder = folder or new_scratch_path(spark, "text-search")
    write_once(load_catalog(spark, base), f"{folder}/catalog")
    catalog = spark.read.parquet(f"{folder}/catalog")
    text_index.write_text_index(catalog, f"{folder}/triples")
    return text_index.search_texts(catalog, text_index.read_text_index(spark, f"{folder}/triples"), text)


def photo_locations(spark: SparkSession, base: str) -> DataFrame:
    """Each photo's latitude, longitude and accuracy when the coordinates are present and valid."""
    return photos.photo_locations(load_catalog(spark, base))


def facet_counts(spark: SparkSession, base: str) -> DataFrame:
    """Photo counts per value of media type, licence, device, upload year and tag."""
    return photos.facet_counts(load_catalog(spark, base))


def user_tag_counts(spark: SparkSession, base: str) -> DataFrame:
    """Each owner's distinct tags with photo counts and popularity rank."""
    return photos.user_tag_counts(load_catalog(spark, base))


def related_tags(spark: SparkSession, base: str) -> DataFrame:
    """For each tag, the ten tags most often found on the same photos."""
    return photos.related_tags(load_catalog(spark, base))


def approx_tag_popularity(spark: SparkSession, base: str) -> DataFrame:
    """Estimated distinct photos and owners per tag from mergeable sketches."""
    return photos.approx_tag_popularity(load_catalog(spark, base))


def user_photo_stats(spark: SparkSession, base: str) -> DataFrame:
    """Per known user: photo count and earliest upload and taken dates."""
    return photos.user_photo_stats(read_table(spark, base, "users"), load_catalog(spark, base))


def categorize_photos(spark: SparkSession, base: str) -> DataFrame:
    """Bird, park or other per photo from its tags and the class vocabularies."""
    return photos.categorize_photos(load_catalog(spark, base), read_table(spark, base, "vocab_terms"))


def match_vocabulary(spark: SparkSession, base: str) -> DataFrame:
    """Catalogue tags that name a bird or park term, ignoring case and blanks."""
    return photos.match_vocabulary(load_catalog(spark, base), read_table(spark, base, "vocab_terms"))


def download_plan(spark: SparkSession, base: str) -> DataFrame:
    """Photos with exactly one class and a download URL, with target file name and shard."""
    catalog = load_catalog(spark, base)
    cats = photos.categorize_photos(catalog, read_table(spark, base, "vocab_terms"))
    return photos.download_plan(catalog, cats)


def paginate_photos(spark: SparkSession, base: str, per_page: int = 100, page: int = 3) -> DataFrame:
    """One page of photos, newest upload first, with the page count."""
    return photos.paginate_photos(load_catalog(spark, base), per_page, page)


def top_photos(spark: SparkSession, base: str, k: int = 50) -> DataFrame:
    """The k most recent photos and the k with most fans."""
    fans = relations.favorite_stats(read_table(spark, base, "favorites"))
    return photos.top_photos(load_catalog(spark, base), fans, k)


def collection_photos(spark: SparkSession, base: str) -> DataFrame:
    """Photos of every set, pool and gallery, with the gallery comment."""
    return relations.collection_photos(read_table(spark, base, "memberships"), load_catalog(spark, base))


def list_collections(spark: SparkSession, base: str) -> DataFrame:
    """Each collection with owner, kind, title, photo count and first/last addition."""
    return relations.list_collections(read_table(spark, base, "memberships"))


def user_favorites(spark: SparkSession, base: str) -> DataFrame:
    """Catalogue photos each user marked as favourite, earliest mark kept."""
    return relations.user_favorites(read_table(spark, base, "favorites"), load_catalog(spark, base))


def user_contacts(spark: SparkSession, base: str) -> DataFrame:
    """Each user's contacts with the contact's username where known."""
    return relations.user_contacts(read_table(spark, base, "users"))


def owner_icon_urls(spark: SparkSession, base: str) -> DataFrame:
    """The icon URL of every user, or the default icon."""
    return relations.owner_icon_urls(read_table(spark, base, "users"))


def find_users(spark: SparkSession, base: str) -> DataFrame:
    """Look up every user by upper-cased username and by e-mail."""
    users = read_table(spark, base, "users")
    return relations.find_users(users, relations.username_email_probes(users))


def photo_comments(spark: SparkSession, base: str) -> DataFrame:
    """Every catalogue photo with its comments in time order."""
    return relations.photo_comments(load_catalog(spark, base), read_table(spark, base, "comments"))


def photo_contexts(spark: SparkSession, base: str) -> DataFrame:
    """Sets and pools holding each catalogue photo, with counts."""
    return relations.photo_contexts(load_catalog(spark, base), read_table(spark, base, "memberships"))


def photo_favorite_stats(spark: SparkSession, base: str) -> DataFrame:
    """Fans, their ids and first/last mark per catalogue photo."""
    return relations.photo_favorite_stats(load_catalog(spark, base), read_table(spark, base, "favorites"))


def apply_tag_edits(spark: SparkSession, base: str) -> DataFrame:
    """Catalogue rows after applying the requested tag and metadata edits in order."""
    return relations.apply_tag_edits(load_catalog(spark, base), read_table(spark, base, "tag_edits"))


def fetch_tagged_images(spark: SparkSession, base: str, folder: str | None = None) -> DataFrame:
    """Fetch the images of photos tagged 'bird,' (regex) and store each as a file; one row per URL with its status.

    ``folder`` must be new; by default it is a fresh folder under the shared checkpoint folder.
    """
    folder = folder or new_scratch_path(spark, "tagged-images")
    found = fetch.fetch_tagged_images(load_catalog(spark, base), "bird,", "regex", timeout=5.0, retries=1)
    fetch.store_fetched(found, f"{folder}/fetched")
    fetched = spark.read.parquet(f"{folder}/fetched")
    write_images(fetched, f"{folder}/images")
    return fetched


def dump_revisions(spark: SparkSession, base: str) -> DataFrame:
    """Photo ids repeated in the dump, with line and version counts, files, and whether the record changed."""
    return cat.dump_revisions(cat.split_dump(read_table(spark, base, "photo_dump")))


def name_mentions(spark: SparkSession, base: str) -> DataFrame:
    """Every bird and park name in photo titles, descriptions and tags."""
    return mentions.name_mentions(load_catalog(spark, base), read_table(spark, base, "vocab_terms"))


def facet_search_results(spark: SparkSession, base: str, **predicates) -> DataFrame:
    """Facet counts of the photos that mention each bird or park name, among those that meet the search ``predicates``."""
    found = load_catalog(spark, base, photos.matches_search(**predicates) if predicates else None)
    return mentions.facet_search_results(found, read_table(spark, base, "vocab_terms"))


def schedule_downloads(spark: SparkSession, base: str) -> DataFrame:
    """When to request each planned picture that is still missing, so that no host gets requests too fast."""
    return fetch.schedule_requests(download_plan(spark, base), read_table(spark, base, "url_fetches"))
