"""Writers for file outputs: feature matrices as text and images as one file each."""

from __future__ import annotations

import posixpath
import re
import uuid
from collections.abc import Callable

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_feature_matrix(rows: DataFrame, path: str, sep: str = " ", partition_by: str | None = None,
                         compression: str | None = None) -> None:
    """Unkeyed text rows of ``features`` joined by ``sep``, one folder per ``partition_by`` value."""
    line = F.array_join(F.transform("features", lambda v: v.cast("string")), sep).alias("value")
    cols = [line] + ([F.col(partition_by)] if partition_by else [])
    w = rows.select(*cols).write.mode("errorifexists")
    if partition_by:
        w = w.partitionBy(partition_by)
    if compression:
        w = w.option("compression", compression)
    w.text(path)


def once(spark: SparkSession, path: str, write: Callable[[str], None]) -> None:
    """Let ``write`` make the folder ``path``, unless it exists already.

    It writes aside and the folder gets its name by one rename, so it is there as a whole or not at all.
    """
    jvm = spark.sparkContext._jvm
    parent, _, name = path.rstrip("/").rpartition("/")
    final, aside = (jvm.org.apache.hadoop.fs.Path(f"{parent}/{n}") for n in (name, f"_unfinished-{uuid.uuid4().hex}"))
    files = final.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if files.exists(final):
        return
    write(aside.toString())
    if not files.rename(aside, final):
        raise OSError(f"could not rename {aside} to {final}")


def write_once(rows: DataFrame, path: str) -> None:
    """Write ``rows`` as the Parquet table ``path``, unless it exists already."""
    once(rows.sparkSession, path, lambda aside: rows.write.parquet(aside))


def write_epoch(rows: DataFrame, path: str, epoch: int) -> None:
    """Add the rows of one micro-batch to the Parquet table at ``path``, once.

    They appear as the partition ``epoch=<number>``. A batch that is repeated after a failure finds its
    partition there and changes nothing. No earlier rows are read.
    """
    write_once(rows, f"{path}/epoch={epoch}")


def write_images(images: DataFrame, directory: str, prefix: str = "", key_col: str = "key",
                 content_col: str = "content", folder_col: str | None = None) -> None:
    """Store each row's bytes as its own file ``<directory>/<prefix><key>``, or in the subfolder that ``folder_col`` names.

    Runs on executors through Arrow's file systems (local or mounted shared
    folders, object stores); names are reduced to their last part, so a key
    can never point outside ``directory``, and an existing file is left as it is.
    A file gets its name once it is complete, so a lost task leaves no half picture behind.
    """
    uri = re.sub("^file:/+", "/", directory)
    filesystem, root = fs.FileSystem.from_uri(uri)
    filesystem.create_dir(root, recursive=True)

    def write_partition(rows):
        filesystem, root = fs.FileSystem.from_uri(uri)
        made = set()
        for key, content, *folder in rows:
            if content is None or key is None:
                continue
            parts = [posixpath.basename(str(p).replace("\\", "/")) for p in (*folder, prefix + posixpath.basename(str(key).replace("\\", "/")))]
            target = "/".join([root, *parts])
            if filesystem.get_file_info(target).type != fs.FileType.NotFound:
                continue
            parent = posixpath.dirname(target)
            if parent not in made:
                filesystem.create_dir(parent, recursive=True)
                made.add(parent)
            unfinished = f"{parent}/.{uuid.uuid4().hex}"
            with filesystem.open_output_stream(unfinished) as out:
                out.write(bytes(content))
            filesystem.move(unfinished, target)

    images.select(key_col, content_col, *([folder_col] if folder_col else [])).foreachPartition(write_partition)
