"""File listings of a lake laid out as ``<root>/<system>/<table>/...``.

A listing is a DataFrame of ``path``, ``size_bytes`` and ``modified_at``.  It
comes either from :func:`list_files` over a real folder tree or from a stored
listing table.  Everything here works on file metadata, whose size grows with
the number of files rather than with the data.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeprofile.functions.timeparse import instant_to_time

FILE_COLUMNS = ["path", "system_name", "table_name", "size_bytes", "modified_at"]


def literal_path(path: str) -> str:
    """A path for a Spark reader that takes ``[``, ``{``, ``*`` and ``?`` in it as they are, not as a pattern."""
    return re.sub(r"([\\\[\]{}*?])", r"\\\1", path)


def list_files(spark: SparkSession, root: str) -> DataFrame:
    """Every file below ``root``, recursively, with paths relative to ``root``'s parent.

    Only metadata is read: the ``binaryFile`` source skips file contents when
    the ``content`` column is not selected.  Spark's listing already leaves
    out hidden files and folders.
    """
    base = root.rstrip("/")
    found = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(literal_path(base))
        .select("path", "length", "modificationTime")
    )
    name = base.rsplit("/", 1)[-1]
    below = base.split("://", 1)[-1].removeprefix("file:").lstrip("/") + "/"  # the listing may write the scheme in another way
    rel = F.concat(F.lit(name + "/"), F.substr("path", F.locate(below, "path") + len(below)))
    return found.select(
        rel.alias("path"),
        F.col("length").alias("size_bytes"),
        instant_to_time(F.col("modificationTime")).alias("modified_at"),
    )


def _parts(path: Column) -> Column:
    return F.split(path, "/")


def is_readable(path: Column, size_bytes: Column, depth: int = 1) -> Column:
    """A data file: not empty, and neither it nor a folder below its table starts with '.' or '_'.

    ``depth`` is the number of path segments of the lake root (1 for ``lake``).
    """
    below_table = F.slice(_parts(path), depth + 3, 1 << 16)
    hidden = F.exists(below_table, lambda s: s.startswith(".") | s.startswith("_"))
    return (size_bytes > 0) & (F.size(below_table) > 0) & ~hidden


def table_of(path: Column, depth: int = 1) -> tuple[Column, Column]:
    """``(system_name, table_name)``: the two folders below the lake root."""
    parts = _parts(path)
    return F.get(parts, depth), F.get(parts, depth + 1)


def readable_files(listing: DataFrame, depth: int = 1) -> DataFrame:
    """The readable data files of every table, with system and table names."""
    system, table = table_of(F.col("path"), depth)
    return listing.filter(is_readable(F.col("path"), F.col("size_bytes"), depth)).select(
        "path", system.alias("system_name"), table.alias("table_name"), "size_bytes", "modified_at"
    )


def discover_tables(listing: DataFrame, depth: int = 1) -> DataFrame:
    """One row per (system, table) holding at least one readable file, with file count and bytes."""
    files = readable_files(listing, depth)
    root = F.array_join(F.slice(_parts(F.col("path")), 1, depth), "/")
    return files.groupBy("system_name", "table_name").agg(
        F.concat_ws("/", F.first(root), F.col("system_name"), F.col("table_name")).alias("table_path"),
        F.count(F.lit(1)).alias("n_files"),
        F.sum("size_bytes").cast("long").alias("total_bytes"),
    ).select("system_name", "table_name", "table_path", "n_files", "total_bytes")


def new_files(listing: DataFrame, manifest: DataFrame, depth: int = 1) -> DataFrame:
    """Readable files whose path, compared as exact text, is in no manifest entry."""
    return readable_files(listing, depth).join(manifest.select("path"), "path", "left_anti")


def orphan_entries(manifest: DataFrame, listing: DataFrame) -> DataFrame:
    """Manifest entries whose file is no longer listed."""
    return manifest.select("path", "run_id").join(listing.select("path"), "path", "left_anti")


def file_backlog(listing: DataFrame, manifest: DataFrame, depth: int = 1) -> DataFrame:
    """Per discovered table: new files, their bytes and the oldest modification time among them."""
    tables = discover_tables(listing, depth).select("system_name", "table_name")
    backlog = new_files(listing, manifest, depth).groupBy("system_name", "table_name").agg(
        F.count(F.lit(1)).alias("new_files"),
        F.sum("size_bytes").cast("long").alias("new_bytes"),
        F.min("modified_at").alias("oldest_modified"),
    )
    zero = F.lit(0).cast("long")
    return tables.join(backlog, ["system_name", "table_name"], "left").select(
        "system_name",
        "table_name",
        F.coalesce("new_files", zero).alias("new_files"),
        F.coalesce("new_bytes", zero).alias("new_bytes"),
        "oldest_modified",
    )


def latest_runs(manifest: DataFrame, depth: int = 1) -> DataFrame:
    """Per table: the greatest run id, the files it processed and the files all runs processed."""
    system, table = table_of(F.col("path"), depth)
    tagged = manifest.select(system.alias("system_name"), table.alias("table_name"), "run_id")
    per_run = tagged.groupBy("system_name", "table_name", "run_id").agg(F.count(F.lit(1)).alias("files"))
    return per_run.groupBy("system_name", "table_name").agg(
        F.max("run_id").alias("run_id"),
        F.max_by("files", "run_id").alias("files_in_run"),
        F.sum("files").cast("long").alias("files_total"),
    )


def append_manifest(manifest: DataFrame, files: DataFrame, run_id: str) -> DataFrame:
    """Old entries unchanged plus each new path tagged with ``run_id``; no path twice."""
    added = files.select("path").distinct().join(manifest.select("path"), "path", "left_anti")
    return manifest.select("path", "run_id").unionByName(added.withColumn("run_id", F.lit(run_id)))
