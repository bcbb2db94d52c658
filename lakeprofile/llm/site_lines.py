"""Removing boilerplate lines by their frequency relative to their site.

A line is boilerplate on a host when the share of the host's pages that hold
it exceeds a ratio. Copies and near copies of a page count as one page, or
else a text that was copied often would pass for boilerplate and vanish from
all its copies. Counts are combined before the shuffle, so neither a
large host nor a common line gathers in one task; a host has at most
(mean lines per page / ratio) such lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeprofile.llm.near_duplicates import near_duplicates
from lakeprofile.llm.tables import saved

VISIBLE = r"[^ \t-\r]"
#: Pages are near copies if their sets of word pairs share this many hundredths of their union.
#: An edited word changes two pairs, but five runs of five words, so that pairs find more of the edited copies.
COPY_WORDS, COPY_PERCENT = 2, 80


def _hashable(field: T.StructField) -> Column:
    """The column in a form that can be hashed, which maps can't."""
    column = F.col(f"`{field.name}`")
    return column if isinstance(field.dataType, T.AtomicType) else F.to_json(F.struct(column))


def distinct_pages(pages: DataFrame, host_col: str, text_col: str) -> DataFrame:
    """Per host (host) the line hashes (lines) of one page of every group of copies and near copies.

    Pages without words are copies of each other.
    """
    # Whole rows are hashed, as pages need not have an id of their own.
    held = pages.where(F.col(host_col).isNotNull()).select(
        F.xxhash64(*map(_hashable, pages.schema)).alias("page"), F.col(host_col).alias("host"), F.col(text_col).cast("string").alias("text")
    )
    copies = near_duplicates(held, "page", "text", shingle_words=COPY_WORDS, percent=COPY_PERCENT)
    groups = saved(copies.select("page", F.when(F.col("n_shingles") > 0, F.col("component_id")).alias("group")).distinct(), "page-groups")
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(VISIBLE))
    hashes = F.coalesce(F.array_distinct(F.transform(lines, lambda line: F.xxhash64(line))), F.array().cast("array<bigint>"))
    grouped = held.select("page", "host", hashes.alias("lines")).join(groups, "page").groupBy("host", "group")
    return grouped.agg(F.min(F.struct("page", "lines")).alias("first")).select("host", "first.lines")


def boilerplate_lines(pages: DataFrame, host_col: str, text_col: str, ratio: float, min_pages: int) -> DataFrame:
    """Per host (host) the hashes of its boilerplate lines (boilerplate) and its number of distinct pages (pages)."""
    # A null stands for the page itself, so that one grouping counts pages and lines.
    counted = distinct_pages(pages, host_col, text_col).select("host", F.explode(F.concat(F.array(F.lit(None).cast("long")), "lines")).alias("line"))
    counts = saved(counted.groupBy("host", "line").agg(F.count("*").alias("n")).where((F.col("n") >= min_pages) | F.col("line").isNull()), "line-counts")
    totals = counts.where("line is null").select("host", F.col("n").alias("pages"))
    return (
        counts.where("line is not null")
        .join(totals, "host")
        .where(F.col("n") > ratio * F.col("pages"))
        .groupBy("host")
        .agg(F.collect_list("line").alias("boilerplate"), F.first("pages").alias("pages"))
    )


def without_site_boilerplate(
    pages: DataFrame, host: str | Column = "source", text_col: str = "text", ratio: float = 0.08, min_pages: int = 2
) -> DataFrame:
    """Drop the lines that more than ``ratio`` of a host's pages hold, if at least ``min_pages`` pages hold them.

    Menus and notices often belong to one section of a site. The default ratio
    finds them on sites of up to twelve sections of equal size, as a twelfth is
    just above 0.08. Two pages are the fewest that show a repetition.

    Returns the input's columns with the shortened text, and dropped_lines,
    how many lines went, in place of an input column of that name. Lines end at \\\\n; lines without a visible character
    stay. A line that a page repeats counts once for that page, and all its
    copies go. Copies and near copies of a page on the same host count as one
    page. Pages without a host or a text stay as they are. A page of
    boilerplate only keeps its row, with an empty text.
    """
    host_name = "host of the page"
    named = pages.withColumn(host_name, host if isinstance(host, Column) else F.col(host))
    found = saved(boilerplate_lines(named, host_name, text_col, ratio, min_pages).select(F.col("host").alias("host of the lines"), "boilerplate"), "boilerplate")
    found = found.withColumnRenamed("boilerplate", "lines of the host")
    lines = F.split(F.col(text_col), "\n")
    kept = F.filter(lines, lambda line: ~F.array_contains(F.col("lines of the host"), F.xxhash64(line)))
    joined = named.join(found, F.col(host_name) == F.col("host of the lines"), "left")
    gone = F.when(F.col("lines of the host").isNotNull(), F.size(lines) - F.size(kept))
    shortened = F.when(F.col("lines of the host").isNotNull(), F.array_join(kept, "\n")).otherwise(F.col(text_col))
    return joined.select(
        *[shortened.alias(c) if c == text_col else F.col(f"`{c}`") for c in pages.columns if c != "dropped_lines"],
        F.coalesce(F.when(F.col(text_col).isNotNull(), gone), F.lit(0)).cast("long").alias("dropped_lines"),
    )
