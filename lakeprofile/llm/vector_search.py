"""Exact top-k inner-product search over vectors grouped by length.

Vectors fall into buckets of similar length and bounded size. Each block of
queries meets each bucket in one task. The score that a query already has k
times over sets, with the bucket's greatest length, a local cosine threshold;
by that threshold the bucket is skipped, cut by length, or cut by the
feasible range of one coordinate. What is left is verified by exact products.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeprofile.llm.tables import saved

BUCKET_ROWS = 4096
BLOCK_QUERIES = 2048
COORDINATE_FROM = 0.6
SLACK = 1e-9

FOUND_SCHEMA = "query_id long, vec_id long, score long"


def quantized(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", scale: int = 256) -> DataFrame:
    """Columns vec_id, parts (every component as floor(scale * component)), width and length.

    Vectors that are null or hold null or non-finite components are left out,
    as are rows without an id; equal rows count once.
    """
    parts = F.col(vector_col).cast("array<double>")
    finite = F.forall(parts, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = vectors.where(F.col(id_col).isNotNull() & F.col(vector_col).isNotNull()).where(finite)
    return (
        whole.select(F.col(id_col).cast("long").alias("vec_id"), F.transform(parts, lambda x: F.floor(x * scale)).alias("parts"))
        .distinct()
        .withColumn("width", F.size("parts"))
        .withColumn("length", F.sqrt(F.aggregate("parts", F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double"))))
    )


def candidate_rows(query: np.ndarray, query_length: float, floor: float, units: np.ndarray, lengths: np.ndarray) -> np.ndarray | slice:
    """Rows, longest first, whose product with the query can reach ``floor``."""
    if not floor > 0 or not len(lengths) or not query_length:
        return slice(None)
    cosine = floor / (query_length * lengths[0]) * (1 - SLACK) if lengths[0] else np.inf
    if cosine > 1:
        return slice(0, 0)
    if cosine < COORDINATE_FROM:
        return slice(0, int(np.searchsorted(-lengths, -floor / query_length * (1 - SLACK), side="right")))
    focus = int(np.argmax(np.abs(query)))
    along = query[focus] / query_length
    spread = np.sqrt(max(0.0, (1 - cosine**2) * (1 - along**2))) + SLACK
    low = -np.inf if along < -cosine else along * cosine - spread
    high = np.inf if along > cosine else along * cosine + spread
    return np.flatnonzero((units[:, focus] >= low) & (units[:, focus] <= high))


def _matrix(table: pa.Table, width: int) -> np.ndarray:
    return table.column("parts").combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(table.num_rows, width)


def _searcher(k: int):
    def search(queries: pa.Table, bucket: pa.Table) -> pa.Table:
        """The k best rows of the bucket for every query of the block, where they can be among its k best at all."""
        found: list[tuple[int, np.ndarray, np.ndarray]] = []
        if queries.num_rows and bucket.num_rows:
            width = bucket.column("width")[0].as_py()
            order = np.argsort(-bucket.column("length").to_numpy(), kind="stable")
            ids, lengths = bucket.column("vec_id").to_numpy()[order], bucket.column("length").to_numpy()[order]
            whole, asked = _matrix(bucket, width)[order], _matrix(queries, width)
            asked_lengths, floors = queries.column("length").to_numpy(), queries.column("floor").to_numpy(zero_copy_only=False)
            if asked_lengths.max() * lengths[0] < 2**53:  # products are exact in doubles, which multiply faster
                whole, asked = whole.astype(np.float64), asked.astype(np.float64)
            units = whole / np.maximum(lengths, 1e-300)[:, None]
            for i, query_id in enumerate(queries.column("vec_id").to_numpy()):
                rows = candidate_rows(asked[i], asked_lengths[i], floors[i], units, lengths)
                scores, near = whole[rows] @ asked[i], ids[rows]
                scores, near = scores[near != query_id], near[near != query_id]
                if len(scores) > k:
                    enough = scores >= np.partition(scores, len(scores) - k)[len(scores) - k]
                    scores, near = scores[enough], near[enough]
                best = np.lexsort((near, -scores))[:k]
                found.append((query_id, near[best], scores[best].astype(np.int64)))
        ids_of = [np.full(len(near), query_id, np.int64) for query_id, near, _ in found]
        columns = [ids_of, [near for _, near, _ in found], [scores for _, _, scores in found]]
        return pa.table([pa.array(np.concatenate(x) if x else [], pa.int64()) for x in columns], ["query_id", "vec_id", "score"])

    return search


def top_products(vectors: DataFrame, is_query, k: int = 5) -> DataFrame:
    """For every vector where ``is_query`` holds, the k other vectors with the highest inner product.

    ``vectors`` comes from :func:`quantized`. Returns query_id, rank (from 1),
    vec_id and score; ties go to the smaller vec_id. Only vectors of equal
    width are compared. An empty table gives no rows.
    """
    sized = vectors.withColumn("size_class", F.coalesce(F.floor(2 * F.log2("length")), F.lit(-1)))
    classes = sized.groupBy("width", "size_class").agg(F.ceil(F.count("*") / BUCKET_ROWS).alias("slices"))
    bucketed = saved(
        sized.join(classes, ["width", "size_class"]).withColumn("slice", F.pmod(F.xxhash64("vec_id"), F.col("slices"))).withColumn(
            "bucket", F.xxhash64("width", "size_class", "slice")
        ),
        "vectors",
    )
    buckets = saved(bucketed.groupBy("width", "bucket").agg(F.max("length").alias("longest"), F.count("*").alias("members")), "buckets")
    queries = bucketed.where(is_query).select("vec_id", "parts", "width", "length")
    blocks = max(1, -(-queries.count() // BLOCK_QUERIES))
    queries = saved(queries.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks))), "query-vectors")

    longest = buckets.groupBy("width").agg(F.max_by("bucket", F.struct(F.col("members") > k, "longest")).alias("first"))
    placed = saved(buckets.join(longest, "width"), "bucket-order")
    start, others = placed.where("bucket = first"), placed.where("bucket != first")

    seeds = saved(_meet(queries.withColumn("floor", F.lit(None).cast("double")), start, bucketed, k), "first-scores")
    floors = seeds.groupBy(F.col("query_id").alias("vec_id")).agg(F.when(F.count("*") >= k, F.min("score")).cast("double").alias("floor"))
    rest = _meet(queries.join(floors, "vec_id", "left"), others, bucketed, k)
    best = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return seeds.union(rest).withColumn("rank", best).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _meet(queries: DataFrame, buckets: DataFrame, vectors: DataFrame, k: int) -> DataFrame:
    """Search every bucket that can hold a good enough vector, one block of queries at a time."""
    reach = F.col("floor").isNull() | (F.col("floor") <= F.col("length") * F.col("longest") * (1 + SLACK))
    asked = queries.join(buckets.select("width", "bucket", "longest"), "width").where(reach)
    visits = asked.select("bucket", "block").distinct()
    held = vectors.join(saved(visits, "visits"), "bucket").select("bucket", "block", "vec_id", "parts", "width", "length")
    asked = asked.select("bucket", "block", "vec_id", "parts", "width", "length", "floor")
    return asked.groupBy("bucket", "block").cogroup(held.groupBy("bucket", "block")).applyInArrow(_searcher(k), FOUND_SCHEMA)
