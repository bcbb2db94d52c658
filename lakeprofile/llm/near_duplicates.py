"""Near-duplicate documents by circulant MinHash, banding and exact Jaccard checks.

Two fixed permutations of a universe of places make every signature
coordinate: the first scatters a document's shingles, the second, shifted by
one more place for each coordinate, ranks them. Documents that agree on a
whole band of coordinates become candidates. The last two bytes of their
shingles bound how many they share, which rules out most of those that are not
similar; links are confirmed on the full shingle sets, which are sent for the
remaining candidates alone.

Equal shingle sets are merged before banding. A band's bucket is never
expanded into all pairs: its members are compared with one leader each round,
the member that shares most bands with others, as the original of many edited
copies does. Once few pairs are left in different components, or leaders no
longer join any, these are compared as well, so that no link is missed:
crowded buckets in blocks that give back their links only, the others pair by
pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from xxhash import xxh3_128_digest

from lakeprofile.llm.components import connected_components
from lakeprofile.llm.tables import in_small_batches, parted_by_keys, run_hashes, saved, word_hashes

UNIVERSE = 1 << 22
BANDS, ROWS = 32, 6
#: Pairs left per bucket member from which all of them are compared.
FEW_PAIRS = 1
#: Members above which a bucket is compared in blocks: sending each set once then costs less than sending it with each pair.
CROWDED = 8
#: Sets and shingles that one side of a block holds.
BLOCK_SETS, BLOCK_SHINGLES = 1000, 1_000_000
#: Shingles whose bits are compared at once.
BLOCK_BITS = 1 << 14


def shingle_set(text: bytes, size: int) -> np.ndarray:
    """Sorted distinct shingle hashes; a text of fewer words is one shingle, a text without words has none."""
    words = word_hashes(text)
    return np.unique(run_hashes(words, min(size, len(words)))) if len(words) else words


@cache
def _permutations(length: int) -> tuple[np.ndarray, np.ndarray]:
    """The scattering permutation, and the ranking one as a view whose row p holds its ranks at places p, p+1, ..."""
    random = np.random.default_rng(20240229)
    scatter = random.permutation(UNIVERSE).astype(np.uint32)
    ranks = random.permutation(UNIVERSE).astype(np.uint32)
    circle = np.concatenate([ranks, ranks[: length - 1]])
    return scatter, np.lib.stride_tricks.sliding_window_view(circle, length)


def signature(shingles: np.ndarray, length: int = BANDS * ROWS) -> np.ndarray:
    """Circulant MinHash: coordinate k is the lowest rank of any shingle after k shifts."""
    scatter, shifted = _permutations(length)
    places = scatter[(shingles & np.uint64(UNIVERSE - 1)).astype(np.int64)]
    lowest = np.full(length, UNIVERSE, np.uint32)
    for start in range(0, len(places), 1024):
        np.minimum(lowest, shifted[places[start : start + 1024]].min(axis=0), out=lowest)
    return lowest


def band_keys(coordinates: np.ndarray) -> np.ndarray:
    """One 64-bit key per band, different between bands."""
    keys = np.arange(1, BANDS + 1, dtype=np.uint64)
    for column in coordinates.astype(np.uint64).reshape(BANDS, ROWS).T:
        keys = (keys ^ column) * np.uint64(0x9E3779B97F4A7C15)
        keys ^= keys >> np.uint64(32)
    return keys.view(np.int64)


def _signed(size: int):
    def signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, digests, keys = [], [], []
            for text in batch.column(1).cast(pa.binary()).to_pylist():
                shingles = shingle_set(text or b"", size)
                counts.append(len(shingles))
                digests.append(xxh3_128_digest(shingles.tobytes()) if len(shingles) else None)
                keys.append(band_keys(signature(shingles)) if len(shingles) else None)
            columns = [pa.array(counts, pa.int64()), pa.array(digests, pa.binary()), pa.array(keys, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["id", "n_shingles", "digest", "keys"])

    return signed


def _sets(size: int):
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shingle_set(text or b"", size) for text in batch.column(1).cast(pa.binary()).to_pylist()]
            endings = [np.unique(shingles.astype(np.uint16)).view(np.int16) for shingles in found]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array(map(len, found), pa.int32()),
                    pa.array(endings, pa.list_(pa.int16())),
                    pa.array([shingles.view(np.int64) for shingles in found], pa.list_(pa.int64())),
                ],
                ["id", "size", "endings", "shingles"],
            )

    return sets


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose shingle sets share at least ``percent`` hundredths of their union, directly or over others.

    Returns one row per input row: id, n_shingles, component_id (the smallest
    id of the group) and kept (true for the document with that id). Null and
    wordless texts link with nothing. Rows with the same id are one document.
    A row without an id links with nothing, has no component_id and is kept.
    Other columns of ``docs`` are not read.
    """
    id_type = docs.schema[id_col].dataType
    texts = in_small_batches(docs).select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    fields = [T.StructField("id", id_type), T.StructField("n_shingles", T.LongType())]
    fields += [T.StructField("digest", T.BinaryType()), T.StructField("keys", T.ArrayType(T.LongType()))]
    signed = saved(texts.mapInArrow(_signed(shingle_words), T.StructType(fields)), "signatures")

    with_words = signed.where("id is not null and digest is not null")
    distinct = saved(
        with_words.groupBy("digest").agg(F.min("id").alias("first_id"), F.first("n_shingles").alias("n"), F.first("keys").alias("keys")),
        "distinct-sets",
    )
    buckets = _shared_buckets(distinct)
    wanted = saved(buckets.select(F.col("node").alias("id")).distinct(), "wanted")
    # A few sets that nothing asks for cost less than sending the texts to a join.
    compared, _ = parted_by_keys(texts, "id", wanted)
    set_fields = [T.StructField("id", id_type), T.StructField("size", T.IntegerType())]
    set_fields += [T.StructField("endings", T.ArrayType(T.ShortType())), T.StructField("shingles", T.ArrayType(T.LongType()))]
    sets = saved(compared.mapInArrow(_sets(shingle_words), T.StructType(set_fields)), "shingle-sets")

    labels = saved(buckets.groupBy("node").agg(F.count("*").alias("shared")).withColumn("component", F.col("node")), "labels")
    before, last = None, False
    while not last:
        members = saved(buckets.join(labels, "node"), "members")
        left, size = _pairs_left(members)
        # Rounds that no longer help end too: what is left has to be compared in any case.
        last = left <= FEW_PAIRS * size or (before is not None and left > 0.8 * before)
        before = left
        links = _remaining_links(members, sets, percent) if last else _confirmed(_leader_pairs(members, percent), sets, percent)
        merged = connected_components(saved(links, "confirmed"))
        merged = merged.select(F.col("node").alias("component"), F.col("component").alias("lower"))
        joined = labels.join(merged, "component", "left")
        labels = saved(joined.select("node", "shared", F.coalesce("lower", "component").alias("component")), "labels")

    groups = distinct.join(labels, distinct.first_id == labels.node, "left").select(
        "digest", F.coalesce("component", "first_id").alias("component")
    )
    return (
        signed.drop("keys")
        .join(saved(groups, "groups"), "digest", "left")
        .select(
            F.col("id").alias(id_col),
            "n_shingles",
            F.when(F.col("id").isNotNull(), F.coalesce("component", "id")).alias("component_id"),
        )
        .withColumn("kept", F.coalesce(F.col(id_col) == F.col("component_id"), F.lit(True)))
    )


def without_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """The documents, with one of every group of near duplicates: the one with the smallest id.

    Repeated rows of one id are reduced to one; rows without an id all stay.
    """
    judged = near_duplicates(docs, id_col, text_col, **options).where(F.col(id_col).isNotNull())
    changed = judged.groupBy(id_col).agg(F.count("*").alias("rows"), F.bool_or("kept").alias("kept")).where("rows > 1 or not kept")
    changed = saved(changed, "changed")
    touched, untouched = parted_by_keys(docs, id_col, changed.select(id_col))
    rest = touched.join(changed.where("not kept"), id_col, "left_anti").dropDuplicates([id_col])
    return untouched.union(rest.select(docs.columns))


def _shared_buckets(distinct: DataFrame) -> DataFrame:
    """Bucket members (key, node, n) of all band keys that more than one shingle set has."""
    exploded = distinct.select(F.explode("keys").alias("key"), F.col("first_id").alias("node"), "n")
    shared = saved(exploded.groupBy("key").count().where("count > 1").select("key"), "shared-keys")
    candidates, _ = parted_by_keys(exploded, "key", shared)
    return saved(candidates.join(shared, "key"), "buckets")


def _similar_sizes(percent: int):
    """Sets that differ more in size cannot reach the similarity."""
    return 100 * F.least("n", "other_n") >= percent * F.greatest("n", "other_n")


def _ordered(pairs: DataFrame) -> DataFrame:
    """Each pair once, whichever buckets it came from and in whichever order."""
    first = F.struct("node", "component")
    second = F.struct(F.col("other_node").alias("node"), F.col("other_component").alias("component"))
    return pairs.select(F.least(first, second).alias("x"), F.greatest(first, second).alias("y")).distinct()


def _pairs_left(members: DataFrame) -> tuple[int, int]:
    """How many pairs of bucket members are in different components, without those inside a bucket's largest one, and the members."""
    sizes = members.groupBy("key", "component").count().groupBy("key").agg(F.sum("count").alias("all"), F.max("count").alias("main"))
    sums = sizes.agg(F.sum(F.expr("all * (all - main)")), F.sum("all")).first()
    return sums[0] or 0, sums[1] or 0


def _leader_pairs(members: DataFrame, percent: int) -> DataFrame:
    """Every member with a leader of its bucket that is in another component.

    The leader comes from outside the bucket's largest component once there
    is one, so that each round has other leaders.
    """
    central = F.struct("shared", F.xxhash64("node").alias("order"), "node", "component", "n")
    best = members.groupBy("key", "component").agg(F.count("*").alias("size"), F.max(central).alias("best"))
    main_last = F.struct((F.col("size") == 1).alias("alone"), "best")
    leaders = best.groupBy("key").agg(F.max(main_last).alias("leader"), F.count("*").alias("parts")).where("parts > 1").select("key", F.col("leader.best").alias("leader"))
    leaders = saved(
        leaders.select("key", F.col("leader.node").alias("other_node"), F.col("leader.component").alias("other_component"), F.col("leader.n").alias("other_n")),
        "leaders",
    )
    return _ordered(members.join(leaders, "key").where("component != other_component").where(_similar_sizes(percent)))


def _remaining_links(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links between all members of a bucket that are in different components.

    At least one side of each pair is outside the bucket's largest component.
    """
    sizes = members.groupBy("key", "component").agg(F.count("*").alias("members"), F.sum("n").alias("shingles"))
    total = sizes.groupBy("key").agg(
        F.max(F.struct("members", "shingles", "component")).alias("main"), F.sum("members").alias("members"), F.sum("shingles").alias("shingles"), F.count("*").alias("parts")
    )

    def slices(members: Column, shingles: Column) -> Column:
        return F.ceil(F.greatest(members / BLOCK_SETS, shingles / BLOCK_SHINGLES)).cast("int")

    open_keys = total.where("parts > 1").select(
        "key",
        F.col("main.component").alias("main"),
        "members",
        slices(F.col("members"), F.col("shingles")).alias("slices"),
        slices(F.col("members") - F.col("main.members"), F.col("shingles") - F.col("main.shingles")).alias("outside_slices"),
    )
    open_members = saved(members.join(saved(open_keys, "open-keys"), "key"), "open-members")
    few = open_members.where(F.col("members") <= CROWDED)
    outside = few.where("component != main").select(
        "key", F.col("node").alias("other_node"), F.col("component").alias("other_component"), F.col("n").alias("other_n")
    )
    pairs = _ordered(few.join(outside, "key").where("component != other_component").where(_similar_sizes(percent)))
    return _confirmed(pairs, sets, percent).union(_block_links(open_members.where(F.col("members") > CROWDED), sets, percent)).distinct()


def _block_links(crowd: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) in crowded buckets: each slice of the sets outside the largest component meets each slice of all sets."""

    def own(slices: str) -> Column:
        return F.pmod(F.xxhash64("node"), F.col(slices)).cast("int")

    def every(slices: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.col(slices) - 1))

    asking = crowd.where("component != main").select("key", own("outside_slices").alias("row"), every("slices").alias("column"), F.lit(True).alias("asks"), "node", "component")
    asked = crowd.select("key", every("outside_slices").alias("row"), own("slices").alias("column"), F.lit(False).alias("asks"), "node", "component")
    dealt = saved(asking.union(asked), "blocks")
    short = dealt.join(sets.select("id", "size", "endings"), F.col("node") == F.col("id")).drop("id")
    likely = saved(short.groupBy("key", "row", "column").applyInArrow(_resembling(percent), dealt.schema), "likely-blocks")
    full = likely.join(_sets_of(likely.select("node"), sets), F.col("node") == F.col("id")).drop("id")
    node_type = crowd.schema["component"].dataType
    return full.groupBy("key", "row", "column").applyInArrow(_linked(percent), T.StructType([T.StructField("a", node_type), T.StructField("b", node_type)]))


def _sets_of(nodes: DataFrame, sets: DataFrame) -> DataFrame:
    """The full shingle sets (id, shingles) of the nodes, and perhaps a few others."""
    return parted_by_keys(sets.select("id", "shingles"), "id", saved(nodes.distinct(), "asked-sets"))[0]


def _resembling(percent: int):
    def resembling(block: pa.Table) -> pa.Table:
        """The rows of those sets that may be similar to one of another component on the other side, by their endings."""
        asks = block.column("asks").to_numpy()
        rows, columns = np.flatnonzero(asks), np.flatnonzero(~asks)
        found = np.zeros(len(asks), bool)
        if len(rows) and len(columns):
            endings, sizes = block.column("endings").combine_chunks(), block.column("size").to_numpy().astype(np.int64)
            kinds = endings.value_lengths().to_numpy()
            common = common_counts(endings.flatten().to_numpy(), np.repeat(np.arange(len(sizes)), kinds), rows, columns)
            common += (sizes - kinds)[rows][:, None]
            of = block.column("component").combine_chunks().dictionary_encode().indices.to_numpy()
            near = (100 * common >= percent * (sizes[rows][:, None] + sizes[columns] - common)) & (of[rows][:, None] != of[columns])
            found[rows], found[columns] = near.any(axis=1), near.any(axis=0)
        return block.drop_columns(["size", "endings"]).filter(pa.array(found))

    return resembling


def common_counts(shingles: np.ndarray, owners: np.ndarray, rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
    """Intersection sizes of sets ``rows`` with sets ``columns``; shingle i belongs to set ``owners[i]``."""
    kinds, place = np.unique(shingles, return_inverse=True)
    order = np.argsort(place, kind="stable")
    place, owners = place[order], owners[order]
    starts = np.searchsorted(place, np.arange(0, len(kinds) + BLOCK_BITS, BLOCK_BITS))
    common = np.zeros((len(rows), len(columns)), np.int64)
    for i, (start, end) in enumerate(zip(starts[:-1], starts[1:], strict=True)):
        held = np.zeros((max(rows.max(), columns.max()) + 1, BLOCK_BITS), bool)
        held[owners[start:end], place[start:end] - i * BLOCK_BITS] = True
        bits = np.packbits(held, axis=1).view(np.uint64)
        asked = bits[columns]
        for at, row in enumerate(rows):
            common[at] += np.bitwise_count(bits[row] & asked).sum(axis=1, dtype=np.int64)
    return common


def _linked(percent: int):
    def linked(block: pa.Table) -> pa.Table:
        """Pairs of components with an asking and an asked set that are similar enough."""
        asks = block.column("asks").to_numpy()
        rows, columns = np.flatnonzero(asks), np.flatnonzero(~asks)
        found = np.zeros((2, 0), np.int64)
        components = block.column("component").combine_chunks().dictionary_encode()
        if len(rows) and len(columns):
            sizes = block.column("shingles").combine_chunks().value_lengths().to_numpy()
            common = common_counts(block.column("shingles").combine_chunks().flatten().to_numpy(), np.repeat(np.arange(len(sizes)), sizes), rows, columns)
            similar = 100 * common >= percent * (sizes[rows][:, None] + sizes[columns] - common)
            x, y = np.nonzero(similar)
            of = components.indices.to_numpy()
            found = np.unique([of[rows[x]], of[columns[y]]], axis=1)
            found = found[:, found[0] != found[1]]
        return pa.table({"a": components.dictionary.take(pa.array(found[0])), "b": components.dictionary.take(pa.array(found[1]))})

    return linked


def _with_both(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs with the columns of the sets of both nodes, as x_<column> and y_<column>."""
    for side in ("x", "y"):
        own = sets.select([F.col(c).alias(f"{side}_{c}") for c in sets.columns])
        pairs = pairs.join(own, F.col(f"{side}.node") == F.col(f"{side}_id")).drop(f"{side}_id")
    return pairs


def _resembling_pairs(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs that may be similar, by the endings of their shingles.

    Shared shingles have shared endings. Those that have an ending in common
    with another shingle of their set are counted as shared.
    """
    # Spark intersects arrays of integers without an object for each element, unlike those of shorts.
    x, y = (F.col(c).cast("array<int>") for c in ("x_endings", "y_endings"))
    most = F.size(F.array_intersect(x, y)) + F.col("x_size") - F.size("x_endings")
    both = _with_both(pairs, sets.select("id", "size", "endings")).withColumn("most", most)
    return both.where(100 * F.col("most") >= percent * (F.col("x_size") + F.col("y_size") - F.col("most"))).select("x", "y")


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) between the components of those pairs whose full shingle sets are similar enough."""
    likely = saved(_resembling_pairs(saved(pairs, "pairs"), sets, percent), "likely-pairs")
    asked = _sets_of(likely.select("x.node").union(likely.select("y.node")), sets)
    both = _with_both(likely, asked).withColumn("common", F.size(F.array_intersect("x_shingles", "y_shingles")))
    similar = 100 * F.col("common") >= percent * (F.size("x_shingles") + F.size("y_shingles") - F.col("common"))
    return both.where(similar).select(F.col("x.component").alias("a"), F.col("y.component").alias("b")).distinct()
