"""The prefix trie of conversations: which ones begin alike, and what sharing those turns saves.

A turn's id is a 16-byte digest of its role and text, so a conversation is a
byte string of fixed-width ids. Conversations are sorted by it and cut into
blocks. Each block builds an adaptive radix tree: nodes grow through three
layouts as children are added, and bytes without a branch are kept as one
path. Only depths at the end of a turn id are nodes of the trie.

Nodes that a block has for itself are complete. Only those above its first
and its last conversation can go on in other blocks; these two go into the
next round with what was counted below them, so a node that most
conversations share is never in one task with all of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from hashlib import md5

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from lakeprofile.llm.tables import saved

WIDTH = 16
#: Conversations that one tree holds.
BLOCK = 10_000
COUNTED = ("n_convs", "n_children", "n_leaves", "saved_bytes")


class RadixNode:
    """A node of an adaptive radix tree: the bytes before it without a branch, a value if a key ends here, and children by next byte.

    Up to 16 children are found by searching their bytes, up to 48 through an
    index of all bytes, more in a table of all bytes.
    """

    __slots__ = ("path", "value", "keys", "children")

    def __init__(self, path: bytes, value=None):
        self.path, self.value = path, value
        self.keys: bytearray | None = bytearray()
        self.children: list[RadixNode | None] = []

    def child(self, byte: int) -> RadixNode | None:
        if self.keys is None:
            return self.children[byte]
        at = self.keys[byte] - 1 if len(self.keys) == 256 else self.keys.find(byte)
        return self.children[at] if at >= 0 else None

    def put(self, byte: int, node: RadixNode) -> None:
        """Add a child, or replace the one at this byte; a full layout grows into the next one."""
        if self.keys is None:
            self.children[byte] = node
            return
        indexed = len(self.keys) == 256
        at = self.keys[byte] - 1 if indexed else self.keys.find(byte)
        if at >= 0:
            self.children[at] = node
            return
        if not indexed and len(self.children) == 16:
            index = bytearray(256)
            for i, key in enumerate(self.keys):
                index[key] = i + 1
            self.keys, indexed = index, True
        elif indexed and len(self.children) == 48:
            self.children = [self.children[i - 1] if i else None for i in self.keys]
            self.keys = None
            self.children[byte] = node
            return
        self.children.append(node)
        if indexed:
            self.keys[byte] = len(self.children)
        else:
            self.keys.append(byte)

    def insert(self, key: bytes, value) -> None:
        """Add a key below this node; keys may begin with one another."""
        node, at = self, 0
        while at < len(key):
            below = node.child(key[at])
            if below is None:
                node.put(key[at], RadixNode(key[at:], value))
                return
            common = _common(below.path, key, at)
            if common < len(below.path):
                split = RadixNode(below.path[:common])
                below.path = below.path[common:]
                split.put(below.path[0], below)
                node.put(key[at], split)
                below = split
            node, at = below, at + common
        node.value = value


def _common(path: bytes, key: bytes, at: int) -> int:
    """How many bytes of a path the key has from this place on."""
    if key.startswith(path, at):
        return len(path)
    return next(i for i, byte in enumerate(path) if at + i == len(key) or key[at + i] != byte)


def _node_id(above: bytes, turn: bytes) -> bytes:
    return md5(above + turn, usedforsecurity=False).digest()


class _Node:
    """A node of the trie, with what is counted of it so far."""

    def __init__(self, above: _Node | None, turn: bytes, size: int, edges: list[bytes]):
        self.depth = above.depth + 1 if above else 0
        self.id = _node_id(above.id, turn) if above else b""
        self.above, self.size = above, size
        self.edges = [edge for edge in edges if edge[(self.depth - 1) * WIDTH : self.depth * WIDTH] == turn] if above else edges
        self.counts = {"depth": self.depth, "first": None, **dict.fromkeys(COUNTED, 0)}
        self.waiting: list[_Node] = []  # complete children, until the node's own first conversation is known

    def add(self, part: dict) -> None:
        firsts = [x for x in (self.counts["first"], part["first"]) if x is not None]
        self.counts["first"] = min(firsts, default=None)
        for name in COUNTED:
            self.counts[name] += part[name]

    def complete(self) -> None:
        """Finish the counts and add them to the node above."""
        counts = self.counts
        counts["n_leaves"] += not counts["n_children"]
        counts["saved_bytes"] += (counts["n_convs"] - 1) * self.size
        if self.above:
            self.above.add({**counts, "n_children": 1})
            self.above.waiting.append(self)

    def row(self, parent_conv) -> dict:
        return {"node_id": self.id, "parent_id": self.above.id if self.above else None, "parent_conv": parent_conv, **self.counts}


def block_nodes(rows: list[dict], last: bool) -> tuple[list[dict], list[dict]]:
    """The complete nodes of sorted conversations, and two rows that stand for the first and the last of them in the next round.

    The last round completes every node.
    """
    tree, sizes = RadixNode(b""), {}
    for row in rows:
        tree.insert(row["path"], row["parts"])
        sizes.update((row["path"][i * WIDTH : (i + 1) * WIDTH], size) for i, size in enumerate(row["sizes"]))
    edges = [] if last else sorted({rows[0]["path"], rows[-1]["path"]})
    open_parts: dict[bytes, list[dict]] = {edge: [] for edge in edges}
    done = []

    def close(node: _Node) -> None:
        if node.edges:  # other blocks may have more of it
            open_parts[node.edges[0]].append(node.counts)
        else:
            node.complete()
            if not node.above:
                done.append(node.row(None))
        done.extend(child.row(None if node.edges else node.counts["first"]) for child in node.waiting)

    path, nodes = bytearray(), [_Node(None, b"", 0, edges)]
    stack: list[RadixNode | int] = [tree]
    while stack:
        item = stack.pop()
        if isinstance(item, int):  # back at the node that ends after this many bytes
            while nodes[-1].depth * WIDTH > item:
                close(nodes.pop())
            del path[item:]
            continue
        stack.append(len(path))
        path += item.path
        while len(nodes) * WIDTH <= len(path):
            turn = bytes(path[(len(nodes) - 1) * WIDTH : len(nodes) * WIDTH])
            nodes.append(_Node(nodes[-1], turn, sizes[turn], nodes[-1].edges))
        for part in item.value or []:
            nodes[part["depth"]].add(part)
        stack.extend(child for child in item.children if child is not None)
    close(nodes.pop())
    kept = [{"path": edge, "sizes": [sizes[edge[i : i + WIDTH]] for i in range(0, len(edge), WIDTH)], "parts": parts} for edge, parts in open_parts.items()]
    return done, kept


def turn_sequences(turns: DataFrame, id_col: str = "conv_id", order_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """One row per conversation: its id and ``turns``, the turn ids in order with the UTF-8 bytes of their texts.

    Turns without a number come first; equal numbers are ordered by turn id.
    A null role or text is empty. Repeated rows are turns of their own, and
    rows without a conversation id are left out. Only the ids are grouped, not
    the texts.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in (role_col, text_col))
    turn = F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text).cast("binary")))
    rows = turns.where(F.col(id_col).isNotNull()).select(
        F.col(id_col), F.struct(F.col(order_col).alias("place"), turn.alias("id"), F.octet_length(text).cast("long").alias("size")).alias("turn")
    )
    return rows.groupBy(id_col).agg(F.sort_array(F.collect_list("turn")).alias("turns")).select(id_col, F.expr("transform(turns, t -> struct(t.id, t.size))").alias("turns"))


def sequence_node(turns: Column) -> Column:
    """The ``node_id`` of the node at which a sequence of turns ends."""
    return F.aggregate(turns, F.lit(b""), lambda above, turn: F.unhex(F.md5(F.concat(above, turn["id"]))))


def prefix_trie(sequences: DataFrame, id_col: str = "conv_id", block: int = BLOCK) -> DataFrame:
    """All nodes of the trie of the sequences of :func:`turn_sequences`, from the root without a turn.

    One row per distinct beginning: ``node_id`` and ``parent_id``; the smallest
    id of a conversation that begins so (``id_col``) and that of its parent
    (``parent_<id_col>``); ``depth``, its number of turns; ``n_convs``,
    ``n_children``; and over its subtree ``n_leaves`` and ``saved_bytes``, the
    text bytes that are stored once instead of once per conversation.
    Conversations without turns end at the root. An empty table has no nodes.
    A tree holds ``block`` conversations; each round leaves two of them.
    """
    id_type = sequences.schema[id_col].dataType
    part = T.StructType([T.StructField("depth", T.IntegerType()), T.StructField("first", id_type), *(T.StructField(c, T.LongType()) for c in COUNTED)])
    row = T.StructType([T.StructField("path", T.BinaryType()), T.StructField("sizes", T.ArrayType(T.LongType())), T.StructField("parts", T.ArrayType(part))])
    node = T.StructType([T.StructField("node_id", T.BinaryType()), T.StructField("parent_id", T.BinaryType()), T.StructField("parent_conv", id_type), *part])
    schema = T.StructType([T.StructField("node", node), T.StructField("row", row)])

    alike = sequences.groupBy("turns").agg(F.min(id_col).alias("first"), F.count("*").alias("n_convs"))
    first = F.struct(F.size("turns").alias("depth"), "first", "n_convs", *(F.lit(0).cast("long").alias(c) for c in COUNTED[1:]))
    path = F.unhex(F.array_join(F.transform("turns", lambda turn: F.hex(turn["id"])), ""))
    rows = alike.select(path.alias("path"), F.col("turns.size").alias("sizes"), F.array(first).alias("parts"))

    rounds, last = [], False
    while not last:
        rows = saved(rows, "conversations")
        n = rows.count()
        last = n <= block
        blocks = rows.repartition(1) if last else rows.repartitionByRange(max(1, n // (4 * block)), "path").sortWithinPartitions("path")
        found = saved(blocks.mapInArrow(_built(last, block, to_arrow_schema(schema)), schema), "trie-nodes")
        rounds.append(found.where("node IS NOT NULL").select("node.*"))
        rows = found.where("row IS NOT NULL").select("row.*")
    nodes = reduce(DataFrame.union, rounds)
    if len(rounds) > 1:  # parents that were completed after their children
        parents = reduce(DataFrame.union, rounds[1:]).select(F.col("node_id").alias("parent_id"), F.col("first").alias("later"))
        nodes = nodes.join(parents, "parent_id", "left").withColumn("parent_conv", F.coalesce("parent_conv", "later"))
    return nodes.select("node_id", "parent_id", F.col("first").alias(id_col), "depth", F.col("parent_conv").alias(f"parent_{id_col}"), *COUNTED)


def _built(last: bool, block: int, schema: pa.Schema):
    def built(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def nodes(rows: list[dict]) -> pa.RecordBatch:
            done, kept = block_nodes(rows, last)
            return pa.RecordBatch.from_pylist([{"node": node} for node in done] + [{"row": row} for row in kept], schema)

        rows: list[dict] = []
        for batch in batches:
            rows += batch.to_pylist()
            while len(rows) >= block:
                yield nodes(rows[:block])
                rows = rows[block:]
        if rows:
            yield nodes(rows)

    return built
