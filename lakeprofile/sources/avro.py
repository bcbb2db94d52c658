"""Avro lakes whose files have different writer schemas.

Spark's Avro scan takes one schema for all files it reads, so files of a
drifting table are first grouped by the schema stored in their header.  The
headers are read by a Spark job over the file list, a few kilobytes per
file, and each group is then scanned with its own schema.  Profiling the
groups separately and uniting their cells means a column absent from a file
gives no cell at all, rather than a null cell invented by a wider schema.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeprofile.sources.listing import literal_path

# Task code of this module travels with the task, so executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

AVRO_FORMAT = "org.apache.spark.sql.avro.AvroFileFormat"

# Bytes read at a time from the start of each file, until its schema is complete.
HEADER_BYTES = 1 << 20


def _long(buf: bytes, pos: int) -> tuple[int, int]:
    """A zig-zag variable-length long at ``pos``, and the position after it."""
    shift = acc = 0
    while True:
        b = buf[pos]
        pos += 1
        acc |= (b & 0x7F) << shift
        shift += 7
        if not b & 0x80:
            return (acc >> 1) ^ -(acc & 1), pos


def header_schema(head: bytes) -> str | None:
    """The ``avro.schema`` entry of an Avro container file's header, or None if it is not one.

    Raises IndexError if ``head`` ends before the entry does.
    """
    if head[:4] != b"Obj\x01":
        return None
    pos = 4
    while True:
        count, pos = _long(head, pos)
        if count == 0:
            return None
        if count < 0:
            count = -count
            _, pos = _long(head, pos)
        for _ in range(count):
            n, pos = _long(head, pos)
            key = head[pos : pos + n].decode()
            pos += n
            n, pos = _long(head, pos)
            if pos + n > len(head):
                raise IndexError("the header goes on")
            if key == "avro.schema":
                return head[pos : pos + n].decode()
            pos += n


def _open(path: str):
    from pyarrow import fs

    if path.startswith("file:"):
        local = "/" + path[len("file:"):].lstrip("/")
        return fs.LocalFileSystem().open_input_stream(local)
    uri = path.replace("s3a://", "s3://", 1)
    filesystem, inner = fs.FileSystem.from_uri(uri)
    return filesystem.open_input_stream(inner)


def read_header_schema(stream) -> str | None:
    """The schema in the header of an open file, read as far as the header needs; None if the file is not Avro."""
    head = b""
    while more := stream.read(HEADER_BYTES):
        head += more
        try:
            return header_schema(head)
        except IndexError:
            continue
    return None


def _read_headers(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for b in batches:
        schemas = []
        for p in b["path"]:
            with _open(p) as f:
                schemas.append(read_header_schema(f))
        yield pd.DataFrame({"path": b["path"], "writer_schema": schemas})


def writer_schemas(files: DataFrame) -> DataFrame:
    """``(path, writer_schema, schema_id)`` of every file in ``files.path``; non-Avro files get null."""
    headers = files.select("path").mapInPandas(_read_headers, "path string, writer_schema string")
    return headers.withColumn("schema_id", F.substring(F.sha2(F.col("writer_schema"), 256), 1, 12))


def list_avro_files(spark: SparkSession, root: str) -> DataFrame:
    """Every non-empty, non-hidden file below ``root``, by full path."""
    found = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(literal_path(root))
    return found.filter(F.col("length") > 0).select("path")


@dataclass(frozen=True)
class SchemaGroup:
    """Files sharing one writer schema, and their rows."""

    schema_id: str
    writer_schema: str
    paths: tuple[str, ...]
    rows: DataFrame


def unreadable_files(files: DataFrame) -> DataFrame:
    """Paths of ``files`` that hold no Avro schema, such as an error page saved in place of the data."""
    return writer_schemas(files).filter(F.col("writer_schema").isNull()).select("path")


def read_by_schema(spark: SparkSession, files: DataFrame, skip_unreadable: bool = False) -> list[SchemaGroup]:
    """One scan per writer schema, each reading only its own files with that schema.

    A file without a schema is an error, unless ``skip_unreadable`` leaves it
    out; :func:`unreadable_files` lists such files.

    The file paths of each group reach the driver, as every Spark scan needs
    its file list there; the rows do not.
    """
    schemas = writer_schemas(files)
    if not skip_unreadable and (broken := schemas.filter(F.col("writer_schema").isNull()).first()):
        raise ValueError(f"{broken.path} holds no Avro schema")
    return group_by_schema(spark, schemas)


def group_by_schema(spark: SparkSession, schemas: DataFrame) -> list[SchemaGroup]:
    """One scan per schema of :func:`writer_schemas`, in the order of their ids; files without one are left out."""
    schemas = schemas.filter(F.col("writer_schema").isNotNull())
    groups = schemas.groupBy("schema_id", "writer_schema").agg(F.sort_array(F.collect_list("path")).alias("paths"))
    out = []
    for g in groups.orderBy("schema_id").collect():
        rows = spark.read.format(AVRO_FORMAT).option("avroSchema", g.writer_schema).load([literal_path(path) for path in g.paths])
        out.append(SchemaGroup(g.schema_id, g.writer_schema, tuple(g.paths), rows))
    return out

