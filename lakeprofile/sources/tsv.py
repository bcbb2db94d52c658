"""Tab-separated text export and import of profile results and the manifest.

Parquet is the format of run state; these layouts serve to exchange results
with tools that read text.  Value counts and top values put the value in
double quotes with inner quotes doubled, so tabs, line breaks, quotes and
leading spaces inside a value survive; times are written as
``yyyy-MM-dd HH:mm:ss`` plus six fraction digits when the fraction is not
zero.  Every writer produces one part file per task and every reader takes a
folder of parts, so nothing passes through a single task except where a
single file is asked for.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeprofile.functions.render import timestamp_text
from lakeprofile.sources.listing import literal_path

VALUE_COUNTS_SCHEMA = T.StructType(
    [
        T.StructField("col_name", T.StringType()),
        T.StructField("vtype", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField("cnt", T.LongType()),
        T.StructField("first_seen", T.StringType()),
        T.StructField("last_seen", T.StringType()),
    ]
)
PERIOD_COUNTS_SCHEMA = "col_name string, period string, total_cnt bigint, null_cnt bigint"
INVALID_TIMES_SCHEMA = "raw_value string, cnt bigint"
MANIFEST_SCHEMA = "path string, run_id string"

# A text no exported field can hold, so that no field is ever read as null.
_NO_NULL = "\u0000<null>\u0000"


def _tsv_reader(spark: SparkSession, schema, multi_line: bool = True):
    return (
        spark.read.schema(schema)
        .option("sep", "\t")
        .option("quote", '"')
        .option("escape", '"')
        .option("header", "false")
        .option("lineSep", "\n")
        .option("multiLine", multi_line)
        .option("nullValue", _NO_NULL)
        .option("emptyValue", "")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("mode", "FAILFAST")
    )


def _tsv_writer(df: DataFrame):
    return (
        df.write.option("sep", "\t")
        .option("quote", '"')
        .option("escape", '"')
        .option("header", "false")
        .option("nullValue", _NO_NULL)
        .option("emptyValue", '""')
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("lineSep", "\n")
    )


def quoted(value: Column) -> Column:
    """The value in double quotes, with inner quotes doubled."""
    return F.concat(F.lit('"'), F.replace(value, F.lit('"'), F.lit('""')), F.lit('"'))


def value_count_lines(value_counts: DataFrame) -> DataFrame:
    """One ``line`` per row: col_name, vtype, quoted value, cnt, first_seen, last_seen, tab-separated."""
    return value_counts.select(
        F.concat_ws(
            "\t",
            F.col("col_name"),
            F.col("vtype"),
            quoted(F.col("value")),
            F.col("cnt").cast("string"),
            timestamp_text(F.col("first_seen")),
            timestamp_text(F.col("last_seen")),
        ).alias("line")
    )


def write_value_counts(value_counts: DataFrame, path: str) -> None:
    """Write value counts as headerless six-field lines; the value is always quoted."""
    value_count_lines(value_counts).write.option("lineSep", "\n").text(path)


def read_value_counts(spark: SparkSession, path: str) -> DataFrame:
    """Read value-count lines back, typed; a quoted empty value stays ''."""
    raw = _tsv_reader(spark, VALUE_COUNTS_SCHEMA).csv(path)
    return raw.select(
        "col_name",
        "vtype",
        F.coalesce(F.col("value"), F.lit("")).alias("value"),
        "cnt",
        F.col("first_seen").cast("timestamp_ntz").alias("first_seen"),
        F.col("last_seen").cast("timestamp_ntz").alias("last_seen"),
    )


def write_top_values(top_values: DataFrame, path: str) -> None:
    """Write top values as value-count lines without the rank.

    Each (column, type) group goes to one task, and its lines are written
    adjacent and in rank order.  A group holds at most k rows, so no task
    receives more than its share of groups.
    """
    ordered = top_values.repartition("col_name", "vtype").sortWithinPartitions("col_name", "vtype", "value_rank")
    lines = ordered.select(
        F.concat_ws(
            "\t",
            F.col("col_name"),
            F.col("vtype"),
            quoted(F.col("value")),
            F.col("cnt").cast("string"),
            timestamp_text(F.col("first_seen")),
            timestamp_text(F.col("last_seen")),
        ).alias("line")
    )
    lines.write.option("lineSep", "\n").text(path)


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """The records of exported text files in file-name order: ``line_no`` (1-based) and ``line``.

    A record ends at a line feed outside double quotes, so a quoted value
    holding line breaks stays one record.  Each file is split on its own;
    only one count per file meets in the final numbering.
    """
    files = spark.read.text(path, wholetext=True).select(
        F.col("_metadata.file_name").alias("file_name"), F.col("value").alias("content")
    )
    physical = files.select(
        "file_name",
        F.posexplode(F.split(F.regexp_replace("content", r"\n\z", ""), "\n")).alias("pos", "text"),
    ).filter(~((F.col("pos") == 0) & (F.col("text") == "")))
    # A physical line ends a record when the quotes up to and including it are balanced.
    quotes = F.length(F.col("text")) - F.length(F.replace(F.col("text"), F.lit('"'), F.lit("")))
    in_file = Window.partitionBy("file_name").orderBy("pos")
    marked = physical.withColumn("balanced", F.sum(quotes).over(in_file) % 2 == 0)
    ends_before = F.coalesce(
        F.sum(F.col("balanced").cast("int")).over(in_file.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
    )
    records = (
        marked.withColumn("record", ends_before)
        .groupBy("file_name", "record")
        .agg(F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("pos", "text"))), lambda s: s["text"]), "\n").alias("line"))
    )
    per_file = records.groupBy("file_name").agg(F.count(F.lit(1)).alias("n"))
    # One row per file: the running offset of each file in name order.
    offsets = per_file.select(
        "file_name",
        (F.sum("n").over(Window.orderBy("file_name").rowsBetween(Window.unboundedPreceding, -1))).alias("offset"),
    ).select("file_name", F.coalesce("offset", F.lit(0)).alias("offset"))
    return records.join(F.broadcast(offsets), "file_name").select(
        (F.col("offset") + F.col("record") + 1).cast("long").alias("line_no"), "line"
    )


def write_period_counts(period_counts: DataFrame, path: str) -> None:
    """Write period counts as col_name, period, total_cnt, null_cnt (totals before missing)."""
    _tsv_writer(period_counts.select("col_name", "period", "total_cnt", "null_cnt")).csv(path)


def read_period_counts(spark: SparkSession, path: str) -> DataFrame:
    return _tsv_reader(spark, PERIOD_COUNTS_SCHEMA).csv(path)


def write_invalid_times(invalid_times: DataFrame, path: str) -> None:
    """Write raw_value, cnt; a value is quoted only where it must be, and never trimmed."""
    _tsv_writer(invalid_times.select("raw_value", "cnt")).csv(path)


def read_invalid_times(spark: SparkSession, path: str) -> DataFrame:
    raw = _tsv_reader(spark, INVALID_TIMES_SCHEMA).csv(path)
    return raw.select(F.coalesce(F.col("raw_value"), F.lit("")).alias("raw_value"), "cnt")


def write_manifest(manifest: DataFrame, path: str, line_sep: str = "\n") -> None:
    """Write the manifest as one file of path, run_id lines."""
    _tsv_writer(manifest.select("path", "run_id").coalesce(1)).option("lineSep", line_sep).csv(path)


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    """Read manifest lines ending in LF or CRLF; a trailing carriage return is dropped."""
    raw = _tsv_reader(spark, MANIFEST_SCHEMA).csv(path)
    return raw.select("path", F.regexp_replace("run_id", "\r$", "").alias("run_id"))


def read_text_run(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A result of a run that was left as text: ``valuecounts``, ``periodcounts`` or ``manifest``.

    The folder holds the counts in any number of files whose names start with
    ``valuecounts`` and ``periodcounts``, and the processed files in
    ``processed-avro-files.txt``.
    """
    base = literal_path(folder.rstrip("/"))
    if name == "manifest":
        return read_manifest(spark, f"{base}/processed-avro-files.txt")
    return {"valuecounts": read_value_counts, "periodcounts": read_period_counts}[name](spark, f"{base}/{name}*")
