"""Landed CSV: lines of header-first, comma-separated files under
``landing/<kind>/batch=<NNNN>/``.

Landed files are handled as rows of ``file_path, line_no, line`` (line 1 is the
header). Lines are split and validated with built-in expressions, so one bad value is
attributed to its file and line instead of failing a whole read, and a file of any
size is validated in parallel. Fields map to the kind's columns by position.

``read_landed_files`` turns files on any Hadoop file system into such rows;
``write_csv`` / ``read_csv`` are the lossless header-first CSV sink and source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from statmart.functions.text import (
    csv_fields,
    landed_value,
    type_code,
    unquote_csv_field,
    valid_landed_value,
    well_formed_csv,
)

KIND_PATTERN = r"landing/([^/]+)/"
BATCH_PATTERN = r"/batch=([0-9]+)/"


def landing_kind(path: Column) -> Column:
    return F.regexp_extract(path, KIND_PATTERN, 1)


def landing_batch(path: Column) -> Column:
    return F.regexp_extract(path, BATCH_PATTERN, 1).cast("long")


def batch_folder(kind: str, batch: int) -> str:
    """Relative folder of one kind and batch: ``landing/<kind>/batch=<NNNN>/``."""
    return f"landing/{kind}/batch={batch:04d}/"


def data_lines(lines: DataFrame) -> DataFrame:
    """Lines that carry data: not the header (line 1) and not empty."""
    return lines.where((F.col("line_no") > 1) & (F.col("line") != ""))


def validate(lines: DataFrame, schema: T.StructType) -> DataFrame:
    """Adds ``fields`` (unquoted text values) and ``reason`` (NULL for a good line).

    reason is 'width' when the field count differs from the schema (or the line is not
    well-formed CSV), else 'type' when a non-empty field is not a valid spelling of its
    column's type. Header and empty lines must be removed first (``data_lines``).

    The fields are checked by one higher-order expression over (field, type) pairs, so
    the split fields are referenced once however many columns the kind has.
    """
    codes = F.array(*[F.lit(type_code(f.dataType)) for f in schema.fields])
    split = lines.withColumn("__raw", csv_fields(F.col("line")))
    shaped = split.select(
        *lines.columns,
        F.transform(F.col("__raw"), unquote_csv_field).alias("fields"),
        ((F.size(F.col("__raw")) == len(schema.fields))
         & well_formed_csv(F.col("line"), F.col("__raw"))).alias("__width_ok"),
    )
    bad_value = F.exists(
        F.arrays_zip(F.col("fields").alias("v"), codes.alias("t")),
        lambda x: x["v"].isNotNull() & ~valid_landed_value(x["v"], x["t"]),
    )
    reason = F.when(~F.col("__width_ok"), F.lit("width")).when(bad_value, F.lit("type"))
    return shaped.withColumn("reason", reason).drop("__width_ok")


def with_reason(validated: DataFrame, bad: bool) -> DataFrame:
    """Validated lines that are bad (``bad=True``) or good, selected without a filter.

    A filter on ``reason`` would be pushed below the projection that splits the line
    and split it again; exploding a zero- or one-element list keeps one split per line.
    """
    keep = F.col("reason").isNotNull() if bad else F.col("reason").isNull()
    cols = validated.columns
    one = F.when(keep, F.array(F.struct(*[F.col(c) for c in cols])))
    return validated.select(F.explode(one).alias("__line")).select("__line.*")


def typed(validated: DataFrame, schema: T.StructType, keep: list[str]) -> DataFrame:
    """Typed columns of good validated lines, beside the ``keep`` columns."""
    return validated.select(
        *keep,
        *[landed_value(F.col("fields")[i], f.dataType).cast(f.dataType).alias(f.name)
          for i, f in enumerate(schema.fields)],
    )


def select_files(lines: DataFrame, prefix: str, pattern: str) -> DataFrame:
    """Lines of files whose path starts with ``prefix`` and whose remainder after it
    matches ``pattern`` in full (case-sensitive)."""
    rest = F.substring(F.col("file_path"), len(prefix) + 1, 1 << 30)
    return lines.where(F.col("file_path").startswith(prefix) & rest.rlike(f"^(?:{pattern})$"))


def read_landed_files(spark: SparkSession, path: str, glob: str = "*.csv", stream: bool = False,
                      files_per_trigger: int | None = None) -> DataFrame:
    """Rows ``file_path, line_no, line`` of text files under ``path`` (recursively).

    Each file is read whole and split on line breaks, which is what numbers its
    lines, so each landing file must fit a task's memory.
    A trailing line break does not add an empty last line.
    """
    reader = spark.readStream if stream else spark.read
    if stream and files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    df = (
        reader.format("text")
        .option("wholetext", "true")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", glob)
        .load(path)
    )
    body = F.regexp_replace(F.col("value"), r"\r?\n$", "")
    return df.select(
        F.col("_metadata.file_path").alias("file_path"),
        F.posexplode(F.split(body, r"\r?\n")).alias("pos", "line"),
    ).select("file_path", (F.col("pos") + 1).cast("long").alias("line_no"), "line")


CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "emptyValue": "",
    "nullValue": "",
    "encoding": "UTF-8",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def csv_line(df: DataFrame) -> Column:
    """One CSV line with all columns of ``df``."""
    def field(name: str, dtype: T.DataType) -> Column:
        c = F.col(f"`{name}`")
        if isinstance(dtype, T.TimestampNTZType):
            c = F.date_format(c, CSV_OPTIONS["timestampNTZFormat"])
        text = c.cast("string")
        quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
        return F.coalesce(F.when(text.rlike(r'[,"\r\n]|^\s|\s$'), quoted).otherwise(text), F.lit(""))

    return F.concat_ws(",", *[field(f.name, f.dataType) for f in df.schema.fields])


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Header-first CSV: comma separated, quotes doubled, NULL an empty field.

    Values holding a comma, quote or line break, and values with white space at either end,
    are quoted. An empty string is written as an empty field (read as NULL). The first row of
    each partition, and so of each file, brings the header along.
    """
    header, line = F.lit(",".join(df.columns)), csv_line(df)
    first = F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1) == 0
    lines = df.select(F.explode(F.when(first, F.array(header, line)).otherwise(F.array(line))).alias("value"))
    lines.write.mode(mode).option("maxRecordsPerFile", 0).text(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType, enforce: bool = True) -> DataFrame:
    """Read header-first CSV by position with ``schema``; FAILFAST on a bad value."""
    return (
        spark.read.schema(schema)
        .options(**CSV_OPTIONS)
        .option("multiLine", "true")
        .option("enforceSchema", "true" if enforce else "false")
        .option("mode", "FAILFAST")
        .csv(path)
    )
