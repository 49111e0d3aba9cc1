"""API result-set envelopes: parse, validate and flatten into typed columns.

An envelope is ``{"resultSets": [{"name", "headers": [...], "rowSet": [[...], ...]}]}``
with rows positional to their set's headers. Each payload is parsed once with
``from_json`` (cells as text, which keeps JSON null as NULL and numbers as their
spelling); malformed JSON is caught by the parser's corrupt-record column rather than
by failing the job. Cells are then addressed through the set's own headers, matched
case-insensitively, so responses that reorder their columns read correctly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from statmart.functions.text import parse_typed

RESULT_SET = T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("headers", T.ArrayType(T.StringType())),
    T.StructField("rowSet", T.ArrayType(T.ArrayType(T.StringType()))),
])
ENVELOPE = T.StructType([T.StructField("resultSets", T.ArrayType(RESULT_SET))])
_END = "__end"
_LISTED = T.StructType([
    T.StructField("payloads", T.ArrayType(T.StructType([*ENVELOPE.fields, T.StructField(_END, T.StringType())]))),
    T.StructField("_corrupt", T.StringType()),
])
_PARSE_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt", "allowSingleQuotes": "false",
                  "allowNonNumericNumbers": "false"}


def parse_envelopes(payloads: DataFrame, payload_col: str = "payload") -> DataFrame:
    """Adds ``env`` (the parsed envelope) and ``valid`` (well-formed JSON object).

    The parser ignores whatever follows a value. Each payload is therefore parsed in a list of
    two, before an element that holds the payload's hash. Text after the payload breaks the list
    or cuts that element off.
    """
    mark = F.xxhash64(payload_col).cast("string")
    listed = F.concat(F.lit('{"payloads": ['), F.col(payload_col), F.lit(f', {{"{_END}": "'), mark, F.lit('"}]}'))
    parsed = payloads.withColumn("__parsed", F.from_json(listed, _LISTED, _PARSE_OPTIONS))
    found = F.col("__parsed.payloads")
    alone = F.col("__parsed._corrupt").isNull() & (F.size(found) == 2) & (F.get(found, 1)[_END] == mark)
    env = F.get(found, 0)
    return parsed.select(
        *payloads.columns, F.when(alone, F.when(env.isNotNull(), F.struct(env["resultSets"].alias("resultSets")))).alias("env"),
        F.coalesce(alone & env.isNotNull(), F.lit(False)).alias("valid"))


def _short_rows(result_set: Column) -> Column:
    """Number of rows of a result set with fewer cells than headers."""
    n_headers = F.coalesce(F.size(result_set["headers"]), F.lit(0))
    return F.size(F.filter(F.coalesce(result_set["rowSet"], F.array()), lambda r: F.size(r) < n_headers))


def _positions(headers: Column, fields: dict[str, T.DataType]) -> Column:
    """Struct of 0-based cell positions of ``fields`` in ``headers`` (case-insensitive).

    Computed once per result set, so each row only indexes its cells.
    """
    upper = F.transform(headers, lambda h: F.upper(h))
    return F.struct(*[
        (F.array_position(upper, name.upper()).cast("int") - 1).alias(name) for name in fields
    ])


def _typed_row(row: Column, positions: Column, fields: dict[str, T.DataType]) -> list[Column]:
    return [
        parse_typed(F.get(row, positions[name]), dtype).cast(dtype).alias(name)
        for name, dtype in fields.items()
    ]


def _rejections(checked: DataFrame, keep: list[str]) -> DataFrame:
    """Payloads with a rejection reason.

    Selected by exploding a one-element list rather than by a filter: a filter would be
    pushed below the projection that parses the payload and parse it again per row.
    """
    one = F.when(F.col("reason").isNotNull(), F.array(F.col("reason")))
    return checked.select(*keep, F.explode(one).alias("reason"))


def first_result_set(parsed: DataFrame, fields: dict[str, T.DataType], keep: list[str]) -> tuple[DataFrame, DataFrame]:
    """Rows of the first result set of every accepted payload, and the rejected payloads.

    A payload is rejected whole when it is not valid JSON or when its first set has a
    row with fewer cells than headers. Output rows carry ``keep`` columns, ``row_pos``
    (0-based in rowSet) and ``fields`` typed by name.

    Rejected payloads explode an empty row list rather than being filtered out, so no
    predicate is pushed below the parse and each payload is parsed once.
    """
    sets = parsed.select(*keep, "valid", F.get(F.col("env.resultSets"), 0).alias("rs"))
    checked = sets.select(
        *keep,
        F.col("rs.rowSet").alias("rows"),
        _positions(F.col("rs.headers"), fields).alias("pos"),
        F.when(~F.col("valid"), F.lit("malformed json"))
        .when(F.coalesce(_short_rows(F.col("rs")), F.lit(0)) > 0, F.lit("short row")).alias("reason"),
    )
    rejected = _rejections(checked, keep)
    accepted_rows = F.when(F.col("reason").isNull(), F.col("rows"))
    rows = (
        checked.select(*keep, "pos", F.posexplode(accepted_rows).alias("row_pos", "row"))
        .select(*keep, F.col("row_pos").cast("int").alias("row_pos"), *_typed_row(F.col("row"), F.col("pos"), fields))
    )
    return rows, rejected


def named_result_sets(parsed: DataFrame, name: str, fields: dict[str, T.DataType], keep: list[str]) -> tuple[DataFrame, DataFrame]:
    """Rows of every result set named exactly ``name``, at any position.

    A payload is rejected whole when it is not valid JSON or when one of those sets has
    a row with fewer cells than headers. Output rows carry ``keep`` columns,
    ``set_pos`` and ``row_pos`` (0-based) and ``fields`` typed by name.
    """
    all_sets = F.coalesce(F.col("env.resultSets"), F.array())
    indexed = F.transform(all_sets, lambda s, i: F.struct(i.alias("set_pos"), s.alias("rs")))
    matching = parsed.select(
        *keep, "valid", F.filter(indexed, lambda e: e["rs"]["name"] == F.lit(name)).alias("sets"))
    short = F.aggregate(
        F.col("sets"), F.lit(0), lambda acc, e: acc + F.coalesce(_short_rows(e["rs"]), F.lit(0)))
    checked = matching.select(
        *keep, "sets",
        F.when(~F.col("valid"), F.lit("malformed json")).when(short > 0, F.lit("short row")).alias("reason"),
    )
    rejected = _rejections(checked, keep)
    accepted_sets = F.when(F.col("reason").isNull(), F.col("sets"))
    per_set = checked.select(*keep, F.explode(accepted_sets).alias("s")).select(
        *keep,
        F.col("s.set_pos").cast("int").alias("set_pos"),
        F.col("s.rs.rowSet").alias("rows"),
        _positions(F.col("s.rs.headers"), fields).alias("pos"),
    )
    rows = per_set.select(*keep, "set_pos", "pos", F.posexplode("rows").alias("row_pos", "row")).select(
        *keep, "set_pos", F.col("row_pos").cast("int").alias("row_pos"),
        *_typed_row(F.col("row"), F.col("pos"), fields))
    return rows, rejected


def payload_rows(parsed: DataFrame, fields: dict[str, T.DataType], keep: list[str], name: str | None = None) -> DataFrame:
    """``keep``, ``reason`` and ``fields``: the rows of every payload, and at least one for each.

    Read from the first result set, or from all sets named exactly ``name``. A payload that is
    rejected, by the rules above, has one row with its reason; an accepted one without rows has
    one with NULL fields. So a single stored result tells rows, rejections and empty payloads.
    """
    sets = F.coalesce(F.col("env.resultSets"), F.array())
    sets = F.slice(sets, 1, 1) if name is None else F.filter(sets, lambda s: s["name"] == F.lit(name))
    short = F.aggregate("sets", F.lit(0), lambda n, s: n + F.coalesce(_short_rows(s), F.lit(0)))
    placed = F.transform("sets", lambda s: F.struct(s["rowSet"].alias("rows"), _positions(s["headers"], fields).alias("pos")))
    typed = F.flatten(F.transform("placed", lambda s: F.transform(
        F.coalesce(s["rows"], F.array()), lambda row: F.struct(*_typed_row(row, s["pos"], fields)))))
    checked = parsed.select(*keep, "valid", sets.alias("sets")).select(
        *keep, placed.alias("placed"),
        F.when(~F.col("valid"), F.lit("malformed json")).when(short > 0, F.lit("short row")).alias("reason"))
    rows = F.when(F.col("reason").isNull(), typed)
    return checked.select(*keep, "reason", F.explode_outer(rows).alias("row")).select(*keep, "reason", "row.*")


def payload_report(parsed: DataFrame, source: str, name: str | None = None) -> DataFrame:
    """Per payload: ``source, payload_id, batch_id, valid, data_rows, short_rows``.

    Rows are counted in the first result set, or in every set named ``name`` when
    given; counts are NULL for a payload that is not valid JSON with a resultSets array.
    """
    valid = F.col("valid") & F.col("env.resultSets").isNotNull()
    if name is None:
        sets = F.filter(F.slice(F.col("env.resultSets"), 1, 1), lambda s: s.isNotNull())
    else:
        sets = F.filter(F.col("env.resultSets"), lambda s: s["name"] == F.lit(name))
    data_rows = F.aggregate(sets, F.lit(0).cast("long"), lambda a, s: a + F.coalesce(F.size(s["rowSet"]), F.lit(0)))
    short_rows = F.aggregate(sets, F.lit(0).cast("long"), lambda a, s: a + F.coalesce(_short_rows(s), F.lit(0)))
    return parsed.select(
        F.lit(source).alias("source"),
        "payload_id",
        "batch_id",
        valid.alias("valid"),
        F.when(valid, data_rows).cast("long").alias("data_rows"),
        F.when(valid, short_rows).cast("long").alias("short_rows"),
    )


def duplicate_of(payloads: DataFrame, payload_col: str = "payload") -> DataFrame:
    """``payload_id, duplicate_of``: the lowest payload_id of the same batch with a
    byte-identical payload, when lower than the row's own, else NULL.

    Payloads are grouped by batch and a SHA-256 digest plus length, so only digests
    cross the network, never payload text.
    """
    keyed = payloads.select(
        "payload_id",
        "batch_id",
        F.sha2(F.col(payload_col), 256).alias("digest"),
        F.length(F.col(payload_col)).alias("len"),
    )
    first = keyed.groupBy("batch_id", "digest", "len").agg(F.min("payload_id").alias("first_id"))
    joined = keyed.join(first, ["batch_id", "digest", "len"])
    return joined.select(
        "payload_id",
        F.when(F.col("first_id") < F.col("payload_id"), F.col("first_id")).alias("duplicate_of"),
    )
