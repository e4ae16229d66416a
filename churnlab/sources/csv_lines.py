"""Typed ingest of CSV export files stored as a table of text lines.

Each row of the input is one line of one export file (file_name, line_no,
line).  Line 1 of a file is its header, and files differ in column order and
in which columns they carry, so every data line is read against its own
file's header.  Lines that cannot be read go to a quarantine with a reason
instead of failing the load.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlab.functions.columns import computed_once, spread
from churnlab.sources.payloads import compile_checks
from churnlab.spec import CHURN, FeatureSpec

# Field texts read as missing (besides the empty field), as common CSV readers
# treat them.
NULL_TOKENS = (
    "NA", "N/A", "n/a", "nan", "NaN", "-nan", "-NaN", "NULL", "null", "None", "#N/A", "#N/A N/A",
    "#NA", "<NA>", "-1.#IND", "-1.#QNAN", "1.#IND", "1.#QNAN",
)
# Stands for a comma between fields; a noncharacter that no text holds.
FIELD_END = "\uffff"
INTEGER_TEXT = r"^[+-]?[0-9]+$"
INTEGRAL_TEXT = r"^[+-]?[0-9]+(\.0*)?$"
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# Header lookups larger than this are joined with a shuffle instead of broadcast.
MAX_BROADCAST_HEADERS = 200_000

ID_COLUMN = "customer_id"


def target_columns(spec: FeatureSpec = CHURN) -> tuple[str, ...]:
    return (ID_COLUMN,) + spec.table_order + (spec.label,)


def column_kind(name: str, spec: FeatureSpec = CHURN) -> str:
    if name in (ID_COLUMN, spec.label):
        return "integer"
    return spec.kind(name)


def _without_cr(line: Column) -> Column:
    return F.regexp_replace(line, "\r$", "")


def split_fields(text: Column) -> Column:
    """Fields of a line, split outside quotes, with enclosing quotes removed.
    A quote opens or closes a quoted part, so only commas after an even number of
    quotes separate fields.  Lines without a quote take a plain comma split."""
    parts = F.transform(
        F.split(text, '"', -1), lambda part, i: F.when(i % 2 == 0, F.translate(part, ",", FIELD_END)).otherwise(part)
    )
    fields = F.split(F.array_join(parts, '"'), FIELD_END, -1)
    enclosed = lambda f: (F.length(f) >= 2) & f.startswith('"') & f.endswith('"')
    quoted = F.transform(fields, lambda f: F.when(enclosed(f), f.substr(F.lit(2), F.length(f) - 2)).otherwise(f))
    return F.when(F.instr(text, '"') > 0, quoted).otherwise(F.split(text, ",", -1))


def is_null_field(f: Column) -> Column:
    return (f == "") | f.isin(*NULL_TOKENS)


def headers(lines: DataFrame, spec: FeatureSpec = CHURN) -> DataFrame:
    """One row per file: header text (no byte-order mark or carriage return),
    its column names, and where the target columns stand among them (0: nowhere)."""
    text = F.regexp_replace(_without_cr(F.col("line")), "^﻿", "")
    return lines.where(F.col("line_no") == 1).select(
        "file_name", text.alias("header"), split_fields(text).alias("names")
    ).withColumn("positions", F.array(*[F.array_position("names", F.lit(c)).cast("int") for c in target_columns(spec)]))


def with_headers(lines: DataFrame, spec: FeatureSpec = CHURN) -> DataFrame:
    """Every line joined with its file's header, null where the file has no line 1.

    The header table has one row per file.  It is broadcast when its row count
    is checked to be small; otherwise the join shuffles and adaptive execution
    splits the partition of a file that holds a large share of all lines.  One
    pass over the line numbers counts both the lines, to spread them, and the headers.
    """
    n_lines, n_headers = lines.agg(F.count(F.lit(1)), F.count_if(F.col("line_no") == 1)).first()
    hdr = headers(lines, spec)
    side = F.broadcast(hdr) if n_headers <= MAX_BROADCAST_HEADERS else hdr
    return spread(lines, n_rows=n_lines).join(side, "file_name", "left")


def _present(raw: Column, kind: str) -> Column:
    """The text of one field, trimmed for numbers, or null where it is missing."""
    text = raw if kind == "string" else F.trim(raw)
    return F.when(~is_null_field(text), text)


def _typed(text: Column, kind: str) -> Column:
    """The value of a field text that is present, or null where it cannot be read."""
    if kind == "string":
        return text
    if kind == "integer":
        return F.when(F.regexp_like(text, F.lit(INTEGRAL_TEXT)), text.try_cast("decimal(38,0)").try_cast("bigint"))
    return F.when(F.regexp_like(text, F.lit(DECIMAL_TEXT)), text.try_cast("double"))


def classify_lines(lines: DataFrame, spec: FeatureSpec = CHURN) -> DataFrame:
    """Every line with ``kind`` ('header', 'skipped', 'row' or 'quarantined'),
    ``reason`` and ``field`` for quarantined lines, and the typed columns.

    Fields are read in stages (split line, field text, typed value, first failure),
    each its own projection, so that every intermediate is computed once per line.
    """
    compile_checks(lines.sparkSession)
    columns = target_columns(spec)
    keep = ("file_name", "line_no", "line", "header")
    split = with_headers(lines, spec).select(
        *keep, "positions", F.size("names").alias("_n_names"), _without_cr(F.col("line")).alias("_text"),
    ).withColumn("_fields", split_fields(F.col("_text")))
    position = {c: F.col("positions")[i] for i, c in enumerate(columns)}
    raw = {c: F.when(position[c] > 0, F.try_element_at(F.col("_fields"), position[c])) for c in columns}
    texts = split.select(
        *keep, "positions", "_n_names", "_text", (F.size("_fields") == F.col("_n_names")).alias("_count_ok"),
        *[_present(raw[c], column_kind(c, spec)).alias(f"_text_{c}") for c in columns],
    )
    typed = texts.select("*", *[_typed(F.col(f"_text_{c}"), column_kind(c, spec)).alias(c) for c in columns])
    # First failing column in the file's header order; ``least`` passes over nulls.
    first_bad = F.least(*[
        F.when(F.col(f"_text_{c}").isNotNull() & F.col(c).isNull(), F.struct(position[c].alias("p"), F.lit(c).alias("name")))
        for c in columns
    ])["name"]
    text = F.col("_text")
    skipped = (F.trim(text) == "") | (text == F.col("header"))
    kind = (
        F.when(F.col("line_no") == 1, F.lit("header"))
        .when(skipped, F.lit("skipped"))
        .when(F.col("_n_names").isNull(), F.lit("quarantined"))
        .when(~F.col("_count_ok"), F.lit("quarantined"))
        .when(F.col("_first_bad").isNotNull(), F.lit("quarantined"))
        .otherwise(F.lit("row"))
    )
    staged = typed.withColumn("_first_bad", first_bad).withColumn("kind", kind)
    reason = F.when(F.col("kind") == "quarantined",
                    F.when(F.col("_n_names").isNull(), F.lit("no_header")).when(~F.col("_count_ok"), F.lit("field_count")).otherwise(F.lit("bad_value")))
    return computed_once(staged.select(
        *keep, "kind", reason.alias("reason"),
        F.when(reason == "bad_value", F.col("_first_bad")).alias("field"),
        *columns,
    ))


def typed_rows(classified: DataFrame, spec: FeatureSpec = CHURN) -> DataFrame:
    return classified.where(F.col("kind") == "row").select("file_name", "line_no", *target_columns(spec))


def quarantine(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("kind") == "quarantined").select("file_name", "line_no", "reason", "field", "line")


def file_report(classified: DataFrame) -> DataFrame:
    """Per file: header, all lines, skipped lines, typed rows, quarantined lines."""
    k = F.col("kind")
    return classified.groupBy("file_name").agg(
        F.max(F.when(F.col("line_no") == 1, F.col("header"))).alias("header"),
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(k == "skipped").alias("n_skipped"),
        F.count_if(k == "row").alias("n_rows"),
        F.count_if(k == "quarantined").alias("n_quarantined"),
    )


def infer_schema(lines: DataFrame) -> DataFrame:
    """Type each column name seen in any header from the data lines whose
    field count matches their header: 'bigint' when every present field
    (trimmed) is an integer, else 'double' when every one is a decimal number,
    else 'string' (also when nothing is present)."""
    text = _without_cr(F.col("line"))
    joined = with_headers(lines).where(F.col("line_no") > 1)
    data = joined.where(~((F.trim(text) == "") | (text == F.col("header"))))
    fields = split_fields(text)
    data = data.where(F.size(fields) == F.size("names"))
    cells = data.select(F.inline(F.arrays_zip(F.col("names").alias("column"), fields.alias("value"))))
    t = F.trim("value")
    present = ~is_null_field(F.col("value"))
    stats = cells.groupBy("column").agg(
        F.count_if(present).alias("n_non_null"),
        F.count_if(present & F.regexp_like(t, F.lit(INTEGER_TEXT))).alias("_n_int"),
        F.count_if(present & F.regexp_like(t, F.lit(DECIMAL_TEXT))).alias("_n_dec"),
    )
    names = headers(lines).select(F.explode("names").alias("column")).distinct()
    out = names.join(stats, "column", "left").fillna(0, ["n_non_null", "_n_int", "_n_dec"])
    n = F.col("n_non_null")
    return out.select(
        "column",
        F.when((n > 0) & (F.col("_n_int") == n), F.lit("bigint"))
        .when((n > 0) & (F.col("_n_dec") == n), F.lit("double"))
        .otherwise(F.lit("string")).alias("inferred_type"),
        "n_non_null",
        (n - F.col("_n_dec")).alias("n_non_numeric"),
    )
