"""Typing and validation of raw customer extract rows.

Raw extracts carry the 21 customer fields as text plus four load columns.
Typing is a single projection (no shuffle): trim, map categories to their
listed spelling ignoring case, parse decimals, and collect the names of the
fields that failed so invalid rows can be quarantined.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabml import schema as S
from tabml.functions.text import canonical_value, parse_decimal, strip_blank


def read_extract_csv(spark: SparkSession, path: str, with_load_columns: bool = False) -> DataFrame:
    """Read headed extract CSV files under the declared schema, binding columns by position.

    Header names are ignored and every customer field is kept as text for
    validation. Quotes inside a field are doubled, and a field may hold line
    breaks, so each file is read by one task: land large extracts as many files.
    ``with_load_columns`` says that the four load columns follow in the files;
    otherwise each row carries the name and time of the file it came from.
    """
    columns = S.RAW_EXTRACT_SCHEMA.names if with_load_columns else S.CUSTOMER_COLUMNS
    raw = spark.read.csv(
        path,
        schema=", ".join(f"{c} string" for c in columns),
        header=True,
        mode="PERMISSIVE",
        enforceSchema=True,
        multiLine=True,
        quote='"',
        escape='"',
    )
    if with_load_columns:
        return raw.select(*S.CUSTOMER_COLUMNS, *[F.col(f.name).try_cast(f.dataType).alias(f.name) for f in S.LOAD_SCHEMA.fields])
    return raw.withColumn("src_file", F.col("_metadata.file_name")).withColumn(
        "landed_at", F.col("_metadata.file_modification_time").cast("timestamp_ntz")
    )


def _typed_columns(raw: DataFrame) -> dict[str, Column]:
    """Typed value of each customer field from its raw text."""
    out: dict[str, Column] = {}
    for c in S.CUSTOMER_COLUMNS:
        text = strip_blank(F.col(c))
        if c == S.KEY:
            out[c] = F.upper(text)
        elif c in S.NUMERIC_COLUMNS:
            out[c] = parse_decimal(text)
        elif c in S.CATEGORY_VALUES:
            out[c] = canonical_value(text, S.CATEGORY_VALUES[c])
        elif c == S.LABEL_RAW:
            out[c] = canonical_value(text, S.LABEL_VALUES)
    return out


def problem_columns(raw: DataFrame) -> Column:
    """Sorted names of the fields of a raw row that fail validation.

    A field fails when its trimmed text is non-empty but does not type; the key
    and the label also fail when missing.
    """
    typed = _typed_columns(raw)
    flags = []
    for c in sorted(S.CUSTOMER_COLUMNS):
        text = strip_blank(F.col(c))
        if c in (S.KEY, S.LABEL_RAW):
            bad = typed[c].isNull()
        else:
            bad = text.isNotNull() & typed[c].isNull()
        flags.append(F.when(bad, F.lit(c)))
    return F.array_compact(F.array(*flags))


def type_extract(raw: DataFrame) -> DataFrame:
    """Bronze rows: the 21 typed customer fields and the load columns, one row per input row."""
    typed = _typed_columns(raw)
    return raw.select(
        *[typed[c].cast(f.dataType).alias(c) for c, f in zip(S.CUSTOMER_COLUMNS, S.CUSTOMER_SCHEMA.fields)],
        *[F.col(f.name).cast(f.dataType).alias(f.name) for f in S.LOAD_SCHEMA.fields],
    )


def keep_with_problems(rows: DataFrame, problems: Column, columns: list[Column]) -> DataFrame:
    """Rows whose problem list is non-empty, with ``columns`` and ``problems``.

    Emitted by inlining a one-record array filtered on its own problem list, so
    the list is computed once per row (a plain filter would be pushed below the
    projection and compute it twice).
    """
    record = F.struct(*columns, problems.alias("problems"))
    return rows.select(F.inline(F.filter(F.array(record), lambda r: F.size(r["problems"]) > 0)))


def quarantine_rows(raw: DataFrame) -> DataFrame:
    """Raw rows with at least one problem: src_file, src_row, the raw key and the sorted problems."""
    return keep_with_problems(raw, problem_columns(raw), [F.col("src_file"), F.col("src_row"), F.col(S.KEY)])


def type_and_flag(raw: DataFrame) -> DataFrame:
    """Bronze rows plus their ``problems`` list, from one pass over the raw rows."""
    typed = _typed_columns(raw)
    return raw.select(
        *[typed[c].cast(f.dataType).alias(c) for c, f in zip(S.CUSTOMER_COLUMNS, S.CUSTOMER_SCHEMA.fields)],
        *[F.col(f.name).cast(f.dataType).alias(f.name) for f in S.LOAD_SCHEMA.fields],
        problem_columns(raw).alias("problems"),
        F.col(S.KEY).alias("raw_customerID"),
    )
