"""Ingest jobs: typed bronze rows, quarantine, file audit, schema inference, label and name checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabml import schema as S
from tabml.functions.text import DECIMAL_PATTERN, WHOLE_PATTERN, strip_blank
from tabml.operators import features as FE
from tabml.session import read_table, workspace
from tabml.sources import extract as X
from tabml.sources import tables

BRONZE_TABLE = "churn.bronze_customers"
QUARANTINE_TABLE = "churn.bronze_quarantine"


def raw_extract(spark: SparkSession, root: str) -> DataFrame:
    """Raw extract rows, bound to the declared text schema by position."""
    raw = read_table(spark, root, "customer_extract")
    return raw.select(
        *[F.col(a).cast(f.dataType).alias(f.name) for a, f in zip(raw.columns, S.RAW_EXTRACT_SCHEMA.fields)]
    )


def bronze_rows(spark: SparkSession, root: str) -> DataFrame:
    """Typed bronze rows, one per raw row (repeats included); a projection only."""
    return X.type_extract(raw_extract(spark, root))


def publish_quarantine(spark: SparkSession, quarantine: DataFrame, base: str) -> DataFrame:
    """Overwrite and register the quarantine table beside bronze."""
    folder = tables.overwrite(quarantine, f"{base}/bronze_quarantine")
    tables.publish(spark, QUARANTINE_TABLE, folder, comment="Extract rows that failed validation")
    return spark.table(QUARANTINE_TABLE)


def publish_bronze(spark: SparkSession, raw: DataFrame, base: str) -> tuple[DataFrame, DataFrame]:
    """Overwrite and register the bronze table and its quarantine table beside it.

    Rows are typed and flagged in one pass, kept for the two writes, then released.
    """
    flagged = X.type_and_flag(raw).persist()
    folder = tables.overwrite(flagged.select(*[f.name for f in S.BRONZE_SCHEMA.fields]), f"{base}/bronze_customers")
    tables.publish(spark, BRONZE_TABLE, folder, comment="Typed rows of the monthly customer extracts")
    cached_quarantine = flagged.where(F.size("problems") > 0).select(
        "src_file", "src_row", F.col("raw_customerID").alias(S.KEY), "problems"
    )
    quarantine = publish_quarantine(spark, cached_quarantine, base)
    flagged.unpersist()
    return spark.table(BRONZE_TABLE), quarantine


def bronze_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Type every extract row, publish the bronze table and quarantine invalid rows."""
    bronze, _ = publish_bronze(spark, raw_extract(spark, root), f"{workspace(spark)}/churn")
    return bronze


def csv_ingest(spark: SparkSession, path: str) -> DataFrame:
    """Type the extract rows of headed CSV files, which carry their load columns, and publish them as ``bronze_ingest`` does."""
    bronze, _ = publish_bronze(spark, X.read_extract_csv(spark, path, with_load_columns=True), f"{workspace(spark)}/churn")
    return bronze


def extract_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Extract rows failing validation, with the sorted names of their failing fields, written beside bronze."""
    return publish_quarantine(spark, X.quarantine_rows(raw_extract(spark, root)), f"{workspace(spark)}/churn")


def extract_file_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per extract file: rows, distinct and repeated rows, invalid rows, accounts and landing lag."""
    raw = raw_extract(spark, root)
    flagged = raw.select(
        "src_file",
        "src_row",
        F.upper(strip_blank(F.col(S.KEY))).alias("account"),
        (F.size(X.problem_columns(raw)) > 0).alias("invalid"),
        "extracted_at",
        "landed_at",
    )
    out = flagged.groupBy("src_file").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("src_row").alias("distinct_rows"),
        F.count_if("invalid").alias("invalid_rows"),
        F.count_distinct("account").alias("accounts"),
        F.max("extracted_at").alias("extracted_at"),
        F.max("landed_at").alias("landed_at"),
    )
    lag = F.expr("timestampdiff(MICROSECOND, extracted_at, landed_at)") / F.lit(3.6e9)
    return out.select(
        "src_file",
        "rows",
        "distinct_rows",
        (F.col("rows") - F.col("distinct_rows")).alias("repeated_rows"),
        "invalid_rows",
        "accounts",
        "extracted_at",
        "landed_at",
        lag.cast("double").alias("lag_hours"),
        F.col("src_file").endswith("_resend.csv").alias("resend"),
    )


def infer_text_types(df: DataFrame, columns: list[str]) -> DataFrame:
    """Per text column: the narrowest of int, bigint, double and string holding every trimmed value.

    One aggregation pass with a few counters per column; nulls and empty values
    never decide the type.
    """
    aggs = []
    for c in columns:
        t = strip_blank(F.col(c))
        whole = t.rlike(WHOLE_PATTERN)
        aggs += [
            F.count(t).alias(f"n_{c}"),
            F.count_if(t.isNotNull() & ~whole).alias(f"nw_{c}"),
            F.count_if(whole & t.try_cast("int").isNull()).alias(f"ni_{c}"),
            F.count_if(whole & t.try_cast("bigint").isNull()).alias(f"nl_{c}"),
            F.count_if(t.isNotNull() & ~t.rlike(DECIMAL_PATTERN)).alias(f"nd_{c}"),
        ]
    counts = df.agg(*aggs)
    rows = []
    for c in columns:
        n, nw, ni, nl, nd = (F.col(f"{p}_{c}") for p in ("n", "nw", "ni", "nl", "nd"))
        kind = (
            F.when(n == 0, "string")
            .when((nw == 0) & (ni == 0), "int")
            .when((nw == 0) & (nl == 0), "bigint")
            .when(nd == 0, "double")
            .otherwise("string")
        )
        rows.append(F.struct(F.lit(c).alias("column_name"), kind.alias("inferred_type"), n.alias("non_empty")))
    return counts.select(F.inline(F.array(*rows)))


def csv_scan_inferred(spark: SparkSession, root: str) -> DataFrame:
    """Inferred type and non-empty count of each of the 21 raw extract columns."""
    raw = read_table(spark, root, "customer_extract")
    return infer_text_types(raw, raw.columns[: len(S.CUSTOMER_COLUMNS)])


def map_label(spark: SparkSession, root: str) -> DataFrame:
    """The raw label of every extract row mapped exactly: Yes 1, No 0, else null."""
    raw = raw_extract(spark, root)
    return raw.select("src_file", "src_row", FE.map_label(F.col(S.LABEL_RAW)).alias("churn"))


def clean_names(spark: SparkSession, root: str) -> DataFrame:
    """Indicator name of every raw category value, its row count and whether names collide."""
    return FE.value_names(raw_extract(spark, root), S.CATEGORY_COLUMNS)


def one_hot_vocabulary(spark: SparkSession, root: str) -> DataFrame:
    """Fitted one-hot vocabulary of the 15 category columns over the bronze rows."""
    return FE.fit_vocabulary(bronze_rows(spark, root), S.CATEGORY_COLUMNS)


# Reference SQL (DuckDB dialect) stating what the ingest queries return over the
# raw tables registered under their own names; tests compare each query with it.

def _sql_trim(c: str) -> str:
    return f"nullif(trim({c}, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)), '')"


def _sql_canonical(c: str, allowed: list[str]) -> str:
    whens = " ".join(f"when '{v.lower()}' then '{v}'" for v in allowed)
    return f"(case lower({_sql_trim(c)}) {whens} end)"


def _sql_decimal(c: str) -> str:
    return f"(case when regexp_full_match({_sql_trim(c)}, '{DECIMAL_PATTERN[1:-1]}') then try_cast({_sql_trim(c)} as double) end)"


def _sql_typed(c: str) -> str:
    if c == S.KEY:
        return f"upper({_sql_trim(c)})"
    if c in S.NUMERIC_COLUMNS:
        return _sql_decimal(c)
    if c in S.CATEGORY_VALUES:
        return _sql_canonical(c, S.CATEGORY_VALUES[c])
    return _sql_canonical(c, S.LABEL_VALUES)


def _sql_problem(c: str) -> str:
    if c in (S.KEY, S.LABEL_RAW):
        return f"case when {_sql_typed(c)} is null then '{c}' end"
    return f"case when {_sql_trim(c)} is not null and {_sql_typed(c)} is null then '{c}' end"


BRONZE_SELECT_SQL = (
    "select "
    + ", ".join(f"{_sql_typed(c)} as {c}" for c in S.CUSTOMER_COLUMNS)
    + ", src_file, src_row, extracted_at, landed_at from customer_extract"
)
PROBLEMS_SQL = "list_filter([" + ", ".join(_sql_problem(c) for c in sorted(S.CUSTOMER_COLUMNS)) + "], lambda x: x is not null)"

BRONZE_INGEST_SQL = BRONZE_SELECT_SQL

EXTRACT_QUARANTINE_SQL = f"""
select src_file, src_row, customerID, problems from (
  select src_file, src_row, customerID, {PROBLEMS_SQL} as problems from customer_extract
) where len(problems) > 0
"""

EXTRACT_FILE_AUDIT_SQL = f"""
with f as (
  select src_file, src_row, upper({_sql_trim('customerID')}) as account,
         len({PROBLEMS_SQL}) > 0 as invalid, extracted_at, landed_at
  from customer_extract
)
select src_file, count(*) as rows, count(distinct src_row) as distinct_rows,
       count(*) - count(distinct src_row) as repeated_rows,
       cast(sum(case when invalid then 1 else 0 end) as bigint) as invalid_rows,
       count(distinct account) as accounts, max(extracted_at) as extracted_at, max(landed_at) as landed_at,
       (epoch_us(max(landed_at)) - epoch_us(max(extracted_at))) / 3.6e9 as lag_hours,
       ends_with(src_file, '_resend.csv') as resend
from f group by src_file
"""

MAP_LABEL_SQL = """
select src_file, src_row, cast(case churnString when 'Yes' then 1 when 'No' then 0 end as integer) as churn
from customer_extract
"""


def _clean_name_sql(col_sql: str, value_sql: str) -> str:
    return f"replace(replace(replace({col_sql} || '_' || {value_sql}, ' ', ''), '(', '-'), ')', '')"


_UNPIVOT_RAW = " union all ".join(
    f"select '{c}' as source_column, {c} as value from customer_extract where {c} is not null" for c in S.CATEGORY_COLUMNS
)

CLEAN_NAMES_SQL = f"""
with v as (select source_column, value, count(*) as rows from ({_UNPIVOT_RAW}) group by all),
n as (select *, {_clean_name_sql('source_column', 'value')} as feature_name from v)
select source_column, value, feature_name, rows,
       count(*) over (partition by source_column, lower(feature_name)) > 1 as collides
from n
"""

_UNPIVOT_BRONZE = " union all ".join(
    f"select '{c}' as source_column, {c} as value from bronze where {c} is not null" for c in S.CATEGORY_COLUMNS
)
_LISTED = " union all ".join(f"select '{c}' as source_column" for c in S.CATEGORY_COLUMNS)

ONE_HOT_VOCABULARY_SQL = f"""
with bronze as ({BRONZE_SELECT_SQL}),
seen as (select source_column, list_sort(list(distinct value)) as vals from ({_UNPIVOT_BRONZE}) group by source_column)
select l.source_column, coalesce(s.vals, []::varchar[]) as vals,
       list_transform(coalesce(s.vals, []::varchar[]), lambda x: {_clean_name_sql('l.source_column', 'x')}) as feature_names
from ({_LISTED}) l left join seen s using (source_column)
"""


def _sql_whole_or_decimal(c: str) -> str:
    t = _sql_trim(c)
    return (
        f"select '{c}' as column_name, count({t}) as n, "
        f"count(*) filter (where {t} is not null and not regexp_full_match({t}, '{WHOLE_PATTERN[1:-1]}')) as nw, "
        f"count(*) filter (where regexp_full_match({t}, '{WHOLE_PATTERN[1:-1]}') and try_cast({t} as integer) is null) as ni, "
        f"count(*) filter (where regexp_full_match({t}, '{WHOLE_PATTERN[1:-1]}') and try_cast({t} as bigint) is null) as nl, "
        f"count(*) filter (where {t} is not null and not regexp_full_match({t}, '{DECIMAL_PATTERN[1:-1]}')) as nd "
        f"from customer_extract"
    )


CSV_SCAN_INFERRED_SQL = (
    "select column_name, case when n = 0 then 'string' when nw = 0 and ni = 0 then 'int' "
    "when nw = 0 and nl = 0 then 'bigint' when nd = 0 then 'double' else 'string' end as inferred_type, "
    "n as non_empty from ("
    + " union all ".join(_sql_whole_or_decimal(c) for c in S.CUSTOMER_COLUMNS)
    + ")"
)
