"""Feature operators: latest snapshot, label mapping, one-hot encoding, name clean-up,
imputation, standardisation, key hashing and design-matrix assembly.

Statistics (means, modes, deviations, vocabularies) come from one aggregation
pass each; the fitted values are small and bounded, so they are applied as
literals in a single projection rather than joined back.
"""

from __future__ import annotations

from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tabml import schema as S
from tabml.functions.hashing import signed_bucket

SNAPSHOT_ORDER = ["extracted_at", "landed_at", "src_file", "src_row"]


class NameCollision(ValueError):
    """Raised when two category values give the same indicator name ignoring case."""


def packed(listed: dict[str, list[str]]) -> Column:
    """One number for the values of several columns, each null or one of its listed values."""
    code, at = F.lit(0).cast("long"), 0
    for c, values in listed.items():
        place = F.coalesce(F.array_position(F.array(*[F.lit(v) for v in values]), F.col(c)), F.lit(0))
        code, at = code.bitwiseOR(F.shiftleft(place.cast("long"), at)), at + len(values).bit_length()
    if at > 63:
        raise ValueError(f"the values of {list(listed)} do not fit into one number")
    return code


def unpacked(code: Column, listed: dict[str, list[str]]) -> dict[str, Column]:
    """The columns that ``packed`` made into one number."""
    out, at = {}, 0
    for c, values in listed.items():
        size = len(values).bit_length()
        place = F.shiftright(code, at).bitwiseAND(F.lit((1 << size) - 1)).cast("int")
        out[c], at = F.get(F.array(F.lit(None), *[F.lit(v) for v in values]), place), at + size
    return out


def latest_snapshot(
    bronze: DataFrame,
    key: str = S.KEY,
    order: list[str] = SNAPSHOT_ORDER,
    columns: list[str] | None = None,
    within: tuple[str, ...] = (),
    listed: dict[str, list[str]] | None = None,
) -> DataFrame:
    """One row per non-null key, or per key and ``within`` columns: the row with the greatest ``order`` tuple.

    One partial aggregate over the ordering tuple carries the row, so a key
    holding a large share of rows is reduced on the map side before the shuffle.
    ``columns`` names those that are needed; the scan reads no others. Ties on
    the ordering tuple are copies of one row, so any of them will do.

    The aggregate sorts the rows, so they should be short: columns that hold only
    ``listed`` values, as typed rows do (``schema.LISTED_VALUES``), travel as one number.
    Inlining a one-record array makes that record before the sort; a plain
    projection would be put off until after it, and the sort would take the wider input rows.
    """
    columns = columns or bronze.columns
    groups = [key, *within]
    carried = [c for c in columns if c not in groups and c not in order]
    short = {c: values for c, values in (listed or {}).items() if c in carried}
    plain = [c for c in carried if c not in short]
    found = {c: F.col(f"latest.{c}") for c in [*order, *plain]} | unpacked(F.col("latest._packed"), short)
    row = F.struct(*order, *plain, *([packed(short).alias("_packed")] if short else []))
    return (
        bronze.where(F.col(key).isNotNull())
        .select(F.inline(F.array(F.struct(*groups, row.alias("row")))))
        .groupBy(*groups)
        .agg(F.max("row").alias("latest"))
        .select(*[F.col(c) if c in groups else found[c].alias(c) for c in columns])
    )


def map_label(c: Column, positive: str = "Yes", negative: str = "No") -> Column:
    """Exact mapping of a text label: positive to 1, negative to 0, anything else null."""
    return F.when(c == positive, F.lit(1)).when(c == negative, F.lit(0)).cast("int")


def clean_feature_name(column: Column | str, value: Column) -> Column:
    """``<column>_<value>`` with spaces deleted, '(' turned into '-' and ')' deleted."""
    col_name = F.lit(column) if isinstance(column, str) else column
    return F.translate(F.regexp_replace(F.concat(col_name, F.lit("_"), value), " ", ""), "()", "-")


def indicator(c: Column, value: str) -> Column:
    """1 when the column equals value, 0 otherwise, also for null."""
    return F.when(c == F.lit(value), F.lit(1)).otherwise(F.lit(0)).cast("long")


def unpivot_values(df: DataFrame, columns: list[str]) -> DataFrame:
    """(source_column, value) for every row and listed column, nulls dropped."""
    return (
        df.select(*[F.col(c).cast("string").alias(c) for c in columns])
        .unpivot([], columns, "source_column", "value")
        .where(F.col("value").isNotNull())
    )


def value_names(df: DataFrame, columns: list[str]) -> DataFrame:
    """Per column and distinct raw value: its feature name, row count and whether it collides.

    Two distinct values collide when their feature names are equal ignoring case.
    """
    counts = unpivot_values(df, columns).groupBy("source_column", "value").agg(F.count(F.lit(1)).alias("rows"))
    named = counts.withColumn("feature_name", clean_feature_name(F.col("source_column"), F.col("value")))
    w = Window.partitionBy("source_column", F.lower("feature_name"))
    return named.select(
        "source_column",
        "value",
        "feature_name",
        "rows",
        (F.count(F.lit(1)).over(w) > 1).alias("collides"),
    )


def fit_vocabulary(df: DataFrame, columns: list[str]) -> DataFrame:
    """Per listed column: its distinct non-null values sorted by code point and their feature names.

    Columns without any value get empty lists.
    """
    spark = df.sparkSession
    seen = (
        unpivot_values(df, columns)
        .groupBy("source_column")
        .agg(F.array_sort(F.collect_set("value")).alias("vals"))
    )
    listed = spark.createDataFrame([(c, i) for i, c in enumerate(columns)], "source_column string, pos int")
    empty = F.array().cast("array<string>")
    return (
        listed.join(seen, "source_column", "left")
        .select(
            "source_column",
            F.coalesce("vals", empty).alias("vals"),
            F.transform(F.coalesce("vals", empty), lambda v: clean_feature_name(F.col("source_column"), v)).alias(
                "feature_names"
            ),
            "pos",
        )
        .orderBy("pos")
        .drop("pos")
    )


def collect_vocabulary(df: DataFrame, columns: list[str]) -> dict[str, list[str]]:
    """Fitted vocabulary as a dict: each value becomes a column of the encoded table."""
    rows = fit_vocabulary(df, columns).collect()
    return {r["source_column"]: list(r["vals"]) for r in rows}


def one_hot_columns(
    vocabulary: dict[str, list[str]], sql_safe: bool = True
) -> list[tuple[str, Column]]:
    """(name, expression) of every indicator; raises NameCollision on case-insensitive clashes."""
    out: list[tuple[str, Column]] = []
    seen: dict[str, str] = {}
    for column, values in vocabulary.items():
        for value in values:
            name = S.indicator_name(column, value, sql_safe=sql_safe)
            low = name.lower()
            if low in seen:
                raise NameCollision(f"{column!r} values give the same name {name!r} and {seen[low]!r}")
            seen[low] = name
            out.append((name, indicator(F.col(column), value)))
    return out


def one_hot(df: DataFrame, vocabulary: dict[str, list[str]], keep: list[str] | None = None) -> DataFrame:
    """Replace each vocabulary column by its indicators; other columns pass through.

    A null or a value outside the vocabulary gives all zeros.
    """
    keep = keep if keep is not None else [c for c in df.columns if c not in vocabulary]
    return df.select(*keep, *[e.alias(n) for n, e in one_hot_columns(vocabulary)])


def value_index(df: DataFrame, columns: list[str], slices: int = 1024) -> DataFrame:
    """(source_column, value, position): numbers from 0, without gaps, for each column's distinct non-null values.

    Values are numbered slice by slice of their hash, so a column with very many
    values needs no single task or list; positions are repeatable.
    """
    part = ["source_column", "slice"]
    values = unpivot_values(df, columns).distinct().withColumn("slice", F.pmod(F.xxhash64("value"), F.lit(slices)))
    before = Window.partitionBy("source_column").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = values.groupBy(*part).agg(F.count("*").alias("n")).select(
        *part, F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start")
    )
    place = F.row_number().over(Window.partitionBy(*part).orderBy("value")) - 1
    numbered = values.withColumn("place", place).join(starts, part)
    return numbered.select("source_column", "value", (F.col("start") + F.col("place")).alias("position"))


def one_hot_vectors(df: DataFrame, columns: list[str], index: DataFrame, output: str = "indicators") -> DataFrame:
    """``df`` with one sparse vector that holds the indicators of all columns, one column after the other.

    ``index`` comes from ``value_index``, kept as a table; it is joined, so it may
    be of any size. A null or a value that it lacks gives all zeros.
    """
    counts = {r["source_column"]: r["n"] for r in index.groupBy("source_column").agg(F.count("*").alias("n")).collect()}
    used = [c for c in columns if c in counts]
    for c in used:
        known = index.where(F.col("source_column") == c).select(F.col("value").alias(f"_value_{c}"), "position")
        attribute = {"ml_attr": {"type": "nominal", "num_vals": counts[c]}}
        # The number after the last value's stands for none of them.
        position = F.coalesce("position", F.lit(counts[c])).cast("double").alias(f"_at_{c}", metadata=attribute)
        found = df.join(known, F.col(c).cast("string") == F.col(f"_value_{c}"), "left")
        df = found.select(*df.columns, position)
    places, parts = [f"_at_{c}" for c in used], [f"_is_{c}" for c in used]
    if used:
        encoder = OneHotEncoder(inputCols=places, outputCols=parts, dropLast=True, handleInvalid="keep")
        df = encoder.fit(df).transform(df)
    return VectorAssembler(inputCols=parts, outputCol=output).transform(df).drop(*places, *parts)


def churn_features(bronze_current: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Feature rows of the current bronze table: complete rows, integer label, 41 indicators.

    Rows need the key, the four numbers (not NaN) and a label of Yes or No; a null
    category keeps the row with zeros. One projection and one filter. ``keep`` names columns to pass through.
    """
    required = [S.KEY] + S.NUMERIC_COLUMNS
    complete = F.lit(True)
    for c in required:
        complete = complete & F.col(c).isNotNull()
    for c in S.NUMERIC_COLUMNS:
        complete = complete & ~F.isnan(c)
    label = map_label(F.col(S.LABEL_RAW))
    return bronze_current.where(complete & label.isNotNull()).select(
        S.KEY,
        *[F.col(c).cast("double").alias(c) for c in S.NUMERIC_COLUMNS],
        label.alias(S.LABEL),
        *[e.alias(n) for n, e in one_hot_columns(S.CATEGORY_VALUES)],
        *keep,
    )


def _per_column(df: DataFrame, columns: list[str], *statistics: Column) -> dict[str, tuple]:
    """Statistics of ``value`` for each column, as doubles; None for columns without values.

    The columns are turned into rows first: one aggregate for each column would
    make a plan whose code takes longer to build than the data to read, and is
    too long to be compiled.
    """
    doubles = df.select(*[F.col(c).cast("double").alias(c) for c in columns])
    found = doubles.unpivot([], columns, "column", "value").groupBy("column").agg(*statistics).collect()
    return dict.fromkeys(columns, (None,) * len(statistics)) | {r[0]: tuple(r[1:]) for r in found}


def column_means(df: DataFrame, columns: list[str]) -> dict[str, float | None]:
    """Mean of each column over its non-null, non-NaN values (None when it has none)."""
    means = _per_column(df, columns, F.avg(F.when(~F.isnan("value"), F.col("value"))))
    return {c: mean for c, (mean,) in means.items()}


def fill_values(df: DataFrame, fills: dict[str, object], nan_too: bool = True) -> DataFrame:
    """Replace nulls (and NaN for doubles) of the given columns by fixed values."""
    out = []
    for c, kind in df.dtypes:
        if c in fills and fills[c] is not None:
            missing = F.col(c).isNull()
            if nan_too and kind in ("double", "float"):
                missing = missing | F.isnan(c)
            out.append(F.when(missing, F.lit(fills[c])).otherwise(F.col(c)).cast(kind).alias(c))
        else:
            out.append(F.col(c))
    return df.select(*out)


def column_modes(df: DataFrame, columns: list[str]) -> dict[str, str | None]:
    """Most frequent non-null value of each column; ties go to the first in code-point order."""
    row = df.agg(*[F.mode(c, True).alias(c) for c in columns]).first()
    return {c: row[c] for c in columns}


def population_stats(df: DataFrame, columns: list[str]) -> dict[str, tuple[float, float]]:
    """(mean, population deviation) of each column, one aggregation pass."""
    return _per_column(df, columns, F.avg("value"), F.stddev_pop("value"))


def standardized(c: str, mean: float | None, dev: float | None) -> Column:
    """(x - mean) / deviation as a double, or 0 when the deviation is 0."""
    x = F.col(c).cast("double")
    if mean is None or dev is None:
        return F.lit(None).cast("double")
    if dev == 0:
        return F.when(x.isNotNull(), F.lit(0.0))
    return (x - F.lit(mean)) / F.lit(dev)


def standardize(df: DataFrame, columns: list[str], keep: list[str], stats: dict | None = None) -> DataFrame:
    """Centre and scale columns by population mean and deviation (fitted on df unless given)."""
    stats = stats or population_stats(df, columns)
    return df.select(*keep, *[standardized(c, *stats[c]).alias(c) for c in columns])


def key_hash(df: DataFrame, key: str = S.KEY, n_buckets: int = 4096) -> DataFrame:
    """Key, bucket and sign of the signed MurmurHash3 of the key (null as '')."""
    bucket, sign = signed_bucket(key, n_buckets)
    return df.select(key, bucket.alias("bucket"), sign.alias("sign"))


def assemble_dense(
    df: DataFrame,
    inputs: list[str],
    means: dict[str, float | None],
    key: str = S.KEY,
    n_buckets: int = 4096,
) -> DataFrame:
    """Key and one dense array: mean-imputed inputs, then n_buckets key-hash slots holding the sign."""
    bucket, sign = signed_bucket(key, n_buckets)
    filled = [
        F.coalesce(F.nanvl(F.col(c).cast("double"), F.lit(None).cast("double")), F.lit(means.get(c)).cast("double"))
        for c in inputs
    ]
    zero = F.lit(0.0)
    hashed = [
        F.array_repeat(zero, bucket.cast("int")), F.array(sign.cast("double")),
        F.array_repeat(zero, (n_buckets - 1 - bucket).cast("int")),
    ]
    return df.select(key, F.concat(F.array(*filled), *hashed).alias("features"))
