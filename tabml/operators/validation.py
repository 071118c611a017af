"""Model validation checks and the promotion verdict, for any number of versions at once.

Each check is one aggregation or join keyed by (model_name, version); the
verdict joins them. Names of model inputs and slice columns match feature
columns ignoring case, with '-' and '_' alike, since feature-table column
names write the '-' of an indicator name as '_'.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabml import schema as S
from tabml.operators import evaluation as EV

VERSION = ["model_name", "version"]
SLICE_THRESHOLD = 0.55
DESCRIPTION_MIN = 20
CHECKS = ["predicts", "has_signature", "has_description", "has_artifacts"]

SIGNATURE_SCHEMA = T.StructType(
    [
        T.StructField(
            "inputs",
            T.ArrayType(T.StructType([T.StructField("name", T.StringType()), T.StructField("type", T.StringType())])),
        )
    ]
)


def name_key(c: Column) -> Column:
    """Matching form of a column name: lower case, '-' read as '_'."""
    return F.lower(F.translate(c, "-", "_"))


def _names_array(names: list[str]) -> Column:
    return F.array(*[F.lit(n) for n in names])


def check_predicts(versions: DataFrame, log: DataFrame) -> DataFrame:
    """scored_rows, failed_rows (null prediction or NaN score) and predicts per version."""
    rows = EV.distinct_predictions(log, EV.SCORED_COLUMNS)
    failed = F.col("predictions").isNull() | (F.col("score").isNotNull() & F.isnan("score"))
    per = rows.groupBy(*VERSION).agg(
        F.count(F.lit(1)).alias("scored_rows"), F.count_if(failed).alias("failed_rows")
    )
    out = versions.select(*VERSION).dropDuplicates(VERSION).join(per, VERSION, "left")
    scored, bad = F.coalesce("scored_rows", F.lit(0)), F.coalesce("failed_rows", F.lit(0))
    return out.select(
        *VERSION,
        scored.cast("bigint").alias("scored_rows"),
        bad.cast("bigint").alias("failed_rows"),
        F.when((scored > 0) & (bad == 0), 1).otherwise(0).cast("int").alias("predicts"),
    )


def check_signature(versions: DataFrame, feature_columns: list[str], model_inputs: list[str]) -> DataFrame:
    """has_signature, signature inputs unknown to the feature table and model inputs it omits."""
    sig = F.from_json(F.col("signature"), SIGNATURE_SCHEMA)
    is_object = F.json_object_keys(F.col("signature")).isNotNull()
    names = F.transform(sig["inputs"], lambda x: x["name"])
    has = F.coalesce(is_object & (F.size(sig["inputs"]) > 0), F.lit(False))
    known = F.array(*[F.lit(n.lower().replace("-", "_")) for n in feature_columns])
    sig_keys = F.transform(names, name_key)
    unknown = F.array_sort(F.array_distinct(F.filter(names, lambda n: ~F.array_contains(known, name_key(n)))))
    missing = F.array_sort(
        F.array_distinct(F.filter(_names_array(model_inputs), lambda m: ~F.array_contains(sig_keys, name_key(m))))
    )
    empty = F.array().cast("array<string>")
    return versions.select(
        *VERSION,
        F.when(has, 1).otherwise(0).cast("int").alias("has_signature"),
        F.when(has, F.coalesce(unknown, empty)).otherwise(empty).alias("unknown_inputs"),
        F.when(has, F.coalesce(missing, empty)).otherwise(empty).alias("missing_inputs"),
    )


def slice_columns_of(tag: Column) -> Column:
    """Slice columns named by a comma-separated tag: split, trimmed, empties dropped."""
    return F.filter(F.transform(F.split(tag, ","), lambda s: F.trim(s)), lambda s: s != "")


def check_slices(
    versions: DataFrame,
    runs: DataFrame,
    labelled_rows: DataFrame,
    feature_columns: list[str],
    threshold: float = SLICE_THRESHOLD,
    rule: str = "all",
) -> DataFrame:
    """demo_test per version: pass when every slice of its run's slice columns beats the threshold.

    ``labelled_rows`` are distinct labelled predictions carrying every feature
    column. A version without a run, tag, valid slice columns or labelled rows
    gets ``none``. ``rule='any'`` passes when at least one slice beats it.
    """
    spec = versions.select(*VERSION, "run_id").join(
        runs.select("run_id", F.try_element_at("tags", F.lit("demographic_vars")).alias("_tag")), "run_id", "left"
    )
    known = F.array(*[F.lit(n.lower().replace("-", "_")) for n in feature_columns])
    cols = slice_columns_of(F.col("_tag"))
    valid = (
        F.col("_tag").isNotNull()
        & (F.size(cols) > 0)
        & F.forall(cols, lambda c: F.array_contains(known, name_key(c)))
    )
    spec = spec.select(*VERSION, F.coalesce(cols, F.array().cast("array<string>")).alias("slice_cols"), F.coalesce(valid, F.lit(False)).alias("valid"))
    # At most one name per feature column. The log is counted once by the columns that any version names.
    named = {r[0] for r in spec.where("valid").select(F.explode(F.transform("slice_cols", name_key))).distinct().collect()}
    used = {c.lower().replace("-", "_"): c for c in feature_columns if c.lower().replace("-", "_") in named}
    counts = labelled_rows.groupBy(*VERSION, *used.values()).agg(
        F.count_if(EV.is_correct()).alias("acc"), F.count(F.lit(1)).alias("obs")
    )
    lookup = F.map_from_arrays(
        F.array(*[F.lit(k) for k in used]).cast("array<string>"),
        F.array(*[F.col(c).cast("string") for c in used.values()]).cast("array<string>"),
    )
    keyed = counts.join(spec.where("valid"), VERSION, "inner").select(
        *VERSION, F.transform("slice_cols", lambda c: F.try_element_at(lookup, name_key(c))).alias("_slice"), "acc", "obs"
    )
    per_slice = keyed.groupBy(*VERSION, "_slice").agg(
        F.sum("acc").alias("acc"), F.sum("obs").alias("obs")
    ).withColumn("pct_acc", F.col("acc") / F.col("obs"))
    beats = F.col("pct_acc") > threshold
    per_version = per_slice.groupBy(*VERSION).agg(
        F.count(F.lit(1)).alias("slices"),
        F.min("pct_acc").alias("min_pct_acc"),
        (F.bool_and(beats) if rule == "all" else F.bool_or(beats)).alias("_pass"),
    )
    out = spec.join(per_version, VERSION, "left")
    tested = F.col("valid") & F.col("slices").isNotNull()
    return out.select(
        *VERSION,
        "slice_cols",
        F.when(tested, F.col("slices")).cast("bigint").alias("slices"),
        F.when(tested, F.col("min_pct_acc")).alias("min_pct_acc"),
        F.when(~tested, F.lit("none")).when(F.col("_pass"), F.lit("pass")).otherwise(F.lit("fail")).alias("demo_test"),
    )


def check_documentation(versions: DataFrame, artifacts: DataFrame, min_chars: int = DESCRIPTION_MIN) -> DataFrame:
    """has_description (more than min_chars characters) and has_artifacts (a file outside model/)."""
    extra = artifacts.where(~F.col("path").startswith("model/")).select("run_id").distinct().withColumn("_x", F.lit(True))
    return versions.select(*VERSION, "run_id", "description").join(extra, "run_id", "left").select(
        *VERSION,
        F.when(F.coalesce(F.length("description"), F.lit(0)) > min_chars, 1).otherwise(0).cast("int").alias("has_description"),
        F.when(F.coalesce("_x", F.lit(False)), 1).otherwise(0).cast("int").alias("has_artifacts"),
    )


def verdict(predicts: DataFrame, signature: DataFrame, slices: DataFrame, documentation: DataFrame) -> DataFrame:
    """approve or reject per version from its five checks, with the sorted failed checks.

    A required check without a row counts as failed; demo_test ``none`` never blocks.
    """
    j = (
        predicts.select(*VERSION, "predicts")
        .join(signature.select(*VERSION, "has_signature"), VERSION, "full")
        .join(documentation.select(*VERSION, "has_description", "has_artifacts"), VERSION, "full")
        .join(slices.select(*VERSION, "demo_test"), VERSION, "full")
    )
    names = sorted(CHECKS + ["demo_test"])
    failed = F.array_compact(
        F.array(
            *[
                F.when(F.col("demo_test") == "fail", F.lit(n)) if n == "demo_test"
                else F.when(F.coalesce(F.col(n), F.lit(0)) == 0, F.lit(n))
                for n in names
            ]
        )
    )
    return j.select(
        *VERSION,
        *[F.col(c).cast("int").alias(c) for c in CHECKS],
        F.coalesce("demo_test", F.lit("none")).alias("demo_test"),
        failed.alias("failed_checks"),
        F.when(F.size(failed) > 0, F.lit("reject")).otherwise(F.lit("approve")).alias("verdict"),
    )


def tag_rows(predicts: DataFrame, signature: DataFrame, slices: DataFrame, documentation: DataFrame) -> DataFrame:
    """Check results as version tags: (model_name, version, check, value)."""
    parts = [
        predicts.select(*VERSION, F.lit("predicts").alias("check"), F.col("predicts").cast("string").alias("value")),
        signature.select(*VERSION, F.lit("has_signature").alias("check"), F.col("has_signature").cast("string").alias("value")),
        documentation.select(*VERSION, F.lit("has_description").alias("check"), F.col("has_description").cast("string").alias("value")),
        documentation.select(*VERSION, F.lit("has_artifacts").alias("check"), F.col("has_artifacts").cast("string").alias("value")),
        slices.select(*VERSION, F.lit("demo_test").alias("check"), F.col("demo_test").alias("value")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
