"""Table sinks and catalog registration on plain Parquet.

Parquet has no transaction log, so an overwrite is not atomic and a reader of
a table being overwritten can fail; keep ``fmt`` a parameter where a
transactional format is available.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException


class KeyViolation(ValueError):
    """Raised when a keyed table would get a null or repeated key."""


class DuplicateRun(ValueError):
    """Raised when an append carries a run already present in the table."""


def _quote(name: str) -> str:
    return ".".join(f"`{p}`" for p in name.split("."))


def overwrite(df: DataFrame, path: str, fmt: str = "parquet", partition_by: list[str] | None = None) -> str:
    """Write a new version of the table kept under ``path``; returns the version's folder.

    Each version goes to a fresh folder ``<path>/v-<id>`` and nothing earlier is
    deleted; registering the returned folder under the table's name (see
    ``publish``) replaces the table for every reader.
    """
    import uuid

    folder = f"{path.rstrip('/')}/v-{uuid.uuid4().hex}"
    writer = df.write.format(fmt).mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(folder)
    return folder


def publish(
    spark: SparkSession,
    name: str,
    path: str,
    fmt: str = "parquet",
    comment: str | None = None,
    properties: dict[str, str] | None = None,
    recreate_database: bool = False,
) -> str:
    """Register the files at ``path`` as table ``name`` (``db.table``) in the catalog.

    The database is created when missing; dropping it first is opt-in.
    """
    if "." in name:
        db = name.split(".")[0]
        if recreate_database:
            spark.sql(f"DROP DATABASE IF EXISTS `{db}` CASCADE")
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{db}`")
    spark.sql(f"DROP TABLE IF EXISTS {_quote(name)}")
    ddl = f"CREATE TABLE {_quote(name)} USING {fmt} LOCATION '{path}'"
    if comment:
        ddl += " COMMENT '" + comment.replace("'", "\\'") + "'"
    if properties:
        props = ", ".join(f"'{k}' = '{v}'" for k, v in properties.items())
        ddl += f" TBLPROPERTIES ({props})"
    spark.sql(ddl)
    return name


def key_violations(df: DataFrame, keys: list[str]) -> DataFrame:
    """Keys that are null or held by more than one row (a partial aggregation, then a shuffle)."""
    null_key = F.greatest(*[F.col(k).isNull() for k in keys]) if len(keys) > 1 else F.col(keys[0]).isNull()
    return (
        df.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("rows"))
        .where((F.col("rows") > 1) | null_key)
    )


def check_keys(df: DataFrame, keys: list[str]) -> None:
    """Raise KeyViolation when a key is null or repeated."""
    bad = key_violations(df, keys).limit(5).collect()
    if bad:
        raise KeyViolation(f"null or repeated keys {keys}: {[r.asDict() for r in bad]}")


def write_feature_table(
    df: DataFrame,
    name: str,
    keys: list[str],
    description: str,
    path: str,
    fmt: str = "parquet",
    properties: dict[str, str] | None = None,
    buckets: int | None = None,
) -> DataFrame:
    """Check the keys, overwrite the table's files and register it with its key and description.

    With ``buckets``, the files are bucketed and sorted by the key, so joins on the
    key against a side shuffled into as many partitions read this table without
    shuffling it.
    """
    import uuid

    spark = df.sparkSession
    rows = df.persist()
    check_keys(rows, keys)
    props = {"primary_key": ",".join(keys), **(properties or {})}
    if buckets:
        if "." in name:
            spark.sql(f"CREATE DATABASE IF NOT EXISTS `{name.split('.')[0]}`")
        # Dropping an external table keeps its files; the new version gets a fresh folder.
        spark.sql(f"DROP TABLE IF EXISTS {_quote(name)}")
        folder = f"{path.rstrip('/')}/v-{uuid.uuid4().hex}"
        (
            rows.write.mode("errorifexists").format(fmt).option("path", folder)
            .bucketBy(buckets, *keys).sortBy(*keys).saveAsTable(name)
        )
        all_props = {"comment": description.replace("'", "\\'"), **props}
        spark.sql(
            f"ALTER TABLE {_quote(name)} SET TBLPROPERTIES ("
            + ", ".join(f"'{k}' = '{v}'" for k, v in all_props.items())
            + ")"
        )
    else:
        folder = overwrite(rows, path, fmt)
        publish(spark, name, folder, fmt, comment=description, properties=props)
    rows.unpersist()
    return spark.table(name)


def table_properties(spark: SparkSession, name: str) -> dict[str, str]:
    """Properties recorded with a table; empty when the table does not exist."""
    if not spark.catalog.tableExists(name):
        return {}
    rows = spark.sql(f"SHOW TBLPROPERTIES {_quote(name)}").collect()
    return {r["key"]: r["value"] for r in rows}


def table_keys(spark: SparkSession, name: str) -> list[str]:
    """The primary key recorded with a feature table."""
    props = table_properties(spark, name)
    return [k for k in props.get("primary_key", "").split(",") if k]


def existing_runs(spark: SparkSession, path: str, run_col: str = "run_id") -> DataFrame | None:
    """Distinct runs already stored at ``path``, or None when nothing is stored yet."""
    try:
        return spark.read.parquet(path).select(run_col).distinct()
    except AnalysisException:
        return None


def append_runs(
    df: DataFrame,
    path: str,
    run_col: str = "run_id",
    on_existing: str = "error",
) -> DataFrame:
    """Append rows of new runs to a table partitioned by ``run_col``, creating it on first use.

    A run already present is refused: ``on_existing='error'`` raises DuplicateRun,
    ``'skip'`` leaves that run's rows out. Returns the rows written.
    """
    spark = df.sparkSession
    stored = existing_runs(spark, path, run_col)
    batch = df
    if stored is not None:
        clash = batch.select(run_col).distinct().join(stored, run_col, "left_semi")
        if on_existing == "error":
            found = [r[0] for r in clash.limit(5).collect()]
            if found:
                raise DuplicateRun(f"runs already in {path}: {found}")
        elif on_existing == "skip":
            batch = batch.join(stored, run_col, "left_anti")
        else:
            raise ValueError(f"on_existing must be 'error' or 'skip', not {on_existing!r}")
    # Rows of a run are brought together first, a large run into several tasks: otherwise each task writes a file for each run.
    batch.hint("rebalance", run_col).write.mode("append").partitionBy(run_col).parquet(path)
    return batch
