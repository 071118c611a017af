"""What the text operators share: row identities, tables cut from their lineage, connected components."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from tabml.session import new_run_dir

ROW_KEY = ["row_file", "row_index"]


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The Parquet table ``<root>/<name>.parquet``, with all its columns."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def written(df: DataFrame, name: str) -> DataFrame:
    """df as a Parquet table in the shared workspace, so that lost executors recompute nothing above it."""
    spark = df.sparkSession
    path = new_run_dir(spark, f"llm/{name}")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def fresh_names(df: DataFrame, names: list[str]) -> list[str]:
    """Each name, with underscores added until it clashes with no column of df."""
    taken = {c.lower() for c in df.columns}
    out = []
    for name in names:
        while name.lower() in taken:
            name += "_"
        taken.add(name.lower())
        out.append(name)
    return out


def _file_row() -> list[Column]:
    return [F.xxhash64("_metadata.file_path"), F.col("_metadata.row_index")]


#: Steps of a plan that leave each row of a file at most once.
ROWWISE = {"Project", "Filter", "SubqueryAlias", "View", "LogicalRelation"}


def _repeats_rows(df: DataFrame) -> bool:
    """Whether df may hold a row of a file more than once, as after a join, a union or an explode."""
    left = [df._jdf.queryExecution().analyzed()]
    while left:
        plan = left.pop()
        if plan.nodeName().split(" ")[0] not in ROWWISE:
            return True
        left += [plan.children().apply(n) for n in range(plan.children().size())]
    return False


def from_files(df: DataFrame) -> DataFrame:
    """df itself if its rows can be told apart by file and position, else a written copy of it."""
    try:
        df.select(*_file_row())
    except AnalysisException:
        return written(df, "rows")
    return written(df, "rows") if _repeats_rows(df) else df


def keyed(df: DataFrame, **columns: str) -> DataFrame:
    """The row key and the named columns only: ``keyed(df, id="doc_id", body="text")``.

    The key is a row's file and its position there. It is the same in every
    pass, also after a task is run again, and does not rely on an id column
    that may hold nulls or repeats. df must come from ``from_files``.
    """
    key = [c.alias(n) for c, n in zip(_file_row(), ROW_KEY)]
    return df.select(*key, *[F.col(f"`{c}`").alias(n) for n, c in columns.items()])


def without_rows(df: DataFrame, rows: DataFrame) -> DataFrame:
    """df, with all its own columns, less the rows whose key is in ``rows``."""
    names = fresh_names(df, ROW_KEY)
    left = df.select("*", *[c.alias(n) for c, n in zip(_file_row(), names)])
    right = rows.select(*[F.col(k).alias(f"gone_{k}") for k in ROW_KEY])
    same = [left[n] == right[f"gone_{k}"] for n, k in zip(names, ROW_KEY)]
    return left.join(right, same[0] & same[1], "left_anti").drop(*names)


def numbered(df: DataFrame, group: list[str], order: list[Column | str] | None = None) -> DataFrame:
    """df with two more columns: each row's place in its group (``place``) and where the group starts (``start``).

    Places count up from 0 without gaps in the given order, and equal rows are
    told apart. start is the group's number of rows before it in the whole
    table, so ``start + place`` is unique. Null groups are groups of their own.
    Rows are sorted by ranges, so many tasks share a group that holds much of
    the table.
    """
    ties = fresh_names(df, ROW_KEY)
    rows = written(df, "unordered").select("*", *[c.alias(n) for c, n in zip(_file_row(), ties)])
    rows = rows.orderBy(*group, *(order or []), *ties).drop(*ties)
    task, at = F.spark_partition_id().alias("task"), F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
    rows = written(rows.select("*", task, at.alias("at")), "ordered")
    before = F.sum("count").over(Window.orderBy("task").rowsBetween(Window.unboundedPreceding, -1))
    tasks = rows.groupBy("task").count().select("task", F.coalesce(before, F.lit(0)).alias("before"))
    rows = rows.join(written(tasks, "tasks"), "task").withColumn("place", F.col("before") + F.col("at")).drop("task", "before", "at")
    if not group:
        return rows.withColumn("start", F.lit(0).cast("long"))
    starts = rows.groupBy(*[F.col(g).alias(f"of_{g}") for g in group]).agg(F.min("place").alias("start"))
    same = [F.col(g).eqNullSafe(F.col(f"of_{g}")) for g in group]
    joined = rows.join(written(starts, "starts"), reduce(Column.__and__, same)).drop(*[f"of_{g}" for g in group])
    return joined.withColumn("place", F.col("place") - F.col("start"))


def slices(batches: Iterator[pa.RecordBatch], rows: int = 1024) -> Iterator[pa.RecordBatch]:
    """The same rows in smaller batches, so that few texts are unpacked at a time."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def connected_components(links: DataFrame) -> DataFrame:
    """Map each node of ``links`` (a, b: long) to the smallest node of its component: node, component.

    Alternates large-star and small-star steps: every node's larger, then its
    smaller neighbours are tied to its smallest neighbour. Links stay
    distributed and never outnumber the first ones by more than a node each.
    The steps end when the links no longer change; by then each component is a
    star around its smallest node.
    """
    links = written(
        links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links"
    )
    state = _fingerprint(links)
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
        larger = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        large = written(larger.where("a <> b").distinct(), "links")
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        smaller = large.join(least, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        links = written(smaller.unionByName(least.select("a", F.col("m").alias("b"))).distinct(), "links")
        now = _fingerprint(links)
        if now == state:
            roots = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
        state = now


def _fingerprint(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())
