"""Spread records over shards by fixed virtual slots.

A record's hash puts it into one of some thousands of slots, for good. A small
versioned map says which shard holds each slot. The first map balances the
slots' bytes; later versions move as few slots as it takes to balance them
again, so most records stay where they are.

Everything runs as DataFrame expressions; the map has a row for each slot.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabml.llm.common import ROW_KEY, from_files, keyed, written

SLOTS = 4096
PARTS = 16
SLACK = 0.02


def measured(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", overhead: int = 8) -> DataFrame:
    """Write the row key, id, size, text_crc32 and virtual slot of every row.

    size is the text's UTF-8 bytes (none for null) plus ``overhead`` for each
    record. The slot hashes the id and the text's checksum, so that neither null
    nor repeated ids gather in one slot.
    """
    rows = keyed(from_files(docs), id=id_col, body=text_col)
    text = F.coalesce(F.col("body").cast("binary"), F.lit(b""))
    sized = rows.select(
        *ROW_KEY, "id", (F.octet_length(text) + overhead).cast("long").alias("size"), F.crc32(text).alias("text_crc32")
    )
    return written(sized.withColumn("virtual_slot", F.pmod(F.xxhash64("id", "text_crc32"), F.lit(SLOTS))), "slotted")


def slot_map(slots: DataFrame, shards: int, current: DataFrame | None = None) -> DataFrame:
    """Assign every virtual slot to a shard: virtual_slot, shard.

    slots has each slot's bytes. A shard keeps its slots of the ``current`` map,
    smallest first, as long as they fit an even share of all bytes; the others,
    and those of shards that no longer exist, go one by one, largest first, to
    the shard with the fewest bytes. Slots without records count as 0 bytes.
    """
    spark = slots.sparkSession
    all_slots = spark.range(SLOTS).select(F.col("id").alias("virtual_slot"))
    known = all_slots.join(slots.select("virtual_slot", "bytes"), "virtual_slot", "left").fillna(0, ["bytes"])
    if current is None:
        known = known.withColumn("shard", F.lit(None).cast("int"))
    else:
        known = known.join(current.select("virtual_slot", "shard"), "virtual_slot", "left")
    by_size = Window.partitionBy("shard").orderBy("bytes", "virtual_slot")
    share = F.sum("bytes").over(Window.partitionBy()) * (1 + SLACK) / shards
    stays = (F.col("shard") < shards) & (F.sum("bytes").over(by_size) <= share)
    kept = known.withColumn("shard", F.when(stays, F.col("shard")))
    slot = F.struct(F.col("bytes"), F.col("virtual_slot"), F.col("shard"))
    # A kept slot only adds to its shard's load; these come first.
    ordered = F.array_sort(
        F.collect_list(slot),
        lambda a, b: F.when(a["shard"].isNull() != b["shard"].isNull(), F.when(a["shard"].isNull(), 1).otherwise(-1))
        .when(a["bytes"] != b["bytes"], F.when(a["bytes"] > b["bytes"], -1).otherwise(1))
        .otherwise(F.signum(a["virtual_slot"] - b["virtual_slot"]).cast("int")),
    )
    start = F.struct(
        F.array_repeat(F.lit(0).cast("long"), shards).alias("loads"),
        F.array().cast("array<struct<virtual_slot:bigint,shard:int>>").alias("map"),
    )

    def place(done: Column, s: Column) -> Column:
        least = F.array_position(done["loads"], F.array_min(done["loads"])).cast("int") - 1
        shard = F.coalesce(s["shard"], least)
        loads = F.transform(done["loads"], lambda load, n: load + F.when(n == shard, s["bytes"]).otherwise(0))
        entry = F.struct(s["virtual_slot"].alias("virtual_slot"), shard.alias("shard"))
        return F.struct(loads.alias("loads"), F.concat(done["map"], F.array(entry)).alias("map"))

    return kept.agg(F.aggregate(ordered, start, place, lambda done: done["map"]).alias("map")).select(F.inline("map"))


def save_map(mapping: DataFrame, path: str, version: int) -> DataFrame:
    """Store a map as the given version under path; a version is written once. Returns the stored map."""
    folder = f"{path.rstrip('/')}/version={version}"
    mapping.write.mode("errorifexists").parquet(folder)
    return load_map(mapping.sparkSession, path, version)


def load_map(spark: SparkSession, path: str, version: int) -> DataFrame:
    """A stored version of the map."""
    return spark.read.schema("virtual_slot long, shard int").parquet(f"{path.rstrip('/')}/version={version}")


def slot_bytes(records: DataFrame) -> DataFrame:
    """The bytes of each virtual slot that holds records."""
    return records.groupBy("virtual_slot").agg(F.sum("size").alias("bytes"))


def placed(records: DataFrame, mapping: DataFrame) -> DataFrame:
    """Every record with its shard and its place there: places of a shard count up from 0 without gaps.

    A slot's records are numbered in ``PARTS`` parts, so a slot that holds very
    many is not numbered by one task.
    """
    part = F.pmod(F.xxhash64(*ROW_KEY), F.lit(PARTS)).alias("part")
    records = records.select("*", part)
    counts = records.groupBy("virtual_slot", "part").count().join(F.broadcast(mapping), "virtual_slot")
    before = Window.partitionBy("shard").orderBy("virtual_slot", "part").rowsBetween(Window.unboundedPreceding, -1)
    firsts = counts.select("virtual_slot", "part", "shard", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("first"))
    within = Window.partitionBy("virtual_slot", "part").orderBy(*ROW_KEY)
    numbered = records.withColumn("n", F.row_number().over(within))
    # At most SLOTS * PARTS rows are broadcast.
    return numbered.join(F.broadcast(firsts), ["virtual_slot", "part"]).withColumn(
        "place", F.col("first") + F.col("n") - 1
    ).drop("part", "first", "n")
