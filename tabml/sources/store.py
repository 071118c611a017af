"""Versioned table folders on any Hadoop filesystem.

A store holds numbered versions ``v000001-<id>``; a version counts once its
``_COMMITTED`` marker exists, written last. A job that stops mid-write leaves
an uncommitted folder that readers ignore and the next run supersedes, so a
restart neither loses nor double-counts work.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

MARKER = "_COMMITTED"


class VersionedStore:
    """Committed versions of a set of tables under one folder."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._fs = self._Path(self.path).getFileSystem(conf)

    def _committed(self) -> list[tuple[int, str]]:
        root = self._Path(self.path)
        if not self._fs.exists(root):
            return []
        out = []
        for status in self._fs.listStatus(root):
            name = status.getPath().getName()
            if status.isDirectory() and name.startswith("v") and "-" in name:
                if self._fs.exists(self._Path(f"{self.path}/{name}/{MARKER}")):
                    out.append((int(name[1:].split("-")[0]), name))
        return sorted(out)

    def latest(self) -> str | None:
        """Folder of the newest committed version, or None."""
        versions = self._committed()
        return f"{self.path}/{versions[-1][1]}" if versions else None

    def next_version(self) -> str:
        """A fresh folder for the next version (not yet committed)."""
        versions = self._committed()
        n = versions[-1][0] + 1 if versions else 1
        return f"{self.path}/v{n:06d}-{uuid.uuid4().hex[:12]}"

    def commit(self, folder: str) -> None:
        """Mark a fully written version as committed."""
        self._fs.create(self._Path(f"{folder}/{MARKER}"), True).close()

    def read(self, part: str, version: str | None = None) -> DataFrame | None:
        """A table of the newest (or given) committed version, or None."""
        folder = version or self.latest()
        if folder is None:
            return None
        try:
            return self.spark.read.parquet(f"{folder}/{part}")
        except AnalysisException:
            return None

    def read_all(self, part: str) -> DataFrame | None:
        """Union of a table over every committed version (for append-style parts)."""
        frames = [self.read(part, f"{self.path}/{name}") for _, name in self._committed()]
        frames = [f for f in frames if f is not None]
        if not frames:
            return None
        out = frames[0]
        for f in frames[1:]:
            out = out.unionByName(f)
        return out


class KeyedStore(VersionedStore):
    """A versioned store whose tables hold one row for each key, split into parts by a hash of the key.

    A version writes only the parts that change and refers to the folders of
    earlier versions for the others, so a merge costs what it changes.
    """

    def __init__(self, spark: SparkSession, path: str, key: str, parts: int = 32):
        super().__init__(spark, path)
        self.key, self.parts = key, parts

    def part(self) -> Column:
        """The part that a row's key belongs to."""
        return F.pmod(F.xxhash64(self.key), F.lit(self.parts)).cast("int")

    def folders(self, table: str, version: str | None = None) -> dict[int, str]:
        """Where the newest (or given) version finds each part of a table; parts without rows have no folder."""
        layout = self.read("layout", version)
        rows = [] if layout is None else layout.where(F.col("name") == table).collect()
        return {r["part"]: r["folder"] for r in rows}

    def keyed(self, table: str, parts: list[int] | None = None) -> DataFrame | None:
        """The rows of a table, or of some of its parts; None if there are none."""
        found = [folder for part, folder in sorted(self.folders(table).items()) if parts is None or part in parts]
        return self.spark.read.parquet(*found) if found else None

    def replace(self, version: str, table: str, rows: DataFrame, parts: list[int]) -> dict[int, str]:
        """Write ``rows`` as the new content of the given parts; returns the table's folders after that."""
        target = f"{version}/{table}"
        rows.withColumn("part", self.part()).repartition("part").write.partitionBy("part").parquet(target)
        names = [s.getPath().getName() for s in self._fs.listStatus(self._Path(target))]
        new = {int(name.split("=")[1]): f"{target}/{name}" for name in names if name.startswith("part=")}
        return {part: folder for part, folder in self.folders(table).items() if part not in parts} | new

    def write_layout(self, version: str, layout: dict[str, dict[int, str]]) -> None:
        """Record the folders of every table with a version that is not yet committed."""
        rows = [(name, part, folder) for name, folders in layout.items() for part, folder in folders.items()]
        self.spark.createDataFrame(rows, "name string, part int, folder string").coalesce(1).write.parquet(f"{version}/layout")
