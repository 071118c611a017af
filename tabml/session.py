"""Session helpers: where jobs keep the tables and state they write.

Jobs write their tables, ledgers and stream checkpoints under the folder
named by ``spark.checkpoint.dir`` (a shared filesystem on a cluster), unless
``tabml.workspace`` names another. On a local master with neither set, a
fresh local folder is used; on a cluster the setting is required.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

WORKSPACE_CONF = "tabml.workspace"
#: Typing a wide row makes a method of more than 8,000 bytes, which the JVM never compiles; beyond this limit Spark makes several.
SHORT_METHODS = {"spark.sql.codegen.hugeMethodLimit": "8000"}


@contextmanager
def settings(spark: SparkSession, wanted: dict[str, str]) -> Iterator[None]:
    """Run a block with other session settings, and set the earlier ones again after it."""
    before = {name: spark.conf.get(name, None) for name in wanted}
    for name, value in wanted.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, set only when it is unset and the master is local."""
    current = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        return current
    if not _is_local(spark):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    path = tempfile.mkdtemp(prefix="tabml-checkpoints-")
    spark.sparkContext.setCheckpointDir(path)
    return spark.sparkContext.getCheckpointDir() or path


def workspace(spark: SparkSession) -> str:
    """Root folder for the tables and state that jobs write."""
    configured = spark.conf.get(WORKSPACE_CONF, None)
    if configured:
        return configured.rstrip("/")
    return checkpoint_dir(spark).rstrip("/") + "/tabml"


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the workspace for one run of a job."""
    return f"{workspace(spark)}/{name}/{uuid.uuid4().hex}"


def store_dir(spark: SparkSession, name: str, root: str) -> str:
    """The folder in which a job keeps what it remembers of the tables at root; every run gets the same one."""
    return f"{workspace(spark)}/{name}/{hashlib.sha256(root.rstrip('/').encode()).hexdigest()[:16]}"


def source_version(spark: SparkSession, root: str, names: tuple[str, ...] = ("customer_extract",)) -> str:
    """The tables' folder with a digest of their files' names, sizes and times: it changes when the data does."""
    digest = hashlib.sha256()
    for name in names:
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{root.rstrip('/')}/{name}.parquet")
        files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listFiles(path, True)
        found = []
        while files.hasNext():
            file = files.next()
            found.append(f"{file.getPath()} {file.getLen()} {file.getModificationTime()}")
        digest.update("\n".join(sorted(found)).encode())
    return f"{root.rstrip('/')}@{digest.hexdigest()[:16]}"


def spread(df: DataFrame) -> DataFrame:
    """Round-robin an input that arrives in fewer partitions than the cluster has cores.

    A table stored as one small file is read as a single task, which would run
    all per-row typing on one core; a wide input (many files or row groups) is
    left as it is, so at scale this adds no shuffle.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one Parquet table ``<root>/<name>.parquet``, spread over the cluster's cores."""
    return spread(spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet"))
