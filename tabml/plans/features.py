"""Feature jobs: current bronze by upsert, the keyed churn feature table, and the
preprocessing views the training code uses (imputation, scaling, hashing, assembly).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabml import schema as S
from tabml.operators import features as FE
from tabml.operators import sampling as SA
from tabml.plans import ingest as I_SQL
from tabml.plans.ingest import raw_extract
from tabml.session import SHORT_METHODS, new_run_dir, read_table, settings, source_version, spread, store_dir, workspace
from tabml.sources import extract as X
from tabml.sources import tables
from tabml.sources.store import KeyedStore, VersionedStore

FEATURE_TABLE = "churn.churn_features"
FEATURE_DESCRIPTION = (
    "One row per customer account: tenure, charges and the senior flag as numbers, a 0/1 column for "
    "each contract, service and payment option, and churn = 1 for accounts that left."
)
RANDOM_SPLIT_SEED = 206
STRATIFIED_SPLIT_SEED = 520692802
SAMPLE_SEED = 520692802


def _quarantine(flagged: DataFrame) -> DataFrame:
    return flagged.where(F.size("problems") > 0).select("src_file", "src_row", F.col("raw_customerID").alias(S.KEY), "problems")


class ChurnStore(KeyedStore):
    """The current bronze snapshot and the feature table, one row per account each, kept up to date file by file.

    A version also holds the files processed so far and the invalid rows of its
    own files. All of it is committed together, so a stop in between can't
    leave the parts out of step.
    """

    def __init__(self, spark: SparkSession, path: str, parts: int = 32):
        super().__init__(spark, path, S.KEY, parts)

    def snapshot(self) -> DataFrame:
        """The latest row of every account."""
        rows = self.keyed("snapshot")
        return self.spark.createDataFrame([], S.BRONZE_SCHEMA) if rows is None else rows

    def features(self) -> DataFrame:
        """The feature table of the snapshot."""
        rows = self.keyed("features")
        return FE.churn_features(self.spark.createDataFrame([], S.BRONZE_SCHEMA)) if rows is None else rows

    def merge(self, raw: DataFrame) -> str | None:
        """Merge the files that are new, or have more rows than when they were merged; returns the new version, if any.

        The snapshot holds each account's latest row, so the result does not
        depend on the order of files or on repeats. Only parts with an account
        whose latest row changed are written again.
        """
        files = raw.groupBy("src_file").agg(F.count(F.lit(1)).alias("rows"))
        ledger = self.read("files")
        fresh = files if ledger is None else files.join(ledger, ["src_file", "rows"], "left_anti")
        if fresh.isEmpty():
            return None
        version = self.next_version()
        fresh.write.parquet(f"{version}/new_files")
        fresh = self.spark.read.parquet(f"{version}/new_files")
        rows = raw if ledger is None else raw.join(fresh, "src_file", "left_semi")
        with settings(self.spark, SHORT_METHODS):
            _quarantine(X.type_and_flag(rows)).write.parquet(f"{version}/quarantine")
            latest = FE.latest_snapshot(X.type_extract(rows), listed=S.LISTED_VALUES)
            latest.withColumn("part", self.part()).write.parquet(f"{version}/incoming")
        incoming = self.spark.read.parquet(f"{version}/incoming")

        layout, current = {}, self.keyed("snapshot")
        if current is not None:
            order = [F.struct(*[d[c] for c in FE.SNAPSHOT_ORDER]) for d in (incoming, current)]
            incoming = incoming.join(current, (incoming[S.KEY] == current[S.KEY]) & (order[0] <= order[1]), "left_anti")
        # No more than the store has parts.
        parts = [r["part"] for r in incoming.select("part").distinct().collect()]
        if parts:
            changed, old = incoming.drop("part"), self.keyed("snapshot", parts)
            merged = changed if old is None else old.join(changed, S.KEY, "left_anti").select(*changed.columns).unionByName(changed)
            layout["snapshot"] = self.replace(version, "snapshot", merged, parts)
            now = self.spark.read.parquet(*[f for part, f in layout["snapshot"].items() if part in parts])
            features = FE.churn_features(now)
            tables.check_keys(features, [S.KEY])
            layout["features"] = self.replace(version, "features", features, parts)
        self.write_layout(version, layout or {name: self.folders(name) for name in ("snapshot", "features")})
        done = fresh if ledger is None else fresh.unionByName(ledger.join(fresh, "src_file", "left_anti"))
        done.write.parquet(f"{version}/files")
        self.commit(version)
        return version


def churn_store(spark: SparkSession, root: str) -> ChurnStore:
    """The store that the incremental jobs over the tables at root share; it lasts between runs."""
    return ChurnStore(spark, store_dir(spark, "churn_store", root))


def current_bronze(spark: SparkSession, root: str, columns: list[str] | None = None) -> DataFrame:
    """Latest snapshot per account over all extract rows, as a plan (nothing written)."""
    return FE.latest_snapshot(X.type_extract(raw_extract(spark, root)), columns=columns, listed=S.LISTED_VALUES)


def feature_rows(spark: SparkSession, root: str) -> DataFrame:
    """The churn feature rows of the current bronze snapshot.

    Reads the published feature table when it was built from the same files. Otherwise the rows are derived once for
    these files and kept in the workspace, so that jobs may read them many times without sorting the extracts anew.
    """
    version = source_version(spark, root)
    if tables.table_properties(spark, FEATURE_TABLE).get("source_version") == version:
        return spark.table(FEATURE_TABLE)
    store = VersionedStore(spark, f"{workspace(spark)}/feature_rows/{version.rsplit('@', 1)[1]}")
    if store.latest() is None:
        folder = store.next_version()
        with settings(spark, SHORT_METHODS):
            FE.churn_features(current_bronze(spark, root)).write.parquet(f"{folder}/features")
        store.commit(folder)
    return spread(store.read("features"))


def bronze_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Merge the extract files that landed since the last run and return every account's latest row."""
    store = churn_store(spark, root)
    store.merge(raw_extract(spark, root))
    return store.snapshot()


def feature_table_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Merge the extract files that landed since the last run and return the feature table of all accounts."""
    store = churn_store(spark, root)
    store.merge(raw_extract(spark, root))
    return store.features()


def churn_feature_table(spark: SparkSession, root: str) -> DataFrame:
    """Build the feature table from current bronze, refuse bad keys, publish it with key and description."""
    rows = FE.churn_features(current_bronze(spark, root))
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    with settings(spark, SHORT_METHODS):
        return tables.write_feature_table(
            rows, FEATURE_TABLE, [S.KEY], FEATURE_DESCRIPTION, f"{workspace(spark)}/churn/churn_features",
            properties={"source_version": source_version(spark, root)}, buckets=buckets,
        )


def impute_mean(spark: SparkSession, root: str) -> DataFrame:
    """Current bronze numbers with nulls and NaN replaced by their column means."""
    current = current_bronze(spark, root, [S.KEY, *S.NUMERIC_COLUMNS])
    return FE.fill_values(current, FE.column_means(current, S.NUMERIC_COLUMNS))


def impute_mode(spark: SparkSession, root: str) -> DataFrame:
    """Current bronze categories with nulls replaced by each column's most frequent value."""
    current = current_bronze(spark, root, [S.KEY, *S.CATEGORY_COLUMNS])
    return FE.fill_values(current, FE.column_modes(current, S.CATEGORY_COLUMNS))


def feature_hash(spark: SparkSession, root: str) -> DataFrame:
    """Signed 4,096-bucket MurmurHash3 of every feature-table key."""
    return FE.key_hash(feature_rows(spark, root))


def standardize(spark: SparkSession, root: str) -> DataFrame:
    """The 45 model inputs centred and scaled by population statistics over all feature rows."""
    rows = feature_rows(spark, root)
    return FE.standardize(rows, S.MODEL_INPUTS, keep=[S.KEY])


def assemble_features(spark: SparkSession, root: str) -> DataFrame:
    """Dense design matrix: 45 mean-imputed inputs, then 4,096 signed key-hash slots."""
    rows = feature_rows(spark, root)
    return FE.assemble_dense(rows, S.MODEL_INPUTS, FE.column_means(rows, S.MODEL_INPUTS))


def random_split(spark: SparkSession, root: str) -> DataFrame:
    """Repeatable 70/30 train/test assignment of the feature rows (seed 206)."""
    rows = feature_rows(spark, root).select(S.KEY)
    return SA.split(rows, S.KEY, 0.3, RANDOM_SPLIT_SEED, ("train", "test")).select(S.KEY, "split")


def stratified_split(spark: SparkSession, root: str) -> DataFrame:
    """Repeatable 75/25 train/val assignment keeping churn class shares."""
    rows = feature_rows(spark, root).select(S.KEY, S.LABEL)
    return SA.split(rows, S.KEY, 0.25, STRATIFIED_SPLIT_SEED, ("train", "val"), stratify=S.LABEL)


def sample_n(spark: SparkSession, root: str) -> DataFrame:
    """A repeatable 100-row sample of the feature rows without replacement."""
    return SA.sample_n(feature_rows(spark, root), S.KEY, 100, SAMPLE_SEED)


def preview(spark: SparkSession, root: str) -> DataFrame:
    """The five feature rows with the smallest keys."""
    return SA.preview(feature_rows(spark, root), S.KEY, 5)


def orders_one_hot(spark: SparkSession, root: str) -> DataFrame:
    """One-hot order status and priority of the orders table, vocabulary fitted from the data."""
    orders = read_table(spark, root, "orders").select("o_orderkey", "o_orderstatus", "o_orderpriority")
    cats = ["o_orderstatus", "o_orderpriority"]
    vocab = FE.collect_vocabulary(orders, cats)
    return FE.one_hot(orders, vocab, keep=["o_orderkey"])


def encode_categories(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """(accounts, index): each account's categories as one sparse vector ``indicators``, and what its places stand for.

    The index is kept in the workspace, so later rows can be encoded alike.
    """
    accounts = current_bronze(spark, root, [S.KEY, *S.CATEGORY_VALUES])
    path = new_run_dir(spark, "value_index")
    FE.value_index(accounts, list(S.CATEGORY_VALUES)).write.parquet(path)
    index = spark.read.parquet(path)
    return FE.one_hot_vectors(accounts, list(S.CATEGORY_VALUES), index), index


def category_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Per account: the length of its indicator vector and the places that hold a 1.

    Unlike the feature table, this takes any number of values per category: none becomes a column.
    """
    accounts, _ = encode_categories(spark, root)
    vectors = accounts.select(S.KEY, F.unwrap_udt("indicators").alias("v"))
    # A vector stored dense, because that is shorter, has no list of places.
    ones = F.array_compact(F.transform("v.values", lambda value, place: F.when(value == 1, place)))
    return vectors.select(S.KEY, F.coalesce("v.size", F.size("v.values")).alias("size"), F.coalesce("v.indices", ones).alias("positions"))


# Reference SQL (DuckDB dialect) stating what the feature queries return.

CURRENT_BRONZE_CTE = f"""
bronze as ({I_SQL.BRONZE_SELECT_SQL}),
current_bronze as (
  select * exclude (rn) from (
    select *, row_number() over (partition by customerID
      order by extracted_at desc, landed_at desc, src_file desc, src_row desc) as rn
    from bronze where customerID is not null) where rn = 1
)"""


def _sql_indicator(c: str, v: str) -> str:
    return f"coalesce(cast({c} = '{v}' as bigint), 0) as {S.indicator_name(c, v)}"


def features_select_sql(source: str, keep: str = "") -> str:
    """SELECT text of the churn feature rules over any bronze-shaped relation; ``keep`` lists further columns."""
    return f"""
  select customerID, seniorCitizen, tenure, monthlyCharges, totalCharges,
         cast(case churnString when 'Yes' then 1 when 'No' then 0 end as integer) as churn,
         {", ".join(_sql_indicator(c, v) for c, vs in S.CATEGORY_VALUES.items() for v in vs)}{keep}
  from {source}
  where customerID is not null
    and {" and ".join(f"{c} is not null and not (isnan({c}) or (not isfinite({c}) and not isinf({c})))" for c in S.NUMERIC_COLUMNS)}
    and churnString in ('Yes', 'No')"""


FEATURES_CTE = CURRENT_BRONZE_CTE + f""",
features as ({features_select_sql("current_bronze")}
)"""

BRONZE_UPSERT_SQL = f"with {CURRENT_BRONZE_CTE} select * from current_bronze"

CHURN_FEATURE_TABLE_SQL = f"with {FEATURES_CTE} select * from features"

IMPUTE_MEAN_SQL = f"""
with {CURRENT_BRONZE_CTE},
m as (select {", ".join(f"avg(case when not (isnan({c}) or (not isfinite({c}) and not isinf({c}))) then {c} end) as m_{c}" for c in S.NUMERIC_COLUMNS)} from current_bronze)
select customerID, {", ".join(f"case when {c} is null or (isnan({c}) or (not isfinite({c}) and not isinf({c}))) then m_{c} else {c} end as {c}" for c in S.NUMERIC_COLUMNS)}
from current_bronze, m
"""


def _mode_sql(c: str) -> str:
    return (
        f"(select {c} from current_bronze where {c} is not null group by {c} "
        f"order by count(*) desc, {c} asc limit 1)"
    )


IMPUTE_MODE_SQL = f"""
with {CURRENT_BRONZE_CTE}
select customerID, {", ".join(f"coalesce({c}, {_mode_sql(c)}) as {c}" for c in S.CATEGORY_COLUMNS)}
from current_bronze
"""

STANDARDIZE_SQL = f"""
with {FEATURES_CTE},
s as (select {", ".join(f"avg({c}) as m_{c}, stddev_pop({c}) as s_{c}" for c in S.MODEL_INPUTS)} from features)
select customerID, {", ".join(f"case when s_{c} = 0 then 0.0 else ({c} - m_{c}) / s_{c} end as {c}" for c in S.MODEL_INPUTS)}
from features, s
"""

PREVIEW_SQL = f"with {FEATURES_CTE} select * from features order by customerID limit 5"

ORDERS_ONE_HOT_SQL = """
select o_orderkey,
  coalesce(cast(o_orderstatus = 'F' as bigint), 0) as o_orderstatus_F,
  coalesce(cast(o_orderstatus = 'O' as bigint), 0) as o_orderstatus_O,
  coalesce(cast(o_orderstatus = 'P' as bigint), 0) as o_orderstatus_P,
  coalesce(cast(o_orderpriority = '1-URGENT' as bigint), 0) as o_orderpriority_1_URGENT,
  coalesce(cast(o_orderpriority = '2-HIGH' as bigint), 0) as o_orderpriority_2_HIGH,
  coalesce(cast(o_orderpriority = '3-MEDIUM' as bigint), 0) as o_orderpriority_3_MEDIUM,
  coalesce(cast(o_orderpriority = '4-NOT SPECIFIED' as bigint), 0) as o_orderpriority_4_NOTSPECIFIED,
  coalesce(cast(o_orderpriority = '5-LOW' as bigint), 0) as o_orderpriority_5_LOW
from orders
"""
