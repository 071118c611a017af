"""Registry event operators: decoding webhook payloads and deriving version stages.

The stage of a version follows its own transition events in (event_time,
event_id) order, except that a promotion to Staging or Production with
archiving moves every other version then holding that stage to Archived. For
each stretch between two of a version's own events, the first archiving
promotion by another version after the stretch starts is found within the day
it starts, else as the first promotion of a later day; the stage changes then
follow from a window over each version's own few events. So a model's events
are spread over as many tasks as they cover days.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from tabml.functions.text import WHOLE_PATTERN

CREATED = "MODEL_VERSION_CREATED"
REQUESTED = "TRANSITION_REQUEST_CREATED"
REJECTED = "TRANSITION_REQUEST_REJECTED"
TRANSITIONED = "MODEL_VERSION_TRANSITIONED_STAGE"
ARCHIVING_STAGES = ["Staging", "Production"]
VERSION_KEY = ["model_name", "version"]

PAYLOAD_SCHEMA = T.StructType(
    [
        T.StructField(name, T.StringType(), True)
        for name in (
            "event", "event_timestamp", "model_name", "version", "to_stage", "from_stage",
            "archive_existing_versions", "text", "webhook_id",
        )
    ]
)

DECODED_COLUMNS = [
    "event_id", "received_at", "event", "model_name", "version", "to_stage", "from_stage",
    "archive", "event_time", "malformed",
]


def first_deliveries(events: DataFrame) -> DataFrame:
    """One row per event_id: its earliest delivery (a partial aggregation over re-deliveries)."""
    first = F.min(F.struct("received_at", "payload", "source")).alias("_f")
    return events.groupBy("event_id").agg(first).select(
        "event_id", "_f.received_at", "_f.payload", "_f.source"
    )


def malformed_reason(payload: Column) -> tuple[Column, Column]:
    """(parsed payload, reason): not_json, missing_field, bad_version, or null when well formed."""
    j = F.from_json(payload, PAYLOAD_SCHEMA)
    is_object = F.json_object_keys(payload).isNotNull()
    missing = (
        j["event"].isNull() | j["model_name"].isNull() | j["version"].isNull() | j["event_timestamp"].isNull()
    )
    v = F.trim(j["version"])
    whole = v.rlike(WHOLE_PATTERN) & v.try_cast("int").isNotNull()
    reason = (
        F.when(~is_object, F.lit("not_json"))
        .when(missing, F.lit("missing_field"))
        .when(~whole, F.lit("bad_version"))
    )
    return j, reason


def epoch_millis_ntz(ms: Column) -> Column:
    """Epoch milliseconds as UTC wall-clock time without a zone."""
    return F.timestamp_add("MILLISECOND", ms, F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))


def decode(events: DataFrame) -> DataFrame:
    """Typed events, one per event_id from its earliest delivery, malformed payloads flagged."""
    return decode_payloads(first_deliveries(events))


def decode_payloads(deliveries: DataFrame) -> DataFrame:
    """Typed events, one per delivery; needs no shuffle, so it also runs on a stream."""
    j, reason = malformed_reason(F.col("payload"))
    parsed = deliveries.select("event_id", "received_at", "payload", j.alias("j"), reason.alias("reason"))
    ok = F.col("reason").isNull()

    def keep(c: Column) -> Column:
        return F.when(ok, c)

    archive = F.lower(F.trim(F.col("j.archive_existing_versions")))
    ms = F.trim(F.col("j.event_timestamp")).try_cast("bigint")
    return parsed.select(
        "event_id",
        "received_at",
        keep(F.col("j.event")).alias("event"),
        keep(F.col("j.model_name")).alias("model_name"),
        keep(F.trim(F.col("j.version")).try_cast("int")).alias("version"),
        keep(F.col("j.to_stage")).alias("to_stage"),
        keep(F.col("j.from_stage")).alias("from_stage"),
        keep(F.when(archive == "true", True).when(archive == "false", False)).alias("archive"),
        keep(epoch_millis_ntz(ms)).alias("event_time"),
        (~ok).alias("malformed"),
        "payload",
        "reason",
    )


def quarantine(decoded: DataFrame) -> DataFrame:
    """Malformed events with their raw payload and the reason."""
    return decoded.where("malformed").select("event_id", "received_at", "payload", "reason")


def known_versions(versions: DataFrame) -> DataFrame:
    return versions.select(*VERSION_KEY).distinct()


def transitions(decoded: DataFrame, versions: DataFrame) -> DataFrame:
    """Stage transitions of registered versions, in (event_time, event_id) order."""
    t = decoded.where(~F.col("malformed") & (F.col("event") == TRANSITIONED) & F.col("to_stage").isNotNull())
    return t.join(known_versions(versions), VERSION_KEY, "left_semi").select(
        *VERSION_KEY, "to_stage", F.coalesce("archive", F.lit(False)).alias("archive"), "event_time", "event_id"
    )


def first_later(rows: DataFrame, group: list[str], promotion: Column) -> DataFrame:
    """Each row with ``first_promo``: the least non-null ``promotion`` after it within its group.

    Rows are ordered by (event_time, event_id); a row's own promotion doesn't
    count for it. Windows span the rows of one day, or one row for each day.
    """
    day = [*group, "day"]
    newest_first = [F.desc("event_time"), F.desc("event_id"), "kind"]
    before = (Window.unboundedPreceding, -1)
    rows = rows.select("*", F.to_date("event_time").alias("day"), promotion.alias("promotion"))
    days = rows.groupBy(*day).agg(F.min("promotion").alias("first_of_day"))
    later_days = Window.partitionBy(*group).orderBy(F.desc("day")).rowsBetween(*before)
    days = days.select(*day, F.last("first_of_day", ignorenulls=True).over(later_days).alias("first_of_later_days"))
    same_day = F.last("promotion", ignorenulls=True).over(Window.partitionBy(*day).orderBy(*newest_first).rowsBetween(*before))
    return (
        rows.withColumn("first_of_same_day", same_day)
        .join(days, day)
        .withColumn("first_promo", F.coalesce("first_of_same_day", "first_of_later_days"))
        .drop("day", "promotion", "first_of_same_day", "first_of_later_days")
    )


def stage_states(decoded: DataFrame, versions: DataFrame) -> DataFrame:
    """Every state a version enters: own transitions and archivings, with their cause and time."""
    t = transitions(decoded, versions)
    own = Window.partitionBy(*VERSION_KEY).orderBy("event_time", "event_id")
    segments = t.select(
        *VERSION_KEY,
        F.col("to_stage").alias("stage"),
        "event_time",
        "event_id",
        F.lead(F.struct("event_time", "event_id")).over(own).alias("next_own"),
    )
    promos = t.where(F.col("archive") & F.col("to_stage").isin(ARCHIVING_STAGES)).select(
        "model_name", F.col("to_stage").alias("stage"), "event_time", "event_id",
        F.lit(None).cast("int").alias("version"), F.lit(None).cast(segments.schema["next_own"].dataType).alias("next_own"),
        F.lit(1).alias("kind"),
    )
    starts = segments.where(F.col("stage").isin(ARCHIVING_STAGES)).select(
        "model_name", "stage", "event_time", "event_id", "version", "next_own", F.lit(0).alias("kind")
    )
    promo_key = F.when(F.col("kind") == 1, F.struct("event_time", "event_id"))
    found = (
        first_later(starts.unionByName(promos), ["model_name", "stage"], promo_key)
        .where((F.col("kind") == 0) & F.col("first_promo").isNotNull())
        .where(F.col("next_own").isNull() | (F.col("first_promo") < F.col("next_own")))
    )
    archived = found.select(
        "model_name", "version", F.lit("Archived").alias("stage"),
        F.col("first_promo.event_time").alias("event_time"), F.col("first_promo.event_id").alias("event_id"),
    )
    own_states = segments.select(*VERSION_KEY, "stage", "event_time", "event_id")
    return own_states.unionByName(archived)


def stage_changes(decoded: DataFrame, versions: DataFrame) -> DataFrame:
    """Every change of a version's stage, starting from None; moves to the held stage are dropped."""
    states = stage_states(decoded, versions)
    w = Window.partitionBy(*VERSION_KEY).orderBy("event_time", "event_id")
    prev = F.coalesce(F.lag("stage").over(w), F.lit("None"))
    with_prev = states.select(*VERSION_KEY, prev.alias("from_stage"), F.col("stage").alias("to_stage"), "event_time", "event_id")
    return with_prev.where(F.col("from_stage") != F.col("to_stage")).select(
        *VERSION_KEY, "from_stage", "to_stage", F.col("event_time").alias("changed_at"),
        F.col("event_id").alias("cause_event_id"),
    )


def current_stage(decoded: DataFrame, versions: DataFrame) -> DataFrame:
    """Stage of every registered version after all events, and when it last changed."""
    last = (
        stage_changes(decoded, versions)
        .groupBy(*VERSION_KEY)
        .agg(F.max(F.struct("changed_at", "cause_event_id", "to_stage")).alias("_l"))
    )
    return (
        versions.select(*VERSION_KEY)
        .dropDuplicates(VERSION_KEY)
        .join(last, VERSION_KEY, "left")
        .select(
            *VERSION_KEY,
            F.coalesce(F.col("_l.to_stage"), F.lit("None")).alias("stage"),
            F.col("_l.changed_at").alias("stage_since"),
        )
    )


def stage_holders(current: DataFrame) -> DataFrame:
    """Versions holding Staging and Production per model, ascending."""
    return (
        current.where(F.col("stage").isin(ARCHIVING_STAGES))
        .groupBy("model_name", "stage")
        .agg(F.array_sort(F.collect_list("version")).alias("versions"))
    )


def resolve_stage(current: DataFrame) -> DataFrame:
    """The highest version per model in Staging and in Production."""
    return (
        current.where(F.col("stage").isin(ARCHIVING_STAGES))
        .groupBy("model_name", "stage")
        .agg(F.max("version").alias("version"))
    )


def pending_requests(decoded: DataFrame) -> DataFrame:
    """Transition requests with no later transition or rejection for the same version and stage."""
    good = decoded.where(~F.col("malformed"))
    requests = good.where(F.col("event") == REQUESTED)
    closing = (
        good.where(F.col("event").isin(TRANSITIONED, REJECTED))
        .groupBy(*VERSION_KEY, "to_stage")
        .agg(F.max(F.struct("event_time", "event_id")).alias("last_close"))
    )
    r, c = requests.alias("r"), closing.alias("c")
    cond = (
        (F.col("r.model_name") == F.col("c.model_name"))
        & (F.col("r.version") == F.col("c.version"))
        & F.col("r.to_stage").eqNullSafe(F.col("c.to_stage"))
    )
    joined = r.join(c, cond, "left")
    pending = F.col("c.last_close").isNull() | (F.col("c.last_close") < F.struct("r.event_time", "r.event_id"))
    return joined.where(pending).select(
        F.col("r.event_id").alias("event_id"),
        F.col("r.model_name").alias("model_name"),
        F.col("r.version").alias("version"),
        F.col("r.to_stage").alias("to_stage"),
        F.col("r.event_time").alias("requested_at"),
    )


def validation_triggers(decoded: DataFrame, versions: DataFrame) -> DataFrame:
    """Transition requests towards Staging or without a stage, and whether the version is registered."""
    req = decoded.where(
        ~F.col("malformed")
        & (F.col("event") == REQUESTED)
        & (F.col("to_stage").isNull() | (F.col("to_stage") == "Staging"))
    )
    known = known_versions(versions).withColumn("known", F.lit(True))
    return req.join(known, VERSION_KEY, "left").select(
        "event_id", "event_time", *VERSION_KEY, F.coalesce("known", F.lit(False)).alias("known")
    )


def release_times(versions: DataFrame, runs: DataFrame, decoded: DataFrame) -> DataFrame:
    """When each version was trained, registered, requested, staged and in production, and its changes until then."""
    changed = Window.partitionBy(*VERSION_KEY).orderBy("changed_at", "cause_event_id").rowsBetween(Window.unboundedPreceding, -1)
    in_production = F.col("to_stage") == "Production"
    moves = (
        stage_changes(decoded, versions)
        .withColumn("released", F.coalesce(F.max(in_production).over(changed), F.lit(False)))
        .groupBy(*VERSION_KEY)
        .agg(
            F.min(F.when(F.col("to_stage") == "Staging", F.col("changed_at"))).alias("staging_at"),
            F.min(F.when(in_production, F.col("changed_at"))).alias("production_at"),
            F.count_if(~F.col("released")).alias("changes"),
        )
    )
    requests = (
        decoded.where(~F.col("malformed") & F.col("event").isin(REQUESTED, REJECTED))
        .groupBy(*VERSION_KEY)
        .agg(
            F.min(F.when(F.col("event") == REQUESTED, F.col("event_time"))).alias("requested_at"),
            F.count_if(F.col("event") == REJECTED).alias("rejections"),
        )
    )
    trained = runs.select("run_id", F.col("start_time").alias("trained_at")).dropDuplicates(["run_id"])
    hours = F.timestamp_diff("MICROSECOND", F.col("trained_at"), F.col("production_at")) / 3_600_000_000
    return (
        versions.dropDuplicates(VERSION_KEY)
        .join(trained, "run_id", "left")
        .join(moves, VERSION_KEY, "left")
        .join(requests, VERSION_KEY, "left")
        .select(
            *VERSION_KEY, "trained_at", F.col("created_at").alias("registered_at"), "requested_at", "staging_at", "production_at",
            *[F.coalesce(n, F.lit(0)).cast("long").alias(n) for n in ("changes", "rejections")],
            hours.alias("hours_to_production"),
        )
    )
