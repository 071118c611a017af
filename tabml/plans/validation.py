"""Validation jobs: the five model checks, the promotion verdict, and the job that
validates the versions named by staging requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabml import schema as S
from tabml.operators import evaluation as EV
from tabml.operators import registry as RG
from tabml.operators import validation as VA
from tabml.plans import evaluation as EV_SQL
from tabml.plans import features as FP_SQL
from tabml.plans import registry as RG_SQL
from tabml.plans.features import feature_rows
from tabml.plans.registry import decoded_events, model_versions, training_runs
from tabml.session import read_table, store_dir
from tabml.sources.store import VersionedStore

VERSION = VA.VERSION


def _inputs(spark: SparkSession, root: str, versions: DataFrame | None = None):
    versions = versions if versions is not None else model_versions(spark, root)
    log = read_table(spark, root, "prediction_log").join(versions.select(*VERSION).distinct(), VERSION, "left_semi")
    return versions, log


def checks(spark: SparkSession, root: str, versions: DataFrame | None = None) -> dict[str, DataFrame]:
    """All five checks for the given versions (all registered versions by default)."""
    versions, log = _inputs(spark, root, versions)
    features = feature_rows(spark, root)
    runs = training_runs(spark, root)
    artifacts = read_table(spark, root, "run_artifacts")
    labelled = EV.distinct_predictions(log, EV.SCORED_COLUMNS).join(features.withColumn("label", F.col(S.LABEL)), S.KEY, "inner")
    return {
        "predicts": VA.check_predicts(versions, log),
        "signature": VA.check_signature(versions, S.FEATURE_COLUMNS, S.MODEL_INPUTS),
        "slices": VA.check_slices(versions, runs, labelled, S.FEATURE_COLUMNS),
        "documentation": VA.check_documentation(versions, artifacts),
    }


def check_predicts(spark: SparkSession, root: str) -> DataFrame:
    """predicts = 1 when a version's logged scoring succeeded on every row."""
    versions, log = _inputs(spark, root)
    return VA.check_predicts(versions, log)


def check_signature(spark: SparkSession, root: str) -> DataFrame:
    """has_signature and the signature's unknown and missing inputs per version."""
    return VA.check_signature(model_versions(spark, root), S.FEATURE_COLUMNS, S.MODEL_INPUTS)


def check_slices(spark: SparkSession, root: str) -> DataFrame:
    """pass, fail or none: does every slice named by the version's run beat 55% accuracy?"""
    return checks(spark, root)["slices"]


def check_documentation(spark: SparkSession, root: str) -> DataFrame:
    """has_description and has_artifacts per version."""
    return VA.check_documentation(model_versions(spark, root), read_table(spark, root, "run_artifacts"))


def promotion_verdict(spark: SparkSession, root: str) -> DataFrame:
    """approve or reject for every version, with the checks that failed."""
    c = checks(spark, root)
    return VA.verdict(c["predicts"], c["signature"], c["slices"], c["documentation"])


def validate_requests(spark: SparkSession, root: str, store_path: str) -> DataFrame:
    """Validate the versions named by not-yet-processed staging requests and record the outcome.

    Each run writes, as one committed version of the store: the decisions (one
    per trigger event, with a comment), the check tags of the validated
    versions, the processed event ids, so a rerun skips events already decided,
    and the malformed events not quarantined before. Without any staging request
    it returns no rows.
    """
    store = VersionedStore(spark, store_path)
    versions = model_versions(spark, root)
    decoded = decoded_events(spark, root)
    triggers = RG.validation_triggers(decoded, versions)
    done = store.read_all("events")
    fresh = triggers if done is None else triggers.join(done, "event_id", "left_anti")
    quarantined = RG.quarantine(decoded)
    seen_bad = store.read_all("quarantine")
    if seen_bad is not None:
        quarantined = quarantined.join(seen_bad.select("event_id"), "event_id", "left_anti")
    if fresh.isEmpty() and quarantined.isEmpty() and done is not None:
        return store.read_all("decisions")
    wanted = versions.join(fresh.where("known").select(*VERSION).distinct(), VERSION, "left_semi")
    c = checks(spark, root, wanted)
    verdicts = VA.verdict(c["predicts"], c["signature"], c["slices"], c["documentation"])
    decided = fresh.join(verdicts.select(*VERSION, "verdict", "failed_checks"), VERSION, "left").select(
        "event_id",
        *VERSION,
        F.when(~F.col("known"), F.lit("unknown_version")).otherwise(F.col("verdict")).alias("verdict"),
        F.when(~F.col("known"), F.lit("version is not registered"))
        .when(F.col("verdict") == "approve", F.lit("all checks passed"))
        .otherwise(F.concat(F.lit("failed checks: "), F.array_join("failed_checks", ", ")))
        .alias("comment"),
    )
    folder = store.next_version()
    decided.write.parquet(f"{folder}/decisions")
    VA.tag_rows(c["predicts"], c["signature"], c["slices"], c["documentation"]).write.parquet(f"{folder}/tags")
    fresh.select("event_id").write.parquet(f"{folder}/events")
    quarantined.write.parquet(f"{folder}/quarantine")
    store.commit(folder)
    return store.read_all("decisions")


def version_validation_job(spark: SparkSession, root: str) -> DataFrame:
    """Decide the staging requests that came since the last run, and return all decisions: the verdict, or unknown_version."""
    out = validate_requests(spark, root, store_dir(spark, "version_validation", root))
    return out.select("event_id", *VERSION, "verdict")


# Reference SQL (DuckDB dialect) stating what the validation queries return.

def _known_list(names: list[str]) -> str:
    return "[" + ", ".join(f"'{n.lower().replace('-', '_')}'" for n in names) + "]"


def _key(x: str) -> str:
    return f"lower(replace({x}, '-', '_'))"


PREDICTS_CTE = f"""
{EV_SQL.DISTINCT_LOG_CTE},
per as (select model_name, version, count(*) as scored_rows,
               count(*) filter (where predictions is null or (isnan(score) or (not isfinite(score) and not isinf(score)))) as failed_rows
        from log group by model_name, version),
predicts as (
  select v.model_name, v.version, coalesce(scored_rows, 0) as scored_rows, coalesce(failed_rows, 0) as failed_rows,
         cast(case when coalesce(scored_rows, 0) > 0 and coalesce(failed_rows, 0) = 0 then 1 else 0 end as integer) as predicts
  from (select distinct model_name, version from model_versions) v left join per using (model_name, version)
)"""

SIGNATURE_CTE = f"""
sig as (
  select model_name, version,
    coalesce(json_valid(signature) and json_type(signature) = 'OBJECT' and json_type(signature, '$.inputs') = 'ARRAY'
             and json_array_length(signature, '$.inputs') > 0, false) as has,
    json_extract_string(signature, '$.inputs[*].name') as names
  from model_versions
),
signature as (
  select model_name, version, cast(case when has then 1 else 0 end as integer) as has_signature,
    case when has then list_sort(list_distinct(list_filter(names, lambda n: not list_contains({_known_list(S.FEATURE_COLUMNS)}, {_key('n')}))))
         else []::varchar[] end as unknown_inputs,
    case when has then list_sort(list_filter({"[" + ", ".join(f"'{m}'" for m in S.MODEL_INPUTS) + "]"},
                                             lambda m: not list_contains(list_transform(names, lambda n: {_key('n')}), {_key('m')})))
         else []::varchar[] end as missing_inputs
  from sig
)"""

_FEATURE_MAP = (
    "map(" + _known_list(S.FEATURE_COLUMNS) + ", ["
    + ", ".join(f"cast({c} as varchar)" for c in S.FEATURE_COLUMNS)
    + "])"
)

SLICES_CTE = f"""
spec as (
  select v.model_name, v.version, r.tags['demographic_vars'] as tag,
         coalesce(list_filter(list_transform(string_split(r.tags['demographic_vars'], ','), lambda s: trim(s)), lambda s: s <> ''), []::varchar[]) as slice_cols
  from model_versions v left join training_runs r on r.run_id = v.run_id
),
spec_ok as (
  select *, coalesce(tag is not null and len(slice_cols) > 0
                     and list_bool_and(list_transform(slice_cols, lambda c: list_contains({_known_list(S.FEATURE_COLUMNS)}, {_key('c')}))), false) as valid
  from spec
),
keyed as (
  select l.model_name, l.version,
         list_transform(s.slice_cols, lambda c: {_FEATURE_MAP}[{_key('c')}]) as slice_key,
         coalesce(l.predictions = f.churn, false) as ok
  from log l join features f using (customerID) join spec_ok s on s.model_name = l.model_name and s.version = l.version
  where s.valid
),
per_slice as (select model_name, version, slice_key, count(*) filter (where ok) / count(*) as pct
              from keyed group by all),
per_version as (select model_name, version, count(*) as n, min(pct) as min_pct, bool_and(pct > {VA.SLICE_THRESHOLD}) as all_pass
                from per_slice group by all),
slices as (
  select s.model_name, s.version, s.slice_cols,
         case when s.valid and p.n is not null then p.n end as slices,
         case when s.valid and p.n is not null then p.min_pct end as min_pct_acc,
         case when not (s.valid and p.n is not null) then 'none' when p.all_pass then 'pass' else 'fail' end as demo_test
  from spec_ok s left join per_version p using (model_name, version)
)"""

DOCUMENTATION_CTE = f"""
documentation as (
  select v.model_name, v.version,
    cast(case when coalesce(length(v.description), 0) > {VA.DESCRIPTION_MIN} then 1 else 0 end as integer) as has_description,
    cast(case when exists (select 1 from run_artifacts a where a.run_id = v.run_id and not starts_with(a.path, 'model/'))
         then 1 else 0 end as integer) as has_artifacts
  from model_versions v
)"""

CHECK_PREDICTS_SQL = f"with {PREDICTS_CTE} select * from predicts"
CHECK_SIGNATURE_SQL = f"with {SIGNATURE_CTE} select * from signature"
CHECK_SLICES_SQL = f"with {FP_SQL.FEATURES_CTE}, {EV_SQL.DISTINCT_LOG_CTE}, {SLICES_CTE} select * from slices"
CHECK_DOCUMENTATION_SQL = f"with {DOCUMENTATION_CTE} select * from documentation"

VERDICT_CTE = f"""
{FP_SQL.FEATURES_CTE}, {PREDICTS_CTE}, {SIGNATURE_CTE}, {SLICES_CTE}, {DOCUMENTATION_CTE},
verdicts as (
  select p.model_name, p.version, p.predicts, g.has_signature, d.has_description, d.has_artifacts, s.demo_test,
    list_filter([case when s.demo_test = 'fail' then 'demo_test' end,
                 case when d.has_artifacts = 0 then 'has_artifacts' end,
                 case when d.has_description = 0 then 'has_description' end,
                 case when g.has_signature = 0 then 'has_signature' end,
                 case when p.predicts = 0 then 'predicts' end], lambda x: x is not null) as failed_checks
  from predicts p join signature g using (model_name, version) join documentation d using (model_name, version)
       join slices s using (model_name, version)
)"""

PROMOTION_VERDICT_SQL = f"""
with {VERDICT_CTE}
select *, case when len(failed_checks) > 0 then 'reject' else 'approve' end as verdict from verdicts
"""

VERSION_VALIDATION_JOB_SQL = f"""
with {VERDICT_CTE}, {RG_SQL.DECODED_CTE},
triggers as (
  select d.event_id, d.model_name, d.version,
         exists (select 1 from model_versions v where v.model_name = d.model_name and v.version = d.version) as known
  from decoded d
  where not d.malformed and d.event = 'TRANSITION_REQUEST_CREATED' and (d.to_stage is null or d.to_stage = 'Staging')
)
select t.event_id, t.model_name, t.version,
       case when not t.known then 'unknown_version' when len(v.failed_checks) > 0 then 'reject' else 'approve' end as verdict
from triggers t left join verdicts v using (model_name, version)
"""
