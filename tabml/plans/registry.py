"""Registry jobs: decoded events, quarantine, stages, pending requests, triggers, trials and lineage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabml.operators import registry as RG
from tabml.operators import runs as RU
from tabml.session import read_table


def decoded_events(spark: SparkSession, root: str) -> DataFrame:
    return RG.decode(read_table(spark, root, "registry_events"))


def model_versions(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "model_versions")


def training_runs(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "training_runs")


def decode_events(spark: SparkSession, root: str) -> DataFrame:
    """Typed registry events, one per event_id from its earliest delivery, malformed ones flagged."""
    return decoded_events(spark, root).select(*RG.DECODED_COLUMNS)


def event_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Malformed registry events with the reason, for repair or replay."""
    return RG.quarantine(decoded_events(spark, root))


def validation_triggers(spark: SparkSession, root: str) -> DataFrame:
    """Transition requests that start a validation run."""
    return RG.validation_triggers(decoded_events(spark, root), model_versions(spark, root))


def current_stage(spark: SparkSession, root: str) -> DataFrame:
    """Current registry stage of every model version."""
    return RG.current_stage(decoded_events(spark, root), model_versions(spark, root))


def stage_history(spark: SparkSession, root: str) -> DataFrame:
    """Every stage change of every version, archivings included."""
    return RG.stage_changes(decoded_events(spark, root), model_versions(spark, root))


def release_lead_times(spark: SparkSession, root: str) -> DataFrame:
    """How long each version took from training to Staging and Production, to track the release service level."""
    return RG.release_times(model_versions(spark, root), training_runs(spark, root), decoded_events(spark, root))


def stage_holders(spark: SparkSession, root: str) -> DataFrame:
    """Versions currently in Staging and Production per model."""
    return RG.stage_holders(current_stage(spark, root))


def resolve_stage_model(spark: SparkSession, root: str) -> DataFrame:
    """The version a stage-addressed model reference resolves to."""
    return RG.resolve_stage(current_stage(spark, root))


def pending_transition_requests(spark: SparkSession, root: str) -> DataFrame:
    """Transition requests neither carried out nor rejected by a later event."""
    return RG.pending_requests(decoded_events(spark, root))


def version_lineage(spark: SparkSession, root: str) -> DataFrame:
    """Each version traced to its run, experiment, feature table and slice columns."""
    return RU.lineage(model_versions(spark, root), training_runs(spark, root))


def best_trial(spark: SparkSession, root: str) -> DataFrame:
    """Each experiment's best finished trial by validation F1."""
    return RU.best_trial(training_runs(spark, root))


def trial_leaderboard(spark: SparkSession, root: str) -> DataFrame:
    """Finished trials ranked within their experiment by validation F1."""
    return RU.leaderboard(training_runs(spark, root))


def experiment_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per experiment: trial counts by status, best validation F1 and time span."""
    return RU.experiment_summary(training_runs(spark, root))


# Reference SQL (DuckDB dialect) stating what the registry and trial queries return.

_WHOLE = "[+-]?[0-9]+"


def _field(name: str) -> str:
    return f"json_extract_string(payload, '$.{name}')"


DECODED_CTE = f"""
first as (select event_id, received_at, payload from (
  select *, row_number() over (partition by event_id order by received_at) as rn from registry_events) where rn = 1),
parsed as (
  select *, coalesce(json_valid(payload) and json_type(payload) = 'OBJECT', false) as is_obj from first
),
checked as (
  select *,
    case when not is_obj then 'not_json'
         when {_field('event')} is null or {_field('model_name')} is null or {_field('version')} is null
              or {_field('event_timestamp')} is null then 'missing_field'
         when not (regexp_full_match(trim({_field('version')}), '{_WHOLE}')
                   and try_cast(trim({_field('version')}) as integer) is not null) then 'bad_version'
    end as reason
  from parsed
),
decoded as (
  select event_id, received_at,
    case when reason is null then {_field('event')} end as event,
    case when reason is null then {_field('model_name')} end as model_name,
    case when reason is null then try_cast(trim({_field('version')}) as integer) end as version,
    case when reason is null then {_field('to_stage')} end as to_stage,
    case when reason is null then {_field('from_stage')} end as from_stage,
    case when reason is null then (case lower(trim({_field('archive_existing_versions')}))
        when 'true' then true when 'false' then false end) end as archive,
    case when reason is null then epoch_ms(try_cast(trim({_field('event_timestamp')}) as bigint)) end as event_time,
    reason is not null as malformed,
    payload, reason
  from checked
)"""

DECODE_EVENTS_SQL = f"""
with {DECODED_CTE}
select event_id, received_at, event, model_name, version, to_stage, from_stage, archive, event_time, malformed
from decoded
"""

EVENT_QUARANTINE_SQL = f"""
with {DECODED_CTE}
select event_id, received_at, payload, reason from decoded where malformed
"""

VALIDATION_TRIGGERS_SQL = f"""
with {DECODED_CTE}
select d.event_id, d.event_time, d.model_name, d.version,
       exists (select 1 from model_versions v where v.model_name = d.model_name and v.version = d.version) as known
from decoded d
where not d.malformed and d.event = 'TRANSITION_REQUEST_CREATED' and (d.to_stage is null or d.to_stage = 'Staging')
"""

PENDING_TRANSITION_REQUESTS_SQL = f"""
with {DECODED_CTE},
good as (select * from decoded where not malformed)
select r.event_id, r.model_name, r.version, r.to_stage, r.event_time as requested_at
from good r
where r.event = 'TRANSITION_REQUEST_CREATED'
  and not exists (
    select 1 from good c
    where c.event in ('MODEL_VERSION_TRANSITIONED_STAGE', 'TRANSITION_REQUEST_REJECTED')
      and c.model_name = r.model_name and c.version = r.version and c.to_stage is not distinct from r.to_stage
      and (c.event_time > r.event_time or (c.event_time = r.event_time and c.event_id > r.event_id))
  )
"""

VERSION_LINEAGE_SQL = """
select v.model_name, v.version, v.run_id, r.run_id is not null as run_found, r.experiment_id, r.model_type, r.status,
  r.tags['db_table'] as db_table, r.tags['demographic_vars'] as demographic_vars,
  lower(trim(r.tags['db_table'])) as table_name,
  coalesce(v.run_id is not null and v.source = 'runs:/' || v.run_id || '/model', false) as source_matches
from model_versions v left join training_runs r on r.run_id = v.run_id
"""

COUNTED_CTE = """
counted as (
  select *, metrics['val_f1_score'] as val_f1_score from training_runs
  where status = 'FINISHED' and metrics['val_f1_score'] is not null and not (isnan(metrics['val_f1_score']) or (not isfinite(metrics['val_f1_score']) and not isinf(metrics['val_f1_score'])))
)"""

BEST_TRIAL_SQL = f"""
with {COUNTED_CTE}
select experiment_id, run_id, model_type, val_f1_score, trials from (
  select *, row_number() over (partition by experiment_id order by val_f1_score desc, run_id asc) as rn,
         count(*) over (partition by experiment_id) as trials
  from counted
) where rn = 1
"""

TRIAL_LEADERBOARD_SQL = f"""
with {COUNTED_CTE}
select experiment_id, run_id, model_type, val_f1_score,
       cast(rank() over (partition by experiment_id order by val_f1_score desc) as integer) as rank
from counted
"""

EXPERIMENT_SUMMARY_SQL = """
select experiment_id, count(*) as runs,
  count(*) filter (where status = 'FINISHED') as finished,
  count(*) filter (where status = 'FAILED') as failed,
  count(*) filter (where status = 'RUNNING') as running,
  max(metrics['val_f1_score']) filter (where status = 'FINISHED' and metrics['val_f1_score'] is not null
                                         and not (isnan(metrics['val_f1_score']) or (not isfinite(metrics['val_f1_score']) and not isinf(metrics['val_f1_score'])))) as best_val_f1,
  min(start_time) as first_start, max(end_time) as last_end
from training_runs group by experiment_id
"""
