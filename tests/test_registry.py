"""Stage derivation against a direct, event-by-event simulation of the registry rules."""

import datetime as dt
import json
import random

import pytest

from tabml.operators import registry as RG
from tabml.session import read_table

ARCHIVING = ("Staging", "Production")


def simulate(decoded_rows, version_rows):
    """Apply transitions one by one in (event_time, event_id) order."""
    stage = {(v.model_name, v.version): "None" for v in version_rows}
    since = {k: None for k in stage}
    history = []
    events = sorted(
        (e for e in decoded_rows if not e.malformed and e.event == RG.TRANSITIONED and e.to_stage is not None
         and (e.model_name, e.version) in stage),
        key=lambda e: (e.event_time, e.event_id),
    )
    for e in events:
        key = (e.model_name, e.version)
        if stage[key] != e.to_stage:
            history.append((e.model_name, e.version, stage[key], e.to_stage, e.event_time, e.event_id))
            stage[key], since[key] = e.to_stage, e.event_time
        if e.to_stage in ARCHIVING and e.archive:
            for other in stage:
                if other[0] == e.model_name and other != key and stage[other] == e.to_stage:
                    history.append((other[0], other[1], stage[other], "Archived", e.event_time, e.event_id))
                    stage[other], since[other] = "Archived", e.event_time
    current = {k: (stage[k], since[k]) for k in stage}
    return current, sorted(history, key=repr)


def check(spark, events_df, versions_df):
    decoded = RG.decode(events_df)
    d_rows, v_rows = decoded.collect(), versions_df.collect()
    want_current, want_history = simulate(d_rows, v_rows)
    got_current = {(r.model_name, r.version): (r.stage, r.stage_since) for r in RG.current_stage(decoded, versions_df).collect()}
    got_history = sorted((tuple(r) for r in RG.stage_changes(decoded, versions_df).collect()), key=repr)
    assert got_current == want_current
    assert got_history == want_history


@pytest.mark.parametrize("which", ["sf001", "sf01", "odd"])
def test_matches_simulation_on_tables(spark, request, which):
    root = request.getfixturevalue(which)
    check(spark, read_table(spark, root, "registry_events"), read_table(spark, root, "model_versions"))


def _event(eid, minute, name, event, version, to_stage=None, archive=None):
    # Made-up webhook payloads for the test.
    body = {"event": event, "event_timestamp": 1_700_000_000_000 + minute * 60_000, "model_name": name, "version": str(version)}
    if to_stage:
        body["to_stage"] = to_stage
    if archive is not None:
        body["archive_existing_versions"] = "true" if archive else "false"
    return (eid, dt.datetime(2024, 1, 1) + dt.timedelta(minutes=minute), "webhook", json.dumps(body))


def test_archiving_and_rejection(spark):
    events = [
        _event(1, 1, "m", RG.TRANSITIONED, 1, "Staging", False),
        _event(2, 2, "m", RG.REQUESTED, 2, "Staging"),
        _event(3, 3, "m", RG.TRANSITIONED, 2, "Staging", True),
        _event(4, 4, "m", RG.REQUESTED, 3, "Staging"),
        _event(5, 5, "m", RG.REJECTED, 3, "Staging"),
        # Delivered late: it happened before event 3, so version 1 still gets archived.
        _event(6, 2, "m", RG.TRANSITIONED, 1, "Staging", False),
        (7, dt.datetime(2024, 1, 2), "webhook", "<html>502</html>"),
        _event(8, 9, "m", RG.TRANSITIONED, 9, "Production", True),
    ]
    ev = spark.createDataFrame(events, "event_id long, received_at timestamp_ntz, source string, payload string")
    versions = spark.createDataFrame([("m", 1), ("m", 2), ("m", 3)], "model_name string, version int")
    got = {r.version: r.stage for r in RG.current_stage(RG.decode(ev), versions).collect()}
    assert got == {1: "Archived", 2: "Staging", 3: "None"}
    check(spark, ev, versions)
    q = RG.quarantine(RG.decode(ev)).collect()
    assert [(r.event_id, r.reason) for r in q] == [(7, "not_json")]


def test_a_busy_model_is_spread_over_its_days(spark):
    rng = random.Random(5)
    # Some events share a time, and days without any event lie between others.
    events = [
        _event(n, rng.choice([0, 3, 4, 9]) * 1440 + rng.randrange(0, 1440, 20), "busy", RG.TRANSITIONED, rng.randrange(12),
               rng.choice(["Staging", "Production", "Archived"]), rng.random() < 0.3)
        for n in range(400)
    ]
    ev = spark.createDataFrame(events, "event_id long, received_at timestamp_ntz, source string, payload string")
    versions = spark.createDataFrame([("busy", v) for v in range(12)], "model_name string, version int")
    check(spark, ev, versions)
    plan = RG.stage_changes(RG.decode(ev), versions)._jdf.queryExecution().optimizedPlan().toString()
    windows = [line for line in plan.splitlines() if "Window [" in line and "event_time" in line]
    assert windows and all("version#" in w.rsplit("], [", 2)[1] or "day#" in w.rsplit("], [", 2)[1] for w in windows)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_release_times_follow_from_the_changes(spark, request, which):
    root = request.getfixturevalue(which)
    versions = read_table(spark, root, "model_versions")
    decoded = RG.decode(read_table(spark, root, "registry_events"))
    runs = {r.run_id: r.start_time for r in read_table(spark, root, "training_runs").collect()}
    changes, events = RG.stage_changes(decoded, versions).collect(), [e for e in decoded.collect() if not e.malformed]
    registered = {(v.model_name, v.version): v for v in versions.collect()}
    got = RG.release_times(versions, read_table(spark, root, "training_runs"), decoded).collect()
    assert {(r.model_name, r.version) for r in got} == registered.keys() and len(got) == len(registered)
    for r in got:
        key = (r.model_name, r.version)
        mine = sorted((c for c in changes if (c.model_name, c.version) == key), key=lambda c: (c.changed_at, c.cause_event_id))
        stages = [c.to_stage for c in mine]
        first = {s: mine[stages.index(s)].changed_at if s in stages else None for s in ARCHIVING}
        own = [e for e in events if (e.model_name, e.version) == key]
        trained = runs.get(registered[key].run_id)
        assert (r.trained_at, r.staging_at, r.production_at) == (trained, first["Staging"], first["Production"])
        assert r.requested_at == min((e.event_time for e in own if e.event == RG.REQUESTED), default=None)
        assert r.rejections == sum(e.event == RG.REJECTED for e in own)
        assert r.changes == (stages.index("Production") + 1 if "Production" in stages else len(stages))
        if trained and r.production_at:
            assert r.hours_to_production == pytest.approx((r.production_at - trained).total_seconds() / 3600)
