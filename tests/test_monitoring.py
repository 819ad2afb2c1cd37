"""Alert rules at their boundaries, on run reports built here (values invented for the test)."""

from __future__ import annotations

import pytest

from listwarden.operators import monitoring as MON
from listwarden.schemas import RUN_REPORT


def _src(status="OK", transform="OK", records=None, staged=None, errors_q=None):
    return {"status": status, "transform_status": transform, "records_out": records, "staging_records": staged,
            "quality_issue_count": None, "quality_error_count": errors_q, "quality_warn_count": None,
            "avg_match_score": None, "match_rate": None, "matches_count": None}


def _report(run, started, finished, by_source, status="SUCCESS", durations=None):
    return (run, "test", started, finished, status, durations, by_source, None, None)


@pytest.fixture(scope="module")
def reports(spark):
    rows = [
        _report("a", "2026-01-01T00:00:00Z", "2026-01-01T00:00:00Z", {"UN": _src(records="100"), "EU": _src(records="100"),
                                                                     "S1": _src(records="0")}),
        _report("b", "2026-01-03T00:00:00Z", "2026-01-03T00:00:00Z", {"UN": _src(records="160"), "EU": _src(records="159")},
                durations={"extract_un": 60.0, "transform_un": 60.0}),
        _report("c", "2026-01-05T00:00:01Z", None, {"UN": _src(records="40"), "EU": _src(records="50", staged="0")},
                durations={"merge": 120.01}),
        _report("d", "2026-01-06T00:00:00", None, {"S1": _src(records="50", errors_q="3"), "EU": _src(records=None)},
                status="FAILED"),
    ]
    return spark.createDataFrame(rows, RUN_REPORT)


def _keys(df):
    return {(r.run_id, r.source_key) for r in df.collect()}


def test_duration_limit_is_exclusive(reports):
    assert _keys(MON.alert_duration_spike(reports)) == {("c", None)}


def test_volume_spike_boundaries(reports):
    got = {(r.run_id, r.source_key): r.value for r in MON.alert_volume_spike(reports).collect()}
    # b: UN 100 -> 160 fires (exactly 60 percent), EU 100 -> 159 stays quiet.
    # c: UN 160 -> 40 and EU 159 -> 50 fire; S1 of d had prev 0 and stays quiet.
    assert got == {("b", "UN"): "0.6", ("c", "UN"): "0.75", ("c", "EU"): "0.6855"}


def test_stale_boundaries(reports):
    got = _keys(MON.alert_source_stale(reports))
    # UN last succeeded in b (finished 2026-01-03); c starts 48 h and 1 s later.
    assert ("c", "UN") in got and ("b", "UN") not in got
    # S1 of d: its only earlier load (a) is the same 5 days earlier, so it fires; sources that never succeeded do not.
    assert ("d", "S1") in got


def test_zero_records_null_is_not_zero(reports):
    assert _keys(MON.alert_zero_records(reports)) == {("a", "S1"), ("c", "EU")}


def test_quality_errors_and_run_not_clean(reports):
    assert _keys(MON.alert_quality_errors(reports)) == {("d", "S1")}
    assert _keys(MON.alert_run_not_clean(reports)) == {("d", None)}


def test_alert_ids_are_stable(reports):
    first = {r.alert_id for r in MON.monitor_alerts(reports).collect()}
    second = {r.alert_id for r in MON.monitor_alerts(reports).collect()}
    assert first == second and all(len(a) == 12 for a in first)


def test_alert_feed_numbers_days_in_parallel(reports):
    feed = MON.alert_feed(reports)
    rows = sorted(feed.collect(), key=lambda r: r["seq"])
    assert [r["seq"] for r in rows] == list(range(1, MON.monitor_alerts(reports).count() + 1))
    keys = [(r["created_at"] is not None, r["created_at"], r["run_id"], r["alert_type"], r["source_key"] or "") for r in rows]
    assert keys == sorted(keys)
    plan = feed._jdf.queryExecution().optimizedPlan().toString()
    numbered = [line for line in plan.splitlines() if "Window [row_number()" in line]
    assert numbered and all("_day" in line for line in numbered)
