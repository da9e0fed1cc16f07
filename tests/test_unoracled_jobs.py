"""Jobs whose output has no exact reference SQL, checked against brute force."""

from __future__ import annotations

import datetime
import hashlib

import pyarrow.parquet as pq

from clickrank.plans import keyed_jobs, log_reports, rerank


def _log(small_dir):
    return pq.read_table(f"{small_dir}/user_action.parquet").to_pylist()


def test_duration_quantiles_within_rank_error(spark, small_dir):
    by_day: dict = {}
    for r in _log(small_dir):
        d = r["play_duration"]
        if d is not None and d >= 0:
            day = r["action_time"].astimezone(datetime.timezone.utc).date()
            by_day.setdefault(day, []).append(d)
    got = {r.day: r for r in log_reports.approx_duration_quantiles(spark, small_dir).collect()}
    assert set(got) == set(by_day)
    for day, values in by_day.items():
        n = len(values)
        assert got[day].rows == n
        for q, v in ((0.5, got[day].p50), (0.9, got[day].p90), (0.99, got[day].p99)):
            assert v in values
            assert sum(1 for x in values if x <= v) / n >= q - 0.01
            assert sum(1 for x in values if x < v) / n <= q + 0.01


def test_lookup_matches_brute_force(spark, small_dir):
    profiles = {r["row_key"]: r for r in pq.read_table(f"{small_dir}/user_profile.parquet").to_pylist()}
    keys = {str(r["member_id"]) for r in _log(small_dir) if r["member_id"] is not None}
    got = {r.row_key: r.cells for r in keyed_jobs.lookup_profiles_by_key(spark, small_dir).collect()}
    assert set(got) == keys
    for k in keys:
        row = profiles.get(k)
        expected = {} if row is None else {c: v for c, v in row.items() if c != "row_key" and v is not None}
        assert got[k] == expected


def test_salted_pairs_keys_and_rerun(spark, small_dir):
    first = {r.row_key: (r.uid, r.itemid) for r in rerank.store_scored_pairs_salted(spark, small_dir).collect()}
    second = {r.row_key: (r.uid, r.itemid) for r in rerank.store_scored_pairs_salted(spark, small_dir).collect()}
    assert first == second
    pairs = {(r.uid, r.itemid) for r in rerank.build_candidate_features(spark, small_dir).select("uid", "itemid").collect()}
    assert set(first.values()) == pairs and len(first) == len(pairs)
    for key, (uid, itemid) in first.items():
        assert key == hashlib.md5(f"1600000000000:{uid}:{itemid}".encode()).hexdigest()


def test_train_click_model_rows(spark, small_dir):
    rows = {r.feature: r for r in rerank.train_click_model(spark, small_dir).collect()}
    assert len(rows) == 19 and rows["intercept"].direction is None
    norm = sum(r.direction**2 for f, r in rows.items() if f != "intercept")
    assert abs(norm - 1.0) < 1e-9
