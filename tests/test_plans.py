"""Physical plans: no Python UDFs or cartesian joins; filters and columns reach the scan."""

from __future__ import annotations

import pytest

from clickrank.plans import keyed_jobs, list_reports, log_reports, rerank, stages

BAD_OPERATORS = ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"]


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "job",
    [
        rerank.label_plays,
        rerank.build_training_set,
        rerank.build_candidate_features,
        rerank.inspect_candidate_features,
        stages.collect_item_lists,
        log_reports.validate_action_log,
        log_reports.unknown_asset_report,
        list_reports.candidate_coverage,
        list_reports.recall_overlap_with_history,
        keyed_jobs.lookup_profiles_by_key,
    ],
    ids=lambda f: f.__name__,
)
def test_no_python_or_cartesian_operators(spark, small_dir, job):
    plan = plan_of(job(spark, small_dir))
    for bad in BAD_OPERATORS:
        assert bad not in plan


def test_member_filter_reaches_scan(spark, small_dir):
    plan = plan_of(rerank.label_plays(spark, small_dir))
    scan = next(line for line in plan.splitlines() if "user_action.parquet" in line)
    assert "IsNotNull(member_id)" in scan and "Not(EqualTo(member_id,-1))" in scan
    assert "ingest_time" not in scan and "action_time" not in scan


def test_key_range_bounds_reach_scan(spark, small_dir):
    plan = plan_of(keyed_jobs.scan_key_range(spark, small_dir, start="10", end="20"))
    scan = next(line for line in plan.splitlines() if "user_profile.parquet" in line)
    assert "GreaterThanOrEqual(row_key,10)" in scan and "LessThan(row_key,20)" in scan
    assert "ageRegistered" not in scan


def test_top_k_trims_before_shuffle(spark, small_dir):
    plan = plan_of(rerank.top_k_per_user(spark, small_dir))
    assert plan.count("WindowGroupLimit") >= 2


def test_publish_merge_reuses_list_partitioning(spark, small_dir):
    from clickrank.operators import model as mdl
    from clickrank.operators import ranking, sinks
    from clickrank.plans.inputs import JobInputs

    inp = JobInputs(spark, small_dir)
    model = mdl.train_click_model(inp.training())
    lists = ranking.ordered_item_lists(mdl.score_pairs(inp.candidates(), model, keep_margin=True), hot=[])
    merged = sinks.merge_cells(inp.table("recall_result"), sinks.list_cells(lists, "after_lr"), update_unique=True)
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = plan_of(merged)
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    # One exchange for the per-member aggregate, one for the published table, one
    # round-robin spread of the list table; the join adds none.
    assert plan.count("Exchange hashpartitioning") == 2
