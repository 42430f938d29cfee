"""The physical plans that make the jobs scale: broadcasts, pushdown, pruning, no Python."""

from flowkit.plans import fee_jobs, score_jobs, text_jobs


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_master_data_is_broadcast(spark, small_dir):
    assert "BroadcastHashJoin" in plan(fee_jobs.fee_hospital_pairs(spark, small_dir))
    assert "BroadcastHashJoin" in plan(fee_jobs.fee_lookup_latest_hospital(spark, small_dir))
    assert "BroadcastHashJoin" in plan(fee_jobs.fees_enriched_by_sql(spark, small_dir))


def test_filter_reaches_both_scans(spark, small_dir):
    import re
    p = plan(fee_jobs.fees_of_one_hospital(spark, small_dir))
    pushed = re.findall(r"PushedFilters: \[([^\]]*)\]", p)
    assert len(pushed) == 2 and all("EqualTo(hospitalno,H330100)" in f for f in pushed)


def test_scans_read_only_needed_columns(spark, small_dir):
    p = plan(score_jobs.total_score_per_subject(spark, small_dir))
    assert "ReadSchema: struct<subject:string,score:int>" in p


def test_builtin_jobs_have_no_python_nodes(spark, small_dir):
    for df in (text_jobs.word_counts(spark, small_dir), score_jobs.scores_listed_per_student(spark, small_dir),
               fee_jobs.daily_fees_by_city_level(spark, small_dir)):
        assert "Python" not in plan(df)


def test_partial_aggregation_before_the_shuffle(spark, small_dir):
    p = plan(text_jobs.word_counts(spark, small_dir))
    assert p.count("HashAggregate") >= 2 and "partial_count" in p
