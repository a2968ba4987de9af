"""Plan shape: no Python in the core jobs, no whole-group windows on raw
rows, filters reach the scan."""

from msgpulse.plans import analytics, core, jobs


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_core_jobs_stay_in_the_jvm(spark, sf0001):
    for job in (core.dim_messages, core.daily_active_users, core.fact_statuses, core.content_occurrences):
        p = plan(job(spark, sf0001))
        assert "BatchEvalPython" not in p and "ArrowEvalPython" not in p and "FlatMapGroupsInPandas" not in p


def test_duplicate_flags_do_not_window_by_content_alone(spark, sf0001):
    p = plan(core.staging_messages(spark, sf0001))
    for line in p.splitlines():
        if "Window [" in line and "lag(" in line:
            assert "_os_bucket" in line


def test_latest_status_limits_before_the_shuffle(spark, sf0001):
    p = plan(core.latest_status(spark, sf0001))
    assert p.count("WindowGroupLimit") >= 2


def test_scan_reads_only_needed_columns(spark, sf0001):
    p = plan(core.latest_status_time(spark, sf0001))
    read = [line for line in p.splitlines() if "ReadSchema" in line]
    assert read and not any(c in line for line in read for c in ("number_id", "message_id", "updated_at"))


def test_chains_are_found_without_sorting_texts(spark, sf0001):
    p = plan(analytics.duplicate_chains(spark, sf0001))
    assert "hashpartitioning(text_key#" in p and "hashpartitioning(content#" not in p
    assert not any("SortAggregate(key=[content" in line for line in p.splitlines())


def test_repeats_are_found_without_grouping_by_texts(spark, sf0001):
    p = plan(core.staging_messages(spark, sf0001))
    assert "hashpartitioning(text_key#" in p and "hashpartitioning(content#" not in p


def test_restated_figures_shuffle_no_texts_and_flag_messages_once(spark, sf0001):
    p = plan(jobs.restated_figures(spark, sf0001))
    assert not any("hashpartitioning" in line and "content#" in line for line in p.splitlines())
    assert sum("Window [lag(inserted_at" in line for line in p.splitlines()) == 1
