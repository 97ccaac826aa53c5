"""Physical plans: what runs where, and what is read."""

from __future__ import annotations

from fallwatch.plans import assessments, enrichment, profiles, risk
from fallwatch.sources import tables


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_decoding_is_map_only_and_jvm_only(spark, tiny_dir):
    for df in (risk.score_rows(tables.risk_topic(spark, tiny_dir)),
               profiles.birth_years(tables.change_feed(spark, tiny_dir))):
        p = plan(df)
        assert "Exchange" not in p
        assert "PythonUDF" not in p and "EvalPython" not in p


def test_scan_reads_only_needed_columns(spark, tiny_dir):
    p = plan(risk.score_rows(tables.risk_topic(spark, tiny_dir)))
    assert "ReadSchema: struct<value:binary>" in p


def test_no_python_in_any_batch_job(spark, tiny_dir):
    for df in (enrichment.enriched_risk(spark, tiny_dir),
               assessments.token_assessments(spark, tiny_dir),
               assessments.tap_sessions(spark, tiny_dir)):
        p = plan(df)
        assert "EvalPython" not in p and "FlatMapGroupsInPandas" not in p


def test_no_window_spans_a_whole_token_or_customer(spark, tiny_dir):
    """Windows are per (key, time bucket), over per-bucket summaries, or top-1 per step."""
    import re
    for df in (assessments.token_assessments(spark, tiny_dir),
               assessments.step_interval_stats(spark, tiny_dir),
               assessments.completed_assessments(spark, tiny_dir),
               assessments.tap_sessions(spark, tiny_dir)):
        specs = re.findall(r"windowspecdefinition\(([^)]*?)specifiedwindowframe", plan(df))
        assert specs
        for spec in specs:
            assert "_ord_bucket" in spec or spec.startswith("step_id") or limited(df), spec


def limited(df) -> bool:
    """A window used only for a top-k, limited inside each task before the shuffle."""
    p = plan(df)
    return "WindowGroupLimit" in p and p.count("Partial") > 0


def test_birth_year_summary_counts_every_pair(spark):
    scores = spark.createDataFrame(
        [("a", 1.0), ("a", 4.0), ("a", None), ("b", None), ("c", 9.0), (None, 5.0)], "customer string, score float")
    years = spark.createDataFrame(
        [("a", "1950"), ("a", "1950"), ("a", ""), ("b", "1951"), ("d", "1952")], "email string, birthYear string")
    got = {tuple(r) for r in enrichment.pair_summary_by_birth_year(scores, years).collect()}
    assert got == {("1950", 6, 4, 1.0, 2.5, 4.0), ("", 3, 2, 1.0, 2.5, 4.0), ("1951", 1, 0, None, None, None)}


def before_shuffle(df) -> str:
    """What the plan does to scanned rows before they are first shuffled."""
    steps = []
    for line in reversed(plan(df).splitlines()):
        if "Exchange" in line:
            return "\n".join(steps)
        steps.append(line)
    raise AssertionError("no shuffle")


def test_distinct_steps_are_not_grouped_before_the_shuffle(spark, tiny_dir):
    found = before_shuffle(assessments.distinct_token_steps(tables.step_taps(spark, tiny_dir)))
    assert "FileScan" in found and "Aggregate" not in found and "Sort" not in found


def test_copies_of_a_step_are_not_sorted_before_the_shuffle(spark, tiny_dir):
    found = before_shuffle(assessments.one_copy_per_step(tables.step_taps(spark, tiny_dir)))
    assert "FileScan" in found and "Sort" not in found
