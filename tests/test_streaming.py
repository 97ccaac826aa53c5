"""Streaming jobs: restarts, late profiles, idempotent merges.

Topics are folders of parquet files; each test adds files between runs of an
``availableNow`` query on one checkpoint, as new data would arrive.  All
customers and messages are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from fallwatch import schemas
from fallwatch.plans import enrichment, profiles, risk, scores
from fallwatch.sources.topics import read_topic_stream
from fallwatch.streaming import jobs, keyed
from fallwatch.streaming.keyed import merge_keyed, read_keyed
from fallwatch.streaming.runner import await_all
from tests.helpers import T0, change_value, messages, profile


def _score(email, score):
    return f'{{"customer":"{email}","score":{score},"riskDate":"2026-01-05T10:00:00.000Z"}}'


def _stream(spark, folder):
    return spark.readStream.schema(schemas.TOPIC_MESSAGE).parquet(folder)


def test_publish_survives_restart_and_joins_late_profiles(spark):
    root = tempfile.mkdtemp(prefix="publish-")
    risk_dir, change_dir = f"{root}/risk", f"{root}/changes"
    ckpt, out = f"{root}/ckpt", f"{root}/out"
    # batch 1: two scores, only one profile; batch 2: the late profile and one more score
    messages(spark, [_score("a@x.test", 1.0), _score("b@x.test", 2.5)]).write.parquet(risk_dir)
    messages(spark, [change_value([profile(email="a@x.test")])]).write.parquet(change_dir)
    await_all(jobs.start_publish(_stream(spark, risk_dir), _stream(spark, change_dir), ckpt,
                                 output=out))
    assert spark.read.parquet(out).count() == 1
    messages(spark, [_score("b@x.test", -3.0)], first_offset=2).write.mode("append").parquet(risk_dir)
    messages(spark, [change_value([profile(email="b@x.test", birthday="1950-01-01")])],
             first_offset=1).write.mode("append").parquet(change_dir)
    await_all(jobs.start_publish(_stream(spark, risk_dir), _stream(spark, change_dir), ckpt,
                                 output=out))
    got = sorted(r.value for r in spark.read.parquet(out).collect())
    batch = enrichment.to_messages(enrichment.enrich(
        risk.score_rows(spark.read.parquet(risk_dir)),
        profiles.birth_years(spark.read.parquet(change_dir))))
    assert got == sorted(r.value for r in batch.collect())
    assert len(got) == 3


def test_stream_equals_batch_on_real_tables(spark, tiny_dir):
    got = jobs.run_enriched_risk_publish(spark, tiny_dir)
    from fallwatch.sources import tables
    want = enrichment.to_messages(enrichment.enrich(
        risk.score_rows(tables.risk_topic(spark, tiny_dir)),
        profiles.birth_years(tables.change_feed(spark, tiny_dir))))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_merge_keyed_is_idempotent_and_respects_order(spark):
    path = tempfile.mkdtemp(prefix="merge-") + "/t"
    t = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
    first = spark.createDataFrame([("a", t, 1.0), ("b", t, 2.0)], "k string, ts timestamp, v double")
    older = spark.createDataFrame([("a", t - dt.timedelta(days=1), 9.0)], first.schema)
    newer = spark.createDataFrame([("b", t + dt.timedelta(days=1), 5.0)], first.schema)
    for batch in (first, older, newer, newer, first):
        merge_keyed(batch, path, ["k"], order=["ts"])
    assert sorted((r.k, r.v) for r in read_keyed(spark, path).collect()) == [("a", 1.0), ("b", 5.0)]


def test_latest_risk_upsert_never_goes_back_in_time(spark):
    root = tempfile.mkdtemp(prefix="latest-")
    src, table, ckpt = f"{root}/risk", f"{root}/table", f"{root}/ckpt"
    newer = '{"customer":"a@x.test","score":4.0,"riskDate":"2026-01-06T10:00:00.000Z"}'
    older = '{"customer":"a@x.test","score":-4.0,"riskDate":"2026-01-04T10:00:00.000Z"}'
    messages(spark, [newer]).write.parquet(src)
    await_all(jobs.start_latest_risk(_stream(spark, src), f"{table}-positions", table, ckpt))
    messages(spark, [older], first_offset=1).write.mode("append").parquet(src)
    await_all(jobs.start_latest_risk(_stream(spark, src), f"{table}-positions", table, ckpt))
    row = read_keyed(spark, table).first()
    assert (row.customer, row.score, row.n_scores) == ("a@x.test", 4.0, 2)


def test_tap_landing_rerun_changes_nothing(spark, tiny_dir):
    root = tempfile.mkdtemp(prefix="taps-")
    from fallwatch.session import table_path
    for run in range(2):
        taps = read_topic_stream(spark, table_path(tiny_dir, "step_taps"), schema=schemas.STEP_TAP)
        await_all(jobs.start_tap_landing(taps, f"{root}/taps", f"{root}/quarantine",
                                         f"{root}/ckpt-{run}"))
    landed = read_keyed(spark, f"{root}/taps")
    assert landed.count() == landed.select("step_id").distinct().count()
    assert landed.where(F.col("customer").isNull() | F.col("test_token").isNull()).count() == 0


def test_profile_history_with_out_of_order_writes(spark):
    import datetime as dt
    from fallwatch.plans import changes
    root = tempfile.mkdtemp(prefix="history-")
    src, members, history, ckpt = (f"{root}/changes", f"{root}/members", f"{root}/history",
                                   f"{root}/ckpt")
    t0 = dt.datetime(2026, 2, 1, tzinfo=dt.timezone.utc)
    a = change_value([profile(email="h@x.test", phone="5550000001")])
    b = change_value([profile(email="h@x.test", phone="5550000002")])
    messages(spark, [a, a], start=t0).write.parquet(src)
    await_all(jobs.start_profile_history(_stream(spark, src), members, history, ckpt))
    # a write of another version lands between the two earlier ones, and a later one follows
    messages(spark, [b], start=t0 + dt.timedelta(milliseconds=500), first_offset=2,
             partition=1).write.mode("append").parquet(src)
    messages(spark, [b], start=t0 + dt.timedelta(days=1), first_offset=3).write.mode(
        "append").parquet(src)
    await_all(jobs.start_profile_history(_stream(spark, src), members, history, ckpt))
    got = sorted((r.phone, r.valid_from, r.valid_to, r.is_current)
                 for r in read_keyed(spark, history).collect())
    want = sorted((r.phone, r.valid_from, r.valid_to, r.is_current) for r in changes.profile_history(
        changes.customer_members(spark.read.parquet(src))).collect())
    assert got == want and len(got) == 4


def test_replays_over_empty_tables_return_empty_typed_results(spark):
    from fallwatch.session import table_path
    root = tempfile.mkdtemp(prefix="empty-")
    for name, schema in [("risk_topic", schemas.TOPIC_MESSAGE), ("change_feed", schemas.TOPIC_MESSAGE),
                         ("step_taps", schemas.STEP_TAP), ("profile_export", schemas.PROFILE_EXPORT)]:
        spark.createDataFrame([], schema).write.parquet(table_path(root, name))
    for name in sorted(n for n in dir(jobs) if n.startswith("run_")):
        df = getattr(jobs, name)(spark, root)
        assert df.count() == 0, name
        assert df.columns, name


def test_a_small_batch_rewrites_few_buckets(spark):
    path = tempfile.mkdtemp(prefix="ranges-") + "/t"
    rows = spark.range(4000).select("id", F.lit("old").alias("v"))
    merge_keyed(rows, path, ["id"], bucket_rows=100)
    before = keyed.current_version(spark, path)
    merge_keyed(rows.where("id = 7").withColumn("v", F.lit("new")), path, ["id"], bucket_rows=100)
    after = keyed.current_version(spark, path)
    assert before.buckets == after.buckets >= 40 and len(before.parts) == len(after.parts)
    assert sum(before.parts[b] != after.parts[b] for b in after.parts) == 1
    assert read_keyed(spark, path).where("v = 'new'").count() == 1 and read_keyed(spark, path).count() == 4000
    # the table grows out of its buckets and gets more of them
    merge_keyed(spark.range(4000, 40_000).select("id", F.lit("old").alias("v")), path, ["id"], bucket_rows=100)
    assert keyed.current_version(spark, path).buckets >= 400
    assert read_keyed(spark, path).count() == read_keyed(spark, path).select("id").distinct().count() == 40_000


def test_range_buckets_leave_older_buckets_untouched(spark):
    path = tempfile.mkdtemp(prefix="ranges-") + "/t"
    def rows(offsets):
        return spark.createDataFrame([(0, o, f"v{o}") for o in offsets],
                                     "partition int, offset long, v string")
    bucket = keyed.range_bucket("offset", 1000, "partition")
    merge_keyed(rows(range(0, 10)), path, ["partition", "offset"], bucket_expr=bucket)
    old = keyed.current_version(spark, path).parts
    merge_keyed(rows(range(5000, 5010)), path, ["partition", "offset"], bucket_expr=bucket)
    assert old.items() < keyed.current_version(spark, path).parts.items()
    assert read_keyed(spark, path).count() == 20


def test_folder_of_files_at_a_uri_is_read_whole(spark):
    root = tempfile.mkdtemp(prefix="uri-")
    rows = messages(spark, [_score(f"c{i}@x.test", i) for i in range(20)])
    rows.repartition(4).write.parquet(f"{root}/risk_topic.parquet")
    rows.coalesce(1).write.parquet(f"{root}/one")
    for path in (f"file:{root}/risk_topic.parquet", f"{root}/risk_topic.parquet"):
        out = tempfile.mkdtemp(prefix="uri-out-")
        await_all(jobs.start_risk_feed(read_topic_stream(spark, path), f"{out}/t", f"{out}/c"))
        assert spark.read.parquet(f"{out}/t").count() == 20
    assert jobs.run_risk_score_feed(spark, f"file:{root}").count() == 20


def test_scores_of_a_lagging_partition_count(spark):
    root = tempfile.mkdtemp(prefix="lag-")
    args = (f"{root}/positions", f"{root}/latest", f"{root}/ckpt")
    messages(spark, [_score("new@x.test", 1.0)]).write.parquet(f"{root}/risk")
    await_all(jobs.start_latest_risk(_stream(spark, f"{root}/risk"), *args))
    messages(spark, [_score("old@x.test", 2.0), _score("new@x.test", 3.0)], partition=1,
             start=dt.datetime(2025, 11, 1, tzinfo=dt.timezone.utc)).write.mode("append").parquet(f"{root}/risk")
    await_all(jobs.start_latest_risk(_stream(spark, f"{root}/risk"), *args))
    got = {r.customer: (r.score, r.n_scores) for r in read_keyed(spark, f"{root}/latest").collect()}
    assert got == {"new@x.test": (1.0, 2), "old@x.test": (2.0, 1)}


def test_scores_wait_for_their_profile(spark):
    root = tempfile.mkdtemp(prefix="wait-")

    def enrich():
        await_all(jobs.start_enrich_with_latest(_stream(spark, f"{root}/risk"), f"{root}/latest",
                                                f"{root}/out", f"{root}/ckpt"))
    messages(spark, [_score("a@x.test", 1.0), _score("b@x.test", 2.0)]).write.parquet(f"{root}/risk")
    enrich()
    known = spark.createDataFrame([("a@x.test", "1950")], "email string, birthYear string")
    merge_keyed(known, f"{root}/latest", ["email"])
    for offset in (2, 3):
        messages(spark, [_score("a@x.test", 5.0)], first_offset=offset).write.mode("append").parquet(f"{root}/risk")
        enrich()
    got = sorted((r.customer, r.score) for r in spark.read.parquet(f"{root}/out").collect())
    assert got == [("a@x.test", 1.0), ("a@x.test", 5.0), ("a@x.test", 5.0)]


@pytest.mark.parametrize("step", ["publish_text", "_read"])
def test_a_broken_merge_leaves_the_table_as_it_was(spark, monkeypatch, step):
    path = tempfile.mkdtemp(prefix="broken-") + "/table"
    table = spark.range(50).select(F.col("id").alias("k"), F.lit("old").alias("v"))
    merge_keyed(table, path, ["k"], bucket_rows=10)
    reader = read_keyed(spark, path)

    def lost(*_):
        raise OSError("lost")
    new = table.where("k < 5").withColumn("v", F.lit("new"))
    with monkeypatch.context() as m:
        m.setattr(keyed, step, lost)
        with pytest.raises(OSError):
            merge_keyed(new, path, ["k"], bucket_rows=10)
    assert read_keyed(spark, path).where("v = 'old'").count() == 50
    for _ in range(2):
        merge_keyed(new, path, ["k"], bucket_rows=10)
    assert {r.k: r.v for r in read_keyed(spark, path).collect()} == {k: "new" if k < 5 else "old" for k in range(50)}
    assert reader.where("v = 'old'").count() == 50  # a reader that began before keeps its version


def test_replaced_folders_go_after_some_versions(spark, monkeypatch):
    import os
    monkeypatch.setattr(keyed, "KEPT_VERSIONS", 2)
    path = tempfile.mkdtemp(prefix="versions-") + "/table"
    for value in range(6):
        merge_keyed(spark.createDataFrame([(1, value)], "k int, v int"), path, ["k"])
    left = [d for d in os.listdir(f"{path}/rows") if any(n.startswith("_bucket") for n in os.listdir(f"{path}/rows/{d}"))]
    assert len(left) == 3 and [tuple(r) for r in read_keyed(spark, path).collect()] == [(1, 5)]


def test_a_score_dated_far_ahead_costs_no_other(spark):
    root = tempfile.mkdtemp(prefix="ahead-")

    def run():
        await_all(jobs.start_daily_summary(_stream(spark, f"{root}/risk"), f"{root}/per", f"{root}/days", f"{root}/c1"))
        await_all(jobs.start_event_dedup(_stream(spark, f"{root}/risk"), f"{root}/events", f"{root}/c2"))
    ahead = '{"customer":"a@x.test","score":1.0,"riskDate":"2099-01-01T00:00:00.000Z"}'
    messages(spark, [_score("a@x.test", 1.0), ahead]).write.parquet(f"{root}/risk")
    run()
    for day in (1, 2):
        later = [_score("b@x.test", 3.0), ahead]
        messages(spark, later, first_offset=10 * day, start=T0 + dt.timedelta(days=day)).write.mode("append").parquet(f"{root}/risk")
        run()
    days = {str(r.window_start)[:10]: (r.n_scores, r.n_customers) for r in read_keyed(spark, f"{root}/days").collect()}
    assert sum(n for n, _ in days.values()) == 6 and max(days.items()) == ("2099-01-01", (3, 1))
    events = {(r.customer, r.risk_time.year): r.n_copies for r in scores.join_copies(read_keyed(spark, f"{root}/events")).collect()}
    assert events == {("a@x.test", 2026): 1, ("a@x.test", 2099): 3, ("b@x.test", 2026): 2}


def test_a_tap_dated_far_ahead_costs_no_other(spark):
    root = tempfile.mkdtemp(prefix="ahead-taps-")
    t = dt.datetime(2026, 1, 5, tzinfo=dt.timezone.utc)
    far = dt.datetime(2099, 1, 1, tzinfo=dt.timezone.utc)

    def upload(rows):
        spark.createDataFrame(rows, schemas.STEP_TAP).write.mode("append").parquet(f"{root}/taps")
        taps = read_topic_stream(spark, f"{root}/taps", schema=schemas.STEP_TAP)
        await_all(jobs.start_test_completion(taps, f"{root}/tests", f"{root}/ckpt"))
    upload([(1, "a", "one", t, t), (2, "a", "one", far, t)])
    upload([(3, "b", "two", t, t), (3, "b", "two", t, t + dt.timedelta(hours=1))])
    upload([(4, "c", "last", t + dt.timedelta(days=30), t + dt.timedelta(days=30))])
    assert {r.test_token: r.n_taps for r in spark.read.parquet(f"{root}/tests").collect()} == {"one": 2, "two": 1}


def test_state_of_a_hot_customer_is_spread(spark):
    root = tempfile.mkdtemp(prefix="hot-")
    messages(spark, [_score("hot@x.test", i) for i in range(40)]).write.parquet(f"{root}/risk")
    messages(spark, [change_value([profile(email="hot@x.test")])] * 2).write.parquet(f"{root}/changes")
    await_all(jobs.start_publish(_stream(spark, f"{root}/risk"), _stream(spark, f"{root}/changes"),
                                 f"{root}/ckpt", output=f"{root}/out"))
    assert spark.read.parquet(f"{root}/out").count() == 80
    state = spark.read.format("statestore").option("joinSide", "left").load(f"{root}/ckpt")
    assert state.count() == 40
    assert state.select("partition_id").distinct().count() > 2


def test_quarantined_taps_survive_a_new_checkpoint(spark):
    root = tempfile.mkdtemp(prefix="tap-quarantine-")
    t = dt.datetime(2026, 1, 5, tzinfo=dt.timezone.utc)
    for run, steps in enumerate([(1, 1, 2), (3,), (1, 2, 3)]):
        spark.createDataFrame([(s, None, "token", t, t) for s in steps], schemas.STEP_TAP).write.parquet(f"{root}/{run}")
        taps = spark.readStream.schema(schemas.STEP_TAP).parquet(f"{root}/{run}")
        await_all(jobs.start_tap_landing(taps, f"{root}/taps", f"{root}/quarantine", f"{root}/ckpt-{run}"))
    got = {r.step_id: r.n_copies for r in read_keyed(spark, f"{root}/quarantine").collect()}
    assert got == {1: 2, 2: 1, 3: 1}


def test_state_of_an_open_test_is_one_row(spark):
    root = tempfile.mkdtemp(prefix="open-tests-")
    t = dt.datetime(2026, 1, 5, tzinfo=dt.timezone.utc)
    taps = [(i, "a", token, t + dt.timedelta(seconds=i), t) for token in ("one", "two") for i in range(40)]
    spark.createDataFrame(taps * 2, schemas.STEP_TAP).write.parquet(f"{root}/taps")
    query = jobs.start_test_completion(spark.readStream.schema(schemas.STEP_TAP).parquet(f"{root}/taps"), f"{root}/tests", f"{root}/ckpt")
    await_all(query)
    assert sum(op["numRowsTotal"] for op in query.lastProgress["stateOperators"]) == 2


def test_a_merge_leaves_the_callers_cache_alone(spark):
    rows = spark.range(10).select("id", F.lit("new").alias("v")).persist()
    merge_keyed(rows, tempfile.mkdtemp(prefix="cached-"), ["id"])
    assert rows.storageLevel.useMemory
    rows.unpersist()


def test_a_merge_shuffles_rows_once(spark):
    rows = spark.range(10).select("id", (F.col("id") % 3).alias(keyed.BUCKET), F.lit("new").alias("v"))
    merged = keyed.one_row_per_key(rows, ["id"], F.max(F.struct("v")))
    assert merged._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
