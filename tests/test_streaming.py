"""Tests for streaming jobs across restarts and crashes. All messages, including invalid ones, are synthetic."""

import math
from dataclasses import replace
from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException

from tests.support import brute_force
from tests.support.compare import assert_same_rows, run_sql, get_reference_sql
from tests.support.streams import make_counting_scorer, remove_last_commit
from tests.support.tables import START_TIME, make_topic_log, payload
from tonewatch.jobs.score import get_rejects_table, get_report_table, score
from tonewatch.model.store import save_next_version
from tonewatch.operators.messages import decode_messages
from tonewatch.plans import streams
from tonewatch.sources.tables import read_table, table_path
from tonewatch.sources.topics import OFFSET_BITS
from tonewatch.streaming.learning import start_online_training
from tonewatch.streaming.live_tables import LIVE_TABLES
from tonewatch.streaming.runner import RunOptions, consume_topic, run_until_caught_up
from tonewatch.streaming.scoring import (
    MAX_MODELS_PER_PLAN,
    VersionedScorer,
    make_static_scorer,
    start_dead_letters,
    start_forwarding,
    start_scoring,
)
from tonewatch.streaming.windows import producer_runs, build_toxicity_alerts
from tonewatch.warehouse.catalog import Table

NASTY = payload("nasty", ID=7, sentiment=1)
NICE = payload("nice", ID=7, sentiment=0)


def minutes_after_start(minutes):
    return START_TIME + timedelta(minutes=minutes)


def run_with_crashes(work, start_query, *batches):
    """Append and process each batch, simulating a crash before its checkpoint commit, then restart twice."""
    for records in batches:
        work.topic().append_records(make_topic_log(work.spark, *records))
        run_until_caught_up(start_query(work.topic(), work.run_options()))
        remove_last_commit(work.run_options())
    for _ in range(2):
        run_until_caught_up(start_query(work.topic(), work.run_options()))


def test_replayed_batches_do_not_duplicate_predictions_or_rejects(spark, work, model):
    table = work.table("predictions")
    model_path = work.save_model(model)
    run_with_crashes(
        work,
        lambda topic, options: score(spark, topic, model_path, table.name, options),
        [(1, 0, NASTY), (2, 0, NASTY), (3, 0, b"\xff")],
        [(4, 600, NICE), (5, 600, None)],
    )
    assert_same_rows(
        table.read().select("msg_offset", "toxicity_prediction"),
        [(1, 1), (2, 1), (4, 0)],
    )
    rejects_df = (
        get_rejects_table(table).read().select("msg_offset", "reason", "payload")
    )
    assert_same_rows(rejects_df, [(3, "bad_encoding", b"\xff"), (5, "empty", None)])


def test_small_batch_writes_single_file(spark, work, model):
    table = work.table("predictions")
    work.topic().append_records(
        make_topic_log(spark, *((offset, 0, NICE) for offset in range(50))).coalesce(1)
    )
    run_until_caught_up(
        score(
            spark, work.topic(), work.save_model(model), table.name, work.run_options()
        )
    )
    assert table.read().count() == 50 and len(table.read().inputFiles()) == 1


def test_restart_completes_partially_written_batch(spark, work, model, monkeypatch):
    table = work.table("predictions")
    model_path = work.save_model(model)
    original_write = Table.write
    work.topic().append_records(
        make_topic_log(spark, *((offset, 0, NASTY) for offset in range(6)))
    )

    def write_half_then_fail(self, df):
        original_write(self, df.filter("msg_offset % 2 = 0"))
        raise OSError("power cut")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        patch.setattr(Table, "write", write_half_then_fail)
        run_until_caught_up(
            score(spark, work.topic(), model_path, table.name, work.run_options())
        )
    assert table.read().count() == 3
    run_until_caught_up(
        score(spark, work.topic(), model_path, table.name, work.run_options())
    )
    assert_same_rows(table.read().select("msg_offset"), zip(range(6)))


@pytest.mark.parametrize("stored", [0, 2, 5])
def test_replay_scores_only_messages_missing_from_table(
    spark, work, model, monkeypatch, stored
):
    table = work.table("predictions")
    original_write = Table.write
    work.topic().append_records(
        make_topic_log(
            spark, *((offset, 0, NASTY) for offset in range(5)), (5, 0, None)
        )
    )

    def run_stream(scorer):
        run_until_caught_up(
            start_scoring(
                work.topic(),
                scorer,
                table,
                get_rejects_table(table),
                work.run_options(),
            )
        )

    def write_subset_then_fail(self, df):
        original_write(self, df.filter(f"msg_offset < {stored}"))
        raise OSError("power cut")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        patch.setattr(Table, "write", write_subset_then_fail)
        run_stream(make_static_scorer(model))
    scorer, scored_count = make_counting_scorer(spark, model)
    run_stream(scorer)
    assert_same_rows(
        table.read().select("msg_offset", "id", "toxicity_prediction"),
        [(n, "7", 1) for n in range(5)],
    )
    assert_same_rows(
        get_rejects_table(table).read().select("msg_offset", "reason"), [(5, "empty")]
    )
    assert scored_count.value == 5 - stored


def test_dead_letters_are_stored_once(work):
    rejects = work.table("rejects")
    records = [(1, 0, b"{"), (2, 0, NICE)]
    run_with_crashes(
        work,
        lambda topic, options: start_dead_letters(topic, rejects, options),
        records,
    )
    assert_same_rows(rejects.read().select("msg_offset", "reason"), [(1, "bad_json")])


def test_toxic_messages_are_forwarded_once(spark, work, model):
    target = work.topic("moderation")
    run_with_crashes(
        work,
        lambda topic, options: start_forwarding(
            spark, topic, make_static_scorer(model), target, options
        ),
        [(1, 0, NASTY), (2, 0, NICE)],
        [(3, 0, NASTY), (4, 0, b"{")],
    )
    assert_same_rows(
        decode_messages(target.read(spark)).select("id", "text"), [("7", "nasty")] * 2
    )


@pytest.mark.parametrize(
    ("report", "expected"),
    [
        ("hourly", (START_TIME, 3, 2, 2 / 3, 1)),
        ("metrics", (START_TIME.date(), 1, 1, 0, 0, 1, 1.0, 1.0, 1.0, 1.0)),
        ("tally", ("7", 2, 1, START_TIME, minutes_after_start(5), 9, "nasty", 1)),
    ],
)
def test_live_tables_count_each_message_once_including_late_data(
    spark, work, model, report, expected
):
    table = work.table("live")
    late_payload = payload("nasty", timestamp=str(START_TIME))
    run_with_crashes(
        work,
        lambda topic, options: LIVE_TABLES[report].start(
            spark, topic, make_static_scorer(model), table.name, options
        ),
        [(9, 0, NASTY)],
        [(1, 5, NICE), (2, 100_000, late_payload)],
    )
    assert_same_rows(table.read(), [expected])


@pytest.mark.parametrize(
    ("report", "expected"),
    [
        (
            "hourly",
            [(minutes_after_start(-60), 1, 1, 1.0, 0), (START_TIME, 3, 2, 2 / 3, 0)],
        ),
        ("metrics", [(START_TIME.date(), 1, 2, 0, 0, 1, 1.0, 1.0, 1.0, 1.0)]),
        ("tally", [("7", 3, 2, START_TIME, START_TIME, 2, "nice", 0)]),
        (
            "partitions",
            [(0, START_TIME, 0, 4, 5, 1, 3), (1, START_TIME, 0, 0, 1, 1, 0)],
        ),
    ],
)
def test_report_reuses_scoring_job_predictions(
    spark, work, model, monkeypatch, report, expected
):
    table, (scorer, scored_count) = work.table("predictions"), make_counting_scorer(
        spark, model
    )
    monkeypatch.setattr("tonewatch.jobs.score.open_scorer", lambda *_: scorer)
    payloads = enumerate(
        [
            NASTY,
            NASTY,
            NICE,
            payload("nasty", timestamp=str(minutes_after_start(-5))),
            None,
        ]
    )
    records = [
        (offset, 0, data)
        for offset, data in [*payloads, (1 << OFFSET_BITS, payload(None))]
    ]
    work.topic().append_records(make_topic_log(spark, *records))
    run_until_caught_up(
        score(
            spark,
            work.topic(),
            work.path("model"),
            table.name,
            work.run_options(),
            report=report,
        )
    )
    assert_same_rows(get_report_table(table, report).read(), expected)
    assert_same_rows(
        table.read().select("msg_offset", "toxicity_prediction"),
        enumerate([1, 1, 0, 1]),
    )
    assert_same_rows(
        get_rejects_table(table).read().select("reason"), [("empty",), ("no_text",)]
    )
    assert scored_count.value == 4


def test_running_stream_reloads_model_retrained_in_place(spark, work, model):
    table = work.table("predictions")
    model_path = work.save_model(model)
    topic = work.topic()
    query = score(
        spark,
        topic,
        model_path,
        table.name,
        work.run_options("100 milliseconds"),
        refresh=True,
    )
    try:
        topic.append_records(make_topic_log(spark, (1, 0, NICE)))
        query.processAllAvailable()
        save_next_version(spark, replace(model, intercept=9.0), model_path)
        topic.append_records(make_topic_log(spark, (2, 0, NICE)))
    finally:
        run_until_caught_up(query)
    assert_same_rows(
        table.read().select("msg_offset", "model_version", "toxicity_prediction"),
        [(1, 1, 0), (2, 2, 1)],
    )


def test_point_in_time_scoring_handles_long_model_history(spark, work, model):
    history = (
        replace(model, version=n, saved_at=minutes_after_start(10 * n))
        for n in range(MAX_MODELS_PER_PLAN + 3)
    )
    scorer = VersionedScorer(work.registry(*history))
    for times, versions in [([-1, 0], [None, 0]), ([19, 20, 45], [1, 2, 4]), ([], [])]:
        scored_df = scorer(
            decode_messages(
                make_topic_log(spark, *((time, time, NICE) for time in times))
            )
        )
        assert_same_rows(
            scored_df.select("msg_offset", "model_version"), zip(times, versions)
        )


def test_alerts_are_stored_once_and_include_late_data(spark, work, model):
    alerts = build_toxicity_alerts(
        "20 minutes", "10 minutes", min_messages=2, min_share=0.6
    )
    table = work.table("alerts")
    run_with_crashes(
        work,
        lambda topic, options: alerts.start(
            spark, topic, make_static_scorer(model), table.name, options
        ),
        [(1, 0, NASTY), (2, 1, b"{"), (3, 1000, NASTY)],
        [(4, 10, NICE), (5, 19, NICE), (6, 1010, NASTY)],
        [(7, 9, NASTY)],
    )
    assert_same_rows(
        table.read(),
        [
            (minutes_after_start(-10), minutes_after_start(10), 2, 2, 1.0),
            (minutes_after_start(1000), minutes_after_start(1020), 2, 2, 1.0),
        ],
    )


def test_late_record_merges_producer_runs_at_exact_session_gap_after_restart(
    spark, work, model
):
    table = work.table("runs")
    run_with_crashes(
        work,
        lambda topic, options: producer_runs().start(
            spark, topic, make_static_scorer(model), table.name, options
        ),
        [(1, 0, NASTY), (2, 60, NICE), (3, 90.001, NICE), (4, 5000, NICE)],
        [(5, 30, b"{")],
    )
    single_record_runs = [
        (1, minutes_after_start(time), minutes_after_start(time), 1, 0, 0)
        for time in (90.001, 5000)
    ]
    assert_same_rows(
        table.read(),
        [(1, START_TIME, minutes_after_start(60), 3, 1, 1), *single_record_runs],
    )


def test_live_table_rejects_batches_from_different_checkpoint(spark, work, model):
    def run_stream(options):
        table_name = work.table("live").name
        run_until_caught_up(
            LIVE_TABLES["tally"].start(
                spark, work.topic(), make_static_scorer(model), table_name, options
            )
        )

    work.topic().append_records(make_topic_log(spark, (1, 0, NASTY)))
    run_stream(work.run_options())
    with pytest.raises(StreamingQueryException, match="another checkpoint"):
        run_stream(RunOptions(work.path("other position")))


def test_rate_limits_hold_across_restarts_crashes_and_uneven_partitions(spark, work):
    offsets_by_batch, p1_start = {}, 1 << OFFSET_BITS

    def run_stream(*new_offsets, **limits):
        if new_offsets:
            work.topic().append_records(
                make_topic_log(
                    spark, *((offset, 0, NICE) for offset in new_offsets)
                ).coalesce(2)
            )
        run_until_caught_up(
            consume_topic(
                spark, work.topic(), record_offsets, work.run_options(**limits)
            )
        )

    def record_offsets(batch):
        offsets = sorted(row.msg_offset for row in batch.rows.collect())
        assert offsets_by_batch.setdefault(batch.number, offsets) == offsets

    run_stream(
        2, p1_start + 1, 0, p1_start, 1, p1_start + 2, max_records=2, max_batches=2
    )
    remove_last_commit(work.run_options())
    run_stream(4, 3, p1_start + 3, max_records=3)
    run_stream()
    assert offsets_by_batch == {
        0: [0, 1],
        1: [2, p1_start],
        2: [3, 4, p1_start + 1],
        3: [p1_start + 2, p1_start + 3],
    }


def test_throttled_run_reads_one_record_per_batch_and_next_run_catches_up(
    spark, odd_dir
):
    predictions = {
        message["msg_offset"]: int(message["margin"] > 0)
        for message in brute_force.messages(odd_dir)
    }
    offsets = sorted(
        record["msg_offset"] for record in brute_force.table(odd_dir, "topic_messages")
    )
    rows = sorted(streams.stream_slow_intake(spark, odd_dir).collect())
    limit = math.ceil(len(offsets) / 5)
    run_batch_pairs = [(1, n) for n in range(3)] + [
        (2, 3 + n // limit) for n in range(len(offsets) - 3)
    ]
    assert rows == [
        (offset, *pair, predictions.get(offset))
        for offset, pair in zip(offsets, run_batch_pairs)
    ]


@pytest.mark.parametrize("folder", ["sample_dir", "odd_dir"])
def test_backlog_is_consumed_in_order_within_rate_limit(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    predictions = {
        message["msg_offset"]: int(message["margin"] > 0)
        for message in brute_force.messages(data_dir)
    }
    offsets = sorted(
        record["msg_offset"] for record in brute_force.table(data_dir, "topic_messages")
    )
    rows = sorted(streams.stream_rate_limit(spark, data_dir).collect())
    batch_ids = [row.batch_no for row in rows]
    assert [(row.msg_offset, row.toxicity_prediction) for row in rows] == [
        (offset, predictions.get(offset)) for offset in offsets
    ]
    assert batch_ids == [
        index // math.ceil(len(offsets) / 5) for index in range(len(offsets))
    ]


@pytest.mark.parametrize(
    "query",
    [
        streams.stream_tweet_tally,
        streams.stream_toxicity_alerts,
        streams.stream_producer_runs,
    ],
)
def test_unordered_multi_batch_archive_matches_reference_sql(
    spark, odd_dir, tmp_path, query
):
    for table_name in ("stop_words", "saved_models", "model_weights", "topic_messages"):
        read_table(spark, odd_dir, table_name).repartition(3).write.parquet(
            table_path(tmp_path, table_name)
        )
    assert_same_rows(
        query(spark, str(tmp_path)), run_sql(get_reference_sql(query), odd_dir)
    )


def test_online_training_outperforms_frozen_model_on_unseen_batches(spark, sample_dir):
    first_batch, *later_batches = sorted(
        streams.stream_online_training(spark, sample_dir).collect()
    )
    assert sum(row.n_scored for row in [first_batch, *later_batches]) == len(
        brute_force.messages(sample_dir)
    )
    assert first_batch.log_loss == pytest.approx(first_batch.frozen_log_loss)
    assert (
        sum(
            row.n_labelled * (row.log_loss - row.frozen_log_loss)
            for row in later_batches
        )
        < 0
    )


def test_online_training_is_independent_of_parallelism(spark, odd_dir, monkeypatch):
    baseline_df = streams.stream_online_training(spark, odd_dir)
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 7)
    assert_same_rows(streams.stream_online_training(spark, odd_dir), baseline_df)


def test_online_training_is_idempotent_on_replay(work, model):
    registry = work.registry(model)
    predictions, rejects, progress = map(
        work.table, ("predictions", "rejects", "progress")
    )
    run_with_crashes(
        work,
        lambda topic, options: start_online_training(
            topic, registry, 1, predictions, rejects, progress, options
        ),
        [(1, 0, NASTY)],
        [(2, 0, NICE), (3, 0, b"{")],
    )
    assert_same_rows(rejects.read().select("msg_offset", "reason"), [(3, "bad_json")])
    assert registry.versions() == [1, 2, 3]
    assert_same_rows(
        predictions.read().select("msg_offset", "model_version"), [(1, 1), (2, 2)]
    )
    assert_same_rows(progress.read().select("batch_no", "n_scored"), [(0, 1), (1, 1)])
