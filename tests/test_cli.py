"""End-to-end CLI tests, from raw CSV files to warehouse reports. All tweets are synthetic."""

import os
from fractions import Fraction

import pytest

from tests.support.compare import assert_same_rows
from tests.support.tables import (
    LABELED_HEADER,
    SENTIMENT_HEADER,
    make_topic_log,
    payload,
)
from tonewatch.cli import build_parser, main
from tonewatch.jobs.datasets import read_dataset
from tonewatch.model.store import load_model
from tonewatch.sources.topics import open_topic


def run(command, **options):
    arguments = [command]
    for name, value in options.items():
        arguments += [
            f"--{name.replace('_', '-')}",
            *([] if value is True else [str(value)]),
        ]
    main(arguments)


def write_lines(path, *lines):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("\n".join(lines))
    return path


@pytest.fixture
def sources(tmp_path):
    labeled = (f"{n},3,0,3,0,1,nasty word{n}" for n in range(30))
    sentiment = (
        f"{n},nice word{n},nice,positive,noon,0-20,Peru,1,1.5,2" for n in range(20)
    )
    return {
        "labeled": write_lines(
            tmp_path / "labeled.csv",
            LABELED_HEADER,
            *labeled,
            "99,3,0,3,0,7,unknown class",
        ),
        "sentiment": write_lines(
            tmp_path / "sentiment.csv", SENTIMENT_HEADER, *sentiment
        ),
    }


@pytest.fixture
def feed(spark, work, model):
    records = [
        (n, 100 * n, payload(f"nasty word{n}", ID=n, sentiment=1)) for n in range(3)
    ]
    work.topic().append_records(make_topic_log(spark, *records))
    return {"topic": work.topic().path, "model": work.save_model(model)}


def test_individual_jobs_run_end_to_end(spark, work, tmp_path, sources, capsys, caplog):
    train, test, model, topic = (
        tmp_path / name for name in ("train", "test", "model", "topic")
    )
    predictions = work.table("predictions")

    run("prepare", **sources, output=tmp_path, cap=25, holdout=5)
    assert (
        "capped: 20 clean, 25 toxic" in caplog.text
        and "test: 5 clean, 5 toxic" in caplog.text
    )
    assert (
        spark.read.parquet(str(tmp_path / "rejects")).first().reason == "unknown_label"
    )

    run(
        "train",
        train=train,
        test=test,
        model=model,
        stop_words=write_lines(tmp_path / "stop.txt", "A", "", "b"),
    )
    assert "ROC AUC on test: 1.0" in caplog.text and load_model(
        spark, str(model)
    ).stop_words == ("a", "b")
    run("evaluate", model=model, test=test)
    assert "|1|10|5|0|0|5|1.0|1.0|1.0|1.0|" in capsys.readouterr().out.replace(" ", "")

    run("load", dataset=tmp_path / "corpus", table=work.table("processed_data").name)
    run("publish", dataset=test, topic=topic, draws=40)
    run(
        "score",
        topic=topic,
        model=model,
        table=predictions.name,
        checkpoint=tmp_path / "position",
        max_records=20,
    )
    batch_sizes = [
        row["count"] for row in predictions.read().groupBy("batch_no").count().collect()
    ]
    assert sum(batch_sizes) == 40 and max(batch_sizes) <= 20

    run(
        "train",
        train=train,
        test=test,
        model=model,
        penalty=0.1,
        num_features=100,
        weigh_classes=True,
        mllib=True,
    )
    run("rescore", table=predictions.name, model=model)
    run("publish", dataset=test, topic=topic, draws=2)
    run("repair", table=predictions.name, topic=topic, model=model)
    run("compact", table=predictions.name, period="2025-01-01..")
    assert_same_rows(predictions.read().groupBy("model_version").count(), [(2, 42)])
    run("summary", database=work.database())
    assert "|processed_data|1|25|" in capsys.readouterr().out.replace(" ", "")


def test_rerunning_run_all_overwrites_corpus_and_appends_predictions(
    work, tmp_path, sources
):
    for _ in range(2):
        run("run-all", **sources, output=tmp_path / "run", database=work.database())
    assert work.table("processed_data").read().count() == 50
    assert work.table("predictions").read().count() == 2 * 15


def test_run_all_stops_at_first_failure(work, tmp_path, sources):
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        run(
            "run-all",
            **sources | {"labeled": tmp_path / "missing.csv"},
            output=tmp_path,
            database=work.database(),
        )
    assert not (tmp_path / "model").exists()


def test_monitoring_streams(spark, work, feed):
    run("forward", **feed, target=work.path("flagged"), checkpoint=work.path("forward"))
    assert open_topic(work.path("flagged")).read(spark).count() == 3
    run(
        "live",
        **feed,
        report="tally",
        table=work.table("tally").name,
        checkpoint=work.path("live"),
    )
    assert work.table("tally").read().count() == 3
    alerts = work.table("alerts")
    runs = work.table("runs")
    run(
        "alerts",
        **feed,
        step="1 hour",
        min_messages=1,
        table=alerts.name,
        checkpoint=work.path("windows"),
    )
    run("producer-runs", **feed, table=runs.name, checkpoint=work.path("sessions"))
    assert alerts.read().count() == runs.read().count() == 3


def test_all_labeling_commands_apply_class_mapping(spark, work, tmp_path, sources):
    labeled = write_lines(
        tmp_path / "landing" / "labeled" / "1.csv",
        LABELED_HEADER,
        "5,3,3,0,0,0,class zero",
    )
    source_options = sources | {"labeled": labeled, "hate_is_toxic": True}
    landing = tmp_path / "landing"
    run("prepare", **source_options, output=tmp_path / "prepared")
    run("run-all", **source_options, output=tmp_path / "run", database=work.database())
    run(
        "ingest",
        landing=landing,
        table=work.table("grown").name,
        checkpoint=work.path("position"),
        hate_is_toxic=True,
    )
    run(
        "upsert",
        landing=landing,
        table=work.table("judged").name,
        rejects=work.path("rejects"),
        hate_is_toxic=True,
    )
    tables = [work.table(name).read() for name in ("processed_data", "grown", "judged")]
    for df in (read_dataset(spark, str(tmp_path / "prepared" / "corpus")), *tables):
        assert df.filter("tweet = 'class zero'").first().sentiment == 1


def test_model_registry_commands(spark, work, tmp_path, feed, caplog):
    stream_options = {"topic": feed["topic"], "registry": work.path("registry")}
    run("register", model=feed["model"], registry=stream_options["registry"])
    run(
        "learn",
        **stream_options,
        first_version=1,
        table=work.table("learnt").name,
        checkpoint=work.path("position"),
    )
    assert load_model(spark, stream_options["registry"]).version == 2
    run(
        "retrain",
        **stream_options,
        dataset=write_lines(tmp_path / "corpus.csv", "_c0,sentiment,tweet", "1,0,nice"),
    )
    assert "promoted=False, serving_version=2" in caplog.text


def test_ingest_loads_landing_files_and_upsert_keeps_latest_record(
    work, tmp_path, sources
):
    landing = tmp_path / "landing"
    for file_id, mtime in ((1, 2_000), (2, 1_000)):
        path = write_lines(
            landing / "labeled" / f"{file_id}.csv",
            LABELED_HEADER,
            f"0,3,3,0,0,0,file {file_id}",
            "bad",
        )
        os.utime(path, (mtime, mtime))
    run(
        "ingest",
        landing=landing,
        table=work.table("corpus").name,
        checkpoint=work.path("position"),
    )
    assert (
        work.table("corpus").read().count()
        == work.table("corpus_rejects").read().count()
        == 2
    )

    target_table = work.table("judged")
    run(
        "upsert",
        landing=landing,
        labeled=sources["labeled"],
        table=target_table.name,
        rejects=work.path("rejects"),
    )
    assert target_table.read().count() == 30
    assert target_table.read().filter("tweet_id = 0").first().tweet == "file 1"


def test_predict_scores_arbitrary_parquet_table(spark, work, model):
    spark.sql("VALUES (1, 'So NASTY'), (2, NULL) AS posts(id, body)").write.parquet(
        work.path("posts")
    )
    run(
        "predict",
        model=work.save_model(model),
        texts=work.path("posts"),
        column="body",
        output=work.path("scored"),
    )
    assert_same_rows(
        spark.read.parquet(work.path("scored")).select("id", "prediction"),
        [(1, 1), (2, None)],
    )


def test_named_query_writes_to_output_directory(spark, tmp_path, odd_dir):
    run("query", name="class_counts", data=odd_dir, output=tmp_path / "result")
    assert spark.read.parquet(str(tmp_path / "result")).columns == ["sentiment", "n"]


@pytest.mark.parametrize(
    ("text", "expected"),
    [("3000", 3_000), ("0.3", Fraction(3, 10)), ("1/4", Fraction(1, 4))],
)
def test_holdout_parses_as_count_or_fraction(text, expected):
    parsed = build_parser().parse_args(
        ["prepare", "--labeled=a", "--sentiment=b", "--output=c", f"--holdout={text}"]
    )
    assert parsed.holdout == expected and type(parsed.holdout) is type(expected)


@pytest.mark.parametrize("option", ["--holdout=1.5", "--holdout=-1", "--cap=0"])
def test_rejects_invalid_size_options(option):
    with pytest.raises(SystemExit):
        build_parser().parse_args(
            ["prepare", "--labeled=a", "--sentiment=b", "--output=c", option]
        )
