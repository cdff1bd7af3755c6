"""Tests for quality classification and language identification on held-out rows. Inline texts are synthetic."""

import zlib

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import DOCUMENT_SCHEMA, EDGE_CASE_TEXTS, prose
from tests.support.compare import physical_plan
from tonewatch.llm.kernels.ftrl import Ftrl
from tonewatch.llm.kernels.hypervectors import bundle_profiles, ngram_vectors
from tonewatch.llm.language import train_language_model
from tonewatch.llm.quality import train_quality_model
from tonewatch.llm.queries import language_predictions, quality_scores
from tonewatch.llm.tables import read_table
from tonewatch.operators.frames import create_small_df

LABEL_SCHEMA = "doc_id bigint, quality int"
CYRILLIC_SYLLABLES = ("ка", "ло", "ми", "стр", "жу")


def junk(seed, words):
    return prose(seed, words).replace(" ", "### ")


def fold(doc_id, n_folds):
    return zlib.crc32(str(doc_id).encode()) % n_folds


def test_single_ftrl_update_matches_closed_form():
    learner = Ftrl(buckets=64, longest_ngram=1, alpha=2, beta=1, l1=0.1, l2=0.5)
    weights = learner.weights(
        learner.learn(learner.empty_state(), pa.array(["word"]), np.array([1]))
    )
    assert weights[weights != 0] == pytest.approx([(0.5 - 0.1) / ((1 + 0.5) / 2 + 0.5)])


def test_quality_accuracy_on_held_out_documents(spark, sample_dir):
    scored = (
        quality_scores(spark, sample_dir)
        .join(read_table(spark, sample_dir, "labels"), "doc_id", "left")
        .collect()
    )
    assert len(scored) == read_table(spark, sample_dir, "documents").count()
    assert all(
        row.held_out == (fold(row.doc_id, 4) == 2)
        and row.predicted == (row.score >= 0.7)
        for row in scored
    )
    for label in (0, 1):
        assert (
            np.mean(
                [
                    row.predicted == label
                    for row in scored
                    if row.held_out and row.quality == label
                ]
            )
            >= 0.95
        )


def test_quality_model_trains_on_dirty_data_and_scores_full_text(spark):
    rows = [(n, (prose if n % 2 else junk)(n, 30)) for n in range(80)] + [
        (80, None),
        (1, prose(1, 30)),
        (None, "x"),
    ]
    labels_df = create_small_df(
        spark,
        [*((n, n % 2) for n in range(90)), (3, None), (3, 7), (None, 1), (5, 1)],
        LABEL_SCHEMA,
    )
    train_df = create_small_df(spark, rows, DOCUMENT_SCHEMA)
    model = train_quality_model(train_df, labels_df, max_examples=60)
    assert model.n_examples == 60
    repartitioned_model = train_quality_model(
        train_df.repartition(5), labels_df, max_examples=60
    )
    np.testing.assert_allclose(repartitioned_model.weights, model.weights)

    texts = [
        prose(100, 50),
        f"{prose(101, 2_000)} {junk(102, 60_000)}",
        *EDGE_CASE_TEXTS,
        None,
    ]
    test_df = create_small_df(
        spark,
        [(n, text, "mine") for n, text in enumerate(texts)],
        f"{DOCUMENT_SCHEMA}, score string",
    )
    clean, noisy, null, empty, blank, *rest = sorted(model.score(test_df).collect())
    assert (clean.predicted, noisy.predicted) == (
        1,
        0,
    ) and null.score == empty.score == blank.score
    assert all(0 <= row.score <= 1 for row in rest)
    plan = physical_plan(model.score(test_df).filter("predicted = 1"))
    assert "Exchange" not in plan and plan.count(") ArrowEvalPython") == 1


def test_quality_score_is_one_half_without_labels(spark):
    docs_df = create_small_df(spark, [(1, "text")], DOCUMENT_SCHEMA)
    model = train_quality_model(docs_df, create_small_df(spark, [], LABEL_SCHEMA))
    assert (
        model.score(docs_df).first().score == 0.5
        and model.score(docs_df.limit(0)).isEmpty()
    )


def test_profile_is_weighted_sum_of_order_sensitive_ngram_vectors():
    ngrams = np.array(
        [[ord(letter) for letter in ngram] for ngram in (" ab", "ab ", "b a")]
    )
    profile, swapped = bundle_profiles(
        pa.array(["Ab, 12 ab!", "ba ba"]), np.arange(2), 4096
    )
    np.testing.assert_allclose(
        profile, np.sqrt([2, 2, 1]) @ ngram_vectors(ngrams, 4096), rtol=1e-5
    )
    assert abs(profile @ swapped) / (profile @ profile) < 0.1


def test_language_accuracy_on_held_out_documents(spark, sample_dir):
    rows = (
        language_predictions(spark, sample_dir)
        .join(read_table(spark, sample_dir, "documents"), "doc_id")
        .collect()
    )
    assert all(
        row.held_out == (fold(row.doc_id, 5) == 0) and 0 <= row.score <= 1
        for row in rows
    )
    assert np.mean([row.lang_pred == row.lang for row in rows if row.held_out]) >= 0.98


def test_language_model_handles_multiple_scripts_and_texts_without_letters(spark):
    train_rows = [
        ("latin", prose(1, 300)),
        ("cyrillic", prose(2, 300, CYRILLIC_SYLLABLES)),
    ]
    train_rows += [(None, "x"), ("digits", "12"), ("void", None)]
    model = train_language_model(
        create_small_df(spark, train_rows * 2, "lang string, text string")
    )
    assert model.languages == ("cyrillic", "latin")
    expected = {
        prose(3, 5).upper(): "latin",
        f"{prose(4, 500)} {prose(5, 100_000, CYRILLIC_SYLLABLES)}": "cyrillic",
        **dict.fromkeys(
            [None, "", " \n", "1234 !!", "😀\N{COMBINING ACUTE ACCENT}"], "und"
        ),
    }
    docs_df = create_small_df(
        spark,
        [(text, 1, "mine") for text in expected],
        "text string, lang_pred int, score string",
    )
    assert {
        row.text: row.lang_pred for row in model.predict(docs_df).collect()
    } == expected
    assert "Exchange" not in physical_plan(model.predict(docs_df))


def test_language_is_undetermined_without_training_data(spark):
    model = train_language_model(create_small_df(spark, [], "lang string, text string"))
    assert model.predict(
        create_small_df(spark, [(1, "text")], DOCUMENT_SCHEMA)
    ).first()[2:] == ("und", 0)
