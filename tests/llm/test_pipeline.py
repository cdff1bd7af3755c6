"""Tests for the pipeline with injected defects, empty tables and executor loss, using synthetic documents."""

import pytest

import corpus_pipeline
from tests.llm.support import replace_random_words, prose
from tests.support.compare import assert_same_rows, physical_plan
from tests.support.failures import losing_executors
from tonewatch.llm.tables import read_table
from tonewatch.operators.frames import create_small_df
from tonewatch.session import materialize

ITEM, PASSAGE = prose(1, 25), prose(2, 60)
CLEAN_DOCS = {n: prose(100 + n, 150) for n in range(40)}
LOW_QUALITY_DOCS = {n: prose(100 + n, 150).replace(" ", "!! ") for n in range(40, 60)}
DUPLICATE_DOCS = {60: CLEAN_DOCS[0], 61: replace_random_words(CLEAN_DOCS[1], 1, 2)}
SHARED_PASSAGE_DOCS = {n: f"{prose(n, 100)} {n} {PASSAGE}" for n in (62, 63)}
CONTAMINATED_DOCS = {64: f"{prose(64, 100)} {replace_random_words(ITEM, 2, 3)}"}
ALL_DOCS = (
    CLEAN_DOCS
    | LOW_QUALITY_DOCS
    | DUPLICATE_DOCS
    | SHARED_PASSAGE_DOCS
    | CONTAMINATED_DOCS
    | {65: PASSAGE}
)
TRIMMED_DOCS = {
    n: text.removesuffix(f" {PASSAGE}") for n, text in SHARED_PASSAGE_DOCS.items()
}


def write_input_tables(spark, data_dir, documents, labels, items):
    tables = {
        "documents": create_small_df(
            spark, documents, f"{corpus_pipeline.DOCUMENT_SCHEMA}, score string"
        ),
        "labels": create_small_df(spark, labels, "doc_id bigint, quality int"),
        "benchmark": create_small_df(spark, items, "item_id bigint, text string"),
    }
    for name, df in tables.items():
        df.write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


def to_document_rows(texts_by_id):
    return [
        (doc_id, text, "en", None, len(text)) for doc_id, text in texts_by_id.items()
    ]


@pytest.fixture(scope="module")
def planted_dir(spark, tmp_path_factory):
    documents = [(*row, "mine") for row in to_document_rows(ALL_DOCS)]
    labels = [(doc_id, int(doc_id in CLEAN_DOCS)) for doc_id in range(0, 60, 2)]
    return write_input_tables(
        spark,
        tmp_path_factory.mktemp("planted"),
        documents + documents[2:3],
        labels,
        [(1, ITEM)],
    )


def test_each_stage_removes_only_its_target_cases(spark, planted_dir):
    docs_df = read_table(spark, planted_dir, "documents")
    stage_outputs = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        result_df = stage(spark, docs_df, planted_dir)
        assert physical_plan(result_df).count(") ArrowEvalPython") <= 1
        stage_outputs.append(docs_df := materialize(result_df))
    assert_same_rows(
        stage_outputs[0].distinct(),
        to_document_rows(
            {
                doc_id: text
                for doc_id, text in ALL_DOCS.items()
                if doc_id not in LOW_QUALITY_DOCS
            }
        ),
    )
    assert_same_rows(
        stage_outputs[1],
        to_document_rows(
            CLEAN_DOCS | SHARED_PASSAGE_DOCS | CONTAMINATED_DOCS | {65: PASSAGE}
        ),
    )
    assert_same_rows(
        stage_outputs[2],
        to_document_rows(CLEAN_DOCS | TRIMMED_DOCS | CONTAMINATED_DOCS),
    )
    assert_same_rows(stage_outputs[3], to_document_rows(CLEAN_DOCS | TRIMMED_DOCS))


def test_run_packs_retained_documents_despite_executor_loss(spark, planted_dir):
    with losing_executors(spark):
        packed_df = corpus_pipeline.run(spark, planted_dir)
    assert_same_rows(packed_df.select("doc_id"), zip(CLEAN_DOCS | TRIMMED_DOCS))


@pytest.mark.parametrize(
    "ids", [[], [1, 2, None]], ids=["no rows", "null texts and no labels"]
)
def test_run_handles_empty_tables_and_null_texts(spark, tmp_path, ids):
    data_dir = write_input_tables(
        spark, tmp_path, [(doc_id, *[None] * 5) for doc_id in ids], [], []
    )
    assert_same_rows(
        corpus_pipeline.run(spark, data_dir).select("doc_id", "length"),
        [(doc_id, 1) for doc_id in ids],
    )
