"""Test the pipeline on synthetic cases and the trained models on held-out sample rows."""

from pathlib import Path

import duckdb
import pandas as pd
import pytest

import corpus_pipeline
from hourcast.llm import queries
from hourcast.sql_checks import build_statement
from hourcast.workspace import create_small_dataframe, written
from tests.compare import assert_same_rows, local
from tests.llm.corpora import EDGE_CASE_TEXTS, replace_random_words, generate_text

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, kept int, `a.b` int"


def write_corpus(spark, output_dir, texts):
    rows = [
        (doc_id, text, None if doc_id == 5 else "aa", None, None, 1, 2)
        for doc_id, text in texts
    ]
    create_small_dataframe(spark, rows, SCHEMA).write.parquet(
        f"{output_dir}/documents.parquet"
    )
    labels = [(doc_id, int(doc_id < 40)) for doc_id in [*range(40), 60]]
    create_small_dataframe(spark, labels, "doc_id long, quality int").write.parquet(
        f"{output_dir}/labels.parquet"
    )
    return str(output_dir)


def test_each_stage_removes_its_injected_bad_data(spark, tmp_path):
    passage = generate_text(99, 60)
    clean_texts = {n: generate_text(n, 150) for n in range(40)} | {
        40: generate_text(40, 9000),
        None: generate_text(41, 150),
    }
    clean_texts[42] = f"{generate_text(42, 150)} <{passage}>"
    bad_texts = {
        50: "漢字 " * 40,
        60: generate_text(60, 150).replace(" ", "### "),
        61: "ka " * 100,
        70: clean_texts[1],
        71: replace_random_words(clean_texts[2], 0, 2),
        80: f"{generate_text(80, 150)} [{passage}]",
    }
    edge_cases = list(enumerate(EDGE_CASE_TEXTS, start=100))
    data_dir = write_corpus(
        spark,
        tmp_path,
        [*(clean_texts | bad_texts).items(), *edge_cases, (3, clean_texts[3])],
    )

    docs_df, id_diffs_by_stage = queries.read_table(spark, data_dir, "documents"), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        input_dtypes, docs_df = docs_df.dtypes, written(stage(spark, docs_df, data_dir))
        assert docs_df.dtypes == input_dtypes
        id_diffs_by_stage.append(
            {row.doc_id for row in docs_df.collect()} ^ set(clean_texts)
        )
    ids_with_letters = {
        doc_id for doc_id, text in edge_cases if any(map(str.isalpha, text or ""))
    }
    assert id_diffs_by_stage == [
        {60, 61, 70, 71, 80} | ids_with_letters,
        {70, 71, 80},
        {80},
        {80},
    ]
    expected = clean_texts | {80: f"{generate_text(80, 150)} []"}
    actual = docs_df.collect()
    assert (
        len(actual) == len(expected)
        and {row.doc_id: row.text for row in actual} == expected
    )
    assert all(row.n_chars == len(row.text) for row in actual)

    pieces = corpus_pipeline.pack_sequences(spark, docs_df, data_dir).collect()
    assert {row.doc_id for row in pieces} == set(expected)
    assert {row.doc_id for row in pieces if row.piece} == {40}


def test_quality_stage_drops_null_texts_and_keeps_duplicate_rows(spark, tmp_path):
    data_dir = write_corpus(
        spark, tmp_path, [(1, None), (2, ""), *[(3, generate_text(3, 90))] * 2]
    )
    docs_df = queries.read_table(spark, data_dir, "documents")
    filtered_df = corpus_pipeline.keep_good_quality(spark, docs_df, data_dir)
    assert [row.doc_id for row in filtered_df.collect()] == [3, 3]


def test_empty_corpus_returns_no_rows_and_cleans_up_scratch_dirs(spark, tmp_path):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    dirs_before = set(checkpoint_dir.glob("hourcast-scratch-*"))
    assert corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [])).collect() == []
    assert set(checkpoint_dir.glob("hourcast-scratch-*")) == dirs_before


@pytest.mark.parametrize(
    "name", ["url_verdicts", "nearest_embeddings", "near_duplicate_groups"]
)
def test_job_matches_reference_sql(spark, sample_dir, name):
    with duckdb.connect() as conn:
        for table in ("documents", "embeddings", "pages"):
            conn.read_parquet(f"{sample_dir}/{table}.parquet").create_view(table)
        expected = conn.sql(build_statement(name)).to_arrow_table()
    assert_same_rows(getattr(queries, name)(spark, sample_dir).toArrow(), expected)


def test_language_id_accuracy_on_held_out_rows(spark, sample_dir):
    predictions = local(queries.document_languages(spark, sample_dir))
    joined = predictions.merge(pd.read_parquet(f"{sample_dir}/documents.parquet"))
    assert joined.held_out.mean() == pytest.approx(1 / 4, abs=0.05)
    assert (joined.lang_pred == joined.lang)[joined.held_out].mean() > 0.95


def test_held_out_likelihood_beats_unigram_baseline(spark, sample_dir):
    scores = local(queries.language_model_scores(spark, sample_dir))
    assert set(scores.train_tokens) == {scores.n_tokens[~scores.held_out].sum()}
    assert (
        scores.base_score[scores.held_out].sum()
        < scores.score[scores.held_out].sum()
        < 0
    )


def test_quality_predictions_match_labels(spark, sample_dir):
    predictions = local(queries.quality_verdicts(spark, sample_dir))
    joined = predictions.merge(pd.read_parquet(f"{sample_dir}/labels.parquet"))
    assert not predictions.kept[predictions.base_failed].any()
    assert (joined.kept == joined.quality)[~joined.base_failed].mean() > 0.95
