"""Tests that each pipeline stage removes exactly the rows it is meant to filter out."""

import pytest

import corpus_pipeline
from cinegrove.llm.scratch import Scratch
from cinegrove.sources.files import Folder
from cinegrove.sources.store import Store, Table
from tests.llm.corpus import (
    as_ids,
    documents,
    apply_random_edits,
    generate_words,
    token_ids,
)


def text(seed: int, num_words: int = 200) -> str:
    return " ".join(generate_words(seed, num_words, "abcde"))


@pytest.fixture
def run(spark, tmp_path):
    def run_pipeline(rows):
        docs = documents(spark, rows)
        docs.write.parquet(f"{tmp_path}/documents.parquet")
        benchmark = documents(spark, [(0, text(99, 40))]).selectExpr(
            "doc_id AS item_id", "text"
        )
        benchmark.write.parquet(f"{tmp_path}/benchmark.parquet")
        return corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/out")

    return run_pipeline


def test_each_stage_removes_expected_rows(spark, run, tmp_path):
    near_duplicate = " ".join(apply_random_edits(text(2).split(), 0, 2))
    clean_texts = {1: text(1) + " ", 2: text(2), 3: text(3, 30_000), 4: text(4)}
    removed_by_stage = {
        "language_id": {10: None, 11: "", 12: "123 456", 13: "шесть новых слов"},
        "exact_dedup": {0: text(1), None: text(5)},
        "near_dedup": {20: near_duplicate, 21: text(2).upper()},
        "decontamination": {30: f"{text(6)} {text(99, 40)} {text(7)}"},
    }
    remaining = clean_texts | {
        n: doc_text
        for texts in removed_by_stage.values()
        for n, doc_text in texts.items()
    }
    rows = [
        (n, doc_text, None if n in (4, 13) else "en")
        for n, doc_text in remaining.items()
    ]
    pieces = run([*rows, rows[1]]).orderBy("doc_id", "piece").collect()

    for stage_name, texts in removed_by_stage.items():
        remaining = {n: doc_text for n, doc_text in remaining.items() if n not in texts}
        stage_df = Store(spark, f"{tmp_path}/out").read(Table(stage_name))
        assert stage_df.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        assert dict(stage_df.select("doc_id", "text").collect()) == remaining
    ids = [token for piece in pieces for token in as_ids(piece.ids)]
    assert ids == [
        token for doc_text in clean_texts.values() for token in token_ids(doc_text)
    ]

    docs = documents(spark, rows[:2]).select(
        "count", "kept", "text", "lang", "doc_id", "score"
    )
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert sorted(stage(spark, docs, str(tmp_path)).collect()) == sorted(
            docs.collect()
        )


def test_empty_input_returns_no_rows(run):
    assert run([]).collect() == []


def test_rerun_executes_only_incomplete_and_stale_stages(
    spark, tmp_path, monkeypatch, capsys
):
    stage_names = [name for name, _ in corpus_pipeline.STAGES]
    started_stages = []
    failing_stages = {"near_dedup"}

    def make_stub_stage(name):
        def stage(spark, docs, sf_dir):
            started_stages.append(name)
            return (
                docs.where("raise_error('stopped') is null")
                if name in failing_stages
                else docs
            )

        return name, stage

    def append_row(table_name):
        documents(spark, [(1, text(1))]).write.parquet(
            f"{tmp_path}/{table_name}.parquet", "append"
        )

    def run_and_list_stages():
        started_stages.clear()
        corpus_pipeline.main([str(tmp_path), f"{tmp_path}/out"])
        return started_stages

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", list(map(make_stub_stage, stage_names))
    )
    append_row("documents")
    append_row("benchmark")
    with pytest.raises(Exception, match="stopped"):
        run_and_list_stages()
    failing_stages.clear()
    assert run_and_list_stages() == stage_names[2:]
    assert run_and_list_stages() == []
    append_row("benchmark")
    assert run_and_list_stages() == stage_names[3:]
    monkeypatch.setattr(corpus_pipeline, "read_tokenizer", lambda: "another definition")
    assert run_and_list_stages() == stage_names[4:]
    append_row("documents")
    assert run_and_list_stages() == stage_names
    assert capsys.readouterr().out.endswith("packing: 2 rows\n")


def test_scratch_tables_are_cleaned_up_on_error(spark):
    with pytest.raises(ConnectionError), Scratch(spark) as scratch:
        scratch_df = scratch.store(spark.range(5))
        result_df, (folder, _, file_name) = scratch.result(
            scratch_df
        ), scratch_df.inputFiles()[0].rpartition("/")
        raise ConnectionError
    assert result_df.count() == 5 and not Folder(spark, folder).exists(file_name)
