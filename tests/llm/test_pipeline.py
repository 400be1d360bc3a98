"""End-to-end tests for the corpus pipeline."""

import pytest

import corpus_pipeline
from buyerscope.llm.jobs import TOKENIZER_FILE
from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents_df, generate_random_text

SCHEMA = "doc_id long, text string, lang string"


def write_tables(spark, directory, document_rows, benchmark_rows):
    make_documents_df(spark, document_rows, SCHEMA).write.parquet(
        str(directory / "documents.parquet")
    )
    benchmark_df = make_documents_df(spark, benchmark_rows, "item_id long, text string")
    benchmark_df.write.parquet(str(directory / "benchmark.parquet"))


def test_each_stage_drops_expected_rows_and_rerun_reuses_output(spark, tmp_path):
    texts = [generate_random_text(150, seed) for seed in range(4)]
    benchmark_text = generate_random_text(30, "item")
    clean_rows = [(10 + n, text, "aa") for n, text in enumerate(texts)]
    clean_rows += [
        (20, generate_random_text(150, 9, "uvwxyz"), "bb"),
        (None, generate_random_text(40_000, 8), None),
    ]
    dropped_by_stage = {
        "language_id": [(n, text, "aa") for n, text in enumerate(EDGE_CASE_TEXTS[:4])],
        "exact_dedup": [clean_rows[0], (30, texts[1].replace(" ", "\n"), "aa")],
        "near_dedup": [(31, texts[2] + " abc", None)],
        "decontamination": [
            (32, f"{generate_random_text(90, 7)} {benchmark_text}", "aa")
        ],
    }
    rows = clean_rows + [
        row for dropped_rows in dropped_by_stage.values() for row in dropped_rows
    ]
    write_tables(spark, tmp_path, rows, [(1, benchmark_text)])
    output_dir = tmp_path / "output"
    packed_df = corpus_pipeline.run(spark, str(tmp_path), str(output_dir))
    for stage_name, dropped_rows in dropped_by_stage.items():
        for dropped_row in dropped_rows:
            rows.remove(dropped_row)
        stage_df = spark.read.parquet(str(output_dir / stage_name))
        assert stage_df.columns == make_documents_df(spark, [], SCHEMA).columns
        assert sorted((row[:3] for row in stage_df.collect()), key=repr) == sorted(
            rows, key=repr
        )
    assert {row.doc_id for row in packed_df.collect()} == {row[0] for row in clean_rows}
    files = sorted(output_dir.rglob("*.parquet"))
    corpus_pipeline.run(spark, str(tmp_path), str(output_dir))
    assert sorted(output_dir.rglob("*.parquet")) == files


def test_tokenizer_change_reruns_only_packing(spark, tiny_dir, tmp_path, monkeypatch):
    stage_names = [name for name, _ in corpus_pipeline.STAGES]
    executed_stages = []

    def make_stub_stage(name):
        def stage(spark, docs_df, input_dir):
            executed_stages.append(name)
            return docs_df

        return name, stage

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", list(map(make_stub_stage, stage_names))
    )
    monkeypatch.setenv("TOKENIZER_DIR", str(tmp_path))
    with pytest.raises(FileNotFoundError):
        corpus_pipeline.run(spark, tiny_dir)
    # Dummy tokenizer files are enough because the stubbed stages never read them.
    for definition in ("first", "first", "second"):
        (tmp_path / TOKENIZER_FILE).write_text(definition)
        corpus_pipeline.run(spark, tiny_dir, str(tmp_path / "output"))
    assert executed_stages == [*stage_names, "packing"]


def test_empty_tables(spark, tmp_path):
    write_tables(spark, tmp_path, [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
