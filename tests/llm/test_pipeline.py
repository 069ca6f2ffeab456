"""End-to-end tests for the corpus pipeline. All PII is synthetic."""

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from lakerecon.llm.corpus import SCHEMAS
from tests.llm.support import documents, generate_text, replace_words
from tests.support.results import collect_sorted_rows

BENCHMARK_ITEM = generate_text(99, 30)
CLEAN_DOCS = {
    n: (generate_text(n, 120, lang), lang, f"s{n % 2}")
    for n, lang in enumerate(["ka", "sh"] * 5)
}
DIRTY_DOCS = [
    (20, None, "ka", "s0"),
    (21, "", None, None),
    (22, "1234 ---", "ka", "s0"),
    (23, "中文 λόγος", None, "s0"),
    (24, "the quick brown fox jumps over the lazy dog " * 9, None, "s0"),
    (30, *CLEAN_DOCS[0]),
    (31, replace_words(CLEAN_DOCS[1][0], [60]), "sh", "s0"),
    (
        40,
        f"{generate_text(40, 100)} {replace_words(BENCHMARK_ITEM, [9, 19])}",
        "ka",
        "s0",
    ),
    (50, f"{generate_text(50, 100)} ann@example.org", None, None),
    (2, *CLEAN_DOCS[2]),
    (None, generate_text(60, 50), "ka", "s1"),
]


@pytest.fixture
def stage_inputs(monkeypatch):
    """Capture the input rows of each pipeline stage, keyed by stage name."""
    inputs_by_stage = {}

    def wrap_stage(name, apply_stage):
        def capture_and_apply(spark, docs_df, sf_dir):
            inputs_by_stage[name] = docs_df.toArrow()
            return apply_stage(
                spark,
                documents(spark, [row[:4] for row in collect_sorted_rows(docs_df)]),
                sf_dir,
            )

        return name, capture_and_apply

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [wrap_stage(*stage) for stage in corpus_pipeline.STAGES],
    )
    return inputs_by_stage


def write_input_tables(spark, input_dir, records):
    benchmark_df = spark.createDataFrame([(1, BENCHMARK_ITEM)], SCHEMAS["benchmark"])
    pq.write_table(documents(spark, records).toArrow(), input_dir / "documents.parquet")
    pq.write_table(benchmark_df.toArrow(), input_dir / "benchmark.parquet")
    return str(input_dir)


def test_each_stage_removes_targeted_data_and_preserves_clean_documents(
    spark, tmp_path, stage_inputs
):
    input_dir = write_input_tables(
        spark, tmp_path, [(n, *row) for n, row in CLEAN_DOCS.items()] + DIRTY_DOCS
    )
    output_df = corpus_pipeline.run(spark, input_dir)

    def get_input_ids(stage):
        assert stage_inputs[stage].column_names == [
            "doc_id",
            "text",
            "lang",
            "source",
            "n_chars",
        ]
        return [
            doc_id for (doc_id,) in collect_sorted_rows(stage_inputs[stage], "doc_id")
        ]

    assert get_input_ids("jaccard_join") == [
        None,
        0,
        1,
        2,
        *range(2, 10),
        30,
        31,
        40,
        50,
    ]
    assert get_input_ids("decontamination") == [None, *range(10), 40, 50]
    assert get_input_ids("pii") == get_input_ids("source_mix") == [None, *range(10), 50]

    _, *unchanged_rows, redacted_row = collect_sorted_rows(stage_inputs["source_mix"])
    assert unchanged_rows == [(n, *row, len(row[0])) for n, row in CLEAN_DOCS.items()]
    assert redacted_row == (
        50,
        f"{generate_text(50, 100)} [EMAIL]",
        "ka",
        None,
        len(generate_text(50, 100)) + 8,
    )

    # Of 1,351 words, the null source contributes its 101 three times. s0 and s1 split the rest 1:2.
    words_by_source = collect_sorted_rows(output_df.groupBy("source").sum("taken"))
    assert words_by_source == [(None, 303), ("s0", 349), ("s1", 699)]
    assert all(
        len(text.split()) == taken
        for text, taken in collect_sorted_rows(output_df, "text", "taken")
    )


def test_empty_corpus_produces_empty_output(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_input_tables(spark, tmp_path, [])).isEmpty()
