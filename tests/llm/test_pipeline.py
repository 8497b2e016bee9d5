"""Each pipeline stage removes exactly the documents it targets."""

import pytest

import corpus_pipeline
from tests.llm.corpus import documents, check_and_drop_conflicting_columns, prose, words
from tests.support.compare import assert_same_rows
from tests.support.rows import create_dataframe

LANGUAGES = ("north", "south", "east")
CLEAN_DOCS = [
    (n, prose(60 + n, n, LANGUAGES[n % 3]), LANGUAGES[n % 3]) for n in range(200)
]
CLEAN_DOCS += [(None, prose(80, 200), None), (201, prose(30_000, 201), "north")]
BENCHMARK_QUESTION = prose(30, 500)
# Synthetic documents that each filter stage must remove.
LOW_QUALITY_DOCS = [(n, "### ".join(words(80, n)), "north") for n in range(300, 330)]
LOW_QUALITY_DOCS += [(330, None, "north"), (331, "", None)]
UNKNOWN_LANGUAGE_DOCS = [
    (
        400,
        " ".join(chr(0x3B1 + n % 9) + chr(0x3B1 + n // 9) * 4 for n in range(80)),
        None,
    )
]
DUPLICATE_DOCS = [
    CLEAN_DOCS[1],
    (410, *CLEAN_DOCS[2][1:]),
    (411, f"{CLEAN_DOCS[99][1]} Vik ja.", "north"),
]
CONTAMINATED_DOCS = [(420, f"{prose(90, 420)} {BENCHMARK_QUESTION}", "north")]


def write_tables(spark, folder, rows):
    labels = [(doc_id, 1) for doc_id in range(0, 200, 2)] + [(300, 0), (None, None)]
    tables = {
        "documents": documents(spark, rows, ", lang string"),
        "labels": create_dataframe(spark, "doc_id bigint, quality int", labels),
        "benchmark": create_dataframe(
            spark, "item_id bigint, text string", [(1, BENCHMARK_QUESTION)]
        ),
    }
    for name, df in tables.items():
        df.write.parquet(f"{folder}/{name}.parquet")
    return tables["documents"]


def test_stages_run_in_order_and_resume_after_failure(spark, tmp_path, monkeypatch):
    def fail_stage(spark, docs, folder):
        return docs.filter("raise_error('stopped') IS NULL")

    remaining_rows = (
        CLEAN_DOCS
        + CONTAMINATED_DOCS
        + DUPLICATE_DOCS
        + UNKNOWN_LANGUAGE_DOCS
        + LOW_QUALITY_DOCS
    )
    stages = corpus_pipeline.STAGES
    input_docs = write_tables(spark, tmp_path, remaining_rows)
    output_dir = str(tmp_path / "out")
    failing_stages = [(name, fail_stage) for name, _ in stages]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages[:2] + failing_stages[2:])
    with pytest.raises(Exception, match="stopped"):
        corpus_pipeline.run(spark, str(tmp_path), output_dir)
    monkeypatch.setattr(corpus_pipeline, "STAGES", failing_stages[:2] + stages[2:])
    pieces = corpus_pipeline.run(spark, str(tmp_path), output_dir)

    for (name, _), removed_rows in zip(
        stages,
        [LOW_QUALITY_DOCS, UNKNOWN_LANGUAGE_DOCS, DUPLICATE_DOCS, CONTAMINATED_DOCS],
    ):
        remaining_rows = remaining_rows[: -len(removed_rows)]
        assert_same_rows(
            check_and_drop_conflicting_columns(
                spark.read.parquet(f"{output_dir}/{name}"), input_docs
            ),
            remaining_rows,
        )
    assert_same_rows(
        pieces.filter("start = 0").select("doc_id"), [row[:1] for row in CLEAN_DOCS]
    )


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    write_tables(spark, tmp_path, [])
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
