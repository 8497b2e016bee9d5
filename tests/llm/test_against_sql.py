"""Compare the queries with brute-force reference SQL on the sample corpus and edge-case texts."""

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from inktrail.llm import queries, queries_sql
from tests.llm.corpus import edge_case_rows
from tests.support.compare import assert_same_rows


@pytest.fixture(params=["sample", "odd"])
def corpus(request, tmp_path):
    if request.param == "sample":
        return request.getfixturevalue("sample_folder")
    texts = [text for _, text in edge_case_rows()]
    texts += [
        "CC BY cc-by MIT_license émit license",
        "a a a a a a\n\n\na\r\na\na",
        "X",
        "<b>&|#",
    ]
    rows = [
        {"doc_id": n, "text": t, "lang": "en", "source": "web"}
        for n, t in enumerate(texts)
    ]
    pq.write_table(pa.Table.from_pylist(rows), tmp_path / "documents.parquet")
    return str(tmp_path)


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.jaccard_components, queries_sql.JACCARD_COMPONENTS),
        (queries.rule_verdicts, queries_sql.BASE_RULE_COUNTS),
        (queries.license_findings, queries_sql.BASE_LICENSE_POSITIONS),
    ],
    ids=["jaccard", "rules", "licenses"],
)
def test_query_matches_reference_sql(spark, corpus, query, sql):
    with duckdb.connect() as conn:
        conn.read_parquet(f"{corpus}/documents.parquet").create_view("documents")
        expected = conn.sql(sql).to_arrow_table()
    actual = query(spark, corpus).toArrow().select(range(expected.num_columns))
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(actual, expected)
