"""License scanning finds every occurrence of a license name and matches edited notices."""

import pytest

from inktrail.llm.license_texts import NOTICES, LicenseTemplate
from inktrail.llm.licenses import scan_licenses
from tests.llm.corpus import documents, edge_case_rows, prose
from tests.support.compare import assert_same_rows

TERMS = [f"term{n}" for n in range(300)]
NOTICE_TEXT_BY_LABEL = {notice.label: notice.text for notice in NOTICES}


def find_license_spans(spark, texts, **options):
    spans = scan_licenses(documents(spark, list(enumerate(texts))), **options).spans
    return spans.select("doc_id", "label", "first_word", "length", "similarity")


@pytest.mark.parametrize("scale", ["spark", "as_if_huge"])
def test_shifted_diagonals_merge_into_one_verified_span(request, spark, scale):
    request.getfixturevalue(scale)
    padding = ["before"] * 10
    texts = [
        padding + TERMS + padding,
        padding + TERMS[:100] + ["added"] * 20 + TERMS[100:200] + TERMS[210:],
        ["other" if n % 10 == 5 else term for n, term in enumerate(TERMS)],
        TERMS + TERMS,
        TERMS[:120],
        [TERMS[n + 20 - n % 30 // 10 * 20] for n in range(300)],
    ]
    template = LicenseTemplate("own", " ".join(TERMS))
    actual = find_license_spans(spark, list(map(" ".join, texts)), templates=[template])
    expected = [
        (0, "own", 10, 300, 1.0),
        (1, "own", 10, 310, 1 - 30 / 310),
        (2, "own", 0, 300, 0.9),
        (3, "own", 0, 300, 1.0),
        (3, "own", 300, 300, 1.0),
    ]
    assert_same_rows(actual, expected)


def test_each_notice_matches_only_its_own_template(spark):
    comments = [
        text.replace("\n", "\n * ").upper() for text in NOTICE_TEXT_BY_LABEL.values()
    ]
    texts = [f"{prose(18, 1)}\n/* {comment} */" for comment in comments]
    actual = find_license_spans(spark, texts, templates=NOTICES).drop("length")
    assert_same_rows(
        actual, [(n, label, 18, 1.0) for n, label in enumerate(NOTICE_TEXT_BY_LABEL)]
    )


def test_matches_only_whole_names_and_reports_every_occurrence(spark):
    texts = [
        "cc by CC-BY-SA",
        "GNU General Store, General Public License",
        "submit license",
    ]
    expected = [
        (0, "cc-by", 0, 2, 1.0),
        (0, "cc-by", 2, 2, 1.0),
        (0, "cc-by-sa", 2, 3, 1.0),
    ]
    assert_same_rows(find_license_spans(spark, texts), expected)


def test_edge_case_rows_are_preserved_and_fully_scanned(spark):
    licensed_rows = [
        (None, "MIT License"),
        (9010, "CC BY"),
        *[(1, f"{prose(40_000, 1)} CC BY")] * 2,
    ]
    scan = scan_licenses(documents(spark, edge_case_rows() + licensed_rows))
    assert_same_rows(
        scan.documents.select("doc_id"),
        [row[:1] for row in edge_case_rows() + licensed_rows],
    )
    assert_same_rows(
        scan.spans.select("doc_id", "first_word"), [(None, 0), (9010, 0), (1, 40_000)]
    )


def test_empty_input_returns_no_rows_and_blank_templates_raise(spark):
    assert all(df.isEmpty() for df in scan_licenses(documents(spark, [])))
    with pytest.raises(ValueError, match="templates"):
        scan_licenses(documents(spark, []), [LicenseTemplate("blank", "...")])
