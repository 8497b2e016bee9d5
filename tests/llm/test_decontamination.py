"""Decontamination detects reparameterised leaks and ignores near misses. Items are synthetic."""

import re

import pytest

from inktrail.llm import queries, templates
from inktrail.llm.decontamination import (
    LeakRules,
    decontaminate,
    find_leaks,
    flag_contaminated,
)
from tests.llm.corpus import (
    documents,
    edge_case_rows,
    check_and_drop_conflicting_columns,
    prose,
    with_conflicting_columns,
    words,
)
from tests.support.compare import assert_same_rows
from tests.support.rows import create_dataframe, read_rows

WORD_PROBLEM_TEMPLATE = (
    "{} has {} baskets and hands {} of them to {}. If {} then walks {} {} to the market, how many "
    "baskets does {} have left?"
)
ORIGINAL_PROBLEM = WORD_PROBLEM_TEMPLATE.format(
    "Alice", 12, 5, "Bob", "Bob", 3, "km", "Alice"
)
INSTRUCTION = (
    "Read the passage below with care and then pick the best of the four answers given:"
)
BENCHMARK_ITEMS = [
    (1, ORIGINAL_PROBLEM),
    (2, prose(60, 2)),
    (3, "What is the capital of Norway?"),
    (4, "Sum 11, 12, 13, 14, 15, 16, 17, 18, 19."),
    (5, WORD_PROBLEM_TEMPLATE.format("Uma", 7, 2, "Vic", "Vic", 9, "miles", "Uma")),
    *[(100 + n, f"{INSTRUCTION} {' '.join(words(20, 100 + n))}") for n in range(20)],
    (1, ORIGINAL_PROBLEM),
    (6, None),
    (7, ""),
    (8, "Vik ja."),
]


def benchmark(spark, items=BENCHMARK_ITEMS):
    return with_conflicting_columns(
        create_dataframe(spark, "item_id bigint, text string", items)
    )


def hidden(passage):
    return f"{prose(45, 70)}\n{passage}\n{prose(45, 71)}"


@pytest.mark.parametrize("scale", ["spark", "as_if_huge"])
def test_detects_leaks_and_ignores_near_misses(request, spark, scale):
    request.getfixturevalue(scale)
    reparameterised = WORD_PROBLEM_TEMPLATE.format(
        "Mary Ann", "1,200", "forty", "Éric", "Éric", 2.5, "miles", "Mary Ann"
    )
    cases = {
        ORIGINAL_PROBLEM: (1, False),
        ORIGINAL_PROBLEM.lower(): (1, False),
        ORIGINAL_PROBLEM.upper().replace(" ", " \n "): (1, False),
        reparameterised: (1, True),
        WORD_PROBLEM_TEMPLATE.format(
            "Alice", 8, 6, "Bob", "Bob", 2, "miles", "Alice"
        ).lower(): (1, True),
        f"{reparameterised} {WORD_PROBLEM_TEMPLATE.format('Jo', 4, 1, 'Al', 'Al', 6, 'm', 'Jo')}": (
            1,
            True,
        ),
        " ".join(prose(60, 2).split()[20:33]): (2, False),
        "What is the capital of New Zealand?": (3, True),
        BENCHMARK_ITEMS[3][1]: (4, False),
        BENCHMARK_ITEMS[7][1]: (102, False),
        WORD_PROBLEM_TEMPLATE.format("Ada", 9, 2, "Ben", "Cleo", 4, "m", "Dan"): None,
        " ".join(prose(60, 2).split()[20:32]): None,
        "Sum 21, 22, 23, 24, 25, 26, 27, 28, 29.": None,
        INSTRUCTION: None,
        INSTRUCTION.lower(): None,
        "Vik ja.": None,
    }
    docs = documents(spark, [(n, hidden(passage)) for n, passage in enumerate(cases)])
    leaks = find_leaks(docs, benchmark(spark)).select(
        "doc_id", "item_id", "reparameterised"
    )
    assert_same_rows(
        leaks, [(n, *leak) for n, leak in enumerate(cases.values()) if leak]
    )


def test_distinct_entities_must_map_to_distinct_names(spark):
    docs = documents(
        spark,
        [(1, WORD_PROBLEM_TEMPLATE.format("Ada", 9, 2, "Ada", "Ada", 4, "m", "Ada"))],
    )
    assert find_leaks(docs, benchmark(spark), LeakRules(min_consistency=1)).isEmpty()


def test_edge_case_rows_are_flagged_by_text_not_id(spark):
    contaminated_rows = [
        (9010, ORIGINAL_PROBLEM),
        (None, ORIGINAL_PROBLEM),
        *[(1, f"{prose(40_000, 1)} {ORIGINAL_PROBLEM}")] * 2,
    ]
    docs = documents(spark, edge_case_rows() + contaminated_rows)
    flags = flag_contaminated(docs, benchmark(spark)).select(
        "doc_id", "contaminated", "n_items"
    )
    expected = [
        (row[0], row in contaminated_rows, int(row in contaminated_rows))
        for row in edge_case_rows() + contaminated_rows
    ]
    assert_same_rows(flags, expected)
    assert_same_rows(
        check_and_drop_conflicting_columns(decontaminate(docs, benchmark(spark)), docs),
        edge_case_rows(),
    )


def test_handles_empty_corpus_and_empty_benchmark(spark):
    assert decontaminate(documents(spark, []), benchmark(spark)).isEmpty()
    assert (
        decontaminate(
            documents(spark, [(1, ORIGINAL_PROBLEM)]), benchmark(spark, [])
        ).count()
        == 1
    )


def test_plan_tokenises_once_without_python_udfs_or_shuffles(
    spark, sample_folder, capsys
):
    canonical = templates.canonicalise(
        queries.read_table(spark, sample_folder, "documents")
    )
    templates.with_windows(canonical, [5, 8]).filter("digest % 7 = 0").explain(
        "formatted"
    )
    plan = capsys.readouterr().out
    assert plan.count("regexp_extract_all") == 1 and not re.search(
        "Python|Arrow|Exchange", plan
    )


def test_sample_corpus_flags_match_13_gram_baseline(spark, sample_folder):
    def extract_ngrams(row):
        tokens = re.findall(r"\w+", row["text"].lower())
        return set(zip(*(tokens[n:] for n in range(13))))

    benchmark_ngrams = set().union(
        *map(extract_ngrams, read_rows(sample_folder, "benchmark"))
    )
    docs = read_rows(sample_folder, "documents")
    flags = queries.benchmark_leaks(spark, sample_folder).select(
        "doc_id", "contaminated"
    )
    assert_same_rows(
        flags,
        [(row["doc_id"], bool(extract_ngrams(row) & benchmark_ngrams)) for row in docs],
    )


def test_detects_boilerplate_only_item(spark):
    items = [*BENCHMARK_ITEMS, (99, INSTRUCTION)]
    leaks = find_leaks(
        documents(spark, [(1, hidden(INSTRUCTION))]), benchmark(spark, items)
    )
    assert_same_rows(leaks.select("doc_id", "item_id", "coverage"), [(1, 99, 1.0)])


def make_text(count, seed):
    return " ".join(words(count, seed))


@pytest.mark.parametrize("scale", ["spark", "as_if_huge"])
def test_detects_passage_shared_by_many_questions(request, spark, scale):
    request.getfixturevalue(scale)
    # First item ID -> (words in the passage, number of questions, words per question).
    question_sets = {
        100: (200, 16, 10),
        200: (200, 17, 10),
        300: (20, 40, 10),
        400: (60, 17, 120),
    }
    items = []
    docs = [(0, hidden(INSTRUCTION))]
    expected = []
    for first_id, (
        passage_length,
        n_questions,
        question_length,
    ) in question_sets.items():
        passage, item_ids = words(passage_length, first_id, "south"), range(
            first_id, first_id + n_questions
        )
        items += [
            (n, f"{INSTRUCTION} {' '.join(passage)} {make_text(question_length, n)}")
            for n in item_ids
        ]
        for size in (passage_length, 13, 12):
            docs.append((first_id + size, hidden(" ".join(passage[:size]))))
            expected += [(first_id + size, n, size) for n in item_ids if size >= 13]
    leaks = find_leaks(documents(spark, docs), benchmark(spark, items))
    assert_same_rows(leaks.select("doc_id", "item_id", "matched_tokens"), expected)


def test_boilerplate_counts_towards_item_coverage(spark):
    items = [
        (n, f"{INSTRUCTION} {'x' * (n + 1)} {make_text(13, n)}") for n in range(20)
    ]
    docs = [
        (1, hidden(f"{INSTRUCTION} xxx {make_text(1, 2)}")),
        (2, hidden(f"{INSTRUCTION} xxx y")),
    ]
    leaks = find_leaks(documents(spark, docs), benchmark(spark, items))
    assert_same_rows(leaks.select("doc_id", "item_id", "coverage"), [(1, 2, 0.6)])


def test_long_items_with_few_tokens_are_matched_literally(spark):
    title = "Seven Grey Herons Cross Northern Marshes"
    question = "哪一条河流经过北方最多的城市？"
    clauses = "川のそばに家があります、その家は何色ですか？"
    long_token = "gattaca" * 6
    items = [
        *enumerate(
            [
                title,
                question,
                clauses,
                long_token,
                "Mary Ann",
                "你好吗？",
                ORIGINAL_PROBLEM,
            ]
        )
    ]
    cases = {
        title: 0,
        title.lower(): 0,
        f"Daily Report {title} Again": 0,
        question: 1,
        f"请问{question[:-1]}呢": 1,
        clauses: 2,
        long_token: 3,
        ORIGINAL_PROBLEM: 6,
        title.replace("Herons", "Geese"): None,
        question.replace("城市", "村庄"): None,
        "Mary Ann": None,
        "你好吗？": None,
    }
    docs = documents(spark, [(n, hidden(passage)) for n, passage in enumerate(cases)])
    leaks = find_leaks(docs, benchmark(spark, items)).select(
        "doc_id", "item_id", "coverage"
    )
    expected = [
        (n, item_id, 1.0)
        for n, item_id in enumerate(cases.values())
        if item_id is not None
    ]
    assert_same_rows(leaks, expected)
