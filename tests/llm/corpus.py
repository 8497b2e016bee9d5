"""Small test corpora. All words and texts are synthetic."""

from __future__ import annotations

from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support.rows import create_dataframe

SYLLABLES = {
    "north": "sk ja vik fjor da ul hei ø run".split(),
    "south": "pa lo mi ción te gua re ño bel".split(),
    "east": "ко ва ни ст ро же лу дь ме".split(),
}

# Column names that collide with the operators' internal or output columns.
CONFLICTING_COLUMNS = "_doc_key _salt _word _bits _guess _verdict _capture doc_key counts size set a.b".split()


def words(count: int, seed: int, language: str = "north") -> list[str]:
    rng = Random(seed)
    syllables = SYLLABLES[language]
    return ["".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(count)]


def prose(count: int, seed: int, language: str = "north") -> str:
    """Generate text with nine words per sentence and five sentences per line."""
    tokens = words(count, seed, language)
    sentences = [
        " ".join(tokens[n : n + 9]).capitalize() + "." for n in range(0, count, 9)
    ]
    return "\n".join(
        " ".join(sentences[n : n + 5]) for n in range(0, len(sentences), 5)
    )


def edge_case_rows() -> list[tuple]:
    """Return null, empty, blank, tiny, non-ASCII and long texts, null or shared IDs, and duplicates."""
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\r\n\v\f"),
        (9004, "x"),
        (9005, "日本語 テキスト 😀 é İ\x00K　 \n\n <|endoftext|> ~ \n"),
        (9006, prose(40_000, 9006)),
        (9007, "vik" * 20_000),
        (None, prose(30, 9008)),
        (None, None),
        (9010, prose(40, 9010)),
        (9010, prose(40, 9011)),
        *[(9012, prose(50, 9012))] * 3,
    ]


def documents(
    spark: SparkSession, rows: list[tuple], extra_schema: str = ""
) -> DataFrame:
    """Create a DataFrame with ``doc_id``, ``text``, ``extra_schema`` and ``CONFLICTING_COLUMNS``."""
    return with_conflicting_columns(
        create_dataframe(spark, f"doc_id bigint, text string {extra_schema}", rows)
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(F.lit("mine").alias(name) for name in CONFLICTING_COLUMNS))


def check_and_drop_conflicting_columns(
    filtered_df: DataFrame, input_df: DataFrame
) -> list[tuple]:
    """Assert the schema and conflicting columns are unchanged; return rows without those columns."""
    assert filtered_df.dtypes == input_df.dtypes
    rows = [tuple(row) for row in filtered_df.collect()]
    assert all(set(row[-len(CONFLICTING_COLUMNS) :]) == {"mine"} for row in rows)
    return [row[: -len(CONFLICTING_COLUMNS)] for row in rows]
