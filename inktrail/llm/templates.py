"""Convert text to templates by replacing numbers, names and units with typed placeholders."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from inktrail.functions.literals import typed_literal

# Each token is encoded as either one of these placeholders or its hash.
NUMBER, NAME, UNIT = 1, 2, 3

# A window with fewer non-placeholder words would match almost any table, so it is matched literally.
MIN_FIXED_WORDS = 3

# English words for numbers.
NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen
    sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety
    hundred thousand million billion
""".split()

# Units of length, mass, volume, time, speed, money and proportion.
UNIT_WORDS = """
    mm cm m km meter meters metre metres centimeter centimeters centimetre centimetres kilometer
    kilometers kilometre kilometres inch inches ft foot feet yard yards mile miles
    mg g kg gram grams kilogram kilograms oz ounce ounces lb lbs pound pounds ton tons tonne tonnes
    ml liter liters litre litres cup cups pint pints quart quarts gallon gallons
    ms sec second seconds min minute minutes hr hour hours day days week weeks month months year
    years
    mph kph knots
    cent cents dollar dollars euro euros yen rupee rupees
    percent degree degrees
""".split()

# Words that are capitalised at the start of a sentence or question but are not names.
OPENING_WORDS = """
    a after all also an and are as at because before both but by calculate can compute consider
    determine did do does during each every explain find finally first for from given he her his how
    i if in is it its let next no now of on she since so solve some suppose that the their then
    there these they this those to was we were what when where which while who why with write you
""".split()

_NUMBER_PATTERN = r"[0-9]++(?:[.,][0-9]++)*+"
_NON_NAME_PATTERN = "|".join(word.capitalize() for word in OPENING_WORDS + NUMBER_WORDS)
_NAME_PART_PATTERN = rf"(?=\p{{Lu}})(?!(?:{_NON_NAME_PATTERN})(?!\p{{L}}))\p{{Lu}}\p{{Ll}}[\p{{L}}\p{{M}}]*+"
_TOKEN_PATTERN = rf"{_NAME_PART_PATTERN}(?: {_NAME_PART_PATTERN})*+|[\p{{L}}\p{{M}}]++|{_NUMBER_PATTERN}"

# Scripts written without spaces between words.
_UNSPACED_SCRIPTS = "".join(
    rf"\p{{Is{script}}}"
    for script in "Han Hiragana Katakana Thai Lao Khmer Myanmar".split()
)
UNSPACED_LETTER_PATTERN = rf"[[\p{{L}}\p{{M}}]&&[{_UNSPACED_SCRIPTS}]]"
_LITERAL_TOKEN_PATTERN = rf"{UNSPACED_LETTER_PATTERN}|[[\p{{L}}\p{{M}}]&&[^{_UNSPACED_SCRIPTS}]]++|{_NUMBER_PATTERN}"


def canonicalise(rows: DataFrame) -> DataFrame:
    """Replace ``text`` with its lowercase ``tokens`` and their ``codes``, dropping punctuation.

    A multi-word name is a single token, so substituting it doesn't shift the other tokens.
    """
    written = rows.withColumn(
        "written", F.regexp_extract_all("text", F.lit(_TOKEN_PATTERN), 0)
    )
    lowercase_df = written.withColumn(
        "tokens", F.transform("written", lambda token: F.lower(token))
    )
    encoded_df = lowercase_df.withColumn(
        "codes", F.zip_with("written", "tokens", _encode_token)
    )
    return encoded_df.drop("text", "written")


def spell_out(rows: DataFrame) -> DataFrame:
    """Tokenise like ``canonicalise``, but without placeholders.

    Each token is one word, or one letter in scripts written without spaces.
    """
    tokens = F.regexp_extract_all(F.lower("text"), F.lit(_LITERAL_TOKEN_PATTERN), 0)
    codes = F.transform("tokens", lambda token: F.xxhash64(token))
    return rows.withColumn("tokens", tokens).withColumn("codes", codes).drop("text")


def is_placeholder(code: Column) -> Column:
    """Check whether a token code is a placeholder."""
    return code.isin(NUMBER, NAME, UNIT)


def with_windows(rows: DataFrame, widths: Sequence[int]) -> DataFrame:
    """Explode canonical rows into sliding windows with a ``position``, ``width`` and ``digest``.

    The exploded rows exist only in generated code, so arrays aren't copied until a join emits a row.
    """
    starts = F.sequence(F.lit(0), F.greatest(F.size("codes") - min(widths), F.lit(0)))
    windows_df = rows.withColumn("position", F.explode(starts))
    windows_df = windows_df.withColumn(
        "width", F.explode(typed_literal(list(widths), "array<int>"))
    )
    return windows_df.filter("position + width <= size(codes)").withColumn(
        "digest", _hash_window(widths)
    )


def slice_window(array_col: str) -> Column:
    """Slice an array column to the window described by a ``with_windows`` row."""
    return F.slice(array_col, F.col("position") + 1, F.col("width"))


def _encode_token(written: Column, token: Column) -> Column:
    is_name = (
        (written != token) & (written != F.upper(written)) & ~token.isin(OPENING_WORDS)
    )
    return (
        F.when((token < ":") | token.isin(NUMBER_WORDS), NUMBER)
        .when(token.isin(UNIT_WORDS), UNIT)
        .when(is_name, NAME)
        .otherwise(F.xxhash64(token))
    )


def _hash_window(widths: Sequence[int]) -> Column:
    """Hash each window using a single expression for all widths.

    With one expression per width, the JVM won't compile the generated method.
    """

    def get_window_elements(array_col: str) -> list[Column]:
        elements = [
            F.get(array_col, F.col("position") + offset)
            for offset in range(max(widths))
        ]
        optional = (
            F.when(F.col("width") > n, elements[n])
            for n in range(min(widths), max(widths))
        )
        return [*elements[: min(widths)], *optional]

    n_fixed_words = sum(
        F.when(~is_placeholder(code), 1).otherwise(0)
        for code in get_window_elements("codes")
    )
    template_hash = F.when(
        n_fixed_words >= MIN_FIXED_WORDS, F.xxhash64(*get_window_elements("codes"))
    )
    return template_hash.otherwise(F.xxhash64(*get_window_elements("tokens")))
