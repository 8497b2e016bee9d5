"""Surface-level text statistics, computed in one pass for both quality rules and classifiers."""

from __future__ import annotations

import unicodedata
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from inktrail.llm.batches import (
    map_texts,
    sorted_distinct,
    iter_utf8_bytes,
    window_hashes,
    word_hashes,
)

# Characters that are rare in prose but common in markup and spam.
SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW = 5

_OTHER, _SPACE, _LETTER, _CAPITAL, _DIGIT, _SYMBOL, _STOP, _EXCLAMATION = range(8)


class TextCounts(NamedTuple):
    """Counts of words (split on ASCII whitespace), lines (split on line feeds) and code points."""

    n_words: int
    word_chars: int
    n_symbols: int
    # Non-blank lines, and how many of them duplicate an earlier line.
    n_lines: int
    n_dup_lines: int
    # Words covered by a repeated ``REPEAT_WINDOW``-word n-gram, including its first occurrence.
    n_repeat_words: int
    n_distinct_words: int
    # Words identical to the preceding word.
    n_echoes: int
    n_letters: int
    n_capitals: int
    n_digits: int
    n_stops: int
    n_exclamations: int


def text_counts(text: Column | str) -> Column:
    """Return the ``TextCounts`` of the full text as a struct. All counts are 0 for null text."""
    char_classes = np.array(
        [_classify_character(chr(code_point)) for code_point in range(1 << 16)],
        np.uint8,
    )

    def count_text(texts: pa.Array) -> pa.Array:
        counts = np.array(
            [_count(data, char_classes) for data in iter_utf8_bytes(texts)], np.int64
        )
        return pa.StructArray.from_arrays(list(counts.T), TextCounts._fields)

    return map_texts(
        text, count_text, ", ".join(f"{name} bigint" for name in TextCounts._fields)
    )


def _classify_character(character: str) -> int:
    explicit_classes = {
        " \t\n\v\f\r": _SPACE,
        SYMBOLS: _SYMBOL,
        ".,;:。、，": _STOP,
        "!?！？": _EXCLAMATION,
    }
    for chars, char_class in explicit_classes.items():
        if character in chars:
            return char_class
    category = unicodedata.category(character)
    if category[0] in "LM":
        return _CAPITAL if category == "Lu" else _LETTER
    return _DIGIT if category == "Nd" else _OTHER


def _count(data: bytes, char_classes: np.ndarray) -> TextCounts:
    code_points = np.frombuffer(
        data.decode(errors="replace").encode("utf-32-le"), "<u4"
    )
    class_counts = np.bincount(
        char_classes.take(code_points, mode="clip"), minlength=8
    ).tolist()
    lines = [line for line in data.split(b"\n") if line.strip()]
    words = word_hashes(data)
    return TextCounts(
        n_words=len(words),
        word_chars=len(code_points) - class_counts[_SPACE],
        n_symbols=class_counts[_SYMBOL],
        n_lines=len(lines),
        n_dup_lines=len(lines) - len(set(lines)),
        n_repeat_words=_count_repeated_words(words),
        n_distinct_words=len(sorted_distinct(words)),
        n_echoes=np.count_nonzero(words[1:] == words[:-1]),
        n_letters=class_counts[_LETTER] + class_counts[_CAPITAL],
        n_capitals=class_counts[_CAPITAL],
        n_digits=class_counts[_DIGIT],
        n_stops=class_counts[_STOP],
        n_exclamations=class_counts[_EXCLAMATION],
    )


def _count_repeated_words(words: np.ndarray) -> int:
    ngrams = window_hashes(words, REPEAT_WINDOW)
    sorted_ngrams = np.sort(ngrams)
    duplicates = sorted_ngrams[1:][sorted_ngrams[1:] == sorted_ngrams[:-1]]
    if not len(duplicates):
        return 0
    starts = np.flatnonzero(
        duplicates.take(duplicates.searchsorted(ngrams), mode="clip") == ngrams
    )
    return np.minimum(np.diff(starts), REPEAT_WINDOW).sum() + REPEAT_WINDOW
