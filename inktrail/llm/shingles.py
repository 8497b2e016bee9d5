"""Word shingle sets for documents, and overlap bounds for a Jaccard similarity threshold."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column

from inktrail.llm.batches import (
    map_texts,
    sorted_distinct,
    iter_utf8_bytes,
    window_hashes,
    word_hashes,
)

# A set's prefix (``sample``) extends past the minimum length by one token per this many in the set.
_SPARE_SHARE = 32


@dataclass(frozen=True)
class Similarity:
    """A Jaccard similarity ``threshold`` over sets of ``width``-word shingles.

    Words are split on ASCII whitespace, and only A to Z are lowercased. A text with fewer than
    ``width`` words has one shingle, or none if it has no words. Each shingle is identified by a
    64-bit hash, its *token*. The threshold is compared exactly, as a decimal fraction.
    """

    width: int = 5
    threshold: float = 0.8

    def __post_init__(self) -> None:
        if self.width < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                f"{self} needs a positive width and a threshold above 0, up to 1"
            )

    @property
    def ratio(self) -> Fraction:
        """The threshold as a fraction."""
        return Fraction(self.threshold).limit_denominator(1_000_000)

    def holds(self, overlap, size, other_size):
        """Check whether the overlap and set sizes meet the threshold. Accepts scalars or arrays."""
        numerator, denominator = self.ratio.as_integer_ratio()
        return overlap * denominator >= numerator * (size + other_size - overlap)

    def least_overlap(self, size: str) -> str:
        """Build SQL for the minimum overlap between a set of ``size`` and any matching set."""
        numerator, denominator = self.ratio.as_integer_ratio()
        return f"(({size} * {numerator} + {denominator - 1}) DIV {denominator})"

    def least_sampled_overlap(self, size: str) -> str:
        """Build SQL for the minimum overlap between the prefixes (``sample``) of matching sets.

        Each prefix exceeds the number of tokens the other set can be missing by a margin that grows
        with set size, so they overlap by at least the smaller margin (Wang, Li and Feng, 2012).
        """
        return f"(1 + {self.least_overlap(size)} DIV {_SPARE_SHARE})"

    def tokens(self, text: Column | str) -> Column:
        """Return the text's full token set as an array."""
        return map_texts(
            text, lambda texts: _lists(list(self._sets(texts))), "array<bigint>"
        )

    def summary(self, text: Column | str) -> Column:
        """Return a struct of the set's 128-bit ``digest``, ``size`` and sorted prefix (``sample``)."""
        numerator, denominator = self.ratio.as_integer_ratio()

        def summarise(texts: pa.Array) -> pa.Array:
            digests, sizes, prefixes = [], [], []
            for tokens in self._sets(texts):
                max_missing = len(tokens) * (denominator - numerator) // denominator
                digests.append(xxhash.xxh3_128_digest(tokens))
                sizes.append(len(tokens))
                prefixes.append(
                    tokens[: max_missing + 1 + len(tokens) // _SPARE_SHARE].copy()
                )
            columns = [pa.array(digests), pa.array(sizes), _lists(prefixes)]
            return pa.StructArray.from_arrays(columns, ["digest", "size", "sample"])

        return map_texts(
            text, summarise, "digest binary, size bigint, sample array<bigint>"
        )

    def _sets(self, texts: pa.Array) -> Iterator[np.ndarray]:
        for text in iter_utf8_bytes(texts):
            words = word_hashes(text.lower())
            yield sorted_distinct(
                window_hashes(words, min(self.width, len(words))).view(np.int64)
            )


def _lists(arrays: list[np.ndarray]) -> pa.Array:
    return pa.ListArray.from_arrays(
        np.cumsum([0, *map(len, arrays)]), np.concatenate(arrays)
    )
