"""Selective joins that match a small subset of a large table without shuffling the rest."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inktrail.functions.names import unique_column_name
from inktrail.operators.skew import (
    find_hot_keys,
    require_matching_key_types,
    salted_join,
)
from inktrail.scratch import StagedResult, is_large, stage

# Bloom filter size in 64-bit words, capped at 32 MiB regardless of the key count.
# Only non-zero words are broadcast, so a sparse filter for a few keys costs nothing extra.
_MIN_WORDS, _MAX_WORDS = 1 << 18, 1 << 22
# The false positive rate is 2% at 6 keys per word, and about 50% at 32.
_KEYS_PER_WORD = 6


def selective_join(big: DataFrame, chosen: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Inner-join ``big`` to ``chosen``, which matches only a subset of its rows.

    The planner can't estimate a filter's selectivity and would shuffle both sides, so ``chosen`` is
    staged first. If its actual size is small enough, it is broadcast. Otherwise a Bloom filter
    prunes most of ``big`` at the scan, before a shuffle join.
    """
    if not (is_large(big) or is_large(chosen)):
        return big.join(chosen, list(keys))
    staged = stage(chosen)
    if staged.fits_broadcast():
        return big.join(staged.rows, list(keys))
    candidates = apply_bloom_filter(big, staged, keys)
    return salted_join(candidates, staged.rows, keys, hot=find_hot_keys(big, keys))


def filter_by_keys(big: DataFrame, chosen: DataFrame, key: str) -> DataFrame:
    """Return the rows of ``big`` whose ``key`` occurs in ``chosen``.

    A semi join would give the same rows, but Spark doesn't prune nested fields below one.
    """
    return selective_join(big, chosen.select(key).distinct(), [key]).select(
        *big.columns
    )


def exclude_by_keys(big: DataFrame, excluded: DataFrame, key: str) -> DataFrame:
    """Return the rows of ``big`` whose ``key`` doesn't occur in ``excluded``.

    If there are too many keys to broadcast, ``big`` is read twice: rows that a Bloom filter
    identifies as non-matches bypass the join, and only possible matches are shuffled.
    """
    staged = stage(excluded.select(key))
    if staged.fits_broadcast():
        return big.join(staged.rows, key, "anti")
    unmatched, candidates = (
        apply_bloom_filter(big, staged, [key], how) for how in ("anti", "semi")
    )
    false_positives = salted_join(
        candidates, staged.rows, [key], "anti", find_hot_keys(big, [key])
    )
    return false_positives.unionByName(unmatched)


def apply_bloom_filter(
    big: DataFrame, staged: StagedResult, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Return the rows of ``big`` that may match ``staged``, or definitely don't if ``how`` is anti.

    Broadcasts a blocked Bloom filter (Putze, Sanders and Singler, 2007) in which each key sets
    three bits of a single word.
    """
    require_matching_key_types(big, staged.rows, keys)
    key_hash = f"xxhash64({', '.join(keys)})"
    num_words = min(_MAX_WORDS, max(_MIN_WORDS, staged.count // _KEYS_PER_WORD))
    word_index = F.expr(f"({key_hash} >>> 18) % {num_words}")
    mask = F.expr(
        " | ".join(f"(1L << int(({key_hash} >> {shift}) & 63))" for shift in (0, 6, 12))
    )
    index_col = unique_column_name("_word", big)
    bits_col = unique_column_name("_bits", big)
    bloom = staged.rows.groupBy(word_index.alias(index_col)).agg(
        F.bit_or(mask).alias(bits_col)
    )
    may_match = (word_index == F.col(index_col)) & (
        F.col(bits_col).bitwiseAND(mask) == mask
    )
    return big.join(F.broadcast(bloom), may_match, how).drop(index_col, bits_col)
