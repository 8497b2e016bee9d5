"""Row keys and key-based lookups for document tables with at least ``doc_id`` and ``text``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from inktrail.functions.names import unique_column_name
from inktrail.operators.selective import selective_join, exclude_by_keys


def doc_key() -> Column:
    """Return ``doc_key``, a 128-bit hash identifying rows even if ``doc_id`` is null or duplicated.

    Only rows with the same id and the same text share a key.
    """
    doc_id = F.coalesce(F.col("doc_id").cast("string"), F.lit(""))
    return F.unhex(F.md5(F.concat_ws(":", doc_id, "text"))).alias("doc_key")


def in_fold(num_folds: int, fold: int) -> Column:
    """Check if the CRC-32 of the ``doc_id`` string mod ``num_folds`` is ``fold``. False if null."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def select_documents(docs: DataFrame, selected: DataFrame) -> DataFrame:
    """Return one row of ``docs`` for each distinct ``doc_key`` in ``selected``."""
    key_col = unique_column_name("_doc_key", docs)
    keys = selected.select(F.col("doc_key").alias(key_col))
    matched = selective_join(docs.withColumn(key_col, doc_key()), keys, [key_col])
    return matched.dropDuplicates([key_col]).drop(key_col)


def drop_documents(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    """Drop the rows of ``docs`` whose ``doc_key`` is in ``excluded``. No other text is shuffled."""
    key_col = unique_column_name("_doc_key", docs)
    keys = excluded.select(F.col("doc_key").alias(key_col)).distinct()
    return exclude_by_keys(docs.withColumn(key_col, doc_key()), keys, key_col).drop(
        key_col
    )


def with_texts(selected: DataFrame, docs: DataFrame) -> DataFrame:
    """Add ``text`` to ``selected``, which is unique on ``doc_key``. No other text is shuffled."""
    matched = selective_join(docs.select(doc_key(), "text"), selected, ["doc_key"])
    return matched.dropDuplicates(["doc_key"])
