"""Queries that run the corpus operators with production settings on a folder of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inktrail.llm import quality, rules
from inktrail.llm.decontamination import flag_contaminated
from inktrail.llm.documents import in_fold
from inktrail.llm.extraction import extract_main_text
from inktrail.llm.jaccard import near_duplicates
from inktrail.llm.language import LanguageModel, train_language_model
from inktrail.llm.license_texts import BASE_NAMES
from inktrail.llm.licenses import scan_licenses
from inktrail.llm.packing import pack_balanced
from inktrail.llm.shingles import Similarity
from inktrail.llm.token_shards import write_token_shards
from inktrail.llm.tokens import Vocabulary, resolve_tokenizer_path
from inktrail.scratch import new_scratch_path
from inktrail.sources.files import escape_glob

SEQUENCE_LENGTH = 4096
MIN_QUALITY = 0.3
# (number of folds, test fold index). The test fold is held out from training for evaluation.
LANGUAGE_TEST_FOLD = (4, 2)
QUALITY_TEST_FOLD = (5, 0)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` from ``folder``."""
    return spark.read.parquet(escape_glob(f"{str(folder).rstrip('/')}/{name}.parquet"))


def export_token_shards(
    spark: SparkSession,
    folder: str,
    out: str | None = None,
    tokenizers: str | None = None,
) -> DataFrame:
    """Write all documents to ``out`` as packed token matrices, with one row per sequence."""
    vocabulary = Vocabulary(
        resolve_tokenizer_path("byte_bpe_50k.json", tokenizers), end_id=50256
    )
    docs = read_table(spark, folder, "documents")
    out = out or new_scratch_path(spark, "shards")
    return write_token_shards(docs, out, vocabulary, SEQUENCE_LENGTH)


def build_language_model(docs: DataFrame) -> LanguageModel:
    """Train the language identification model on the documents outside the test fold."""
    return train_language_model(docs.filter(~in_fold(*LANGUAGE_TEST_FOLD)))


def predict_document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the language of every document."""
    docs = read_table(spark, folder, "documents")
    held_out = in_fold(*LANGUAGE_TEST_FOLD).alias("held_out")
    return (
        build_language_model(docs)
        .identify(docs)
        .select("doc_id", held_out, "lang_pred", "score")
    )


def trusted_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Return the document ids outside the test fold whose quality labels are all positive."""
    labels = read_table(spark, folder, "labels").filter(~in_fold(*QUALITY_TEST_FOLD))
    return (
        labels.groupBy("doc_id")
        .agg(F.min("quality").alias("quality"))
        .filter("quality = 1")
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document with a quality model trained without negative labels."""
    doc_stats = quality.measure(read_table(spark, folder, "documents"))
    score = quality.train_quality_model(
        doc_stats, trusted_documents(spark, folder)
    ).score(F.col("counts"))
    return doc_stats.select(
        "doc_id",
        in_fold(*QUALITY_TEST_FOLD).alias("held_out"),
        score.alias("score"),
        (score >= MIN_QUALITY).cast("int").alias("predicted"),
    )


def extract_page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of every page using its host's consensus content paths."""
    return extract_main_text(read_table(spark, folder, "pages"))


def balanced_pieces(docs: DataFrame, tokenizers: str | None = None) -> DataFrame:
    """Pack ``docs`` into cost-balanced sequences, returning pieces with token ids and checksums."""
    path = resolve_tokenizer_path("word_bpe_49k.json", tokenizers)
    vocabulary = Vocabulary(path, end_id=2, specials_as_text=False)
    pieces = pack_balanced(docs, vocabulary, SEQUENCE_LENGTH)
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "cost",
        "ids",
    )


def packing_plan(
    spark: SparkSession, folder: str, tokenizers: str | None = None
) -> DataFrame:
    """Return the placement of every document piece in sequences balanced by attention cost."""
    return balanced_pieces(read_table(spark, folder, "documents"), tokenizers).drop(
        "ids"
    )


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Flag whether each document contains a benchmark item, verbatim or with different values."""
    docs, benchmark = (
        read_table(spark, folder, name) for name in ("documents", "benchmark")
    )
    return flag_contaminated(docs, benchmark)


def jaccard_components(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster near-duplicate documents at a Jaccard threshold of 0.85 on four-word shingles."""
    components = near_duplicates(
        read_table(spark, folder, "documents"), Similarity(4, 0.85)
    )
    return components.select("doc_id", "n_shingles", "component_id", "n_links")


def rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluate every document against rule thresholds learned per language and source."""
    return rules.evaluate_rules(read_table(spark, folder, "documents")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        F.array_join("failed_rules", ",").alias("failed_rules"),
    )


def license_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate license matches per document, with separate columns for the four base names."""
    is_base = F.col("template") < len(BASE_NAMES)
    base_position = F.when(is_base, F.col("first_word"))
    base_label = F.when(is_base, F.col("label"))
    summary = scan_licenses(read_table(spark, folder, "documents")).per_document(
        F.count(base_position).alias("n_base"),
        F.min(base_position).alias("first_word"),
        F.max(base_position).alias("last_word"),
        F.array_join(F.sort_array(F.collect_set(base_label)), ",").alias("base_labels"),
        F.array_join(F.sort_array(F.collect_set("label")), ",").alias("labels"),
        F.max("similarity").alias("score"),
    )
    return summary.fillna({"n_base": 0, "base_labels": "", "labels": "", "score": 0.0})
