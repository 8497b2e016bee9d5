"""From raw documents to packed training sequences, in five stages.

Each stage takes the output of the previous stage and the directory containing the ``labels`` and
``benchmark`` tables. Its output is written to Parquet before the next stage reads it, so losing an
executor never causes an earlier stage to be recomputed. To run it on a cluster::

    spark-submit --conf spark.checkpoint.dir=<shared folder> corpus_pipeline.py <folder> <out>
"""

from __future__ import annotations

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession

from inktrail.llm import quality, queries
from inktrail.llm.decontamination import decontaminate
from inktrail.llm.jaccard import deduplicate
from inktrail.llm.shingles import Similarity
from inktrail.scratch import new_scratch_path, scratch_scope
from inktrail.session import build_session
from inktrail.sources.files import HadoopFiles, escape_glob


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out low-quality documents using a classifier trained on the trusted documents."""
    model = quality.train_quality_model(
        quality.measure(docs), queries.trusted_documents(spark, sf_dir)
    )
    return model.keep_good(docs, queries.MIN_QUALITY)


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Filter out documents that can't be confidently assigned to a corpus language."""
    return queries.build_language_model(docs).keep_confident(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the first document in each group."""
    return deduplicate(docs, Similarity(width=5, threshold=0.8))


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item, verbatim or with substituted values."""
    return decontaminate(docs, queries.read_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack their chunks into cost-balanced sequences."""
    return queries.balanced_pieces(docs)


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("language_id", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, out: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the final output.

    Each stage writes to ``<out>/<stage>``. ``out`` defaults to an application-scoped scratch path.
    Reusing the ``out`` of an interrupted run resumes after the last completed stage.
    """
    out = out or new_scratch_path(spark, "corpus")
    fs = HadoopFiles(spark)
    docs = queries.read_table(spark, sf_dir, "documents")
    for stage_name, transform in STAGES:
        stage_path = f"{out.rstrip('/')}/{stage_name}"
        if not fs.exists(stage_path):
            with scratch_scope(), fs.drafting(stage_path) as temp_path:
                transform(spark, docs, sf_dir).write.parquet(
                    temp_path, compression="zstd"
                )
        docs = spark.read.parquet(escape_glob(stage_path))
    return docs


if __name__ == "__main__":
    parser = ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "folder", help="holds documents, labels and benchmark as <name>.parquet"
    )
    parser.add_argument("out", help="gets one folder per stage")
    given = parser.parse_args()
    run(build_session(), given.folder, given.out)
