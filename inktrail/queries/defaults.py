"""Default parameters for the built-in queries."""

from __future__ import annotations

from pyspark.sql import SparkSession

from inktrail.lake.layout import Lake
from inktrail.scratch import new_scratch_path

BROAD_TOPIC = "CiNéma"
NARROW_TOPIC = "cinéma surréaliste"
WIKI = "wiki"
DUMP_DATE = "20200201"


def output_folder(spark: SparkSession, out: str | None) -> str:
    """Return a query's output path: ``out``, or a new scratch folder scoped to the application."""
    return out.rstrip("/") if out else new_scratch_path(spark, "output")


def output_lake(spark: SparkSession, out: str | None) -> Lake:
    """Return a lake rooted at ``output_folder``."""
    return Lake(spark, output_folder(spark, out), WIKI, DUMP_DATE)
