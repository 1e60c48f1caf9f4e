"""Prepares a corpus of documents for language-model training, stage by stage.

Each stage takes (spark, docs, tables_dir) and returns the documents that it keeps, in the columns of the
``documents`` table. ``run`` writes each stage's documents as Parquet and hands them to the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paneldrift.llm.contamination import benchmark_table, drop_contaminated
from paneldrift.llm.lines import drop_repeated_lines
from paneldrift.llm.mixing import mix_sources
from paneldrift.llm.near_duplicates import drop_near_duplicates
from paneldrift.llm.quality import fitted_field, keep_good
from paneldrift.llm.tables import documents, written


def good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality classifier, fitted on the labelled ones, does not reject."""
    return keep_good(docs, fitted_field(spark, docs, tables_dir))


def without_boilerplate(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without lines that recur in many of them."""
    return drop_repeated_lines(docs)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return drop_near_duplicates(docs)


def without_benchmarks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that repeat no passage of a benchmark."""
    return drop_contaminated(docs, benchmark_table(spark, tables_dir))


def mixed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The sources' documents, each as often as its source's weight asks for."""
    return mix_sources(docs)


STAGES = [
    ("quality", good_documents),
    ("line dedup", without_boilerplate),
    ("near-duplicates", without_near_duplicates),
    ("decontamination", without_benchmarks),
    ("mixing", mixed),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages in order, over the whole ``documents`` table."""
    docs = documents(spark, tables_dir)
    for name, stage in STAGES:
        docs = written(spark, stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
