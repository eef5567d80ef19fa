"""From raw documents to token ids: five stages, each written before the next one reads it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskloom.llm.common import table, written
from riskloom.llm.decontamination import without_benchmark
from riskloom.llm.languages import with_known_language
from riskloom.llm.near_duplicates import without_near_duplicates
from riskloom.llm.secret_scan import without_secrets
from riskloom.llm.sentencepiece import default_model, encode_documents


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents in a recognised language."""
    return with_known_language(docs)


def one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates, which share four fifths of their word runs or more."""
    return without_near_duplicates(docs, percent=80)


def benchmark_free(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return without_benchmark(docs, table(spark, data_dir, "benchmark"))


def secrets_masked(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with the secrets in their texts masked."""
    return without_secrets(docs)


def encoded(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of each document."""
    return encode_documents(docs, default_model())


STAGES = [
    ("known_language", known_language),
    ("one_of_each", one_of_each),
    ("benchmark_free", benchmark_free),
    ("secrets_masked", secrets_masked),
    ("encoded", encoded),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the ``documents`` of a data folder."""
    docs = table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, data_dir), name)
    return docs
