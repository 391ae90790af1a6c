"""Prepares a text corpus for training: every stage works on what the one before it kept.

The output of a stage has to be written before the next stage gets it, as ``run`` does.  A stage then
deletes the tables that the stages before it staged for themselves, so they don't add up.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from citywx.llm import byte_bpe, mixing, near_duplicates, quality, secrets
from citywx.llm.corpus import InnerTables, documents, staged

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]
_LEFT_OVER = InnerTables()


def tidy(stage: Stage) -> Stage:
    """``stage`` that first deletes what earlier stages left over."""
    @wraps(stage)
    def run_stage(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
        _LEFT_OVER.delete_all_but(docs)
        with _LEFT_OVER.noted():
            return stage(spark, docs, data_dir)
    return run_stage


@tidy
def quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that fail quality rules go."""
    return quality.keep_good_documents(docs)


@tidy
def near_duplicate_removal(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near-duplicates stays."""
    return near_duplicates.drop_near_duplicates(docs)


@tidy
def secret_masking(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Secrets in the texts are masked; every document stays."""
    return secrets.without_secrets(docs)


@tidy
def source_mixing(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents are repeated or left out so that each source has its share."""
    return mixing.mix_sources(docs)


@tidy
def tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Texts become token ids."""
    return byte_bpe.encode_documents(docs)


STAGES: list[tuple[str, Stage]] = [
    ("quality rules", quality_rules),
    ("near-duplicate removal", near_duplicate_removal),
    ("secret masking", secret_masking),
    ("source mixing", source_mixing),
    ("tokens", tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The token ids of the prepared corpus; each stage is written as Parquet and read back."""
    docs = documents(spark, data_dir)
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, data_dir), name.replace(" ", "_"))
    return docs
