"""Turn raw documents into packed training sequences, stage by stage.

Each stage takes the documents that the one before it kept.  Between stages the
documents are written to the cluster's shared folder and read again, so a lost
executor never sets the run back by more than a stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from candlelake.llm import language_id, packing, personal_data, quality_rules, shingle_join
from candlelake.llm.queries import tokenizer_file
from candlelake.session import fresh_location
from candlelake.sources.tables import read_table


def reject_low_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, with cutoffs learned from ``labels``."""
    return quality_rules.keep_good(docs, read_table(spark, tables_dir, "labels"))


def reject_unknown_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that resemble none of the corpus's languages."""
    return language_id.keep_identified(docs)


def keep_one_copy(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of every group of near copies."""
    return shingle_join.keep_one_of_each(docs)


def mask_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace personal data in the texts by its kind."""
    return personal_data.mask(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Place every document's tokens in sequences of 2048."""
    return packing.pack(docs, tokenizer_file(packing.TOKENIZER_FILE).read_text(encoding="utf-8"))


STAGES = [
    ("quality rules", reject_low_quality),
    ("language identification", reject_unknown_language),
    ("near copies", keep_one_copy),
    ("personal data", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder; returns the packed pieces."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        path = fresh_location(spark, name.replace(" ", "-"))
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
