"""The operators applied to the tables of a data folder.

Every function takes a session and the folder, reads its tables whole and returns
the operator's result for all rows.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import fresh_location
from ..sources.tables import read_table
from . import (
    class_model,
    language_id,
    license_scan,
    packing,
    personal_data,
    pieces,
    quality_rules,
    ranked_search,
    secret_scan,
    shingle_join,
    vector_links,
    web_archive,
)
from .text import fold


def tokenizer_file(name: str, folder: str | None = None) -> Path:
    """A vocabulary file in ``folder``, by default the one ``TOKENIZER_DIR`` names."""
    return Path(folder or os.environ["TOKENIZER_DIR"]) / name


def scan_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credentials found in every document."""
    return secret_scan.scan(read_table(spark, tables_dir, "documents"))


def encode_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document encoded to vocabulary pieces and decoded again, as digests."""
    model = tokenizer_file(pieces.PIECES_FILE).read_bytes()
    return pieces.round_trip(read_table(spark, tables_dir, "documents"), model)


def pack_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The place of every document piece in sequences of 2048 tokens."""
    definition = tokenizer_file(packing.TOKENIZER_FILE).read_text(encoding="utf-8")
    return packing.pack(read_table(spark, tables_dir, "documents"), definition)


def identify_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document; a third of the documents is held out from learning."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.coalesce(fold("doc_id", 3) == 1, F.lit(False))
    found = language_id.identify(docs, docs.where(~held_out))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected")


def judge_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality counts and verdict of every document, with cutoffs learned from ``labels``."""
    return quality_rules.judge(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))


def join_similar(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the group of near copies it belongs to."""
    return shingle_join.similar_documents(read_table(spark, tables_dir, "documents"))


def scan_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License notices of every document."""
    return license_scan.scan(read_table(spark, tables_dir, "documents"))


def find_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document."""
    return personal_data.find(read_table(spark, tables_dir, "documents"))


def link_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding with its near duplicates of the same label."""
    return vector_links.near_duplicates(read_table(spark, tables_dir, "embeddings"))


def score_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log probability of every document; a seventh of the documents is held out from learning."""
    return class_model.score(read_table(spark, tables_dir, "documents"), fold("doc_id", 7) == 2)


def rank_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    items = read_table(spark, tables_dir, "benchmark")
    return ranked_search.search(read_table(spark, tables_dir, "documents"), items)


def archive_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every web page as its record in a WARC archive says, after writing and reading the archives."""
    pages = read_table(spark, tables_dir, "pages")
    return web_archive.archive_and_read(pages, fresh_location(spark, "web-archive"))
