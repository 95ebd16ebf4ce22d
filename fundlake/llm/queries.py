"""The corpus operators applied to the tables of a folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlake.llm import quality_classifier
from fundlake.llm.exact_dedup import exact_duplicates
from fundlake.llm.html_text import extract_text
from fundlake.llm.lm_scoring import language_model_scores
from fundlake.llm.mixing import mix_sources
from fundlake.llm.near_dedup import near_duplicates
from fundlake.llm.phrases import collocations
from fundlake.llm.quality_rules import quality_verdicts
from fundlake.llm.sentencepiece_codec import decode_ids, encode_texts
from fundlake.llm.token_files import packed_tokens
from fundlake.llm.warc import archived_pages
from fundlake.llm.whitening import whitened_embeddings


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def exact_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the one that stays of its group of equal texts."""
    return exact_duplicates(_table(spark, folder, "documents"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the component of near-duplicates that it belongs to."""
    return near_duplicates(_table(spark, folder, "documents"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document a mix of all sources by weight takes."""
    return mix_sources(_table(spark, folder, "documents")).drop("_row")


def quality_rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text statistics and whether the quality rules keep it."""
    verdicts = quality_verdicts(_table(spark, folder, "documents"))
    return verdicts.select("doc.doc_id", *verdicts.columns[1:])


def text_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's log10 probability under a word-count model and a context-tree model."""
    return language_model_scores(_table(spark, folder, "documents"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality under a network learned from the labelled ones."""
    return quality_classifier.quality_scores(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def packed_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place and checksum in packed token files, as read back from them."""
    return packed_tokens(_table(spark, folder, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def sentence_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's piece ids, and whether they decode to its text."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    encoded = encode_texts(_table(spark, folder, "documents"), model)
    same = decode_ids(F.col("ids"), model) == F.coalesce("text", F.lit(""))
    return encoded.select("doc_id", F.size("ids").alias("n_pieces"), "ids", same.alias("decodes"))


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's record, as read back from WARC archives."""
    return archived_pages(_table(spark, folder, "pages"))


def embedding_components(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding in decorrelated coordinates of unit variance."""
    return whitened_embeddings(_table(spark, folder, "embeddings"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    return extract_text(_table(spark, folder, "pages"))


def common_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The phrases of each language that occur together far more often than by chance."""
    return collocations(_table(spark, folder, "documents"))
