"""Prepare a text corpus for training: judge, deduplicate, mix and encode its documents.

Each stage reads the documents that the one before it wrote, and all but the last return them
with the columns they came with.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlake.llm.common import saved
from fundlake.llm.exact_dedup import exact_duplicates
from fundlake.llm.mixing import mix_sources
from fundlake.llm.near_dedup import near_duplicates
from fundlake.llm.quality_rules import quality_verdicts
from fundlake.llm.sentencepiece_codec import encode_texts


def _matching(docs: DataFrame, chosen: DataFrame, how: str = "left_semi") -> DataFrame:
    """Rows of ``docs`` joined to ``chosen`` by ``doc_id``, where null equals null."""
    renamed = chosen.withColumnRenamed("doc_id", "_chosen_id")
    return docs.join(renamed, docs["doc_id"].eqNullSafe(renamed["_chosen_id"]), how)


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that pass the quality rules."""
    return quality_verdicts(docs).filter("kept").select("doc.*")


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of equal texts; of a repeated row, one copy."""
    kept = exact_duplicates(docs).filter("kept").select("doc_id")
    return _matching(docs, kept).dropDuplicates(["doc_id", "text"])


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return _matching(docs, near_duplicates(docs).filter("kept").select("doc_id"))


def source_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as a mix of all sources by weight takes them."""
    copies = saved(mix_sources(docs).filter("copies > 0").groupBy("doc_id").agg(F.max("copies").cast("int").alias("_copies")), "copies")
    repeats = F.explode(F.sequence(F.lit(1), copies["_copies"]))
    return _matching(docs, copies, "inner").select(F.struct(*[docs[c] for c in docs.columns]).alias("doc"), repeats).select("doc.*")


def sentence_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The piece ids of every document."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return encode_texts(docs, model).select("doc_id", "ids")


STAGES = [
    ("quality rules", quality_rules),
    ("exact dedup", exact_dedup),
    ("near dedup", near_dedup),
    ("source mix", source_mix),
    ("sentence pieces", sentence_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the folder's documents; returns the ids of the finished corpus."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
