"""From raw documents to packed training sequences, in stages that each read the last one's table.

Toxic documents go, repeated lines keep their first place only, one document of each group of
near copies stays, documents that hold benchmark passages go, and the rest is packed.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hourcast.llm.decontamination import leaks
from hourcast.llm.line_dedup import BLANKS, drop_repeated_lines
from hourcast.llm.near_duplicates import near_duplicates
from hourcast.llm.packing import pack_documents
from hourcast.llm.stored import row_key, store
from hourcast.llm.toxicity import fit_toxicity, tag_toxic
from hourcast.sources.tables import read_table


def _apart(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``text``, with all columns but the text in one struct that no result can clash with."""
    return docs.select("doc_id", "text", F.struct(*(F.col(f"`{c}`") for c in docs.columns if c != "text")).alias("_rest"))


def _together(docs: DataFrame, columns: list[str], **changed: Column) -> DataFrame:
    """Undo ``_apart``, with ``changed`` in place of columns that were there."""
    return docs.select(*(changed.get(c, F.col("text") if c == "text" else F.col("_rest").getField(c)).alias(c) for c in columns))


def toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the tagger, fitted on the labelled ones, finds toxic."""
    model = fit_toxicity(docs, read_table(spark, sf_dir, "labels"))
    return _together(tag_toxic(_apart(docs), model).where("toxicity < 0.5"), docs.columns)


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep lines found in ten documents or more only in the first; drop documents left without text by that."""
    kept = drop_repeated_lines(_apart(docs), keep_first=True).where((F.col("n_dropped") == 0) | (F.trim("text", F.lit(BLANKS)) != ""))
    return _together(kept, docs.columns, n_chars=F.char_length("text").cast("long"))


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies."""
    copies = near_duplicates(docs).where("not kept").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold ten words in a row of a benchmark item."""
    leaking = leaks(docs, read_table(spark, sf_dir, "benchmark")).where("n_hit > 0").select("key").alias("leaking")
    return docs.alias("d").join(leaking, row_key("d.doc_id", "d.text") == F.col("leaking.key"), "left_anti")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place every document in sequences and keep its tokens there; the tokenizer's folder is TOKENIZER_DIR."""
    return pack_documents(docs, os.environ["TOKENIZER_DIR"], with_tokens=True)


STAGES = [
    ("toxicity", toxicity),
    ("line_dedup", line_dedup),
    ("near_dedup", near_dedup),
    ("decontaminate", decontaminate),
    ("pack", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``, writing each one's result."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), name)
    return docs
