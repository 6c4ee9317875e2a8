"""From raw documents to packed training sequences, one stage after another.

Every stage takes the session, the documents that its predecessor kept and the
folder of the tables, and returns a DataFrame. All but the last return the
columns of ``documents``. ``run`` writes each stage's result to the shared
folder and reads it back for the next.

A NULL text counts as an empty one, and such documents stay unless they are copies.
Rows that repeat an id or have none are judged one by one. Further columns
pass through whatever their names are. An empty table gives an empty result.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm.components import hold_columns, restore_columns, stored, with_row_keys, without_row_keys
from vitrine.llm.exact_dedup import drop_exact_duplicates
from vitrine.llm.packing import pack_documents
from vitrine.llm.shingle_join import one_of_each_group
from vitrine.llm.substring_dedup import repeated_words
from vitrine.llm.toxicity import score_toxicity, train_toxicity
from vitrine.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that are more likely harmless than toxic."""
    model = train_toxicity(docs, read_table(spark, sf_dir, "labels"))
    return restore_columns(score_toxicity(hold_columns(docs), model).where("toxicity < 0.5"), docs.columns)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that differs in white space only."""
    return drop_exact_duplicates(spark, docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first document of each group with mostly the same shingles."""
    return one_of_each_group(spark, docs).select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages that an earlier one holds.

    A text that repeats nothing stays as it is, and a document of which nothing
    is left goes. ``n_chars`` follows the text.
    """
    columns, docs = docs.columns, with_row_keys(spark, docs, ("doc_id", "text", "n_chars"))
    cut = repeated_words(docs).where("n_removed > 0").select("doc_id", F.col("kept_text").alias("cut"))
    text = F.coalesce("cut", "text")
    return without_row_keys(
        docs.join(cut, "doc_id", "left").where("cut is null or cut <> ''")
        .withColumn("n_chars", F.when(F.col("cut").isNull(), F.col("n_chars")).otherwise(F.length("cut")))
        .withColumn("text", text), columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where each piece of each document lies in sequences of 2048 tokens."""
    return pack_documents(spark, docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_copies),
    ("shingle join", drop_near_copies),
    ("substring dedup", cut_repeated_passages),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(spark, stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
