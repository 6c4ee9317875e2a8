"""The corpus jobs: each takes the session and the folder of the tables and returns its full result.

Tokenizer files are looked up in the folder that the environment variable
``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm import (embedding_dedup, exact_dedup, licenses, packing, periodic_runs, piece_bpe, prefix_trie, quality,
                         sharding, shingle_join, substring_dedup, token_records, toxicity)
from vitrine.session import scratch_path
from vitrine.sources.tables import read_table

END_OF_TEXT = 2
SHARDS = 8


def _tokenizer(file: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], file)


def held_out(doc_id) -> F.Column:
    """Whether a document's label is kept for measuring: one in five, by a checksum of its id."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """How toxic each document is, learnt from the labels that are not held out."""
    docs = read_table(spark, root, "documents")
    labels = read_table(spark, root, "labels").where(~held_out(F.col("doc_id")))
    model = toxicity.train_toxicity(docs, labels)
    return (toxicity.score_toxicity(docs.select("doc_id", "text"), model)
            .select("doc_id", F.coalesce(held_out(F.col("doc_id")), F.lit(False)).alias("held_out"),
                    F.col("toxicity").alias("score"), (F.col("toxicity") >= 0.5).cast("int").alias("predicted")))


def token_record_digests(spark: SparkSession, root: str) -> DataFrame:
    """Checksums of every document's token ids, read back from the binary files they were written to."""
    path = scratch_path(spark, "token-records")
    token_records.write_token_records(spark, read_table(spark, root, "documents"), path,
                                      _tokenizer("byte_bpe_50k.json"), END_OF_TEXT)
    return token_records.read_token_records(spark, path).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def embedding_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Groups of near-duplicate embeddings and the one of each that stays."""
    return embedding_dedup.similar_vectors(spark, read_table(spark, root, "embeddings"))


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """How much of each document repeats passages of earlier ones, with a digest of what stays."""
    return substring_dedup.repeated_words(read_table(spark, root, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def exact_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that differ in white space only and the one of each that stays."""
    return exact_dedup.exact_duplicates(spark, read_table(spark, root, "documents"))


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 2048 tokens."""
    return packing.pack_documents(spark, read_table(spark, root, "documents"), _tokenizer("byte_bpe_50k.json"))


def shingle_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents chained by a shingle similarity of at least three quarters."""
    return shingle_join.shingle_groups(spark, read_table(spark, root, "documents"))


def license_notices(spark: SparkSession, root: str) -> DataFrame:
    """Which documents carry the notice of a known license, and where."""
    return licenses.license_notices(read_table(spark, root, "documents"))


def piece_digests(spark: SparkSession, root: str) -> DataFrame:
    """Digests of every document's SentencePiece ids and of the text they decode to."""
    coded = piece_bpe.encode_and_decode(spark, read_table(spark, root, "documents"), _tokenizer("piece_bpe_32k.model"))
    return coded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))


def shard_assignment(spark: SparkSession, root: str) -> DataFrame:
    """Shard and slot of every document among eight shards, and its shard after adding one."""
    return sharding.assign_shards(read_table(spark, root, "documents"), SHARDS)


def conversation_trie(spark: SparkSession, turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """All common beginnings of conversations as tree nodes, each with a digest of the conversations that end there."""
    nodes, members = prefix_trie.prefix_trie(spark, turns, conversations)
    return (nodes.join(prefix_trie.member_digests(members), ["conv_id", "depth"], "left")
            .withColumn("ends_sha256", F.coalesce("digest", F.sha2(F.lit(""), 256))).drop("digest"))


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Which documents are good enough to train on, by counted rules and by what the labels teach."""
    docs = read_table(spark, root, "documents")
    return quality.rate_documents(docs, quality.train_quality(docs, read_table(spark, root, "labels"))).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "quality")


def repetition_report(docs: DataFrame) -> DataFrame:
    """How often each text repeats phrases in a row, its longest repetition by number of repeats, and digests of the rest."""
    ranked = F.transform("runs", lambda r: F.struct((r["length"] / r["period"]).alias("exponent"), (-r["start"]).alias("start"),
                                                    (-r["period"]).alias("period"), r["length"].alias("length")))
    listed = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    found = periodic_runs.collapse_runs(docs).withColumn("first", F.when(F.size("runs") > 0, F.array_max(ranked)))
    start, period, length = -F.col("first.start"), -F.col("first.period"), F.col("first.length")
    return found.select("doc_id", F.size("runs").cast("long").alias("n_runs"), start.alias("start"), length.alias("length"),
                        period.alias("period"), F.floor(1000 * length / period).alias("exponent_milli"),
                        F.sha2(F.array_join(listed, ""), 256).alias("runs_sha256"),
                        F.sha2("collapsed_text", 256).alias("collapsed_sha256"))
