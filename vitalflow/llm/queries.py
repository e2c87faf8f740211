"""Ready-to-run functions of ``(spark, tables_dir)`` over the corpus tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalflow.llm import (
    alignment,
    filter_audit,
    fingerprints,
    mixing,
    packing,
    personal_data,
    quality,
    repeated_text,
    simhash,
    token_store,
    vector_tree,
)
from vitalflow.llm.common import read_table
from vitalflow.llm.tokens import default_tokenizer


def judge_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Base counts, log-likelihood ratio and verdict for each document."""
    docs = read_table(spark, tables_dir, "documents")
    trusted = quality.trusted_ids(read_table(spark, tables_dir, "labels"))
    columns = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "ratio"]
    return quality.judge(docs.select("doc_id", "text"), trusted).select("doc_id", *columns)


def mix_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents repeated or dropped so that all sources have equal shares, in random order."""
    return mixing.mix(read_table(spark, tables_dir, "documents")).withColumnRenamed("_copy", "copy")


def fingerprint_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merkle fingerprints of each document and of an edited copy, and how alike they are."""
    return fingerprints.compare_with_edit(read_table(spark, tables_dir, "documents"))


def find_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data found in each document."""
    return personal_data.span_report(read_table(spark, tables_dir, "documents"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's SimHash of three-word shingles and its component within three bits."""
    return simhash.near_duplicates(read_table(spark, tables_dir, "documents"))


def pack_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's pieces, packed into sequences of 4096 tokens."""
    return packing.pack(read_table(spark, tables_dir, "documents"), default_tokenizer())


def store_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's place, length and checksum in the token store, read back from it."""
    store = token_store.write_store(read_table(spark, tables_dir, "documents"), None, default_tokenizer())
    return token_store.documents_in(store)


def remove_repeated_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without passages of 100 bytes that occur earlier."""
    return repeated_text.remove_repeats(read_table(spark, tables_dir, "documents")).drop("kept")


def align_tokenizers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of a byte-level and a sentence-piece tokenizer line up in each document."""
    folder = os.environ["TOKENIZER_DIR"]
    files = (os.path.join(folder, name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
    return alignment.alignment_report(read_table(spark, tables_dir, "documents"), *files)


def audit_filters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What five text filters remove in each language, for every order they could run in."""
    return filter_audit.audit_filters(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one by inner product."""
    return vector_tree.nearest(read_table(spark, tables_dir, "embeddings"), "vec_id % 20 = 0")
