"""From raw documents to packed training sequences, stage by stage.

Each stage takes ``(spark, docs, tables_dir)``.  Its result is written as Parquet
and read again as the next stage's documents, so a lost executor or a stopped
run repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalflow.llm import mixing, packing, personal_data, quality, simhash
from vitalflow.llm.common import read_table, saved
from vitalflow.llm.tokens import default_tokenizer


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality rules keep."""
    trusted = quality.trusted_ids(read_table(spark, tables_dir, "labels"))
    # Whole documents go along under one name, so the operator's own columns replace none of theirs.
    rows = docs.select("doc_id", "text", F.struct("*").alias("document"))
    return quality.judge(rows, trusted).where("kept").select("document.*")


def keep_one_of_each(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates.

    Rows get numbers of their own for this, so different texts that share an
    id, or have none, are told apart.
    """
    rows = saved(docs.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("document")), "numbered-documents")
    found = simhash.near_duplicates(rows.select(F.col("row").alias("doc_id"), "document.text"))
    first = found.where(F.col("doc_id") == F.col("component_id")).select(F.col("doc_id").alias("row"))
    return rows.join(first, "row", "left_semi").select("document.*")


def mask_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with personal data masked and n_chars counted anew."""
    return personal_data.mask(docs).withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents repeated or dropped until all sources have equal shares, in random order."""
    return mixing.mix(docs).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents' pieces in sequences of 4096 tokens."""
    return packing.pack(docs, default_tokenizer())


STAGES = [
    ("quality rules", keep_good),
    ("near duplicates", keep_one_of_each),
    ("personal data", mask_personal_data),
    ("source mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages, from the documents table on."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
