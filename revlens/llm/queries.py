"""Corpus preparation jobs over the tables of a data folder.

Tokenizer files are read from the folder that ``TOKENIZER_DIR`` names, which
every executor must be able to reach.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.llm.decontamination import find_benchmark_items
from revlens.llm.language_id import identify_languages, train_languages
from revlens.llm.line_dedup import drop_site_boilerplate
from revlens.llm.packing import pack
from revlens.llm.simhash import simhash_components
from revlens.llm.substring_dedup import repeated_passages
from revlens.llm.tables import read_documents
from revlens.llm.token_alignment import align_tokens, with_link_counts
from revlens.llm.token_counts import count_tokens
from revlens.llm.token_ids import token_pieces
from revlens.llm.token_output import packed_id_rows
from revlens.sources.tables import table_path

#: Tokens in a training sequence.
CAPACITY = 4096
#: Documents are in one of this many folds by checksum; the first is held out of training.
FOLDS = 5


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document piece's place in the packed sequences, with a checksum of its token ids."""
    pieces = token_pieces(read_documents(spark, data_dir), tokenizer_file("word_bpe_49k.json"), end_id=1, capacity=CAPACITY)
    checked = pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return pack(checked, CAPACITY)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, learned from the documents not held out."""
    docs = read_documents(spark, data_dir)
    held_out = F.crc32(F.col("doc_id").cast("string")) % FOLDS == 0
    model = train_languages(docs.where(~held_out))
    return identify_languages(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def document_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that its source repeats on many pages."""
    return drop_site_boilerplate(read_documents(spark, data_dir), host_col="source")


def document_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages of 50 words or more that several documents share."""
    return repeated_passages(read_documents(spark, data_dir))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document."""
    return count_tokens(read_documents(spark, data_dir), tokenizer_file("piece_bpe_32k.model"), limit=CAPACITY)


def benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test items with their last sentence as the answer, if they have more than one."""
    items = spark.read.parquet(table_path(data_dir, "benchmark"))
    parts = r"(?s)^(.*[.!?])\s+(\S.*)$"
    several = F.col("text").rlike(parts)
    return items.select(
        "item_id",
        F.when(several, F.regexp_extract("text", parts, 1)).otherwise(F.col("text")).alias("question"),
        F.when(several, F.regexp_extract("text", parts, 2)).alias("answer"),
    )


def document_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items found in the documents."""
    return find_benchmark_items(read_documents(spark, data_dir), benchmark_items(spark, data_dir))


def document_id_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as rows of packed token ids."""
    return packed_id_rows(read_documents(spark, data_dir), tokenizer_file("word_bpe_49k.json"), end_id=49407, width=CAPACITY)


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    groups = simhash_components(read_documents(spark, data_dir), shingle_words=4, max_distance=4)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def document_token_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """How every document's tokens under two tokenizers stand for one another, and how usual that is."""
    aligned = align_tokens(read_documents(spark, data_dir), tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model"))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    counted = with_link_counts(aligned.withColumn("groups_sha256", digest).drop("groups"))
    return counted.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
