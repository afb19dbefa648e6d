"""From raw documents to packed training sequences.

``STAGES`` lists the steps in order. Each is a function of the session, the
documents that the step before kept, and the data folder; all but the last
return the columns of the documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from revlens.llm.decontamination import drop_contaminated
from revlens.llm.language_id import keep_identified, train_languages
from revlens.llm.line_dedup import drop_site_boilerplate
from revlens.llm.packing import pack
from revlens.llm.queries import CAPACITY, benchmark_items, tokenizer_file
from revlens.llm.simhash import drop_near_duplicates
from revlens.llm.tables import read_documents, stored
from revlens.llm.token_ids import token_pieces


def identify_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents written in a language; the rest have no letters."""
    return keep_identified(docs, train_languages(docs))


def remove_boilerplate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut the lines that a source repeats on many of its documents."""
    return drop_site_boilerplate(docs, host_col="source").select(docs.columns)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def remove_benchmark_items(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold an item of the benchmark table."""
    return drop_contaminated(docs, benchmark_items(spark, data_dir))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of all documents, each piece with its place in a training sequence."""
    return pack(token_pieces(docs, tokenizer_file("word_bpe_49k.json"), end_id=1, capacity=CAPACITY), CAPACITY)


STAGES = [
    ("language identification", identify_language),
    ("line dedup", remove_boilerplate),
    ("near-duplicate removal", remove_near_duplicates),
    ("benchmark decontamination", remove_benchmark_items),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents table, each written to shared storage before the next."""
    docs = read_documents(spark, data_dir)
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, data_dir)
