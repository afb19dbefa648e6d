"""Reading a corpus folder and keeping intermediate tables on shared storage."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.sources.locations import new_work_dir, remove_own_folder
from revlens.sources.tables import table_path


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents table of a corpus folder."""
    return spark.read.parquet(table_path(data_dir, "documents"))


def id_and_text(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Just ``doc_id`` and ``text``, a null text read as empty; other columns are not carried."""
    return docs.select(docs[id_col].alias("doc_id"), F.coalesce(docs[text_col], F.lit("")).alias("text"))


def in_slices(batches: Iterator[pa.RecordBatch], rows: int = 500) -> Iterator[pa.RecordBatch]:
    """The same rows in small batches, so that a task holds few texts as Python objects at a time."""
    for batch in batches:
        for at in range(0, len(batch), rows):
            yield batch.slice(at, rows)


#: Whether Spark deletes a query's shuffle files when the query ends, not when the driver next collects garbage.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class Stored:
    """A table written once under the session's checkpoint folder and read back.

    Later steps read the files, so a lost executor costs a re-read and never a
    recomputation of what came before. What was shuffled to make the table is
    deleted once it is written. ``drop`` removes the files again; tables
    that a returned (lazy) result still reads are left to the cluster's own
    cleaning of the checkpoint folder.
    """

    def __init__(self, df: DataFrame, purpose: str):
        self._spark = df.sparkSession
        self._path = new_work_dir(self._spark, purpose)
        before = self._spark.conf.get(SHUFFLE_CLEANUP)
        self._spark.conf.set(SHUFFLE_CLEANUP, "true")
        try:
            df.write.option("compression", "zstd").parquet(self._path)
        finally:
            self._spark.conf.set(SHUFFLE_CLEANUP, before)
        self.df = self._spark.read.schema(df.schema).parquet(self._path)

    def drop(self) -> None:
        remove_own_folder(self._spark, self._path)


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` cut from its lineage through a table on shared storage."""
    return Stored(df, purpose).df
