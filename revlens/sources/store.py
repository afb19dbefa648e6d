"""The ratings store: a whole table that jobs read, merge into and replace.

A store is a data source (format, options and an optional path). File formats
such as Parquet are the default; a document store is reached through its
Spark connector by naming its format and options.

A replacement is always written in full beside the store first, and then takes
its place by renaming. A failed write therefore leaves the old rows as they were,
and a run that ends between the two renames leaves the old version next to the
store, where the next read finds it and puts it back. Read and write failures
raise; only a store that does not exist yet counts as empty.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from revlens.sources.locations import move, path_exists, remove_own_folder
from revlens.sources.schemas import RATING_SCHEMA

FILE_FORMATS = {"parquet", "json", "orc", "csv"}

#: Folders that this process put in place, whose old versions it may delete again.
_put_here: set[str] = set()


@dataclass
class Store:
    """A table kept by format, options and path, optionally partitioned by columns.

    A partitioned file store can replace just the partitions a change touches
    (:meth:`replace_partitions`); the rest of the table is never rewritten.
    """

    path: str | None
    fmt: str = "parquet"
    options: dict[str, str] = field(default_factory=dict)
    schema: StructType = RATING_SCHEMA
    staging_root: str | None = None
    partition_by: tuple[str, ...] = ()

    def _is_file_store(self) -> bool:
        return self.fmt in FILE_FORMATS

    def exists(self, spark: SparkSession) -> bool:
        if self._is_file_store():
            return self.path is not None and path_exists(spark, self.path)
        return True

    def read(self, spark: SparkSession) -> DataFrame:
        """The stored rows; an empty table when the store does not exist yet."""
        self._restore(spark)
        if not self.exists(spark):
            return spark.createDataFrame([], self.schema)
        reader = spark.read.format(self.fmt).options(**self.options)
        if self._is_file_store():
            return reader.schema(self.schema).load(self.path).select(*self.schema.fieldNames())
        df = reader.load() if self.path is None else reader.load(self.path)
        return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in self.schema.fields])

    def _stage(self, spark: SparkSession, rows: DataFrame) -> tuple[str, DataFrame]:
        root = self.staging_root or (self.path.rstrip("/") + "-staging" if self.path else None)
        if root is None:
            raise ValueError("a store without a path needs a staging_root")
        staged = f"{root}/{uuid.uuid4().hex}"
        rows.write.mode("errorifexists").parquet(staged)
        return staged, spark.read.schema(rows.schema).parquet(staged)

    def _write_beside(self, spark: SparkSession, rows: DataFrame) -> str:
        """Write ``rows`` as the store keeps them, in a new folder next to it."""
        beside = f"{self.path.rstrip('/')}-next/{uuid.uuid4().hex}"
        writer = rows.write.format(self.fmt).mode("errorifexists").options(**self.options)
        if self.partition_by:
            writer = writer.partitionBy(*self.partition_by)
        writer.save(beside)
        return beside

    @property
    def _previous(self) -> str:
        return f"{self.path.rstrip('/')}-previous"

    def _restore(self, spark: SparkSession) -> None:
        """Put back what a run that ended halfway had moved away."""
        journal = f"{self._previous}/moving" if self._is_file_store() and self.path else None
        if journal and path_exists(spark, journal):
            for row in spark.read.schema("place string, kept string").json(journal).collect():  # one row a partition
                if path_exists(spark, row.kept) and not path_exists(spark, row.place):
                    move(spark, row.kept, row.place)
            move(spark, journal, f"{self._previous}/restored-{uuid.uuid4().hex}")

    def _take_place(self, spark: SparkSession, beside: str, parts: list[str]) -> None:
        """Exchange the store's folders ``parts`` ("" for the whole) for those written beside it."""
        self._restore(spark)
        version = f"{self._previous}/{uuid.uuid4().hex}"
        places = [(f"{self.path.rstrip('/')}/{p}".rstrip("/"), f"{version}/{p or 'all'}", f"{beside}/{p}".rstrip("/")) for p in parts]
        old = [(place, kept) for place, kept, _ in places if path_exists(spark, place)]
        journal = f"{self._previous}/moving"
        if old:
            spark.createDataFrame(old, "place string, kept string").coalesce(1).write.json(journal)
        for place, kept, new in places:
            if (place, kept) in old:
                move(spark, place, kept)
            if path_exists(spark, new):
                move(spark, new, place)
        if old:
            remove_own_folder(spark, journal)
        for place, kept in old:
            if place in _put_here or self.path in _put_here:
                remove_own_folder(spark, kept)
        _put_here.update(place for place, _, _ in places)

    def replace(self, spark: SparkSession, rows: DataFrame) -> None:
        """Replace the whole store with ``rows``."""
        if self._is_file_store() and self.path:
            self._take_place(spark, self._write_beside(spark, rows), [""])
            return
        staged, staged_rows = self._stage(spark, rows)
        writer = staged_rows.write.format(self.fmt).mode("overwrite").options(**self.options)
        writer.save() if self.path is None else writer.save(self.path)
        remove_own_folder(spark, staged)

    def replace_partitions(self, spark: SparkSession, rows: DataFrame, touched: DataFrame | None = None) -> None:
        """Replace only the partitions that ``rows`` or ``touched`` hold.

        Other partitions are left as they are, so ``rows`` must hold every row
        that each touched partition keeps. A partition that only ``touched``
        names becomes empty.
        """
        if not (self.partition_by and self._is_file_store()):
            raise ValueError("only a partitioned file store can replace single partitions")
        beside = self._write_beside(spark, rows)
        named = spark.read.schema(rows.schema).format(self.fmt).options(**self.options).load(beside).select(*self.partition_by)
        if touched is not None:
            named = named.unionByName(touched.select(*self.partition_by))
        parts = [
            "/".join(f"{c}={'__HIVE_DEFAULT_PARTITION__' if v is None else v}" for c, v in zip(self.partition_by, row))
            for row in named.distinct().collect()  # one row a partition
        ]
        self._take_place(spark, beside, parts)


def seed_store(spark: SparkSession, rows: DataFrame, path: str,
               partition_by: tuple[str, ...] = ()) -> Store:
    """A new file store at ``path`` holding ``rows``, for a job to merge into."""
    writer = rows.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return Store(path, schema=rows.schema, partition_by=partition_by)
