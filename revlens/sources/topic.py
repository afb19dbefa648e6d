"""Message topics: subscribing as a stream and publishing values.

A broker topic is read with Spark's ``kafka`` source and written with its sink.
A folder of captured messages (``partition, offset, timestamp, key, value``)
can stand in for the broker: it is read as a file stream with the same
columns, which is how the jobs run without a broker.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.sources.schemas import MESSAGE_SCHEMA


@dataclass
class Topic:
    """Where messages come from: a broker topic or a folder of captured messages."""

    fmt: str = "kafka"
    options: dict[str, str] = field(default_factory=dict)
    path: str | None = None
    file_glob: str | None = None

    @classmethod
    def broker(cls, servers: str, topic: str, **options: str) -> "Topic":
        """A broker topic; a first start reads it from the beginning, later starts resume
        from the checkpoint."""
        defaults = {"startingOffsets": "earliest"}
        return cls("kafka", {**defaults, "kafka.bootstrap.servers": servers, "subscribe": topic, **options})

    @classmethod
    def captured(cls, path: str, file_glob: str | None = None, fmt: str = "parquet") -> "Topic":
        return cls(fmt, {}, path, file_glob)


def read_topic_stream(spark: SparkSession, topic: Topic, max_per_trigger: int | None = None) -> DataFrame:
    """The topic as a stream of ``partition, offset, timestamp, key, value``."""
    if topic.fmt == "kafka":
        reader = spark.readStream.format("kafka").options(**topic.options)
        if max_per_trigger:
            reader = reader.option("maxOffsetsPerTrigger", str(max_per_trigger))
        raw = reader.load()
        return raw.select(
            F.col("partition").cast("int"),
            F.col("offset").cast("bigint"),
            "timestamp",
            F.col("key").cast("string"),
            F.col("value").cast("string"),
        )
    reader = spark.readStream.schema(MESSAGE_SCHEMA).format(topic.fmt).options(**topic.options)
    if topic.file_glob:
        reader = reader.option("pathGlobFilter", topic.file_glob)
    if max_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_per_trigger))
    return reader.load(topic.path)


def publish(values: DataFrame, fmt: str = "kafka", path: str | None = None, **options: str) -> None:
    """Publish each ``value`` as one keyless message.

    With ``fmt='kafka'`` pass ``kafka.bootstrap.servers`` and ``topic``;
    ``fmt='text'`` writes one value per line to ``path`` instead.
    """
    writer = values.select("value").write.format(fmt).options(**options)
    if fmt == "kafka":
        writer.save()
    else:
        writer.mode("errorifexists").save(path)
