"""The message topic, backed by Kafka or, for offline use, by a folder.

Both backends accept *records* with ``produced_at`` and ``payload`` columns. Reads also return the
``partition_no`` and ``record_offset`` assigned by the topic.
"""

from collections.abc import Mapping
from os import PathLike

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from issueclock import schemas
from issueclock.sources.tables import Table

# Kafka's default maximum request size, and the bytes reserved for record framing.
KAFKA_MAX_REQUEST_BYTES = 1_048_576
KAFKA_FRAMING_BYTES = 512


class FolderTopic:
    """A table-backed topic. Extra columns are stored with each record, like Kafka headers."""

    def __init__(
        self,
        spark: SparkSession,
        location: str | PathLike,
        max_bytes: int | None = None,
    ):
        self.max_bytes = max_bytes
        self._table = Table(
            spark, location, schemas.TOPIC_RECORDS, serial="record_offset"
        )

    def send(self, records: DataFrame, batch_id: str | None = None) -> DataFrame:
        """Append records atomically and return them as stored. Idempotent per ``batch_id``."""
        return self._table.append(records.withColumn("partition_no", lit(0)), batch_id)

    def read_stream(self, max_per_batch: int | None = None) -> DataFrame:
        """Stream each record once, reading at most ``max_per_batch`` files per micro-batch."""
        return self._table.read_stream(max_per_batch)

    def sent(self, schema: str) -> DataFrame:
        """Read all records sent so far, selecting the columns in the DDL ``schema``."""
        return self._table.columns(schema)


class KafkaTopic:
    """A Kafka topic. Requires the connector JAR; ``options`` holds the connection settings.

    Delivery is at least once: a retried task resends its messages.
    """

    def __init__(self, spark: SparkSession, name: str, options: Mapping[str, str]):
        self.spark = spark
        self.name = name
        self.options = dict(options)
        max_request_bytes = int(
            self.options.get("kafka.max.request.size", KAFKA_MAX_REQUEST_BYTES)
        )
        self.max_bytes = max_request_bytes - KAFKA_FRAMING_BYTES

    def send(self, records: DataFrame, batch_id: str | None = None) -> DataFrame:
        to_kafka(records).write.save(
            None, "kafka", "append", topic=self.name, **self.options
        )
        return records

    def read_stream(self, max_per_batch: int | None = None) -> DataFrame:
        """Stream each record once, reading at most ``max_per_batch`` records per micro-batch."""
        options = {
            "subscribe": self.name,
            "startingOffsets": "earliest",
            **self.options,
        }
        if max_per_batch:
            options["maxOffsetsPerTrigger"] = str(max_per_batch)
        return from_kafka(self.spark.readStream.load(None, "kafka", **options))


Topic = FolderTopic | KafkaTopic


def to_kafka(records: DataFrame) -> DataFrame:
    """Convert records to Kafka rows, with no key to avoid partition skew from busy repositories."""
    return records.select(col("payload").alias("value"))


def from_kafka(kafka_df: DataFrame) -> DataFrame:
    return kafka_df.select(
        col("partition").alias("partition_no"),
        col("offset").alias("record_offset"),
        col("timestamp").alias("produced_at"),
        col("value").cast("string").alias("payload"),
    )
