"""The message log between producers and consumers, backed by a Kafka topic or Parquet files that emulate one."""

import time
from typing import Protocol
from urllib.parse import urlsplit

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grantline.functions.dates import to_utc_ntz
from grantline.schema import MESSAGES_SCHEMA
from grantline.sources.counting import write_and_count
from grantline.sources.folders import Folder
from grantline.sources.tables import MAX_BATCH_BYTES

# monotonically_increasing_id stores the row number within a partition in its lower 33 bits.
_ROWS_PER_TASK = 2**33

# Maps the column names of Spark's Kafka connector to message column names.
KAFKA_COLUMN_MAPPING = {
    "offset": "msg_offset",
    "partition": "msg_partition",
    "timestamp": "msg_time",
    "timestampType": "msg_time_type",
    "key": "msg_key",
    "value": "msg_value",
}

# Idempotence prevents duplicates on producer retries. The request size limit fits the longest descriptions.
_KAFKA_PRODUCER_OPTIONS = {
    "kafka.enable.idempotence": True,
    "kafka.max.request.size": 10_495_760,
}

# Topics have few partitions, so split their offset ranges across tasks. Read any backlog in bounded micro-batches.
_KAFKA_CONSUMER_OPTIONS = {
    "startingOffsets": "earliest",
    "includeHeaders": True,
    "maxRecordsPerPartition": 100_000,
}
_KAFKA_MESSAGES_PER_BATCH = 500_000_000


class LogUnreachableError(ConnectionError):
    """Raised when the log is currently unavailable for writes."""


class MessageLog(Protocol):
    """Log interface for producers and consumers. Messages follow ``MESSAGES_SCHEMA``."""

    def check_reachable(self) -> None:
        """Raise ``LogUnreachableError`` if the log cannot accept messages."""

    def append(self, append_id: str, messages_df: DataFrame) -> int:
        """Publish rows of msg_time, msg_key, msg_value and headers from the executors. Return the message count.

        ``append_id`` is an idempotency key: implementations that support it ignore a repeated append.
        """

    def read(self) -> DataFrame:
        """Read all messages published so far."""

    def stream(self) -> DataFrame:
        """Stream all messages, starting from the earliest offset."""


class FileLog:
    """A Parquet-backed log with one directory per append. Appends are atomic and idempotent.

    Each write task produces one log partition, so publishing needs no shuffle. Offsets increase across
    appends but are contiguous only within an append.
    """

    def __init__(self, folder: Folder, topic: str = "fundings"):
        self.folder = folder
        self.topic = topic

    def check_reachable(self) -> None:
        try:
            self.folder.create()
        except (OSError, Py4JJavaError, PySparkException) as error:
            raise LogUnreachableError(
                f"cannot reach the log at {self.folder.path}"
            ) from error

    def append(self, append_id: str, messages_df: DataFrame) -> int:
        if (self.folder / append_id).exists():
            return 0
        base_offset = (self.folder / "_offsets").claim_number() * _ROWS_PER_TASK
        records_df = messages_df.withColumns(
            {
                "msg_offset": F.monotonically_increasing_id().bitwiseAND(
                    _ROWS_PER_TASK - 1
                )
                + base_offset,
                "msg_partition": F.spark_partition_id(),
                "topic": F.lit(self.topic),
                "msg_time_type": F.lit(0),
            }
        )
        with self.folder.commit(append_id) as staging:
            return write_and_count(
                records_df.select(*MESSAGES_SCHEMA.names), staging.write
            )

    def read(self) -> DataFrame:
        return self._load(self.folder.spark.read)

    def stream(self) -> DataFrame:
        return self._load(
            self.folder.spark.readStream.option("maxBytesPerTrigger", MAX_BATCH_BYTES)
        )

    def _load(self, reader) -> DataFrame:
        return (
            reader.schema(MESSAGES_SCHEMA)
            .option("recursiveFileLookup", True)
            .parquet(self.folder.path)
        )


class KafkaLog:
    """A log backed by a Kafka topic. Requires the ``spark-sql-kafka`` package.

    Delivery is at-least-once. A retried append resends the same message keys, so a consumer
    that derives its row keys from them writes no duplicates to a keyed table.
    """

    def __init__(self, spark: SparkSession, bootstrap_servers: str, topic: str):
        self.spark = spark
        self.servers = bootstrap_servers
        self.topic = topic

    def check_reachable(self) -> None:
        try:
            self.read().isEmpty()
        except (Py4JJavaError, PySparkException) as error:
            raise LogUnreachableError(
                f"cannot reach topic {self.topic} at {self.servers}"
            ) from error

    def append(self, append_id: str, messages_df: DataFrame) -> int:
        def send(df: DataFrame) -> None:
            self._connect(df.write).save(topic=self.topic, **_KAFKA_PRODUCER_OPTIONS)

        return write_and_count(to_kafka(messages_df), send)

    def read(self) -> DataFrame:
        return self._load(self.spark.read)

    def stream(self) -> DataFrame:
        return self._load(
            self.spark.readStream.option(
                "maxOffsetsPerTrigger", _KAFKA_MESSAGES_PER_BATCH
            )
        )

    def _connect(self, reader_or_writer):
        return reader_or_writer.format("kafka").option(
            "kafka.bootstrap.servers", self.servers
        )

    def _load(self, reader) -> DataFrame:
        return from_kafka(
            self._connect(reader).load(subscribe=self.topic, **_KAFKA_CONSUMER_OPTIONS)
        )


def to_kafka(messages_df: DataFrame) -> DataFrame:
    """Convert outgoing messages to the Kafka sink schema."""
    timestamp = F.concat(F.col("msg_time").cast("string"), F.lit("Z")).cast("timestamp")
    return messages_df.withColumn("msg_time", timestamp).withColumnsRenamed(
        {
            message_col: kafka_col
            for kafka_col, message_col in KAFKA_COLUMN_MAPPING.items()
        }
    )


def from_kafka(records_df: DataFrame) -> DataFrame:
    """Convert Kafka source records to the message schema, with timestamps in UTC."""
    utc_df = records_df.withColumn("timestamp", to_utc_ntz(F.col("timestamp")))
    return utc_df.withColumnsRenamed(KAFKA_COLUMN_MAPPING).select(
        *MESSAGES_SCHEMA.names
    )


def open_log(spark: SparkSession, location: str) -> MessageLog:
    """Return a ``KafkaLog`` for a ``kafka://host:port/topic`` URL, or a ``FileLog`` for a directory path."""
    url = urlsplit(location)
    if url.scheme == "kafka":
        return KafkaLog(spark, url.netloc, url.path.strip("/"))
    return FileLog(Folder(spark, location))


def wait_until_reachable(
    log: MessageLog, seconds: float, poll_interval_seconds: float = 5.0
) -> None:
    """Wait up to ``seconds`` for the log to become reachable, raising ``LogUnreachableError`` on timeout."""
    deadline = time.monotonic() + seconds
    while True:
        try:
            return log.check_reachable()
        except LogUnreachableError:
            if time.monotonic() + poll_interval_seconds > deadline:
                raise
            time.sleep(poll_interval_seconds)
