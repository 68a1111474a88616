"""Cassandra sink for the consumer. Requires the ``spark-cassandra-connector`` package."""

from pyspark.sql import DataFrame

from grantline.schema import FUNDINGS_SCHEMA
from grantline.sources.catalog import schema_to_ddl, quote_identifier
from grantline.sources.folders import Folder


class CassandraTable:
    """A ``StreamTable`` that stores the fundings table in Cassandra.

    ``catalog`` is the name of a Spark catalog configured with the connector's ``CassandraCatalog``. Writes are
    upserts by uuid, so replaying a micro-batch is idempotent as long as its keys are deterministic.
    """

    def __init__(
        self,
        checkpoint: Folder,
        catalog: str,
        keyspace: str,
        table: str,
        replication_factor: int = 1,
    ):
        self.spark = checkpoint.spark
        self.checkpoint = checkpoint
        self.keyspace = quote_identifier(catalog, keyspace)
        self.name = quote_identifier(catalog, keyspace, table)
        self.replicas = replication_factor

    def create(self) -> None:
        replication = (
            f"class = 'SimpleStrategy', replication_factor = '{self.replicas:d}'"
        )
        self.spark.sql(
            f"CREATE NAMESPACE IF NOT EXISTS {self.keyspace} WITH DBPROPERTIES ({replication})"
        )
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name} ({schema_to_ddl(FUNDINGS_SCHEMA)}) USING cassandra PARTITIONED BY (uuid)"
        )

    def append(self, df: DataFrame, batch_id: int) -> None:
        writer = df.select(*FUNDINGS_SCHEMA.names).writeTo(self.name)
        writer.option("spark.cassandra.output.ignoreNulls", "true").append()

    def read(self) -> DataFrame:
        return self.spark.table(self.name).select(*FUNDINGS_SCHEMA.names)
