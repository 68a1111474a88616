"""Tables registered in the Spark catalog so they can be queried with SQL."""

import hashlib

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from grantline.sources.batch_tables import BatchTable
from grantline.sources.folders import Folder


def quote_identifier(*parts: str) -> str:
    """Quote each part and join them into a multipart SQL identifier."""
    return ".".join("`" + part.replace("`", "``") + "`" for part in parts)


def schema_to_ddl(schema: StructType) -> str:
    """Format a schema as the column definitions of a ``CREATE TABLE`` statement."""
    return ", ".join(
        f"{quote_identifier(field.name)} {field.dataType.simpleString()}"
        for field in schema
    )


class CatalogTable(BatchTable):
    """A ``BatchTable`` registered as ``<namespace>.<table>`` and stored in ``base_dir/<table>``.

    The default namespace is derived from a hash of the base directory, so different directories never
    share a namespace.
    """

    def __init__(
        self,
        base_dir: Folder,
        schema: StructType,
        table: str = "fundings",
        namespace: str | None = None,
    ):
        super().__init__(base_dir / table, schema)
        self.home = base_dir
        self.namespace = (
            namespace
            or "grantline_" + hashlib.sha256(base_dir.path.encode()).hexdigest()[:16]
        )
        self.name = quote_identifier(self.namespace, table)

    def create(self) -> None:
        """Create the namespace and table if they do not exist, preserving any existing data."""
        super().create()
        spark = self.folder.spark
        spark.sql(
            f"CREATE NAMESPACE IF NOT EXISTS {quote_identifier(self.namespace)} LOCATION {_location_literal(self.home)}"
        )
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name} ({schema_to_ddl(self.schema)}) USING parquet "
            f"OPTIONS (recursiveFileLookup true) LOCATION {_location_literal(self.folder)}"
        )

    def read(self) -> DataFrame:
        self.folder.spark.catalog.refreshTable(self.name)
        return self.folder.spark.table(self.name)


def _location_literal(folder: Folder) -> str:
    return "'" + folder.absolute_path().replace("\\", "\\\\").replace("'", "\\'") + "'"
