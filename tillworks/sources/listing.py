"""Register a stored table in Spark's catalog, so that any tool can query it by name."""

import re
from collections.abc import Sequence

from pyspark.sql.types import StructType

from tillworks.sources.storage import Location

_FOLDER_PROPERTY = "'tillworks.folder'"


def _quote_sql_string(text: str) -> str:
    return "'{}'".format(re.sub(r"['\\]", r"\\\g<0>", text))


class ExternalCatalogTable:
    """An external catalog table whose partitions are the active loads in a table's folder.

    Dropping the table or its namespace does not delete data. Catalogs don't allow ``.`` or ``-``
    in names, so those are replaced with ``_``.
    """

    def __init__(self, folder: Location, namespace: str, by_day: bool):
        self._folder = folder
        self._by_day = by_day
        self._sql = folder.spark.sql
        name_parts = namespace, folder.path.rpartition("/")[2]
        self.namespace, table = (
            f"`{re.sub(r'[.-]', '_', part)}`" for part in name_parts
        )
        self.name = f"{self.namespace}.{table}"

    def exists(self) -> bool:
        """Return whether the table is registered in the catalog and points to this folder."""
        if not self._folder.spark.catalog.tableExists(self.name):
            return False
        registered_uri = (
            self._sql(f"SHOW TBLPROPERTIES {self.name} ({_FOLDER_PROPERTY})")
            .first()
            .value
        )
        return registered_uri == self._folder.uri

    def create(self, schema: StructType) -> None:
        """Create the namespace and table if they are missing, and sync partitions from the folder."""
        namespace_path = (self._folder.parent / "_catalog").qualified
        partition_ddl = "load string, load_day date" if self._by_day else "load string"
        self._sql(
            f"CREATE NAMESPACE IF NOT EXISTS {self.namespace} LOCATION {_quote_sql_string(namespace_path)}"
        )
        self._sql(
            f"""CREATE TABLE IF NOT EXISTS {self.name} ({schema.toDDL()}) USING parquet
            PARTITIONED BY ({partition_ddl}) LOCATION {_quote_sql_string(self._folder.qualified)}
            TBLPROPERTIES ({_FOLDER_PROPERTY} = {_quote_sql_string(self._folder.uri)})"""
        )
        if not self.exists():
            raise ValueError(f"the catalog has another table named {self.name}")
        self._sql(f"REPAIR TABLE {self.name} SYNC PARTITIONS")

    def update(self, new_load: str, superseded_loads: Sequence[str] = ()) -> None:
        """Update the catalog partitions after a write, if the table is registered.

        Superseded loads are dropped first, so queries never see a row twice.
        """
        if not self.exists():
            return
        new_partitions = [[new_load]]
        if self._by_day:
            new_partitions = [
                [new_load, day] for day in (self._folder / new_load).names()
            ]
        for action, partitions, separator in [
            ("DROP IF EXISTS", [[load] for load in superseded_loads], ", "),
            ("ADD IF NOT EXISTS", new_partitions, " "),
        ]:
            if partitions:
                specs = separator.join(map(self._partition, partitions))
                self._sql(f"ALTER TABLE {self.name} {action} {specs}")
        self._sql(f"REFRESH TABLE {self.name}")

    @staticmethod
    def _partition(folders: list[str]) -> str:
        pairs = (folder.split("=", 1) for folder in folders)
        return f"PARTITION ({', '.join(f'{name} = {_quote_sql_string(value)}' for name, value in pairs)})"
