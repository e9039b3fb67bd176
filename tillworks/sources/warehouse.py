"""The ingest job's three output tables for a feed, and its monitoring tables."""

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from tillworks import schemas
from tillworks.session import run_concurrently
from tillworks.sources.storage import Location
from tillworks.sources.tables import Table, validate_name

DEFAULT_NAMESPACE = "demos"


class Warehouse:
    """A feed's tables under ``<root>/<namespace>``.

    Each feed has its own prefixed event and tier history tables, partitioned by load day. All
    feeds in a namespace share one dead-letter table.

    ``failed_calls`` holds the sales that got no response from a loyalty service. Streaming jobs
    also record reject reasons in ``rejections``, and ``metrics`` per batch and store.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        prefix: str,
        namespace: str = DEFAULT_NAMESPACE,
        dead_letter_name: str = "deadletter_table",
    ):
        self.spark = spark
        self.prefix = validate_name(prefix)
        self.namespace = validate_name(namespace)
        self.folder = Location(spark, root) / namespace
        self.dead_letters = self.table(dead_letter_name, schemas.DEAD_LETTER_SCHEMA)

        def feed_table(
            name: str, schema: StructType, day_of: str = "processedtime"
        ) -> Table:
            return self.table(f"{prefix}_{name}", schema, day_of)

        self.event_history = feed_table(
            "loyalty_event_history", schemas.EVENT_HISTORY_SCHEMA
        )
        self.tier_history = feed_table(
            "loyalty_tier_history", schemas.TIER_HISTORY_SCHEMA, "loyalty_event_time"
        )
        self.failed_calls = feed_table("failed_calls", schemas.FAILED_CALL_SCHEMA)
        self.rejections = feed_table("rejections", schemas.REJECTION_SCHEMA)
        self.metrics = feed_table("ingest_metrics", schemas.INGEST_METRIC_SCHEMA)

    def table(
        self, name: str, schema: StructType | str, day_of: str | None = None
    ) -> Table:
        path = f"{self.folder.path}/{validate_name(name)}"
        return Table(self.spark, path, schema, day_of=day_of, namespace=self.namespace)

    @property
    def tables(self) -> tuple[Table, Table, Table]:
        return self.event_history, self.tier_history, self.dead_letters

    @property
    def all_tables(self) -> tuple[Table, ...]:
        return *self.tables, self.failed_calls, self.rejections, self.metrics

    @property
    def journals(self) -> Location:
        """The directory where a load is journaled until it is committed to all three tables."""
        return self.folder / f"_{self.prefix}/journals"

    def checkpoint(self, source: str) -> Location:
        """Return the checkpoint location for a source's stream progress and deduplication keys."""
        return self.folder / f"_{self.prefix}/checkpoints/{validate_name(source)}"

    def create(self) -> None:
        """Create the three output tables if they don't exist."""
        run_concurrently(self.spark, *(table.create for table in self.tables))

    def publish(self) -> None:
        """Register all tables in the session catalog as ``<namespace>.<table name>``.

        Publishing again repairs the catalog if a job crashed between a write and its catalog update.
        """
        run_concurrently(self.spark, *(table.publish for table in self.all_tables))

    def tidy(self, at_least: int = 2) -> None:
        """Compact the small loads of each table that has ``at_least`` or more non-full loads."""
        for table in self.all_tables:
            table.merge_small_loads(at_least)
