"""Parquet tables with fault-tolerant, retry-safe appends and rewrites.

A table is a directory with one ``load=<id>`` subdirectory per write. Each load is committed with a
single rename, and writing the same id again is a no-op. A rewrite is a new load with a manifest of
the loads it retires. Retired loads are moved to ``_retired``, where readers cannot see them, and
leave a receipt (a marker directory) so that their ids are still recognised as committed.
"""

import re
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager, suppress

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    lit,
    nullif,
    pmod,
    regexp_extract,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from tillworks.functions.times import utc_date
from tillworks.operators.dedup import first_per_key
from tillworks.operators.joins import find_skewed_keys
from tillworks.sources.listing import ExternalCatalogTable
from tillworks.sources.storage import Location

MANY_LOADS = 64
# Compacted loads of this size are not compacted again, so compaction never stalls a stream for long.
FULL_LOAD_BYTES = 16 << 30

_MAX_RETRIES = 32
_LOAD_PREFIX = "load="
# Load ids never start with an underscore, so they cannot collide with these reserved names.
_EMPTY_LOAD = f"{_LOAD_PREFIX}_empty"
_REWRITE_PREFIX = f"{_LOAD_PREFIX}_rewrite-"
_FULL_SUFFIX = "-full"
_RETIRED = "_retired"
_RECEIPTS = "_receipts"
_LOAD_PATH_PATTERN = f"/({_LOAD_PREFIX}[^/]+)(/[^/]+=[^/]+)*/[^/]+$"
_STREAM_BATCH_PATTERN = re.compile(r"(?<=[0-9a-f]{8}-[0-9a-f-]{27}-)\d{9}$")
_ROW_POSITION_COLUMNS = ("_metadata.file_path", "_metadata.row_index")
_NULL_DAY_PARTITION = "load_day=__HIVE_DEFAULT_PARTITION__"


class RewriteConflict(RuntimeError):
    """Raised when a concurrent rewrite has replaced some of the same loads."""


def validate_name(name: str) -> str:
    """Return ``name`` if it is a valid directory name that Spark doesn't treat as hidden."""
    if not re.fullmatch(r"[A-Za-z0-9][A-Za-z0-9_.-]*", name):
        raise ValueError(
            f"{name!r} is not a letter or digit followed by letters, digits or _.-"
        )
    return name


def stream_load_id(query_id: str, batch_id: int) -> str:
    return f"{query_id}-{batch_id:09d}"


def parse_batch_number(load_id: str) -> int:
    """Return the 1-based batch number encoded in a ``stream_load_id``."""
    return int(_STREAM_BATCH_PATTERN.search(load_id)[0]) + 1


def _as_struct(schema: StructType | str) -> StructType:
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def _repartition_for_write(
    df: DataFrame, partition_cols: Sequence[str], salt: Column
) -> DataFrame:
    """Rebalance by ``partition_cols``, using ``salt`` to spread skewed partitions across tasks.

    A write task sorts all its input, and Spark never splits the rows that one input split sends
    to a partition. Detecting skew costs an extra scan of ``df``, of the partition columns only.
    """
    partition_hash = xxhash64(*partition_cols)
    skewed_keys = find_skewed_keys(df, partition_hash).toArrow()
    if not skewed_keys:
        return df.hint("rebalance", *partition_cols)
    salt_counts = broadcast(df.sparkSession.createDataFrame(skewed_keys))
    return (
        df.select("*", partition_hash.alias("_digest"), salt.alias("_lot"))
        .join(salt_counts, "_digest", "left")
        .select(*df.columns, pmod("_lot", "_pieces").alias("_piece"))
        .hint("rebalance", *partition_cols, "_piece")
        .drop("_piece")
    )


class Table:
    """A Parquet table with a declared schema. Plain Parquet files in its directory are read too.

    Each load is partitioned by the ``partition_by`` columns, or by ``load_day``, the UTC date of
    the ``day_of`` column. A table with a ``namespace`` can be registered in the catalog. With
    ``linger``, retired loads stay in place until the next rewrite so that an in-flight ``read``
    can finish; such a table is not safe for plain Parquet readers.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        partition_by: Sequence[str] = (),
        day_of: str | None = None,
        namespace: str | None = None,
        linger: bool = False,
    ):
        self.spark = spark
        self.folder = Location(spark, path)
        self.schema = _as_struct(schema)
        self.partition_by = list(partition_by)
        self.day_of = day_of
        self.listing = namespace and ExternalCatalogTable(
            self.folder, namespace, by_day=day_of is not None
        )
        self.linger = linger

    @property
    def name(self) -> str:
        return self.folder.path.rpartition("/")[2]

    def create(self) -> None:
        """Create an empty table with the declared schema if it doesn't exist."""
        if not self.folder.names():
            with (self.folder / _EMPTY_LOAD).draft() as staging_dir:
                self._write_schema(staging_dir)

    def publish(self) -> None:
        """Register the table in the catalog. Later writes by any job update the catalog entry.

        Loads that don't follow the partition layout are rewritten, since the catalog can't see them.
        """
        self.create()
        self._sweep()
        if nonconforming_loads := [
            load for load in self.loads() if not self._is_laid_out(load)
        ]:
            self.rewrite(lambda df: df, nonconforming_loads)
        self.listing.create(self.schema)

    def has_load(self, load_id: str) -> bool:
        """Return whether a load was ever committed, even if it has since been rewritten."""
        search_dirs = self.folder, self.folder / _RECEIPTS
        return any(
            (directory / f"{_LOAD_PREFIX}{load_id}").exists()
            for directory in search_dirs
        )

    def append(self, df: DataFrame, load_id: str | None = None) -> str:
        """Append ``df`` and return the load name. If ``load_id`` exists, ``df`` is not evaluated.

        Rows aren't shuffled by load day, since a load rarely spans more than one day.
        """
        load_id = validate_name(load_id or uuid.uuid4().hex)
        load = f"{_LOAD_PREFIX}{load_id}"
        if not self.has_load(load_id):
            with (self.folder / load).draft() as staging_dir:
                self._write(df, staging_dir)
            if self.listing:
                self.listing.update(load)
        return load

    def rewrite(
        self,
        transform: Callable[[DataFrame], DataFrame],
        loads: Sequence[str] | None = None,
        keep_old: bool = True,
    ) -> None:
        """Replace the rows of ``loads`` (all by default) with the result of ``transform``.

        Readers see the old rows until the rewrite commits, and concurrent appends are preserved.
        If two rewrites overlap, the slower one raises ``RewriteConflict``. If ``keep_old`` is
        false, retired loads written by this process are deleted instead of archived.
        """
        self._rewrite(transform, self.loads() if loads is None else loads, keep_old)

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table's contents with ``df``."""
        self.rewrite(lambda _: df)

    def merge_small_loads(
        self, at_least: int, transform: Callable[[DataFrame], DataFrame] = lambda df: df
    ) -> None:
        """Compact small loads into one once the number of non-full loads reaches ``at_least``.

        A load larger than all smaller ones combined is skipped, so each row is rewritten only a
        logarithmic number of times. Compaction is deferred while another job is rewriting the
        table, but not indefinitely, since that job may have crashed.
        """
        active, _, next_rewrite = self._inventory()
        loads = [load for load in active if not load.endswith(_FULL_SUFFIX)]
        if len(loads) < at_least:
            return
        if (self.folder / next_rewrite).is_being_drafted() and len(
            loads
        ) < _MAX_RETRIES * at_least:
            return
        with suppress(RewriteConflict):
            with self._unless_overtaken(loads):
                candidates = sorted(
                    ((self.folder / load).size(), load) for load in loads
                )
            while candidates and 2 * candidates[-1][0] > sum(
                size for size, _ in candidates
            ):
                candidates.pop()
            if len(candidates) > 1:
                sizes, small_loads = zip(*candidates)
                self._rewrite(
                    transform,
                    small_loads,
                    keep_old=False,
                    full=sum(sizes) >= FULL_LOAD_BYTES,
                )

    def loads(self) -> list[str]:
        """Return the names of the active loads."""
        return self._inventory()[0]

    def retired_loads(self) -> list[str]:
        """Return the paths of archived loads, which a retention policy may delete."""
        retired_dir = self.folder / _RETIRED
        return [f"{retired_dir.path}/{load}" for load in retired_dir.names()]

    def read(self, loads: Sequence[str] | None = None) -> DataFrame:
        return self.read_with_load(loads).drop("load")

    def read_with_load(self, loads: Sequence[str] | None = None) -> DataFrame:
        """Read the table with a ``load`` column that names each row's source load."""
        loads = self.loads() if loads is None else loads
        if not loads:
            return self._no_rows().withColumn("load", lit(None).cast("string"))
        reader = self.spark.read.schema(self.schema)
        if self.partition_by:
            reader = reader.option("basePath", self.folder.path)
        else:
            reader = reader.option("recursiveFileLookup", True)
        df = reader.parquet(*(f"{self.folder.path}/{load}" for load in loads))
        load_dir = regexp_extract("_metadata.file_path", _LOAD_PATH_PATTERN, 1)
        load_name = coalesce(nullif(load_dir, lit("")), "_metadata.file_name")
        return df.select(*self.schema.names, load_name.alias("load"))

    def loads_with(self, row_filter: Callable[[DataFrame], DataFrame]) -> list[str]:
        """Return the names of the loads that contain rows passing ``row_filter``."""
        return [
            row.load
            for row in row_filter(self.read_with_load())[["load"]].distinct().collect()
        ]

    def _rewrite(
        self,
        transform: Callable[[DataFrame], DataFrame],
        loads: Sequence[str],
        keep_old: bool,
        full: bool = False,
    ) -> None:
        self._sweep(keep_old)
        _, pending_cleanup, next_rewrite = self._inventory()
        new_load = next_rewrite + _FULL_SUFFIX * full
        with (self.folder / new_load).draft() as staging_dir:
            with self._unless_overtaken(loads):
                source_df = self.read(loads)
                df = transform(source_df)
                # Untransformed rows keep their file position, so even duplicates get distinct salts.
                salt_cols = (
                    _ROW_POSITION_COLUMNS
                    if loads and df is source_df
                    else self.schema.names
                )
                self._write(
                    df, staging_dir, xxhash64(struct(*salt_cols).cast("string"))
                )
                (staging_dir / _RETIRED).write_text(
                    "\n".join([*pending_cleanup, *loads])
                )
            if any(
                name >= next_rewrite
                for name in self.folder.names(f"{_REWRITE_PREFIX}*")
            ):
                raise RewriteConflict(f"another rewrite of {self.name} finished first")
        if self.listing:
            self.listing.update(new_load, loads)
        if not self.linger:
            self._sweep(keep_old)

    @contextmanager
    def _unless_overtaken(self, loads: Sequence[str]) -> Iterator[None]:
        """Raise ``RewriteConflict``, overriding any other error, if any of ``loads`` was retired."""
        try:
            yield
        finally:
            if not set(loads) <= set(self.loads()):
                raise RewriteConflict(f"another rewrite of {self.name} finished first")

    def _sweep(self, keep_old: bool = True) -> None:
        """Replace retired loads with receipts, including loads left behind by a failed job."""
        retired = self._inventory()[1]
        # A stream only ever retries its latest batch, so earlier batches need no receipt.
        for load in {
            _STREAM_BATCH_PATTERN.sub("", load): load for load in retired
        }.values():
            (self.folder / _RECEIPTS / load).make_folder()
        for load in retired:
            load_path = self.folder / load
            if keep_old or not load_path.discard_if_own():
                (self.folder / _RETIRED).make_folder()
                load_path.move_to(self.folder / _RETIRED / load, missing_ok=True)

    def _inventory(self) -> tuple[list[str], list[str], str]:
        """Return the active loads, retired loads pending cleanup, and the next rewrite's name."""
        names = self.folder.names()
        latest = max(
            (name for name in names if name.startswith(_REWRITE_PREFIX)), default=None
        )
        if latest is None:
            return names, [], f"{_REWRITE_PREFIX}{1:09d}"
        try:
            retired = set((self.folder / latest / _RETIRED).read_text().splitlines())
        except Py4JJavaError:
            if (self.folder / latest).exists():
                raise
            return self._inventory()
        return (
            [name for name in names if name not in retired],
            [name for name in names if name in retired],
            f"{_REWRITE_PREFIX}{int(latest.removeprefix(_REWRITE_PREFIX).removesuffix(_FULL_SUFFIX)) + 1:09d}",
        )

    def _is_laid_out(self, load: str) -> bool:
        matches_day_layout = not self.day_of or bool(
            (self.folder / load).names("load_day=*")
        )
        return load.startswith(_LOAD_PREFIX) and matches_day_layout

    def _no_rows(self) -> DataFrame:
        null_cols = (
            lit(None).cast(field.dataType).alias(field.name) for field in self.schema
        )
        return self.spark.range(1).select(*null_cols).limit(0)

    def _write(
        self, df: DataFrame, staging_dir: Location, salt: Column | None = None
    ) -> None:
        """Write ``df``. An optional deterministic per-row ``salt`` splits skewed partitions."""
        df = df.select(*(col(field.name).cast(field.dataType) for field in self.schema))
        partition_cols = self.partition_by
        if self.day_of:
            df = df.withColumn("load_day", utc_date(self.day_of))
            partition_cols = ["load_day"]
        if partition_cols and salt is not None:
            df = _repartition_for_write(df, partition_cols, salt)
        elif self.partition_by:
            # Rebalance to avoid small files while still splitting oversized partitions.
            df = df.hint("rebalance", *partition_cols)
        df.write.partitionBy(*partition_cols).parquet(staging_dir.path)
        if self.day_of and not staging_dir.names():
            self._write_schema(staging_dir)

    def _write_schema(self, staging_dir: Location) -> None:
        """Write an empty Parquet file so that plain readers can infer the schema."""
        output_dir = staging_dir / _NULL_DAY_PARTITION if self.day_of else staging_dir
        self._no_rows().write.partitionBy(*self.partition_by).parquet(output_dir.path)


class KeyedTable:
    """A merge-on-read table with one current row per key, for results that a stream updates.

    An upsert writes only the changed rows, and readers take the latest version of each key. Small
    loads are compacted once ``compact_after`` loads have accumulated.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        compact_after: int = MANY_LOADS,
        partition_by: Sequence[str] = (),
    ):
        versioned_schema = f"{schema}, withdrawn boolean, version bigint"
        self._versions = Table(spark, path, versioned_schema, partition_by, linger=True)
        self.folder = self._versions.folder
        self.keys = list(keys)
        self.compact_after = compact_after

    def upsert(self, df: DataFrame, version: int) -> None:
        """Upsert ``df``, which must have at most one row per key. Idempotent per ``version``.

        A row whose optional ``withdrawn`` column is true is a tombstone that deletes its key.
        """
        if "withdrawn" not in df.columns:
            df = df.withColumn("withdrawn", lit(False))
        load_id = f"{version:012d}"
        if self._versions.has_load(load_id):
            # Force evaluation: a stateful stream commits its state only if the batch is computed.
            df.write.format("noop").mode("append").save()
        self._versions.append(df.withColumn("version", lit(version)), load_id)
        self._versions.merge_small_loads(self.compact_after, self._newest)

    def read(
        self, key_filter: Callable[[DataFrame], DataFrame] = lambda df: df
    ) -> DataFrame:
        """Return the current row for each key. ``key_filter`` is applied before the shuffle."""
        latest = self._newest(key_filter(self._versions.read()))
        return latest.filter(~col("withdrawn")).drop("withdrawn", "version")

    def _newest(self, versions: DataFrame) -> DataFrame:
        return first_per_key(versions, self.keys, [desc("version")])
