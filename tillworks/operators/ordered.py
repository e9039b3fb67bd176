"""Skew-tolerant window functions that avoid collecting a key's full history in one task.

A standard window sorts all rows of a key together, which stalls on hot keys such as a house card or
a flagship store. Here each history is split into consecutive slices that are processed separately.
Only the boundary rows are then grouped together, to propagate values from one slice to the next.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    count_if,
    desc,
    first,
    lag,
    last,
    lead,
    lit,
    shiftright,
    spark_partition_id,
    struct,
    unix_micros,
    when,
    xxhash64,
)

from tillworks.functions.times import MINUTE, floor_timestamp
from tillworks.functions.values import null_to_zero
from tillworks.session import materialize, rows_per_task

_START = Window.unboundedPreceding
_WORKING_COLUMNS = (
    "_slice",
    "_place",
    "_opens",
    "_closes",
    "_lane",
    "_local",
    "_carried",
)


@dataclass(frozen=True)
class Timeline:
    """A per-key row ordering, split into slices.

    ``slice_of`` must be non-decreasing along ``order``. Each window partition then holds one slice
    of a key, or two boundary rows for each of its slices. Only identical rows may tie in ``order``,
    so that boundary rows are deterministic across task retries.
    """

    keys: Sequence[str]
    order: Sequence[Column | str]
    slice_of: Column

    @classmethod
    def by_time(
        cls, keys: Sequence[str], time_col: str, *tie_breakers: Column | str
    ) -> "Timeline":
        """Create a timeline ordered by ``time_col`` and sliced by minute."""
        return cls(keys, [time_col, *tie_breakers], floor_timestamp(time_col, MINUTE))

    def balanced(self, df: DataFrame) -> tuple["Timeline", DataFrame]:
        """Materialize ``df`` and rebalance its slices if they are skewed.

        If a slice is too large, the rows are range-partitioned and each partition becomes a slice,
        identified by an extra ``_part`` column. This can separate even tied rows. Returns the
        timeline and DataFrame to use downstream.
        """
        df = materialize(df)
        slice_sizes = df.groupBy(xxhash64(*self.keys, self.slice_of)).count()
        if slice_sizes.filter(col("count") > rows_per_task(df.sparkSession)).isEmpty():
            return self, df
        partition_cols = {"_part": spark_partition_id()}
        repartitioned = df.withColumns(partition_cols).repartitionByRange(
            *self.keys, *self.order, "_part"
        )
        return replace(self, slice_of=col("_part")), materialize(
            repartitioned.withColumns(partition_cols)
        )

    def with_previous(
        self, df: DataFrame, output_col: str, value_col: str
    ) -> DataFrame:
        """Add the previous row's ``value_col``, or null for a key's first row."""
        sliced = self._sliced(df, **{output_col: lag(value_col).over(self._in_slice())})
        return self._hand_on(sliced, output_col, value_col).drop(*_WORKING_COLUMNS)

    def with_run_number(
        self, df: DataFrame, output_col: str, previous_col: str, value_col: str
    ) -> DataFrame:
        """Number each key's runs of equal, non-null values from 1, and add the previous value."""
        has_changed = col(previous_col) != col(value_col)
        is_first = col("_opens")
        local_changes = col("_local")
        sliced = self._sliced(
            df, **{previous_col: lag(value_col).over(self._in_slice())}
        )
        running_window = self._in_slice().orderBy("_place").rowsBetween(_START, 0)
        sliced = sliced.withColumn("_local", count_if(has_changed).over(running_window))
        # A slice's first row counts the run it starts, if any; its last row counts the rest.
        new_runs = when(is_first, coalesce(has_changed.cast("long"), lit(1))).otherwise(
            local_changes
        )
        run_count = F.sum(new_runs).over(self._across_slices().rowsBetween(_START, 0))
        return (
            self._hand_on(sliced, previous_col, value_col)
            .withColumn("_carried", when(is_first, run_count))
            .withColumn(output_col, self._from_first_row() + local_changes)
            .drop(*_WORKING_COLUMNS)
        )

    def with_running_total(
        self, df: DataFrame, output_col: str, value_col: Column | str
    ) -> DataFrame:
        """Add the cumulative sum of ``value_col`` per key, including the current row."""
        return self._accumulate(
            df,
            output_col,
            value_col,
            F.sum,
            lambda prefix, local: null_to_zero(prefix) + null_to_zero(local),
        )

    def with_last_known(
        self, df: DataFrame, output_col: str, value_col: Column | str
    ) -> DataFrame:
        """Forward-fill the latest non-null ``value_col`` per key into ``output_col``."""
        return self._accumulate(
            df,
            output_col,
            value_col,
            lambda column: last(column, ignorenulls=True),
            lambda prefix, local: coalesce(local, prefix),
        )

    def _accumulate(
        self,
        df: DataFrame,
        output_col: str,
        value_col: Column | str,
        aggregate: Callable[[Column | str], Column],
        combine: Callable[[Column, Column], Column],
    ) -> DataFrame:
        """Combine a running aggregate within each slice with the aggregate of preceding slices."""
        local_agg = aggregate(value_col).over(self._in_slice().rowsBetween(_START, 0))
        slice_agg = when(col("_closes"), col("_local"))
        prefix_agg = aggregate(slice_agg).over(
            self._across_slices().rowsBetween(_START, -1)
        )
        return (
            self._sliced(df, _local=local_agg)
            .withColumn("_carried", when(col("_opens"), prefix_agg))
            .withColumn(output_col, combine(self._from_first_row(), col("_local")))
            .drop(*_WORKING_COLUMNS)
        )

    def _sliced(self, df: DataFrame, **columns: Column) -> DataFrame:
        """Add each row's slice, position and boundary flags, plus the per-slice ``columns``."""
        row_number = F.row_number().over(self._in_slice())
        is_last = lead(lit(False), default=True).over(self._in_slice())
        return (
            df.withColumn("_slice", self.slice_of)
            .withColumns({"_place": row_number, "_closes": is_last, **columns})
            .withColumn("_opens", col("_place") == 1)
            .withColumn(
                "_lane", when(~col("_opens") & ~col("_closes"), struct("_slice"))
            )
        )

    def _in_slice(self) -> WindowSpec:
        return Window.partitionBy(*self.keys, "_slice").orderBy(*self.order)

    def _across_slices(self) -> WindowSpec:
        """Return a window that groups a key's boundary rows and partitions other rows by slice."""
        return Window.partitionBy(*self.keys, "_lane").orderBy("_slice", "_place")

    def _hand_on(
        self, sliced: DataFrame, previous_col: str, value_col: str
    ) -> DataFrame:
        """Fill ``previous_col`` on each slice's first row from the preceding slice's last row."""
        boundary_value = lag(value_col).over(self._across_slices())
        filled = when(col("_opens"), boundary_value).otherwise(col(previous_col))
        return sliced.withColumn(previous_col, filled)

    def _from_first_row(self) -> Column:
        """Return the value carried over from preceding slices, held on each slice's first row."""
        return first("_carried").over(
            self._in_slice().orderBy("_place").rowsBetween(_START, 0)
        )


def join_as_of(
    df: DataFrame,
    versions: DataFrame,
    keys: Sequence[str],
    time_col: str,
    value_col: str,
    tie_breakers: Sequence[str] = (),
    look_ahead: bool = False,
) -> DataFrame:
    """Add ``value_col`` to each row from its key's latest version at or before its ``time_col``.

    With ``look_ahead``, use the earliest version at or after instead. Both inputs must have
    ``keys`` and ``time_col``; ``tie_breakers`` order versions with the same timestamp. The inputs
    are unioned into one timeline, so each row matches at most one version. Wrap a nullable
    ``value_col`` in a struct.
    """
    merged = df.withColumn("_is_row", lit(True)).unionByName(
        versions.select(
            *keys, time_col, value_col, *tie_breakers, lit(False).alias("_is_row")
        ),
        allowMissingColumns=True,
    )
    direction, sign = (desc, -1) if look_ahead else (asc, 1)
    order = [
        direction(time_col),
        "_is_row",
        *map(direction, tie_breakers),
        xxhash64(*merged.columns),
    ]
    minute_slice = sign * unix_micros(floor_timestamp(time_col, MINUTE))
    timeline, merged = Timeline(keys, order, minute_slice).balanced(merged)
    filled = timeline.with_last_known(merged, value_col, value_col)
    return filled.filter("_is_row").select(*df.columns, value_col)


def find_missing_ranges(
    df: DataFrame, keys: Sequence[str], sequence_col: str
) -> DataFrame:
    """Find the gaps in ``sequence_col`` between each key's minimum and maximum values.

    Returns the keys, ``first_missing``, ``last_missing``, ``missing_count``, and the non-key
    columns of the rows on either side of the gap as the structs ``before`` and ``after``.
    """
    non_key_cols = [name for name in df.columns if name not in keys]
    deduplicated = df.dropDuplicates([*keys, sequence_col]).select(
        *keys, struct(*non_key_cols).alias("after")
    )
    lower = col("before")[sequence_col].cast("long")
    upper = col("after")[sequence_col].cast("long")
    timeline = Timeline(keys, [upper], shiftright(upper, 16))
    return (
        timeline.with_previous(deduplicated, "before", "after")
        .filter(lower + 1 < upper)
        .select(
            *keys,
            (lower + 1).alias("first_missing"),
            (upper - 1).alias("last_missing"),
            (upper - 1 - lower).alias("missing_count"),
            "before",
            "after",
        )
    )
