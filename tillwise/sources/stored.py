"""Parquet tables with atomic commits and idempotent batch writes.

Each write goes to its own directory and becomes visible only once its versioned commit marker exists. The latest
marker lists the directories of each partition (``slice``), oldest first. Committed files are immutable, so readers
need no lock. A write with a ``batch`` ID is skipped if that batch is already committed, which makes it safe to replay.

Small writes only add a directory. Once several of similar size accumulate they are compacted into one, so both the
number of directories to read and the number of times a row is rewritten grow logarithmically with table size.
"""

from abc import ABC, abstractmethod
from bisect import bisect
from collections.abc import Callable, Collection, Sequence
from itertools import count, zip_longest
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, expr, lit, max_by, trunc
from pyspark.sql.types import StructType

from tillwise.operators.merging import union_all, upsert_rows
from tillwise.sources import files, schemas

_COMMIT_PREFIX = "commit-"
_MARKERS_DIR = "_markers"
_PARTITION_COLUMN = "slice"
_DEFAULT_PARTITION = "all"
_FOLD_AT = 8

# Maps each partition to its segments: one (commit, size in bytes) entry per data directory.
Partitions = dict[str, list]


class StoredTable(ABC):
    """Base class for a table of committed directories under one path. A path with plain Parquet files is read-only."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = StructType.fromDDL(schema)

    def create(self) -> None:
        """Create an empty table if it does not exist."""
        if self._holds_ordinary_files():
            raise ValueError(
                f"{self.path} holds ordinary files; import them into a new location first"
            )
        files.make_dirs(self.spark, f"{self.path}/{_MARKERS_DIR}")

    def read(self, slices: Collection | None = None) -> DataFrame:
        """Read a snapshot of all committed rows, or at least those in ``slices``. Later commits do not affect it."""
        if not files.exists(self.spark, self.path):
            raise FileNotFoundError(f"No table at {self.path}")
        if self._holds_ordinary_files():
            return self._scan([self.path])
        partitions = self._newest_marker()["slices"]
        return self._rows_of(
            partitions
            if slices is None
            else {
                name: partitions[name] for name in partitions.keys() & map(str, slices)
            }
        )

    @abstractmethod
    def load(self, rows: DataFrame, batch: str) -> None:
        """Import the rows of an existing table of the same type."""

    def has_batch(self, batch: str | None) -> bool:
        """Return whether the batch is committed."""
        return self._commit_of(batch) is not None

    def superseded_folders(self) -> list[str]:
        """List partition directories that the latest version no longer references, for a retention policy to expire."""
        latest_marker = self._newest_marker()
        markers = map(self._marker, range(latest_marker["version"]))
        previous_dirs = {
            directory
            for marker in markers
            for directory in self._folders(marker["slices"])
        }
        return sorted(
            path
            for path in previous_dirs - set(self._folders(latest_marker["slices"]))
            if files.exists(self.spark, path)
        )

    @abstractmethod
    def _rows_of(self, slices: Partitions) -> DataFrame:
        """Read and combine the segments of the given partitions."""

    @abstractmethod
    def _write(self, rows: DataFrame, commit_dir: str) -> None:
        """Overwrite a commit directory with one subdirectory per partition."""

    def _add(self, rows: DataFrame, batch: str) -> None:
        self._store(
            rows,
            batch,
            batch,
            lambda _, segments, new_segment: [*segments, new_segment],
        )
        to_compact = {
            name: candidates
            for name, segments in self._newest_marker()["slices"].items()
            if (candidates := _select_compaction_candidates(segments))
        }

        def replace_compacted_segments(
            name: str, segments: list, new_segment: list
        ) -> list:
            start = (
                segments.index(to_compact[name][0])
                if to_compact[name][0] in segments
                else 0
            )
            end = start + len(to_compact[name])
            return (
                [*segments[:start], new_segment, *segments[end:]]
                if segments[start:end] == to_compact[name]
                else segments
            )

        if to_compact:
            self._store(
                self._rows_of(to_compact),
                f"{batch}.folded",
                None,
                replace_compacted_segments,
            )

    def _store(
        self,
        rows: DataFrame,
        label: str,
        batch: str | None,
        update_segments: Callable[[str, list, list], list],
    ) -> None:
        """Write rows and commit ``update_segments(partition, segments, new_segment)`` for each affected partition."""
        self.create()
        commit = f"{self._newest_marker()['version'] + 1:010d}.{files.validate_path_segment(label)}"
        commit_dir = f"{self.path}/{_COMMIT_PREFIX}{commit}"
        self._write(self._conform(rows), commit_dir)
        partition_dirs = files.glob(self.spark, f"{commit_dir}/{_PARTITION_COLUMN}=*")
        partition_sizes = {
            path.rpartition("=")[2]: files.get_size_bytes(self.spark, path)
            for path in partition_dirs
        }
        while True:
            latest_marker = self._newest_marker()
            partitions = latest_marker["slices"]
            partitions |= {
                name: update_segments(name, partitions.get(name, []), [commit, size])
                for name, size in partition_sizes.items()
            }
            try:
                return self._mark_committed(
                    commit,
                    version=latest_marker["version"] + 1,
                    batch=batch,
                    slices=partitions,
                )
            except FileExistsError:
                continue

    def _mark_committed(self, commit: str, **metadata: Any) -> None:
        if metadata["batch"]:
            files.write_json_record(
                self.spark,
                f"{self._claims(metadata['batch'])}/{metadata['version']}",
                {},
            )
        files.publish_json_record(
            self.spark,
            self._marker_path(metadata["version"]),
            {"commit": commit, **metadata},
        )

    def _commit_of(self, batch: str | None) -> str | None:
        """Return the batch's commit, if any, by checking the marker of each version the batch attempted to commit."""
        attempted_versions = (
            filter(str.isdigit, files.list_names(self.spark, self._claims(batch)))
            if batch
            else ()
        )
        markers = (
            self._marker(int(version))
            for version in attempted_versions
            if self._has_marker(int(version))
        )
        return next(
            (marker["commit"] for marker in markers if marker["batch"] == batch), None
        )

    def _newest_marker(self) -> dict[str, Any]:
        """Return the latest commit marker. Versions are contiguous, so binary search avoids a directory listing."""
        upper_bound = next(
            2**power for power in count() if not self._has_marker(2**power - 1)
        )
        version = (
            bisect(
                range(upper_bound),
                False,
                upper_bound // 2,
                key=lambda candidate: not self._has_marker(candidate),
            )
            - 1
        )
        return self._marker(version) if version >= 0 else {"version": -1, "slices": {}}

    def _marker(self, version: int) -> dict[str, Any]:
        return files.read_json_record(self.spark, self._marker_path(version))

    def _has_marker(self, version: int) -> bool:
        return files.exists(self.spark, self._marker_path(version))

    def _marker_path(self, version: int) -> str:
        return f"{self.path}/{_MARKERS_DIR}/{version:010d}.json"

    def _claims(self, batch: str) -> str:
        return (
            f"{self.path}/{_MARKERS_DIR}/batches/{files.validate_path_segment(batch)}"
        )

    def _holds_ordinary_files(self) -> bool:
        if files.exists(self.spark, f"{self.path}/{_MARKERS_DIR}"):
            return False
        return any(
            not name.startswith(("_", "."))
            for name in files.list_names(self.spark, self.path)
        )

    def _folders(self, slices: Partitions) -> list[str]:
        return [
            f"{self.path}/{_COMMIT_PREFIX}{commit}/{_PARTITION_COLUMN}={name}"
            for name in slices
            for commit, _ in slices[name]
        ]

    def _scan(self, directories: Sequence[str]) -> DataFrame:
        if not directories:
            return self.spark.range(0).select().limit(0).to(self.schema)
        return self.spark.read.schema(self.schema).parquet(*directories)

    def _conform(self, rows: DataFrame) -> DataFrame:
        return rows.select(*self.schema.names).to(self.schema)


class AppendLog(StoredTable):
    """An append-only table that supports concurrent writers."""

    def append(self, rows: DataFrame, batch: str) -> int:
        """Append a batch and return the number of rows added, or 0 if the batch is already committed."""
        if self.has_batch(batch):
            return 0
        self._add(rows, batch)
        return self.read_batch(batch).count()

    def load(self, rows: DataFrame, batch: str) -> None:
        self.append(rows, batch)

    def read_batch(self, batch: str) -> DataFrame:
        """Read the rows of one batch. The result is empty if the batch is not committed."""
        commit = self._commit_of(batch)
        return self._rows_of({_DEFAULT_PARTITION: [(commit, 0)]} if commit else {})

    def _rows_of(self, slices: Partitions) -> DataFrame:
        return self._scan(self._folders(slices))

    def _write(self, rows: DataFrame, commit_dir: str) -> None:
        rows.write.parquet(
            f"{commit_dir}/{_PARTITION_COLUMN}={_DEFAULT_PARTITION}", mode="overwrite"
        )


class KeyedTable(StoredTable):
    """A merge-on-read table with one row per key, whose partitions are read and rewritten independently.

    ``partition_by`` derives a date or a small number from the key. Rows added with the same key are merged on read by
    ``combine``, which defaults to keeping the latest row. The table assumes a single writer at a time.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        partition_by: Column | None = None,
        combine: Callable[[DataFrame], DataFrame] | None = None,
    ):
        super().__init__(spark, path, schema)
        self.keys = list(keys)
        self._is_sliced = partition_by is not None
        self._slice = (
            partition_by.cast("string") if self._is_sliced else lit(_DEFAULT_PARTITION)
        )
        self._combine = combine or self._newest_rows

    def add(self, rows: DataFrame, batch: str) -> None:
        """Append rows with distinct keys without reading existing rows, which keeps small batches cheap."""
        if not self.has_batch(batch):
            self._add(rows, batch)

    def upsert(self, staged_df: DataFrame, batch: str | None = None) -> None:
        """Insert or update rows by key, rewriting only the partitions that ``staged_df`` affects. Nothing is deleted."""
        if not self.has_batch(batch):
            self.create()
            self.replace(
                upsert_rows(
                    self.read(self._touched_slices(staged_df)),
                    self._conform(staged_df),
                    self.keys,
                ),
                batch,
            )

    def replace(self, rows: DataFrame, batch: str | None = None) -> None:
        """Overwrite the partitions present in ``rows``, leaving the others unchanged."""
        if not self.has_batch(batch):
            self._store(
                rows,
                batch or "rows",
                batch,
                lambda _, segments, new_segment: [new_segment],
            )

    def load(self, rows: DataFrame, batch: str) -> None:
        (self.upsert if self._newest_marker()["slices"] else self.replace)(rows, batch)

    def _rows_of(self, slices: Partitions) -> DataFrame:
        """Read the given partitions, merging by key only those with multiple segments."""
        single_segment_df = self._scan(
            self._folders(
                {
                    name: segments
                    for name, segments in slices.items()
                    if len(segments) == 1
                }
            )
        )
        layers = zip_longest(
            *[
                self._folders({name: segments})
                for name, segments in slices.items()
                if len(segments) > 1
            ]
        )
        layer_dfs = [
            self._scan([*filter(None, layer)]).withColumn("_layer", lit(index))
            for index, layer in enumerate(layers)
        ]
        return (
            single_segment_df.union(self._conform(self._combine(union_all(layer_dfs))))
            if layer_dfs
            else single_segment_df
        )

    def _newest_rows(self, layers_df: DataFrame) -> DataFrame:
        value_columns = [name for name in self.schema.names if name not in self.keys]
        return layers_df.groupBy(*self.keys).agg(
            *[max_by(name, "_layer").alias(name) for name in value_columns]
        )

    def _write(self, rows: DataFrame, commit_dir: str) -> None:
        partitioned_df = rows.withColumn(_PARTITION_COLUMN, self._slice)
        if self._is_sliced:
            # Rebalance to avoid small files while still splitting large partitions across tasks.
            partitioned_df = partitioned_df.hint("rebalance", _PARTITION_COLUMN)
        writer = partitioned_df.sortWithinPartitions(
            _PARTITION_COLUMN, *self.keys
        ).write.partitionBy(_PARTITION_COLUMN)
        writer.option("partitionOverwriteMode", "static").parquet(
            commit_dir, mode="overwrite"
        )

    def _touched_slices(self, staged_df: DataFrame) -> Collection[str]:
        """Find the partitions to rewrite and reject null or duplicate keys in a single pass."""
        is_invalid_key = expr(
            " OR ".join(["copies > 1", *[f"{key} IS NULL" for key in self.keys]])
        )
        partition_stats = (
            staged_df.groupBy(*self.keys)
            .agg(F.count("*").alias("copies"))
            .groupBy(self._slice.alias(_PARTITION_COLUMN))
            .agg(count_if(is_invalid_key).alias("faulty_keys"))
            .collect()
        )
        if invalid_key_count := sum(row.faulty_keys for row in partition_stats):
            raise ValueError(
                f"{invalid_key_count} staged value(s) of the key {self.keys} are repeated or null"
            )
        return {row[_PARTITION_COLUMN] for row in partition_stats}


def open_daily_table(
    spark: SparkSession,
    path: str,
    schema: str,
    *extra_keys: str,
    combine: Callable | None = None,
) -> KeyedTable:
    """Open a table keyed by series and day, partitioned by month so that new sales affect only recent partitions."""
    return KeyedTable(
        spark,
        path,
        schema,
        ["series_id", "ds", *extra_keys],
        trunc("ds", "month"),
        combine,
    )


def open_feature_table(spark: SparkSession, path: str) -> KeyedTable:
    """Open the feature table, which also holds the actuals."""
    return open_daily_table(spark, path, schemas.FEATURES)


def forecast_log(spark: SparkSession, path: str) -> AppendLog:
    """Open the append-only log of published forecasts."""
    return AppendLog(spark, path, schemas.FORECASTS)


def metric_log(spark: SparkSession, path: str) -> AppendLog:
    """Open the append-only log of metrics for backtest folds and monitoring windows."""
    return AppendLog(spark, path, schemas.METRICS)


def _select_compaction_candidates(segments: list) -> list:
    """Return the longest suffix of at least ``_FOLD_AT`` segments whose oldest holds at most a quarter of its bytes."""
    suffixes = (segments[start:] for start in range(len(segments) - _FOLD_AT + 1))
    return next(
        (
            suffix
            for suffix in suffixes
            if 4 * suffix[0][1] <= sum(size for _, size in suffix)
        ),
        [],
    )
