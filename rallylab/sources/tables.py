"""Idempotent, versioned outputs stored as plain Spark-written directories.

Every write goes to a new numbered subdirectory and becomes visible only once its commit marker exists. Nothing is
renamed or overwritten, so an interrupted job leaves the previous state intact, even on object stores. A table that
is written repeatedly deletes only the versions that this same process wrote and an earlier compaction replaced.
Each output assumes a single writer at a time.
"""

import uuid
from collections.abc import Callable, Sequence
from typing import ClassVar, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rallylab.operators.relational import (
    diff_by_key,
    estimate_size_bytes,
    join_lookup,
    skew_safe_semi_join,
    get_latest_records,
)
from rallylab.schemas import FRAME_KEY
from rallylab.sources import files

RANGE_BITS_SETTING = "spark.rallylab.matchRangeBits"

_COMMIT_MARKER = "_COMMITTED"
_NUM_RANGE_PARTITIONS = 256
_COMPACTION_FAN_IN = 16
_MAX_STARTS_IN_FILTER = 32


class Version(NamedTuple):
    """A committed directory that covers versions ``since`` through ``number``, inclusive."""

    number: int
    since: int
    path: str


class VersionedFolder:
    """Manages the numbered versions stored under one path."""

    _made_by_this_process: ClassVar[dict[str, dict[int, str]]] = {}

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def versions(self) -> list[Version]:
        committed = []
        for marker in files.find(self.spark, self.path, f"*/{_COMMIT_MARKER}"):
            folder = marker.removesuffix(f"/{_COMMIT_MARKER}")
            since, number, _ = folder.rpartition("/")[2].split("-")
            committed.append(Version(int(number), int(since), folder))
        return sorted(committed)

    def current(self, before: int | None = None) -> list[Version]:
        """Return the versions in the latest snapshot, or in the one preceding version ``before``, oldest first."""
        snapshot = []
        for version in reversed(self.versions()):
            if before is None or version.number < before:
                snapshot.insert(0, version)
                before = version.since
        return snapshot

    def latest_path(self) -> str:
        versions = self.versions()
        if not versions:
            raise FileNotFoundError(f"Nothing has been saved in {self.path}.")
        return versions[-1].path

    def commit(
        self,
        write_fn: Callable[[str], object],
        number: int | None = None,
        since: int = 0,
    ) -> str:
        """Write a new version with ``write_fn`` and return its path. By default it supersedes all earlier versions.

        The write is skipped if ``number`` is already committed, so replaying a batch is idempotent.
        """
        committed_paths = {version.number: version.path for version in self.versions()}
        if number is None:
            number = max(committed_paths, default=-1) + 1
        if number in committed_paths:
            return committed_paths[number]
        folder = f"{self.path}/{since:08d}-{number:08d}-{uuid.uuid4().hex[:8]}"
        write_fn(folder)
        files.touch(self.spark, f"{folder}/{_COMMIT_MARKER}")
        self._made_by_this_process.setdefault(self.path, {})[number] = folder
        return folder

    def expire(self, before: int) -> None:
        """Delete this process's versions that were superseded prior to version ``before``. Version 0 is always kept."""
        owned = self._made_by_this_process.get(self.path, {})
        active = [version.number for version in self.current(before)]
        for number in [
            number for number in owned if 0 < number < before and number not in active
        ]:
            files.remove(self.spark, owned.pop(number))


def publish(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Replace the Parquet table at ``path`` with ``df`` and return a DataFrame that reads the written files."""
    folder = VersionedFolder(df.sparkSession, path).commit(
        df.write.partitionBy(*partition_by).parquet
    )
    return df.sparkSession.read.schema(df.schema).parquet(folder).select(*df.columns)


def read_published(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(VersionedFolder(spark, path).latest_path())


def _range_bits(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get(RANGE_BITS_SETTING, "22"))


def _match_range(bits: int) -> Column:
    return F.pmod(F.shiftright("match_id", bits), F.lit(_NUM_RANGE_PARTITIONS))


class MatchRanges(NamedTuple):
    """Pruning bounds for a set of matches: their min and max id, and the numbers of their ranges of ``2 ** bits`` ids.

    Tables with a ``match_id`` store each range in a partition ``matches=<bits>-<number>``. The numbers wrap around at
    ``_NUM_RANGE_PARTITIONS``, which bounds both the partition count and ``numbers``, however the ids are distributed.
    """

    bits: int
    lowest: int | None
    highest: int | None
    numbers: list[int]
    reached: Column | bool = True

    @classmethod
    def of(cls, df: DataFrame) -> "MatchRanges":
        bits = _range_bits(df)
        return cls(
            bits,
            *df.agg(
                F.min("match_id"), F.max("match_id"), F.collect_set(_match_range(bits))
            ).first(),
        )

    def onwards(
        self, position_col: str, lower_bounds: dict[int | None, int | Column]
    ) -> "MatchRanges":
        """Return a copy that also excludes rows whose ``position_col`` is below the :func:`get_scan_lower_bounds`."""
        predicate = F.lit(True)
        for match_id, lower_bound in lower_bounds.items():
            meets_bound = F.col(position_col) >= lower_bound
            predicate &= (
                meets_bound
                if match_id is None
                else meets_bound | (F.col("match_id") != match_id)
            )
        return self._replace(reached=predicate)

    def hold_match(self) -> Column:
        """Return a predicate for these ranges, whose bounds can be pushed down to a Parquet scan."""
        in_ranges = F.col("match_id").between(self.lowest, self.highest) & _match_range(
            self.bits
        ).isin(self.numbers)
        return in_ranges & self.reached

    def may_lie_in(self, folder: str) -> bool:
        """Return whether a partition must be scanned. One written with a different range width is never pruned."""
        bits, number = map(int, folder.rpartition("=")[2].split("-"))
        return bits != self.bits or number in self.numbers


def get_scan_lower_bounds(
    starts_df: DataFrame, rows_behind: str = "start"
) -> dict[int | None, int]:
    """Return the ``start`` of the top matches by ``rows_behind`` (rows to skip), and the global minimum under None."""
    global_min_df = starts_df.agg(F.lit(None), F.min("start"))
    top_df = (
        starts_df.dropna()
        .orderBy(F.desc(rows_behind))
        .limit(_MAX_STARTS_IN_FILTER)
        .select("match_id", "start")
    )
    return dict(top_df.union(global_min_df).dropna(subset="start").collect())


def _rebalance_for_write(df: DataFrame, partition_cols: Sequence[str]) -> DataFrame:
    """Cluster each output partition into few tasks, while splitting one skewed by an endurance match across many.

    Spark ignores the rebalance hint without AQE, as in the micro-batches of a stateful stream. Every task would then
    write a file to every partition, so that case falls back to range partitioning.
    """
    if df.sparkSession.conf.get("spark.sql.adaptive.enabled").lower() == "true":
        return df.hint("rebalance", *partition_cols)
    return df.repartitionByRange(
        *partition_cols, *[name for name in FRAME_KEY if name in df.columns]
    )


class _VersionedTable:
    """A versioned Parquet table, partitioned by ``partition_by`` and, if it has a ``match_id``, by match range.

    Within a range, files are sorted by ``sort_by``, so that filters on these columns skip row groups and pages.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition_by: Sequence[str] = (),
        sort_by: Sequence[str] = (),
    ):
        self._folder = VersionedFolder(spark, path)
        self._schema = StructType.fromDDL(schema)
        self._by_match = "match_id" in self._schema.names
        self._partition_by = list(partition_by)
        self._sort_by = sort_by

    def _commit(self, df: DataFrame, number: int, since: int) -> None:
        partition_cols = self._partition_by + ["matches"] * self._by_match
        if self._by_match:
            bits = _range_bits(df)
            df = df.withColumn(
                "matches", F.concat(F.lit(f"{bits}-"), _match_range(bits))
            )
            df = _rebalance_for_write(df, partition_cols).sortWithinPartitions(
                *partition_cols, *self._sort_by
            )
        self._folder.commit(
            df.write.partitionBy(*partition_cols).parquet, number, since
        )
        # Retain the versions this compaction replaces until the next one, for batch replays and in-flight readers.
        if since < number:
            self._folder.expire(before=number)

    def _scan(
        self, versions: list[Version], near: MatchRanges | None = None
    ) -> DataFrame:
        """Read ``versions``. With ``near``, partitions of other ranges are pruned before their files are listed."""
        spark, paths = self._folder.spark, [version.path for version in versions]
        if near:
            partition_dirs = [
                folder
                for path in paths
                for folder in files.find(spark, path, "matches=*")
            ]
            paths = [folder for folder in partition_dirs if near.may_lie_in(folder)]
        reader = spark.read.schema(self._schema).option(
            "ignoreInvalidPartitionPaths", True
        )
        df = reader.parquet(*paths).select(*self._schema.names)
        return df.where(near.hold_match()) if near else df


class AppendTable(_VersionedTable):
    """An append-only Parquet table that commits each batch id once. It is compacted like a :class:`KeyedTable`."""

    def append(
        self,
        df: DataFrame,
        batch_id: int,
        prune_fn: Callable[[DataFrame], DataFrame] | None = None,
    ) -> None:
        """Append a batch. ``prune_fn`` can drop some of the existing rows when a compaction rewrites them."""
        if to_compact := _select_versions_to_compact(
            self._folder.current(batch_id), batch_id, _COMPACTION_FAN_IN
        ):
            existing_df = self._scan(to_compact)
            df = df.unionByName(prune_fn(existing_df) if prune_fn else existing_df)
        self._commit(df, batch_id, to_compact[0].since if to_compact else batch_id)

    def read(
        self, near: MatchRanges | None = None, before: int | None = None
    ) -> DataFrame:
        return self._scan(self._folder.current(before), near)


def _select_versions_to_compact(
    versions: list[Version], number: int, fan_in: int
) -> list[Version]:
    span = 1
    while (number + 1) % (span * fan_in) == 0:
        span *= fan_in
    return [version for version in versions if version.since > number - span]


class KeyedTable(_VersionedTable):
    """A merge-on-read Parquet table with one row per key. An upsert writes only its own rows.

    Duplicate keys resolve to the row with the highest values in the ``newest`` columns, nulls sorting lowest, so the
    order of upserts does not matter. Without such columns, the last write wins. Compaction is tiered: whenever
    ``fan_in`` versions each cover the same number of upserts, they are merged into one. This keeps the directory
    count low while each row is rewritten only a logarithmic number of times.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str],
        newest: Sequence[str] = ("_version",),
        fan_in: int = _COMPACTION_FAN_IN,
    ):
        super().__init__(
            spark,
            path,
            f"{schema}, _deleted boolean, _version bigint",
            sort_by=("match_id", key[-1]),
        )
        self._key = list(key)
        self._newest = newest
        self._fan_in = fan_in

    def create(self, df: DataFrame) -> None:
        """Write ``df`` as the initial version, unless the table already has one."""
        self.upsert(df, 0)

    def upsert(self, df: DataFrame, number: int | None = None) -> None:
        """Atomically upsert ``df``, whose keys must be unique. Streams pass their batch id as ``number``."""
        self._write(df.withColumn("_deleted", F.lit(False)), number)

    def replace(
        self, scope: DataFrame, df: DataFrame, number: int | None = None
    ) -> None:
        """Replace the rows within ``scope`` (see :meth:`read`) with ``df``, writing only the changes."""
        changes_df = diff_by_key(self.read(scope, before=number), df, self._key).where(
            F.col("change") != "unchanged"
        )
        self._write(
            changes_df.withColumn("_deleted", F.col("change") == "deleted").drop(
                "change"
            ),
            number,
        )

    def read(
        self,
        scope: DataFrame | None = None,
        before: int | None = None,
        near: MatchRanges | None = None,
    ) -> DataFrame:
        """Read the latest snapshot, or the one preceding version ``before``, semi-joined with ``scope`` if given.

        The scan is pruned to the match ranges in ``near``, which default to those of ``scope``.
        """
        versions = self._folder.current(before)
        if versions and not near and scope is not None and "match_id" in scope.columns:
            near = MatchRanges.of(scope)

        def filter_to_scope(df: DataFrame) -> DataFrame:
            return (
                df
                if scope is None
                else skew_safe_semi_join(df, scope, spread_by=self._key[-1])
            )

        return self._read(versions, near, filter_to_scope)

    def read_from(self, starts_df: DataFrame, before: int | None = None) -> DataFrame:
        """Read the rows of each ``match_id`` in ``starts_df`` whose last key column is at least its ``start``.

        Predicate pushdown skips the earlier rows of long matches, so the scan cost does not grow with their length.
        """
        position_col = self._key[-1]
        versions = self._folder.current(before)
        if not versions:
            return self.read(before=before)

        def filter_from_start(df: DataFrame) -> DataFrame:
            joined_df = join_lookup(df, starts_df, ["match_id"], spread_by=position_col)
            return joined_df.where(F.col(position_col) >= F.col("start")).select(
                *df.columns
            )

        return self._read(
            versions,
            MatchRanges.of(starts_df).onwards(
                position_col, get_scan_lower_bounds(starts_df)
            ),
            filter_from_start,
        )

    def _read(
        self,
        versions: list[Version],
        near: MatchRanges | None,
        filter_fn: Callable[[DataFrame], DataFrame],
    ) -> DataFrame:
        base_df = self._scan(versions[:1], near)
        changes_df = self._scan(versions[1:], near)
        if len(versions) < 2:
            df = filter_fn(base_df)
        elif estimate_size_bytes(base_df) > 4 * estimate_size_bytes(changes_df):
            # Most rows of the base version are unchanged and can bypass the merge.
            base_df = filter_fn(base_df)
            changes_df = filter_fn(changes_df)
            merged_df = self._merge(
                base_df.join(changes_df, self._key, "semi").unionByName(changes_df)
            )
            df = (
                base_df.join(changes_df, self._key, "anti")
                .unionByName(merged_df)
                .select(*base_df.columns)
            )
        else:
            df = self._merge(filter_fn(base_df.union(changes_df)))
        return df.where(~F.col("_deleted")).drop("_deleted", "_version")

    def _write(self, df: DataFrame, number: int | None) -> None:
        versions = self._folder.current(number)
        if number is None:
            number = versions[-1].number + 1 if versions else 0
        df = df.withColumn("_version", F.lit(number).cast("long"))
        if to_compact := _select_versions_to_compact(versions, number, self._fan_in):
            df = self._merge(self._scan(to_compact).unionByName(df))
        self._commit(df, number, since=to_compact[0].since if to_compact else number)

    def _merge(self, df: DataFrame) -> DataFrame:
        return get_latest_records(df, self._key, F.struct(*self._newest))
