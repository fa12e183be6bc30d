"""Parquet tables with declared schemas.

A table is a standard partitioned Parquet directory. Each write is one `DataFrameWriter.parquet` call into a new
subdirectory, and is committed once Spark writes the `_SUCCESS` marker there:

    bronze_prices/write=000001.append/part=202501/rewritten=false/...
    bronze_prices/write=000002.replace/part=202501-07/rewritten=true/...     supersedes 7 January only
    bronze_prices/write=000002.replace/part=202502-01/rewritten=false/...    appends to 1 February

Files are never overwritten or deleted, so a crash leaves the table unchanged and a job can read the table it
is writing to. `spark.read.parquet` on the directory returns every row ever written, with these three partition
columns; `Table.read` excludes superseded rows. Concurrent writers to the same table are not supported.
"""

import re
from collections import Counter, defaultdict
from collections.abc import Collection, Iterable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr, lit

from pricelake.operators import sizing
from pricelake.partitioning import ByValue
from pricelake.schema import TableSpec
from pricelake.session import under_settings
from pricelake.sources.files import Folder
from pricelake.sources.scratch import ScratchFolder

_WRITE_FOLDER = re.compile(r"write=(\d+)\.(append|replace)(?:\.(.+))?")
_SCHEMA_FILE = "_schema.json"
_SEED_FILE = "_seed"
# By default Spark packs up to 32 files into a task. With more concurrent writers, a task copies unchanged rows from
# daily files directly to their partitions; otherwise it sorts them first, which spills on every large table write.
MAX_UNSORTED_PARTITIONS = 32
_UNSORTED_COPY = {
    "spark.sql.maxConcurrentOutputFileWriters": str(MAX_UNSORTED_PARTITIONS + 1)
}


class SchemaMismatch(ValueError):
    """Raised when a declared column is missing from a DataFrame or has the wrong type."""


@dataclass(frozen=True)
class WriteResult:
    """Inserted and updated row counts for a write. `version` is None if the write was skipped as a no-op."""

    version: int | None = None
    inserted: int = 0
    updated: int = 0

    @property
    def affected(self) -> int:
        return self.inserted + self.updated


@dataclass(frozen=True)
class _DataFolder:
    """A directory of data files. `partition` is None for an unpartitioned table."""

    version: int
    tag: str | None
    partition: str | None
    rewritten: bool
    path: str


def read_table(spark: SparkSession, folder: str, spec: TableSpec) -> DataFrame:
    """Read the plain Parquet dataset at `<folder>/<name>.parquet` with its declared schema."""
    return spark.read.schema(spec.schema).parquet(f"{folder}/{spec.name}.parquet")


def enforce_schema(rows: DataFrame, spec: TableSpec, *extra_exprs: str) -> DataFrame:
    """Select the table's columns, validating types immediately and NOT NULL constraints at execution time."""
    dtypes = dict(rows.dtypes)
    columns = []
    for field in spec.schema:
        name = field.name
        expected_type = field.dataType.simpleString()
        if dtypes.get(name) != expected_type:
            raise SchemaMismatch(
                f"{spec.name}.{name} must be {expected_type}, got {dtypes.get(name, 'nothing')}"
            )
        not_null_expr = f"coalesce({name}, raise_error('{spec.name}.{name} must not be null')) as {name}"
        columns.append(name if field.nullable else not_null_expr)
    return rows.selectExpr(*columns, *extra_exprs)


def _rebalance_by_partition(
    rows: DataFrame, unchanged_df: DataFrame | None, partition_col: Column
) -> DataFrame:
    """Rebalance rows so that a small partition produces one file and a large one is split across tasks.

    Unchanged rows are already partitioned, so they skip the shuffle unless a single task would write them all.
    """
    rows = rows.withColumn("part", partition_col)
    if unchanged_df is None:
        return rows.hint("rebalance", "part")
    retained_df = unchanged_df.withColumns(
        {"action": lit("kept"), "part": partition_col}
    )
    if sizing.is_small(unchanged_df):
        return rows.unionByName(retained_df).hint("rebalance", "part")
    return rows.hint("rebalance", "part").unionByName(retained_df)


class Table:
    """A versioned table made up of the writes in its directory, layered over an optional read-only seed dataset."""

    def __init__(
        self, spark: SparkSession, spec: TableSpec, path: str, seed: str | None = None
    ):
        self.spark = spark
        self.spec = spec
        self._folder = Folder(spark, path)
        self._seed = seed
        self._finished: dict[str, list[_DataFolder]] = {}

    def exists(self) -> bool:
        """Return whether the table has been seeded, created or written to."""
        return (
            self._seed is not None
            or self._folder.exists(_SCHEMA_FILE)
            or self.version() > 0
        )

    def create(self, rows: DataFrame | None = None, by_day: bool = False) -> bool:
        """Create the table if it does not exist, optionally populated with `rows`. Return whether it was created."""
        if self.exists():
            return False
        if rows is not None:
            self.append(rows, by_day=by_day)
        self._folder.write_text(_SCHEMA_FILE, self.spec.schema.json())
        return True

    def partitions_of(self, predicate: str = "true") -> Column:
        """Return an aggregate that collects the partition names, as used by `read`, of rows matching `predicate`."""
        return expr(self.spec.partition_by.collected(predicate))

    def month_of(self, partition: str | None) -> str | None:
        """Return the month containing a daily partition. Other partitions are returned unchanged."""
        return partition and self.spec.partition_by.coarse(partition)

    def holding(self, days: Collection[str], by_day: bool) -> set[str]:
        """Return the target partitions for the given days: daily if `by_day` is set, otherwise monthly."""
        return set(days if by_day else map(self.month_of, days))

    def undivided(self, days: Collection[str]) -> set[str]:
        """Return the subset of `days` still read from monthly files or from the seed."""
        active_folders, rewritten = self._current()
        active_partitions = {folder.partition for folder in active_folders}
        return {
            day
            for day in set(days) - rewritten
            if self.month_of(day) in active_partitions or self._seed is not None
        }

    def read(
        self, partitions: Collection[str] | None = None, months_apart: bool = False
    ) -> DataFrame:
        """Read the current snapshot, optionally limited to `partitions`. Later writes do not affect the result.

        With `months_apart`, each task that filters days from monthly files reads only one month's files.
        """
        return self._read(partitions, months_apart=months_apart)

    def read_actions(self, write_result: WriteResult) -> DataFrame:
        """Return all rows with their `action` in the latest write: `inserted`, `updated` or `kept`."""
        unchanged_df = self._read(None, without=write_result.version).withColumn(
            "action", lit("kept")
        )
        written_df = self._read_write(write_result.version)
        return (
            unchanged_df if written_df is None else unchanged_df.unionByName(written_df)
        )

    def read_changed(self, version: int) -> DataFrame:
        """Return the rows of a partitioned table that may have been inserted or updated after `version`.

        Rows copied unchanged by the next write are excluded. Subsequent writes may have copied changed rows, so
        their partitions are included in full.
        """
        later_parts = self.partitions_since(version + 1)
        next_write_df = self._read_write(version + 1)
        if next_write_df is None:
            return self.read(later_parts)
        df = next_write_df.filter("action != 'kept'").select(*self.spec.columns)
        if not later_parts:
            return df
        return df.filter(
            f"not ({self.spec.partition_by.condition(later_parts)})"
        ).unionByName(self.read(later_parts))

    def read_tagged(self, tag: str) -> DataFrame | None:
        """Return the rows written with `tag`, or None if no committed write has that tag."""
        if not any(_WRITE_FOLDER.fullmatch(name)[3] == tag for name in self._writes()):
            return None
        return self._scan(folder.path for folder in self._parts() if folder.tag == tag)

    def version(self, partition: str | None = None) -> int:
        """Return the latest version that wrote data to the table, or to `partition` if given; 0 if there is none."""
        return max(
            (
                folder.version
                for folder in self._parts()
                if partition in (None, folder.partition)
            ),
            default=0,
        )

    def partitions_since(self, version: int) -> set[str]:
        """Return the partitions written after `version`. Applies to partitioned tables only."""
        return {
            folder.partition for folder in self._parts() if folder.version > version
        }

    def fragmented_partitions(self, min_folders: int) -> set[str | None]:
        """Return partitions with at least `min_folders` active directories. None denotes an unpartitioned table."""
        folder_counts = Counter(folder.partition for folder in self._current()[0])
        return {
            partition
            for partition, count in folder_counts.items()
            if count >= min_folders
        }

    def superseded_paths(self) -> list[str]:
        """Return directories not needed by new reads or restarted jobs, for the storage retention policy to expire."""
        active = self._current()[0]
        latest_version = self.version()
        latest_tag = next((folder.tag for folder in self._parts() if folder.tag), "")
        paths = []
        for name, folders in self._writes().items():
            unused = [
                f.path
                for f in folders
                if f not in active
                and f.version != latest_version
                and f.tag != latest_tag
            ]
            paths += (
                [f"{self._folder.path}/{name}"]
                if unused and len(unused) == len(folders)
                else unused
            )
        return paths

    def append(
        self, rows: DataFrame, tag: str | None = None, by_day: bool = False
    ) -> WriteResult:
        """Append rows. A tag lets a restarted job detect that the write was already committed."""
        return self._write(
            rows.drop("action"), None, "append", tag, by_day, rewritten=()
        )

    def replace(
        self,
        rows: DataFrame,
        unchanged_df: DataFrame | None = None,
        only: Collection[str] | None = None,
        tag: str | None = None,
        by_day: bool = False,
    ) -> WriteResult:
        """Overwrite the monthly partitions (daily with `by_day`) in `rows`, or the whole table if unpartitioned.

        With `only`, just those partitions are overwritten, even if left empty, and other rows are appended.
        An `action` column, if present, is counted and stored for `read_actions`. Pass existing rows to retain
        as `unchanged_df` to avoid shuffling them in a large table.
        """
        return self._write(rows, unchanged_df, "replace", tag, by_day, only)

    def _write(
        self,
        rows: DataFrame,
        unchanged_df: DataFrame | None,
        mode: str,
        tag: str | None,
        by_day: bool,
        rewritten: Collection[str] | None,
    ) -> WriteResult:
        rows = enforce_schema(
            rows,
            self.spec,
            "action" if "action" in rows.columns else "'inserted' as action",
        )
        metrics = [
            expr(f"count_if(action = '{action}') as {action}")
            for action in ("inserted", "updated")
        ]
        partition_columns = []
        if partitioning := self.spec.partition_by:
            partition_expr = expr(
                f"cast({partitioning.sql if by_day else partitioning.coarse_sql} as string)"
            )
            rows = _rebalance_by_partition(rows, unchanged_df, partition_expr)
            is_rewritten = (
                expr(ByValue("part").condition(rewritten))
                if rewritten
                else lit(rewritten is None)
            )
            rows = rows.withColumn("rewritten", is_rewritten)
            partition_columns = ["part", "rewritten"]
        observation = Observation()
        existing_versions = (
            int(match[1])
            for match in map(_WRITE_FOLDER.fullmatch, self._folder.names())
            if match
        )
        version = 1 + max(existing_versions, default=0)
        name = f"write={version:06d}.{mode}" + (f".{tag}" if tag else "")
        for partition in rewritten or ():
            self._folder.make(f"{name}/part={partition}/rewritten=true")
        is_large_copy = unchanged_df is not None and not sizing.is_small(unchanged_df)
        with under_settings(rows, _UNSORTED_COPY if is_large_copy else {}) as output_df:
            writer = output_df.observe(observation, *metrics).write
            writer = writer.option(
                "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
            )
            writer.parquet(
                f"{self._folder.path}/{name}",
                mode="append",
                partitionBy=partition_columns,
            )
            return WriteResult(version, **observation.get)

    def _writes(self) -> dict[str, list[_DataFolder]]:
        """Return committed writes by name. Any number of uncached writes is discovered with at most two globs."""
        new = [
            name
            for name in self._folder.names()
            if name not in self._finished and not name.startswith(("_", "."))
        ]
        if unexpected := [name for name in new if not _WRITE_FOLDER.fullmatch(name)]:
            raise ValueError(
                f"{self._folder.path} holds {unexpected[0]}, whose rows would be left out of the table"
            )
        pattern = new[0] if len(new) == 1 else "write=*"
        commits = (
            {
                marker.split("/")[0]: []
                for marker in self._folder.glob(f"{pattern}/_SUCCESS")
            }
            if new
            else {}
        )
        partitioned = commits and self.spec.partition_by
        for path in (
            self._folder.glob(f"{pattern}/part=*/rewritten=*")
            if partitioned
            else commits
        ):
            name, *subdirs = path.split("/")
            if name in commits:
                version, mode, tag = _WRITE_FOLDER.fullmatch(name).groups()
                partition = subdirs[0].removeprefix("part=") if subdirs else None
                rewritten = (
                    subdirs[1] == "rewritten=true" if subdirs else mode == "replace"
                )
                commits[name].append(
                    _DataFolder(
                        int(version),
                        tag,
                        partition,
                        rewritten,
                        f"{self._folder.path}/{path}",
                    )
                )
        self._finished = self._finished | commits
        return self._finished

    def _parts(self) -> list[_DataFolder]:
        """Return the data directories of all committed writes, newest first."""
        return sorted(
            (folder for folders in self._writes().values() for folder in folders),
            key=lambda f: -f.version,
        )

    def _current(self) -> tuple[dict[_DataFolder, frozenset[str]], set[str | None]]:
        """Return a mapping of active directories to their superseded days, and the set of rewritten partitions."""
        active_folders = {}
        rewritten = set()
        superseded_days = defaultdict(frozenset)
        for folder in self._parts():
            month = self.month_of(folder.partition)
            if not rewritten & {folder.partition, month}:
                active_folders[folder] = superseded_days[folder.partition]
                if folder.rewritten:
                    rewritten.add(folder.partition)
                    superseded_days[month] |= {folder.partition}
        return active_folders, rewritten

    def _read(
        self,
        partitions: Collection[str] | None,
        without: int | None = None,
        months_apart: bool = False,
    ) -> DataFrame:
        active_folders, rewritten = self._current()
        requested = None if partitions is None else set(partitions)
        months = set(map(self.month_of, requested or ()))
        isolated_months = months.difference(requested or ()) if months_apart else set()
        scans = defaultdict(list)
        for folder, superseded in active_folders.items():
            names = {folder.partition, self.month_of(folder.partition)}
            if folder.version != without and (
                requested is None or folder.partition in months or requested & names
            ):
                scans[
                    superseded,
                    folder.partition if folder.partition in isolated_months else None,
                ].append(folder.path)
        sources = [(superseded, paths) for (superseded, _), paths in scans.items()]
        in_seed = (
            not rewritten & {partition, self.month_of(partition)}
            for partition in requested or [None]
        )
        if self._seed is not None and requested != set() and any(in_seed):
            sources.insert(0, (rewritten, [self._seed]))

        def scan_active_rows(
            superseded: Collection[str], paths: list[str]
        ) -> DataFrame:
            df = self._scan(paths)
            return (
                df.filter(f"not ({self.spec.partition_by.condition(superseded)})")
                if superseded
                else df
            )

        df = reduce(
            DataFrame.union,
            [scan_active_rows(*source) for source in sources] or [self._scan([])],
        )
        return (
            df.filter(self.spec.partition_by.condition(requested)) if requested else df
        )

    def _read_write(self, version: int | None) -> DataFrame | None:
        paths = [folder.path for folder in self._parts() if folder.version == version]
        return (
            self.spark.read.schema(f"{self.spec.ddl}, action string").parquet(*paths)
            if paths
            else None
        )

    def _scan(self, paths: Iterable[str]) -> DataFrame:
        if paths := list(paths):
            return self.spark.read.schema(self.spec.schema).parquet(*paths)
        null_exprs = (
            f"cast(null as {field.dataType.simpleString()}) as {field.name}"
            for field in self.spec.schema
        )
        return self.spark.range(0).selectExpr(*null_exprs).limit(0)


class Lakehouse:
    """A catalog of tables under one root directory.

    `seed` is a directory of existing `<table>.parquet` datasets used as the tables' initial data. It is never
    copied or modified, so importing a large table or testing a job on it has no setup cost. A seed can only be
    set on a new lakehouse, and its path is persisted.
    """

    def __init__(self, spark: SparkSession, root: str, seed: str | None = None):
        self.spark = spark
        self.root = root
        self.seed = _resolve_seed(
            Folder(spark, root), seed and Folder(spark, seed).absolute_path
        )
        self._tables: dict[TableSpec, Table] = {}

    @classmethod
    def temporary(cls, spark: SparkSession, seed: str | None = None) -> "Lakehouse":
        """Create a lakehouse in a new scratch directory."""
        return cls(spark, ScratchFolder(spark).path, seed)

    def table(self, spec: TableSpec) -> Table:
        """Return the table for `spec`, whether or not it exists yet."""
        if spec not in self._tables:
            seed = f"{self.seed}/{spec.name}.parquet"
            has_seed = self.seed is not None and Folder(self.spark, seed).exists()
            self._tables[spec] = Table(
                self.spark, spec, f"{self.root}/{spec.name}", seed if has_seed else None
            )
        return self._tables[spec]

    def read(self, spec: TableSpec) -> DataFrame:
        """Return the table's current snapshot, or an empty DataFrame if the table does not exist."""
        return self.table(spec).read()

    def create_missing(self, *specs: TableSpec) -> list[str]:
        """Create any of the given tables that do not exist and return their names."""
        return [spec.name for spec in specs if self.table(spec).create()]

    def register_views(self, *specs: TableSpec, prefix: str = "") -> None:
        """Register each table's current snapshot as a temporary view for `spark.table` and Spark SQL."""
        for spec in specs:
            self.read(spec).createOrReplaceTempView(prefix + spec.name)


def _resolve_seed(root: Folder, seed: str | None) -> str | None:
    """Resolve and validate the seed path. Writes depend on the seed, so changing it would lose or duplicate rows."""
    if root.exists(_SEED_FILE):
        saved_seed = root.read_text(_SEED_FILE)
        if seed not in (None, saved_seed):
            raise ValueError(
                f"{root.path} was started from {saved_seed}, not from {seed}"
            )
        return saved_seed
    if seed is not None:
        if root.names():
            raise ValueError(
                f"{root.path} is in use already and cannot be given a seed"
            )
        root.write_text(_SEED_FILE, seed)
    return seed
