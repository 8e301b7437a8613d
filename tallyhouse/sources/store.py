"""Copy-on-write upserts on plain Parquet, for jobs that maintain tables incrementally.

Tables are partitioned, for example by day or id range. Each run writes the affected partitions to new
directories, so each directory holds exactly its partition's current rows and reads are plain scans. A JSON
manifest maps each partition to its directory and records the input progress. It is written last, so all
tables and the progress are committed atomically. Only one writer at a time is supported.
"""

from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager, nullcontext
from dataclasses import dataclass, replace
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, spark_partition_id, when
from pyspark.sql.types import StructType

from tallyhouse.operators.frames import stack
from tallyhouse.operators.skew import (
    estimate_size_bytes,
    anti_join,
    fits_broadcast,
    split_by_bloom_filter,
    with_bloom_flag,
)
from tallyhouse.session import (
    SMALL_SPLIT_SIZE,
    setting,
    shuffle_partitions,
    run_concurrently,
)
from tallyhouse.sources.files import FileSystem
from tallyhouse.sources.scratch import materialize, scratch_scope
from tallyhouse.sources.tables import conform_to_schema, create_empty_df

# A change set may add a file to each affected partition. Partitions with too many or too small files are compacted.
FILES_PER_PARTITION = 4
MIN_FILE_BYTES = 2**15

# Files averaging at least this many rows are not worth a shuffle to compact, regardless of file count.
LARGE_FILE_ROWS = 100_000

# An input split spans a few partitions. With one open writer per partition, a task can copy them without sorting.
OPEN_FILES_PER_TASK = 8

# Staging partition for Bloom filter matches: the rows that a change set may replace. It is never committed.
IN_DOUBT = "in-doubt"


def id_range_partition_expr(column: str, ids: int = 2**22) -> str:
    """Return SQL that buckets ``column`` into ranges of ``ids``. The modulo caps the partition count for sparse ids."""
    return f"pmod({column} div {ids}, 16384)"


USER_PARTITION_EXPR = id_range_partition_expr("user_id", 2**17)


@dataclass(frozen=True)
class LayoutStats:
    """A DataFrame's row count and the number of files it would produce if written without repartitioning."""

    rows: int
    files: int

    @property
    def is_dealt(self) -> bool:
        return self.rows >= LARGE_FILE_ROWS * max(self.files, 1)


@dataclass(frozen=True)
class Table:
    """A stored table, partitioned by the SQL expression ``part``. It is append-only without a key; keys may be null."""

    schema: StructType
    key: tuple[str, ...] = ()
    part: str | None = None

    @property
    def part_name(self) -> Column:
        return coalesce(F.expr(self.part or "'all'").cast("string"), lit("none")).alias(
            "part"
        )

    def writers(self, spark: SparkSession) -> int:
        return shuffle_partitions(spark) if self.part else 1

    def deal(self, rows: DataFrame, tasks: int) -> DataFrame:
        """Repartition by range so that each task gets a few adjacent partitions and large ones span several tasks."""
        return rows.repartitionByRange(tasks, self.part_name, *self.schema.names[:3])

    def layout(self, rows: DataFrame) -> LayoutStats:
        """Compute layout stats at the split size used by commits, in one pass over the columns used by ``part``."""
        with setting(
            rows.sparkSession, "spark.sql.files.maxPartitionBytes", SMALL_SPLIT_SIZE
        ):
            files = (
                rows.select(spark_partition_id().alias("task"), self.part_name)
                .groupBy("task", "part")
                .count()
            )
            return LayoutStats(
                *files.agg(coalesce(F.sum("count"), lit(0)), count("*")).first()
            )


@dataclass(frozen=True)
class PendingRewrite:
    """An uncommitted rewrite of the partitions (``parts``) affected by ``keys``, staged in the directory ``run``.

    ``doubtful`` holds the candidate matches: all stored rows with those keys, plus some false positives.
    ``kept`` holds the unchanged rows that have not been written yet.
    """

    run: str
    parts: set[str]
    keys: DataFrame
    doubtful: DataFrame
    kept: DataFrame


@dataclass(frozen=True)
class ChangeSet:
    """Changes to one table: delete the keys in ``drop``, then upsert ``rows``.

    Keys are looked up in the incoming row's partition, so a row that changes partition must also be in ``drop``.
    ``is_dealt`` means the rows are already clustered by partition, so new partitions are written without a shuffle.
    A ``draft`` created since the last commit is used instead of ``drop``; its keys must include those of ``rows``.
    """

    rows: DataFrame
    drop: DataFrame | None = None
    is_dealt: bool = False
    draft: PendingRewrite | None = None


class Store:
    """A job's tables under one directory, as of the latest commit.

    The writing job declares its ``tables``. Readers only need the directory: ``Store(spark, folder).read(name)``.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        tables: Mapping[str, Table] | None = None,
    ):
        self.spark, self.folder = spark, folder
        self._files = FileSystem(spark, folder)
        declared = {
            name: [t.schema.simpleString(), list(t.key), t.part]
            for name, t in (tables or {}).items()
        }
        if commits := self._files.names(f"{folder}/_commits"):
            self._state = self._files.read_json(f"{folder}/_commits/{commits[-1]}")
        elif tables:
            self._state = {
                "version": 0,
                "progress": {},
                "tables": declared,
                "parts": {name: {} for name in tables},
            }
        else:
            raise FileNotFoundError(f"nothing has been stored in {folder}")
        if tables and declared != self._state["tables"]:
            raise ValueError(
                f"{folder} holds another job's tables: {sorted(self._state['tables'])}"
            )
        stored = self._state["tables"].items()
        self.tables = {
            name: Table(StructType.fromDDL(ddl), tuple(key), expr)
            for name, (ddl, key, expr) in stored
        }

    @property
    def is_new(self) -> bool:
        return self._state["version"] == 0

    @property
    def progress(self) -> dict:
        return self._state["progress"]

    def read(self, name: str, near: DataFrame | None = None) -> DataFrame:
        """Read a table, optionally pruned to the partitions that the rows in ``near`` map to."""
        partitions = self._state["parts"][name].keys()
        return self._read_parts(
            name,
            partitions if near is None else partitions & self._parts_of(name, [near]),
        )

    def draft(self, name: str, *key_dfs: DataFrame) -> PendingRewrite:
        """Stage a rewrite of the stored rows whose keys are in ``key_dfs``. Readers see no change until the commit.

        Jobs that derive new rows from existing ones can read those from the result, avoiding a second scan.
        """
        table = self.tables[name]
        row_counts = self._parts_of(name, key_dfs)
        run_dir = f"{name}/{self._state['version'] + 1:010d}-{uuid4().hex[:12]}"
        parts = self._state["parts"][name].keys() & row_counts
        stored_df = self._read_parts(name, parts)
        keys = stack(df.select(*table.key) for df in key_dfs)
        unmatched_df = empty_df = create_empty_df(self.spark, table.schema)
        if not (parts and table.key):
            return PendingRewrite(
                run_dir, parts, keys, doubtful=empty_df, kept=stored_df
            )
        with _copy_settings(self.spark):
            if fits_broadcast(stored_df):
                candidates = stored_df
            elif _needs_compaction(
                stored_df,
                FILES_PER_PARTITION * max(len(parts), table.writers(self.spark)),
            ):
                unmatched_df, candidates = split_by_bloom_filter(
                    stored_df, keys, sum(row_counts.values())
                )
                candidates = materialize(candidates)
            else:
                candidates = self._copy_clear_rows(
                    table,
                    with_bloom_flag(stored_df, keys, sum(row_counts.values())),
                    run_dir,
                )
        return PendingRewrite(
            run_dir,
            parts,
            keys,
            candidates,
            kept=unmatched_df.unionByName(anti_join(candidates, keys.distinct())),
        )

    def survivors(self, name: str, draft: PendingRewrite, near: DataFrame) -> DataFrame:
        """Return the stored rows that ``draft`` leaves unchanged, in its partitions and those that ``near`` maps to."""
        unaffected = (
            self._state["parts"][name].keys() & self._parts_of(name, [near])
        ) - draft.parts
        copied = [
            folder
            for part, folder in self._folders_of(draft.run).items()
            if part != IN_DOUBT
        ]
        return stack(
            [
                self._read_parts(name, unaffected),
                self._read_folders(self.tables[name], copied),
                draft.kept,
            ]
        )

    @scratch_scope()
    def commit(
        self, changes: Mapping[str, ChangeSet], **progress: str | int | None
    ) -> None:
        """Atomically apply one change set per table and record ``progress``."""
        version = self._state["version"] + 1
        # The session config is shared across threads, so set it before starting them.
        with _copy_settings(self.spark):
            staged = run_concurrently(
                self.spark, lambda name: self._with_draft(name, changes[name]), changes
            )
        # Write tasks sort their rows by partition, and large splits would spill to disk.
        with setting(self.spark, "spark.sql.files.maxPartitionBytes", SMALL_SPLIT_SIZE):
            partition_dirs = run_concurrently(
                self.spark, lambda args: self._rewrite(*args), zip(changes, staged)
            )
        state = self._state | {
            "version": version,
            "progress": self.progress | progress,
            "parts": self._state["parts"] | dict(zip(changes, partition_dirs)),
        }
        self._files.create_json(f"{self.folder}/_commits/{version:010d}.json", state)
        self._state = state

    def load(self, name: str, rows: DataFrame) -> None:
        """Commit a table's initial load, skipping the shuffle and sort if the rows would already yield large files."""
        is_clustered = self.tables[name].layout(rows).is_dealt
        with _copy_settings(self.spark) if is_clustered else nullcontext():
            self.commit({name: ChangeSet(rows, is_dealt=is_clustered)})

    def unused_folders(self) -> list[str]:
        """List superseded or uncommitted partition directories. They can be deleted while no job uses the store."""
        referenced = {
            folder
            for parts in self._state["parts"].values()
            for folder in parts.values()
        }
        run_dirs = (
            f"{name}/{run}"
            for name in self.tables
            for run in self._files.names(f"{self.folder}/{name}")
        )
        partition_dirs = (
            f"{run}/{part}"
            for run in run_dirs
            for part in self._files.names(f"{self.folder}/{run}")
        )
        return [
            f"{self.folder}/{folder}"
            for folder in partition_dirs
            if folder not in referenced
        ]

    def _parts_of(self, name: str, dfs: Iterable[DataFrame]) -> dict[str, int]:
        """Count the rows of ``dfs`` per target partition. If the table is empty, return {} without scanning them."""
        if not self._state["parts"][name]:
            return {}
        partitions_df = stack(df.select(self.tables[name].part_name) for df in dfs)
        return dict(partitions_df.groupBy("part").count().collect())

    def _read_parts(self, name: str, parts: Iterable[str]) -> DataFrame:
        return self._read_folders(
            self.tables[name],
            [self._state["parts"][name][part] for part in sorted(parts)],
        )

    def _read_folders(self, table: Table, folders: list[str]) -> DataFrame:
        paths = [f"{self.folder}/{folder}" for folder in folders]
        return (
            self.spark.read.schema(table.schema).parquet(*paths)
            if paths
            else create_empty_df(self.spark, table.schema)
        )

    def _folders_of(self, run_dir: str) -> dict[str, str]:
        return {
            name.removeprefix("part="): f"{run_dir}/{name}"
            for name in self._files.names(f"{self.folder}/{run_dir}")
        }

    def _with_draft(self, name: str, change_set: ChangeSet) -> ChangeSet:
        df = conform_to_schema(change_set.rows, self.tables[name].schema)
        if change_set.draft:
            return replace(change_set, rows=df)
        if self._state["parts"][name]:
            df = materialize(df)
        key_dfs = [df] if change_set.drop is None else [df, change_set.drop]
        return replace(change_set, rows=df, draft=self.draft(name, *key_dfs))

    def _copy_clear_rows(
        self, table: Table, flagged_df: DataFrame, run_dir: str
    ) -> DataFrame:
        """Copy Bloom filter misses to their new partitions and return the matches, staged in the same pass."""
        partition_col = (
            when(col("_in_doubt"), IN_DOUBT).otherwise(table.part_name).alias("part")
        )
        candidates_dir = self._write(
            flagged_df.select(*table.schema.names, partition_col), run_dir
        ).get(IN_DOUBT)
        return self._read_folders(table, [candidates_dir] if candidates_dir else [])

    def _rewrite(self, name: str, change_set: ChangeSet) -> dict[str, str]:
        """Finish a change set's pending rewrite and return the directories of all the table's non-empty partitions."""
        table = self.tables[name]
        draft = change_set.draft
        df = change_set.rows
        if draft.parts:
            df = draft.kept.unionByName(df)
        if draft.parts or not change_set.is_dealt:
            df = table.deal(df, table.writers(self.spark))
        written = self._write(df.select("*", table.part_name), draft.run)
        written.pop(IN_DOUBT, None)
        unaffected = {
            part: folder
            for part, folder in self._state["parts"][name].items()
            if part not in draft.parts
        }
        return unaffected | written

    def _write(self, rows: DataFrame, run_dir: str) -> dict[str, str]:
        """Append rows to ``run_dir``, partitioned by ``part``, and return all of its partition directories."""
        rows.write.parquet(
            f"{self.folder}/{run_dir}", "append", partitionBy="part", compression="zstd"
        )
        return self._folders_of(run_dir)


@contextmanager
def _copy_settings(spark: SparkSession) -> Iterator[None]:
    """Temporarily use small input splits and concurrent file writers, so that rows are copied without a sort."""
    with (
        setting(spark, "spark.sql.files.maxPartitionBytes", SMALL_SPLIT_SIZE),
        setting(
            spark, "spark.sql.maxConcurrentOutputFileWriters", str(OPEN_FILES_PER_TASK)
        ),
    ):
        yield


def _needs_compaction(stored_df: DataFrame, max_files: int) -> bool:
    """Return whether the files are so numerous or small that their rows should be repartitioned instead of copied."""
    num_files = len(stored_df.inputFiles())
    if estimate_size_bytes(stored_df) < num_files * MIN_FILE_BYTES:
        return True
    return num_files > max_files and stored_df.count() < num_files * LARGE_FILE_ROWS
