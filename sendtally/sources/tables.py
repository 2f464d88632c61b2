"""Parquet tables with atomic, versioned commits.

Plain Parquet cannot be overwritten by a job that also reads it, and a failed overwrite leaves
partial data. Each write therefore goes to a new folder, and a small version manifest then lists
the folders that make up the table::

    <table>/load_id=<id>/date=2022-06-01/part-*.parquet
    <table>/_versions/00000007.json

Tables keyed by id are partitioned by hash bucket instead of date. Replacing a partition only
changes the manifest. This module never modifies or deletes files; ``Table.unused_folders`` lists
the folders that a retention job may remove.
"""

import uuid
from bisect import bisect
from collections import Counter
from collections.abc import Callable, Collection, Iterable, Sequence
from dataclasses import asdict, dataclass, field, replace
from datetime import date
from functools import cached_property

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from sendtally.operators.keyed import filter_matching_keys, without_keys
from sendtally.schemas import LONG, STRING
from sendtally.session import create_empty_df
from sendtally.sources.files import Folder

LOAD_ID_COLUMN = "load_id"
_BUCKET_COLUMN = "bucket"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# An upsert compacts a partition that already spans this many folders instead of only adding to it.
_MAX_SPLITS = 16

# Without these options, Parquet may buffer 10,000 rows before checking their size, and a reader
# may hold a whole row group in memory.
_LARGE_ROW_OPTIONS = {
    "parquet.page.size.row.check.min": "10",
    "parquet.page.size.row.check.max": "100",
    "parquet.block.size": str(32 << 20),
}

Days = Iterable[date | None]


@dataclass(frozen=True)
class TableSpec:
    """A table's name, declared schema and optional date partition column.

    A table without a date partition may be split into ``buckets`` by the hash of its ``id``. The
    bucket count is fixed when the table is created.
    """

    name: str
    schema: StructType
    day_column: str | None = None
    buckets: int = 0


@dataclass(frozen=True)
class IdempotencyKey:
    """Identifies a writer's step so that retrying the step does not write duplicates."""

    writer: str
    step: str

    def __str__(self) -> str:
        return f"{self.writer}/{self.step}"


@dataclass(frozen=True)
class Load:
    """The load id, row count and output folders of a single write."""

    id: str = ""
    rows: int = 0
    folders: Sequence[str] = ()


@dataclass(frozen=True)
class _Version:
    number: int
    schema: dict
    folders: list[str] = field(default_factory=list)
    adopted: str | None = None
    adopted_days_replaced: list[str] = field(default_factory=list)
    marks: dict[str, str] = field(default_factory=dict)
    buckets: int = 0


def _version_file_name(version_number: int) -> str:
    return f"{version_number:08d}.json"


class Table:
    """A table handle that sees the snapshot it first loaded, plus its own commits.

    Writes use optimistic concurrency: if another writer commits in the meantime, this handle's
    next write raises FileExistsError instead of overwriting that commit.
    """

    def __init__(self, spark: SparkSession, path: str, spec: TableSpec):
        self.spark = spark
        self.path = path.rstrip("/")
        self.spec = spec
        self._versions = Folder(spark, f"{self.path}/_versions")
        self._is_published = False

    @cached_property
    def _version(self) -> _Version:
        # Version numbers are contiguous, so exponential search finds the latest without a listing.
        upper_bound = 1
        while self._versions.holds(_version_file_name(upper_bound)):
            upper_bound *= 2
        candidates = range(1, upper_bound)
        if latest := bisect(
            candidates,
            False,
            key=lambda n: not self._versions.holds(_version_file_name(n)),
        ):
            return _Version(**self._versions.read(_version_file_name(latest)))
        if any(
            not name.startswith(LOAD_ID_COLUMN)
            for name in Folder(self.spark, self.path).names()
        ):
            raise ValueError(
                f"{self.path} holds other data; adopt it into a new location instead"
            )
        return _Version(0, self.spec.schema.jsonValue(), buckets=self.spec.buckets)

    @property
    def exists(self) -> bool:
        """Whether the table has been created."""
        return self._version.number > 0

    @property
    def schema(self) -> StructType:
        """The schema the table was created with, or the declared schema if it does not exist yet."""
        return StructType.fromJson(self._version.schema)

    def create_if_absent(self) -> bool:
        """Create an empty table if none exists, and return whether it was created."""
        if self.exists:
            return False
        self._commit(self._version)
        return True

    def adopt(self, parquet_path: str) -> None:
        """Create the table as a copy-on-write clone of plain Parquet data, which is never modified.

        The source must contain all declared columns; extra columns are ignored.
        """
        if self.exists:
            raise FileExistsError(f"The table at {self.path} already exists")
        if missing_columns := set(self.schema.names) - set(
            self.spark.read.parquet(parquet_path).columns
        ):
            raise ValueError(
                f"{parquet_path} lacks the columns {', '.join(sorted(missing_columns))}"
            )
        self._commit(
            replace(
                self._version, adopted=Folder(self.spark, parquet_path).absolute_path
            )
        )

    def has(self, mark: IdempotencyKey | None) -> bool:
        """Return whether ``mark`` is the last step that its writer committed to this table."""
        return mark is not None and self._version.marks.get(mark.writer) == mark.step

    def read(self, days: Days | None = None, with_load_id: bool = False) -> DataFrame:
        """Read the whole table or only the given days. A missing table reads as empty.

        ``with_load_id`` includes each row's load id, which is null for adopted rows.
        """
        df = self._read(self._labels(days))
        return df if with_load_id else df.drop(LOAD_ID_COLUMN)

    def read_near(self, rows: DataFrame) -> DataFrame:
        """Read only the date or bucket partitions that ``rows`` belong to."""
        return self._read(self._labels_in(rows)).drop(LOAD_ID_COLUMN)

    def publish(self) -> None:
        """Register a temp view under the table's name, refreshed on each commit by this handle."""
        self._is_published = True
        self.read().createOrReplaceTempView(self.spec.name)

    def read_load(self, load: Load) -> DataFrame:
        """Read the rows written by a single load."""
        return self._scan(load.folders).drop(LOAD_ID_COLUMN)

    def append(self, rows: DataFrame, mark: IdempotencyKey | None = None) -> Load:
        """Append rows. Like every write, this creates the table if it does not exist."""
        if self.has(mark):
            return Load()
        load = self._write(rows)
        self._commit(self._version, load.folders, mark)
        return load

    def overwrite(self, rows: DataFrame, days: Days | None = None) -> Load:
        """Overwrite the whole table or only ``days``; a day with no new rows is cleared."""
        partitions = self._labels(days)
        base_version = self._without(partitions)
        load = self._write(rows)
        if partitions is not None and (
            unexpected_days := set(map(self._label_of, load.folders)) - partitions
        ):
            raise ValueError(
                f"Rows dated {sorted(unexpected_days)} lie outside the days being replaced"
            )
        self._commit(base_version, load.folders)
        return load

    def update(
        self,
        keys_df: DataFrame,
        transform: Callable[[DataFrame], DataFrame],
        rebalance: bool = True,
    ) -> Load:
        """Rewrite the partitions that ``keys_df`` touches by applying ``transform`` to their rows.

        No other partition is read or written, so the transform must not change a row's date or id.

        Disable ``rebalance`` if the transform produces very large rows. It then receives and must
        preserve the ``partitioning`` column, and each task writes its output to its own files.
        """
        partitions = self._labels_in(keys_df)
        existing_df = self._read(partitions).drop(LOAD_ID_COLUMN)
        load = self._write(
            transform(existing_df if rebalance else self._bucketed(existing_df)),
            rebalance,
        )
        self._commit(self._without(partitions), load.folders)
        return load

    def upsert(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        replacing: DataFrame | None = None,
        mark: IdempotencyKey | None = None,
    ) -> Load:
        """Upsert ``rows``, replacing all existing rows whose keys match under null-safe equality.

        ``replacing`` supplies the keys to delete when some of them have no new row. The keys of a
        partitioned table must include its date or id; only affected partitions are rewritten.
        """
        partition_key = "id" if self._version.buckets else self.spec.day_column
        if partition_key and partition_key not in keys:
            raise ValueError(
                f"The keys of {self.spec.name} must include {partition_key}"
            )
        if self.has(mark):
            return Load()
        new_load = self._write(rows)
        if replacing is None:
            replacing = self.read_load(new_load)
            target_partitions = set(map(self._label_of, new_load.folders))
        else:
            target_partitions = self._labels_in(replacing)
        to_rewrite = self._spread_over(_MAX_SPLITS) & target_partitions
        if self._version.adopted or self._folders(target_partitions):
            to_rewrite |= self._labels_in(
                filter_matching_keys(self._read(target_partitions), replacing, keys)
            )
        retained_load = (
            self._write(without_keys(self._read(to_rewrite), replacing, keys))
            if to_rewrite
            else Load()
        )
        self._commit(
            self._without(to_rewrite), [*retained_load.folders, *new_load.folders], mark
        )
        return new_load

    def compact(self) -> Load:
        """Compact each partition that spans multiple folders into a single folder."""
        fragmented_partitions = self._spread_over(2)
        if not fragmented_partitions:
            return Load()
        load = self._write(self._read(fragmented_partitions))
        self._commit(self._without(fragmented_partitions), load.folders)
        return load

    def dated(self, days: Days) -> Column:
        """Return a predicate that matches this table's rows for the given days."""
        return self._within(self._labels(days))

    def folders(self, days: Days | None = None) -> list[str]:
        """List the Parquet folders written for the table or ``days``; each is readable on its own."""
        partitions = self._labels(days)
        return [f"{self.path}/{folder}" for folder in self._folders(partitions)]

    def unused_folders(self) -> list[str]:
        """List unreferenced folders, which hold replaced data or failed or in-progress writes."""
        referenced_folders = set(self._version.folders)
        load_folders = Folder(self.spark, self.path).names()
        all_folders = (
            folder for load in load_folders for folder in self._parts_of(load) or [load]
        )
        return [
            f"{self.path}/{folder}"
            for folder in all_folders
            if folder not in referenced_folders
        ]

    def _labels(self, days: Days | None) -> set[str] | None:
        """Convert days to partition values. An unpartitioned table is a single null partition."""
        if days is None:
            return None
        if not self.spec.day_column:
            raise ValueError(f"{self.spec.name} is not stored by date")
        return {_NULL_PARTITION if day is None else day.isoformat() for day in days}

    def _labels_in(self, rows: DataFrame) -> set[str]:
        if self.spec.day_column:
            return self._labels(collect_distinct_days(rows, self.spec.day_column))
        if self._version.buckets:
            return {
                str(row[0]) for row in rows.select(self._bucket()).distinct().collect()
            }
        return set() if rows.isEmpty() else {_NULL_PARTITION}

    @property
    def partitioning(self) -> list[str]:
        """The table's date or bucket partition column, if any."""
        return (
            [_BUCKET_COLUMN]
            if self._version.buckets
            else list(filter(None, [self.spec.day_column]))
        )

    def _bucket(self) -> Column:
        return pmod(xxhash64("id"), lit(self._version.buckets))

    def _label_of(self, folder: str) -> str:
        return folder.rpartition("=")[2] if self.partitioning else _NULL_PARTITION

    def _folders(self, partitions: set[str] | None) -> list[str]:
        return [
            f
            for f in self._version.folders
            if partitions is None or self._label_of(f) in partitions
        ]

    def _spread_over(self, min_folders: int) -> set[str]:
        folder_counts = Counter(map(self._label_of, self._version.folders))
        return {
            partition
            for partition, count in folder_counts.items()
            if count >= min_folders
        }

    def _within(self, partitions: Collection[str]) -> Column:
        if self._version.buckets:
            return (
                self._bucket().isin(*map(int, partitions)) if partitions else lit(False)
            )
        day_expr = f"`{self.spec.day_column}`" if self.spec.day_column else "NULL"
        date_literals = ", ".join(
            f"DATE '{value}'"
            for value in sorted(partitions)
            if value != _NULL_PARTITION
        )
        predicate = (
            f"{day_expr} IS NOT NULL AND {day_expr} IN ({date_literals})"
            if date_literals
            else "false"
        )
        return expr(
            f"{predicate} OR {day_expr} IS NULL"
            if _NULL_PARTITION in partitions
            else predicate
        )

    def _read(self, partitions: set[str] | None) -> DataFrame:
        version = self._version
        df = self._scan(self._folders(partitions))
        if version.adopted is None:
            return df
        adopted_df = self.spark.read.schema(self.schema).parquet(version.adopted)
        if partitions is not None:
            adopted_df = adopted_df.filter(
                self._within(partitions - set(version.adopted_days_replaced))
            )
        elif version.adopted_days_replaced:
            adopted_df = adopted_df.filter(~self._within(version.adopted_days_replaced))
        return df.unionByName(adopted_df, allowMissingColumns=True)

    def _scan(self, folders: Sequence[str]) -> DataFrame:
        schema = self.schema.add(LOAD_ID_COLUMN, STRING)
        if not folders:
            return create_empty_df(self.spark, schema)
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        return reader.parquet(*(f"{self.path}/{folder}" for folder in folders)).to(
            schema
        )

    def _bucketed(self, rows: DataFrame) -> DataFrame:
        return (
            rows.withColumn(_BUCKET_COLUMN, self._bucket())
            if self._version.buckets
            else rows
        )

    def _write(self, rows: DataFrame, rebalance: bool = True) -> Load:
        load_id = f"v{self._version.number + 1}-{uuid.uuid4().hex[:12]}"
        load_folder = f"{LOAD_ID_COLUMN}={load_id}"
        if rebalance:
            rows = self._bucketed(rows.to(self.schema))
        else:
            rows = rows.to(
                self.schema.add(_BUCKET_COLUMN, LONG)
                if self._version.buckets
                else self.schema
            )
        if rebalance and self.partitioning:
            # Rebalancing writes a small partition as one file and splits a skewed one across tasks.
            rows = rows.hint("rebalance", *self.partitioning)
        observation = Observation()
        observed_df = rows.observe(observation, F.count("*").alias("rows"))
        writer = observed_df.write.options(**({} if rebalance else _LARGE_ROW_OPTIONS))
        writer.parquet(f"{self.path}/{load_folder}", partitionBy=self.partitioning)
        row_count = observation.get["rows"]
        return Load(
            load_id, row_count, self._parts_of(load_folder) if row_count else []
        )

    def _parts_of(self, load_folder: str) -> list[str]:
        if not self.partitioning:
            return [load_folder]
        partition_folders = Folder(self.spark, f"{self.path}/{load_folder}").names()
        return [f"{load_folder}/{folder}" for folder in partition_folders]

    def _without(self, partitions: set[str] | None) -> _Version:
        version = self._version
        if partitions is None or 0 < version.buckets == len(partitions):
            return replace(version, folders=[], adopted=None, adopted_days_replaced=[])
        dropped_folders = set(self._folders(partitions))
        replaced_partitions = (
            partitions.union(version.adopted_days_replaced) if version.adopted else ()
        )
        return replace(
            version,
            folders=[
                folder for folder in version.folders if folder not in dropped_folders
            ],
            adopted_days_replaced=sorted(replaced_partitions),
        )

    def _commit(
        self,
        base: _Version,
        new_folders: Sequence[str] = (),
        mark: IdempotencyKey | None = None,
    ) -> None:
        version = replace(
            base,
            number=base.number + 1,
            folders=[*base.folders, *new_folders],
            marks=base.marks | ({mark.writer: mark.step} if mark else {}),
        )
        self._versions.publish(_version_file_name(version.number), asdict(version))
        self._version = version
        if self._is_published:
            self.publish()


def collect_distinct_days(rows: DataFrame, day_column: str) -> list[date | None]:
    """Collect a column's distinct dates; the result is bounded by date range, not row count."""
    return [row[0] for row in rows.select(day_column).distinct().collect()]
