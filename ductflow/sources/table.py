"""Parquet tables with atomic, idempotent writes, so interrupted jobs can be safely rerun.

Spark writes each batch to its own folder, and a small commit file then lists the folders that
make up the table and the batches committed so far:

    readings/_commits/2.json
    readings/write_id=v2-5f0c.../scope=device/day=2025-03-09/part-....parquet

An interrupted job leaves a folder that no commit references, so readers never see a partial batch,
and replays of a committed batch are skipped. Files are never overwritten or deleted. A table
supports one writer at a time. Small writes are compacted as they accumulate, which keeps the folder
list short for streaming jobs.
"""

import json
import math
import uuid
from collections.abc import Callable, Collection, Sequence
from dataclasses import asdict, dataclass, field
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat, lit
from pyspark.sql.types import StructType

from ductflow.sources.folder import Folder
from ductflow.sources.inputs import create_empty_df

SMALL_WRITE_BYTES = 1 << 30
MAX_SMALL_WRITES = 32

_WRITE_PREFIX = "write_id="
_WHOLE_TABLE = ""


class Batch(NamedTuple):
    """Identifies a unit of input. Batch numbers increase monotonically within a source.

    A batch can be split into ``parts``, such as message routes, that are committed independently.
    """

    source: str
    number: int = 0
    parts: tuple[str, ...] = ()

    def names(self) -> list[str]:
        """Return the keys under which a table tracks this batch's progress."""
        return [f"{self.source} {part}" for part in self.parts] or [self.source]


@dataclass
class _Commit:
    version: int = 0
    schema: dict | None = None
    batches: dict[str, int] = field(default_factory=dict)
    folders: list[str] = field(default_factory=list)
    small_writes: dict[str, int] = field(default_factory=dict)
    note: object = None

    def holds(self, batch: Batch) -> bool:
        return all(
            batch.number <= self.batches.get(name, -math.inf) for name in batch.names()
        )

    def prefix(self) -> str:
        return f"{_WRITE_PREFIX}v{self.version}-"


class Table:
    """A versioned Parquet table, created on first write.

    Partitioned data is rebalanced before writing, so a large partition is spread across many tasks
    and a small one produces a single file. ``sort_by`` sorts each file, which lets filters on those
    columns skip row groups. ``may_widen`` enables schema evolution: a write can add or omit
    columns, and missing values are read as null.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: Sequence[str] = (),
        sort_by: Sequence[str] = (),
        *,
        may_widen: bool = False,
    ):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self.partition_by = tuple(partition_by)
        self.sort_by = tuple(sort_by)
        self.may_widen = may_widen
        self._folder = Folder(spark, self.path)
        self._version_seen = 0

    def holds(self, batch: Batch) -> bool:
        """Return whether ``batch`` has been committed."""
        return self._latest().holds(batch)

    def lacks(self, batch: Batch) -> tuple[str, ...]:
        """Return the parts of ``batch`` that have not been committed."""
        commit = self._latest()
        return tuple(
            p for p in batch.parts if not commit.holds(batch._replace(parts=(p,)))
        )

    def next_batch(self, source: str) -> Batch:
        """Return a new batch ID for a change that is derived from the table, so safe to repeat."""
        return Batch(source, self._latest().version)

    def note(self) -> object:
        """Return the user metadata stored with the latest commit, if any."""
        return self._latest().note

    def batches(self) -> list[Batch]:
        """Return the latest committed batch for each source."""
        return sorted(Batch(*entry) for entry in self._latest().batches.items())

    def read(
        self,
        fallback_schema: StructType | str | None = None,
        partitions: Collection[str] = (_WHOLE_TABLE,),
    ) -> DataFrame:
        """Read the latest snapshot, optionally only ``partitions`` such as ``day=2025-03-09``.

        If the table does not exist yet, return an empty DataFrame with ``fallback_schema``, or
        raise ``FileNotFoundError`` if none is given.
        """
        commit = self._latest()
        if commit.schema is None:
            if fallback_schema is None:
                raise FileNotFoundError(f"no table has been written at {self.path}")
            return create_empty_df(self.spark, fallback_schema)
        return self._read(commit, self._split(commit.folders, partitions)[0])

    def last_added(self) -> DataFrame:
        """Return the rows added by the latest commit. The table must already exist."""
        commit = self._latest()
        return self._read(
            commit, [f for f in commit.folders if f.startswith(commit.prefix())]
        )

    def append(
        self,
        df: DataFrame,
        batch: Batch,
        replacing: Collection[str] = (),
        note: object = None,
    ) -> None:
        """Append ``df`` and atomically remove the existing rows in the ``replacing`` partitions."""
        self._commit(df, batch, lambda write_folder: replacing, note)

    def replace(self, df: DataFrame, batch: Batch, note: object = None) -> None:
        """Overwrite the whole table with ``df``, which may be derived from the table itself."""
        self.append(df, batch, replacing=[_WHOLE_TABLE], note=note)

    def replace_partitions(self, df: DataFrame, batch: Batch) -> None:
        """Overwrite only the partitions present in ``df`` (dynamic partition overwrite)."""
        self._commit(df, batch, self._partitions_in)

    def merge(
        self,
        updates: DataFrame,
        batch: Batch,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        *,
        rebalance: bool = True,
    ) -> None:
        """Overwrite the partitions affected by ``updates`` with ``merge_fn(existing, updates)``.

        ``updates`` is evaluated twice. ``rebalance`` can be disabled if the output of ``merge_fn``
        is already evenly range-partitioned on the table's partition column.
        """
        if not self.holds(batch):
            partitions = self.partitions_of(updates)
            merged_df = merge_fn(self.read(updates.schema, partitions), updates)
            self._commit(
                merged_df, batch, lambda write_folder: partitions, rebalance=rebalance
            )

    def partitions_of(self, df: DataFrame) -> list[str]:
        """List the partitions in ``df``. Requires a single date or numeric partition column."""
        (column,) = self.partition_by
        partitions_df = (
            df.select(column).distinct().select(concat(lit(f"{column}="), column))
        )
        return [name for (name,) in partitions_df.collect()]

    def unused_folders(self) -> list[str]:
        """List the orphaned folders left by superseded or incomplete writes.

        These and all but the latest commit file can be deleted, provided that no job is writing
        and no reader still needs them.
        """
        active_folders = self._latest().folders
        candidates = [
            name for name in self._folder.children() if name.startswith(_WRITE_PREFIX)
        ]
        orphaned_paths = []
        while candidates:
            folder = candidates.pop()
            if not any(_is_within_folder(active, folder) for active in active_folders):
                orphaned_paths.append(f"{self.path}/{folder}")
            elif folder not in active_folders:
                candidates += self._children(folder)
        return sorted(orphaned_paths)

    def _read(self, commit: _Commit, folders: Sequence[str]) -> DataFrame:
        schema = StructType.fromJson(commit.schema)
        if not folders:
            return create_empty_df(self.spark, schema)
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        df = reader.parquet(*(f"{self.path}/{folder}" for folder in folders))
        return df.selectExpr(*(f"`{name}`" for name in schema.names))

    def _commit(
        self,
        df: DataFrame,
        batch: Batch,
        get_replaced_partitions: Callable[[str], Collection[str]],
        note: object = None,
        *,
        rebalance: bool = True,
    ) -> None:
        commit = self._latest()
        if commit.holds(batch):
            return
        commit.schema = self._checked_schema(commit, df.schema)
        # Compacted rows predate this commit, so their folder is named after the previous version.
        self._merge_small_writes(commit)
        commit.version += 1
        write_folder = self._write(commit, df, rebalance=rebalance)
        _, commit.folders = self._split(
            commit.folders, get_replaced_partitions(write_folder)
        )
        if self._children(write_folder):
            commit.folders.append(write_folder)
        commit.batches.update(dict.fromkeys(batch.names(), batch.number))
        commit.note = note
        self._folder.publish_text(
            _commit_file(commit.version), json.dumps(asdict(commit))
        )

    def _write(self, commit: _Commit, df: DataFrame, *, rebalance: bool = True) -> str:
        write_folder = f"{commit.prefix()}{uuid.uuid4().hex[:12]}"
        output_df = self._arranged(df, rebalance)
        output_df.write.parquet(
            f"{self.path}/{write_folder}", partitionBy=self.partition_by
        )
        if (size := self._folder.size(write_folder)) < SMALL_WRITE_BYTES:
            commit.small_writes[write_folder] = size
        return write_folder

    def _merge_small_writes(self, commit: _Commit) -> None:
        """Compact accumulated small writes; only the smaller half, to limit write amplification."""
        sizes = commit.small_writes
        active_writes = set(map(_get_write_folder, commit.folders))
        commit.small_writes = {
            write: sizes[write] for write in sizes if write in active_writes
        }
        if len(commit.small_writes) >= MAX_SMALL_WRITES:
            to_compact = sorted(commit.small_writes, key=sizes.get)[
                : MAX_SMALL_WRITES // 2
            ]
            df = self._read(
                commit,
                [f for f in commit.folders if _get_write_folder(f) in to_compact],
            )
            retained = [
                folder
                for folder in commit.folders
                if _get_write_folder(folder) not in to_compact
            ]
            commit.folders = [*retained, self._write(commit, df.hint("rebalance"))]

    def _checked_schema(self, commit: _Commit, incoming: StructType) -> dict:
        incoming = incoming.toNullable()
        target = StructType.fromJson(commit.schema) if commit.schema else incoming
        if self.may_widen:
            target = StructType(
                [*target, *(c for c in incoming if c.name not in target.names)]
            )
        target_cols, incoming_cols = (
            {c.simpleString() for c in schema} for schema in (target, incoming)
        )
        if not (
            incoming_cols <= target_cols
            if self.may_widen
            else incoming_cols == target_cols
        ):
            raise ValueError(
                f"{self.path} holds {target.simpleString()}, not {incoming.simpleString()}"
            )
        return target.jsonValue()

    def _arranged(self, df: DataFrame, rebalance: bool) -> DataFrame:
        if self.partition_by and rebalance:
            df = df.hint("rebalance", *self.partition_by)
        if self.sort_by:
            df = df.sortWithinPartitions(*self.partition_by, *self.sort_by)
        return df

    def _split(
        self, folders: Sequence[str], partitions: Collection[str]
    ) -> tuple[list[str], list[str]]:
        """Split ``folders`` into paths inside and outside ``partitions``, recursing as needed."""
        matched, unmatched = [], []
        for folder in folders:
            partition_path = folder.partition("/")[2]
            if any(
                _is_within_folder(partition_path, partition) for partition in partitions
            ):
                matched.append(folder)
            elif any(
                _is_within_folder(partition, partition_path) for partition in partitions
            ):
                child_matched, child_unmatched = self._split(
                    self._children(folder), partitions
                )
                matched += child_matched
                unmatched += child_unmatched
            else:
                unmatched.append(folder)
        return matched, unmatched

    def _partitions_in(self, write_folder: str) -> list[str]:
        folders = [write_folder]
        for _ in self.partition_by:
            folders = [child for folder in folders for child in self._children(folder)]
        return [folder.partition("/")[2] for folder in folders]

    def _children(self, folder: str) -> list[str]:
        return [f"{folder}/{name}" for name in self._folder.children(folder)]

    def _latest(self) -> _Commit:
        # List the commit log only once. After that, a stream just probes for the next version.
        if not self._folder.exists(_commit_file(self._version_seen)):
            commit_files = self._folder.children("_commits")
            self._version_seen = max(
                (int(name.split(".")[0]) for name in commit_files), default=0
            )
        while self._folder.exists(_commit_file(self._version_seen + 1)):
            self._version_seen += 1
        if self._version_seen == 0:
            return _Commit()
        return _Commit(
            **json.loads(self._folder.read_text(_commit_file(self._version_seen)))
        )


def _is_within_folder(path: str, folder: str) -> bool:
    return folder == _WHOLE_TABLE or f"{path}/".startswith(f"{folder}/")


def _get_write_folder(folder: str) -> str:
    return folder.partition("/")[0]


def _commit_file(version: int) -> str:
    return f"_commits/{version}.json"
