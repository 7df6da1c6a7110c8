"""Versioned tables updated with the write-audit-publish pattern.

Spark's overwrite mode deletes the old files before the new ones exist, so a failed job loses both.
Here each write goes to a new folder and becomes visible only once the next commit marker lists it:

    staging/write=00000001-5be1c0de/
    staging/write=00000002-0ddba115/          (incomplete write, never read)
    staging/write=00000002-f005ba11/
    staging/_published/00000001
    staging/_published/00000002               (lists the first and third folders)

The latest marker is found by binary search, which avoids listing the table's history. Files are
never overwritten or deleted, so a job can replace a table it is reading. Each table supports only
one writer at a time.
"""

import json
import logging
import uuid
from bisect import bisect_left
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import cached_property, reduce
from itertools import groupby

from pyspark.sql import DataFrame, SparkSession

from shelfmart.schemas import Columns
from shelfmart.sources.folders import Folder
from shelfmart.sources.formats import PARQUET, FileFormat

# Validates the written rows before they are published, and raises to abort the commit.
Audit = Callable[[DataFrame], None]

# Named high-water marks that are committed with a write and never decrease.
Marks = Mapping[str, int]

_log = logging.getLogger(__name__)


def _marker_path(version: int) -> str:
    return f"_published/{version:08d}"


@dataclass(frozen=True)
class _Version:
    """Contents of a commit marker: the linked base files, if any, and the subsequent writes."""

    number: int = 0
    link: str | None = None
    writes: Sequence[str] = ()
    marks: Marks = field(default_factory=dict)


@dataclass
class Table:
    """A dataset with atomic writes.

    Declared columns missing from the input or from older files are filled with nulls. Write
    methods that return a DataFrame return the written rows, read back from storage.
    """

    spark: SparkSession
    path: str
    columns: Columns | None = None
    file_format: FileFormat = PARQUET
    partition_by: Sequence[str] = ()
    # Whether to shuffle by partition columns first. Otherwise each task writes a file per partition.
    gather_partitions: bool = True

    def exists(self) -> bool:
        """Return whether any version has been published."""
        return self._folder.has(_marker_path(1))

    def read(self) -> DataFrame:
        """Read the current rows. A table with declared columns is empty before its first write."""
        return self._load(self.locations(), self.columns)

    def read_newest(self) -> DataFrame:
        """Read the latest non-empty write and any linked files, which may have grown.

        These rows contain the maximum of any column that increases with each write.
        """
        current = self._current()
        write_paths = (
            self._location(write_dir) for write_dir in reversed(current.writes)
        )
        non_empty = (
            path
            for path in write_paths
            if not self._load([path], self.columns).isEmpty()
        )
        latest_path = next(non_empty, None)
        return self._load(
            [path for path in (current.link, latest_path) if path], self.columns
        )

    def marks(self) -> Marks:
        """Return the current high-water marks."""
        return self._current().marks

    def locations(self) -> list[str]:
        """Return the current version's data folders, oldest first."""
        if self.partition_by:
            return sorted(self.partitions().values())
        current = self._current()
        return [
            path
            for path in (current.link, *map(self._location, current.writes))
            if path
        ]

    def partitions(self) -> dict[tuple[str, ...], str]:
        """Map each partition's values, as strings, to its current data folder."""
        return {
            tuple(
                level.partition("=")[2] for level in path.split("/")[1:]
            ): self._location(path)
            for write_dir in self._current().writes
            for path in self._folder.glob(write_dir + "/*=*" * len(self.partition_by))
        }

    def superseded(self) -> list[str]:
        """Return the folders older than the last full overwrite, for a retention job to delete.

        They should be retained for as long as a running job may still read them.
        """
        oldest_write = min(self._current().writes, default="")
        return [
            self._location(name)
            for name in self._folder.glob("write=*")
            if name < oldest_write
        ]

    def replace(
        self, df: DataFrame, audit: Audit | None = None, **marks: int
    ) -> DataFrame:
        """Overwrite the entire table with `df`."""
        current = self._current()
        write_dir, written_df = self._write(current, df, audit)
        self._publish(current, None, [write_dir], marks)
        return written_df

    def start_from(self, path: str) -> None:
        """Initialize the table by linking to the files at `path`, unless it already exists.

        The files are never copied or modified, and must stay in place until the table is replaced
        or compacted.
        """
        self._require_no_partitions()
        if not self.exists():
            self._publish(_Version(), Folder(self.spark, path).uri(), [], {})

    def append(self, df: DataFrame, audit: Audit | None = None) -> DataFrame:
        """Append `df` to an unpartitioned table."""
        self._require_no_partitions()
        return self._add(df, audit)

    def append_once(self, df: DataFrame, batch_label: str) -> None:
        """Append idempotently, skipping replays. The label is `<stream>-<increasing batch ID>`."""
        self._require_no_partitions()
        stream_id, batch_id = batch_label.rsplit("-", 1)
        if int(batch_id) > self.marks().get(stream_id, -1):
            self._add(df, None, marks={stream_id: int(batch_id)})

    def replace_partitions(
        self,
        df: DataFrame,
        partitions: Iterable[Sequence[int]],
        audit: Audit | None = None,
    ) -> DataFrame:
        """Overwrite the given partitions with `df`, leaving the others unchanged."""
        return self._add(df, audit, partitions)

    def mark(self, **marks: int) -> None:
        """Advance high-water marks without changing any data."""
        current = self._current()
        self._publish(current, current.link, current.writes, marks)

    def compact(self) -> None:
        """Compact many small writes into a single write of well-sized files."""
        df = self.read()
        self.replace(df if self.partition_by else df.hint("rebalance"))

    @cached_property
    def _folder(self) -> Folder:
        return Folder(self.spark, self.path)

    def _require_no_partitions(self) -> None:
        if self.partition_by:
            raise ValueError(f"{self.path} is partitioned: replace partitions instead.")

    def _location(self, name: str) -> str:
        return f"{self._folder.path}/{name}"

    def _current(self) -> _Version:
        def is_unpublished(version: int) -> bool:
            return not self._folder.has(_marker_path(version))

        upper_bound = 1
        while not is_unpublished(upper_bound):
            upper_bound *= 2
        latest = (
            bisect_left(
                range(upper_bound), True, upper_bound // 2 + 1, key=is_unpublished
            )
            - 1
        )
        manifest = (
            json.loads(self._folder.read_text(_marker_path(latest))) if latest else {}
        )
        return _Version(latest, **manifest)

    def _publish(
        self, parent: _Version, link: str | None, writes: Sequence[str], marks: Marks
    ) -> None:
        updated = {
            name: max(value, parent.marks.get(name, value))
            for name, value in marks.items()
        }
        manifest = {
            "link": link,
            "writes": writes,
            "marks": {**parent.marks, **updated},
        }
        self._folder.make_marker(_marker_path(parent.number + 1), json.dumps(manifest))
        _log.info("Published version %d of %s", parent.number + 1, self.path)

    def _add(
        self,
        df: DataFrame,
        audit: Audit | None,
        partitions: Iterable[Sequence[int]] = (),
        marks: Marks | None = None,
    ) -> DataFrame:
        current = self._current()
        write_dir, written_df = self._write(current, df, audit, partitions)
        self._publish(current, current.link, [*current.writes, write_dir], marks or {})
        return written_df

    def _write(
        self,
        parent: _Version,
        df: DataFrame,
        audit: Audit | None,
        partitions: Iterable[Sequence[int]] = (),
    ) -> tuple[str, DataFrame]:
        write_dir = f"write={parent.number + 1:08d}-{uuid.uuid4().hex[:8]}"
        location = self._location(write_dir)

        columns = self.columns or dict(df.dtypes)
        df = _align_to_schema(df, columns)
        if self.partition_by and self.gather_partitions:
            df = df.hint("rebalance", *self.partition_by)
        self.file_format.write(df, location, self.partition_by)
        # An empty partition still needs a folder so that it supersedes the previous version.
        for values in partitions:
            levels = [
                f"{name}={value}" for name, value in zip(self.partition_by, values)
            ]
            self._folder.make_folder("/".join([write_dir, *levels]))

        written_df = self._load([location], columns)
        if audit:
            audit(written_df)
        return write_dir, written_df

    def _load(self, locations: list[str], columns: Columns | None) -> DataFrame:
        if not locations:
            if not columns:
                raise FileNotFoundError(f"Nothing was published at {self.path}.")
            return _align_to_schema(self.spark.range(0).drop("id").limit(0), columns)
        if self.partition_by:
            df = self.file_format.read(
                self.spark, locations, columns, basePath=self.path
            )
            return df.select(*columns) if columns else df.drop("write")
        # Read linked files separately from the table's own, because they may be partitioned.
        groups = groupby(
            locations, lambda path: path.startswith(f"{self._folder.path}/")
        )
        dfs = [
            self.file_format.read(self.spark, list(paths), columns)
            for _, paths in groups
        ]
        return reduce(
            lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs
        )


def _align_to_schema(df: DataFrame, columns: Columns) -> DataFrame:
    quoted = {name: f"`{name}`" for name in df.columns}
    return df.selectExpr(
        *[
            f"CAST({quoted.get(name, 'NULL')} AS {dtype}) `{name}`"
            for name, dtype in columns.items()
        ]
    )
