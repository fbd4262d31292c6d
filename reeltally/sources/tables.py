"""Parquet tables with atomic, idempotent writes.

A table is an ordinary partitioned Parquet folder::

    silver/revenue/version=1/batch=000001-monday/part-00000.parquet
    silver/revenue/version=1/batch=000002-tuesday/part-00000.parquet

Each batch is written to a hidden staging folder and committed with a single rename. Its label is an
idempotency key: writing an existing label is a no-op, so interrupted jobs and replayed
micro-batches can safely rerun. Overwriting a table creates a new version, so existing DataFrames
stay valid. A table supports only one writer at a time.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from reeltally import schemas
from reeltally.operators.joins import union_by_name
from reeltally.operators.merge import apply_changes
from reeltally.sources import files

# Tables that receive updates are compacted once this many change batches have accumulated.
COMPACTION_THRESHOLD = 10

_SCHEMA_FILE = "_schema.txt"
_BOOKMARKS_FILE = "_bookmarks.json"
_LABEL = re.compile(r"[A-Za-z0-9_.-]+")
_VERSION = re.compile(r"version=(\d+)")
_BATCH = re.compile(rf"batch=(\d+)-({_LABEL.pattern})")


def new_label() -> str:
    """Generate a unique label for a write that is not a retry of an earlier one."""
    return uuid.uuid4().hex


def _batch_name(batch_number: int, label: str) -> str:
    if not _LABEL.fullmatch(label):
        raise ValueError(f"a label must match {_LABEL.pattern}, unlike {label!r}")
    return f"batch={batch_number:06d}-{label}"


class Bookmark(NamedTuple):
    """A read offset: the number of inherited and own batches consumed from a table version."""

    version: int
    inherited: int = 0
    own: int = 0


Bookmarks = Mapping[str, Bookmark]


class Increment(NamedTuple):
    """A table's rows split at a bookmark. ``old`` is None if a full read is required."""

    old: DataFrame | None
    new: DataFrame
    end: Bookmark


@dataclass(frozen=True, eq=False)
class Table:
    """An append-only table with a declared schema.

    ``inherited`` lists externally stored batches. They are read in place and, like all batches,
    must be immutable. If ``follows`` is set, a batch becomes visible only once that table has a
    batch with the same label, so a single rename commits both.

    Enable ``tidy`` for frequently overwritten tables. Of the versions written by this instance, it
    retains only the current one and, for in-flight readers, the previous one.
    """

    spark: SparkSession
    path: str
    schema: StructType
    inherited: Sequence[DataFrame] = ()
    follows: Table | None = None
    tidy: bool = False
    _written: list[str] = field(default_factory=list, init=False)

    def create(self) -> None:
        """Create the table if it doesn't exist. Raise ``ValueError`` on a schema mismatch."""
        declared_schema = self.schema.simpleString()
        schema_file = f"{self._content()}/{_SCHEMA_FILE}"
        if not files.exists(self.spark, schema_file):
            self._start_version(self.draft_folder(), 1)
        elif (
            stored_schema := files.read_text(self.spark, schema_file)
        ) != declared_schema:
            raise ValueError(
                f"{self.path} holds {stored_schema}, not {declared_schema}"
            )

    def version(self) -> int:
        """Return the current version, which starts at 1 and increments on each replace or clear."""
        matches = map(_VERSION.fullmatch, files.list_names(self.spark, self.path))
        return max((int(match[1]) for match in matches if match), default=1)

    def labels(self) -> list[str]:
        """Return the labels of the currently visible batches, oldest first."""
        if self.follows is None:
            return list(self._batches())
        committed_labels = set(self.follows.labels())
        return [label for label in self._batches() if label in committed_labels]

    def has(self, label: str | None) -> bool:
        """Return whether a write with this label has completed."""
        return label is not None and label in self._batches()

    def read(self, labels: Iterable[str] | None = None) -> DataFrame:
        """Read the inherited rows plus the batches in ``labels`` (all batches by default)."""
        own_rows = self.added(*(self.labels() if labels is None else labels))
        return union_by_name([*self._inherited(), own_rows])

    def since(self, start: Bookmark | None) -> Increment:
        """Split the table at the ``start`` bookmark into previously read rows and new rows."""
        inherited = self._inherited()
        labels = self.labels()
        end = Bookmark(self.version(), len(inherited), len(labels))
        if start is None or start.version != end.version:
            return Increment(None, self.read(labels), end)
        old_rows = union_by_name(
            [*inherited[: start.inherited], self.added(*labels[: start.own])]
        )
        new_rows = union_by_name(
            [*inherited[start.inherited :], self.added(*labels[start.own :])]
        )
        return Increment(old_rows, new_rows, end)

    def end(self) -> Bookmark:
        """Return a bookmark at the current end of the table."""
        return Bookmark(self.version(), len(self._inherited()), len(self.labels()))

    def bookmarks(self) -> dict[str, Bookmark]:
        """Return the source bookmarks saved with the latest write."""
        paths = [
            f"{batch_path}/{_BOOKMARKS_FILE}" for batch_path in self._batches().values()
        ]
        if not paths or not files.exists(self.spark, paths[-1]):
            return {}
        offsets = json.loads(files.read_text(self.spark, paths[-1]))
        return {source: Bookmark(*offset) for source, offset in offsets.items()}

    def added(self, *labels: str) -> DataFrame:
        """Read only the batches with the given labels."""
        if not labels:
            return schemas.create_empty_df(self.spark, self.schema)
        batches = self._batches()
        return self.spark.read.schema(self.schema).parquet(
            *(batches[label] for label in labels)
        )

    def read_stream(self) -> DataFrame:
        """Read appended rows as a stream. A batch is never split across micro-batches."""
        if self._inherited():
            raise ValueError(
                f"a stream would miss the rows that {self.path} inherits; append them"
            )
        reader = files.stream_reader(self.spark).schema(self.schema)
        return reader.parquet(f"{self._content()}/batch=*")

    def append(
        self,
        rows: DataFrame,
        label: str | None = None,
        bookmarks: Bookmarks | None = None,
    ) -> None:
        """Append ``rows`` and save ``bookmarks`` with them. No-op if ``label`` already exists."""
        if not self.has(label):
            self.append_draft(self.write_draft(rows, bookmarks), label or new_label())

    def write_draft(self, rows: DataFrame, bookmarks: Bookmarks | None = None) -> str:
        """Write ``rows`` to a staging folder hidden from readers and return its path."""
        staging_path = self.draft_folder()
        self._write(rows, bookmarks, staging_path)
        return staging_path

    def append_draft(self, staging_path: str, label: str) -> None:
        """Commit a fully written Parquet folder as a batch. No-op if ``label`` already exists."""
        self.create()
        batches = self._batches()
        if label not in batches:
            target_path = f"{self._content()}/{_batch_name(len(batches) + 1, label)}"
            files.publish(self.spark, staging_path, target_path)

    def replace(
        self,
        rows: DataFrame,
        label: str | None = None,
        bookmarks: Bookmarks | None = None,
        finished: Sequence[str] = (),
    ) -> None:
        """Overwrite the table with ``rows``. No-op if ``label`` already exists.

        Labels in ``finished`` are retained as empty batches so that their writes aren't repeated.
        """
        if self.has(label):
            return
        self.create()
        staging_path = self.draft_folder()
        for index, finished_label in enumerate(finished, 1):
            files.make_folder(
                self.spark, f"{staging_path}/{_batch_name(index, finished_label)}"
            )
        batch_name = _batch_name(len(finished) + 1, label or new_label())
        self._write(rows, bookmarks, f"{staging_path}/{batch_name}")
        self._start_version(staging_path, self.version() + 1)
        self._written.append(self._content())
        if self.tidy and len(self._written) > 2:
            fs, expired_path = files.resolve(self.spark, self._written.pop(0))
            fs.delete(expired_path, True)

    def clear(self) -> None:
        """Replace the table with an empty version, regardless of its previous schema."""
        self._start_version(self.draft_folder(), self.version() + 1)

    def draft_folder(self) -> str:
        """Return a unique staging path under the table root, hidden from readers."""
        return f"{self.path}/_drafts/{new_label()}"

    def _stored(self, rows: DataFrame) -> DataFrame:
        return schemas.conform_to_schema(rows, self.schema)

    def _write(self, rows: DataFrame, bookmarks: Bookmarks | None, folder: str) -> None:
        files.writer(self._stored(rows)).parquet(folder)
        if bookmarks:
            files.write_text(
                self.spark, f"{folder}/{_BOOKMARKS_FILE}", json.dumps(bookmarks)
            )

    def _start_version(self, staging_path: str, version: int) -> None:
        files.write_text(
            self.spark, f"{staging_path}/{_SCHEMA_FILE}", self.schema.simpleString()
        )
        files.publish(self.spark, staging_path, f"{self.path}/version={version}")

    def _inherited(self) -> Sequence[DataFrame]:
        return self.inherited if self.inherited and self.version() == 1 else ()

    def _content(self) -> str:
        return f"{self.path}/version={self.version()}"

    def _batches(self) -> dict[str, str]:
        version_path = self._content()
        matches = filter(
            None, map(_BATCH.fullmatch, files.list_names(self.spark, version_path))
        )
        return {
            m[2]: f"{version_path}/{m[0]}"
            for m in sorted(matches, key=lambda x: int(x[1]))
        }


class RoutedWrite:
    """Stages rows for multiple tables in one pass, then appends to the tables in the given order.

    ``rows`` has the columns of all ``tables``. Each row goes to the table keyed by its ``route``.
    """

    def __init__(
        self, rows: DataFrame, route: Column, tables: Mapping[str, Table]
    ) -> None:
        *_, last_table = tables.values()
        column_types = {
            f.name: f.dataType for table in tables.values() for f in table.schema
        }
        self._spark = last_table.spark
        self._tables = tables
        self._draft = last_table.draft_folder()
        self._layout = schemas.build_schema(**column_types, route=schemas.TEXT)
        routed = schemas.conform_to_schema(
            rows.withColumn("route", route), self._layout
        )
        files.writer(routed).partitionBy("route").parquet(self._draft)

    def read(self) -> DataFrame:
        """Read the staged rows. The result is valid only until :meth:`commit` is called."""
        return self._spark.read.schema(self._layout).parquet(self._draft)

    def commit(self, label: str) -> None:
        """Append the staged rows to each table that doesn't already have ``label``."""
        for name, table in self._tables.items():
            files.make_folder(self._spark, f"{self._draft}/route={name}")
            table.append_draft(f"{self._draft}/route={name}", label)
        fs, staging_path = files.resolve(self._spark, self._draft)
        fs.delete(staging_path, True)


@dataclass(frozen=True, eq=False)
class KeyedTable:
    """A merge-on-read table where newer rows replace all older rows with the same key (null-safe).

    An upsert appends only the changed rows. Once ``rewrite_after`` batches have accumulated, the
    next upsert compacts the table to keep reads cheap.
    """

    storage: Table
    keys: tuple[str, ...]
    rewrite_after: int = COMPACTION_THRESHOLD

    def read(self) -> DataFrame:
        """Read the current snapshot with all changes applied."""
        labels = self.storage.labels()
        changes = [self.storage.added(label) for label in labels[1:]]
        return apply_changes(self.storage.added(*labels[:1]), changes, self.keys)

    def upsert(self, rows: DataFrame, label: str | None = None) -> None:
        """Insert rows with new keys and replace rows with existing keys."""
        if len(self.storage.labels()) < self.rewrite_after:
            self.storage.append(rows, label)
        else:
            updates = schemas.conform_to_schema(rows, self.storage.schema)
            self.storage.replace(
                apply_changes(self.read(), [updates], self.keys), label
            )
