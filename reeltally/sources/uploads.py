"""The upload folder: revenue CSV files, their versions and their records."""

import re
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import BinaryType, StructType, TimestampType

from reeltally import schemas
from reeltally.operators.joins import union_by_name
from reeltally.operators.reuse import materialize
from reeltally.schemas import INT, LONG, TEXT, build_schema
from reeltally.sources import files
from reeltally.sources.large_csv import assemble_records

VERSIONS = build_schema(file_name=TEXT, etag=TEXT, size_and_time=TEXT)
PART_FOLDERS = build_schema(file_name=TEXT, part=INT)

# RFC 4180 quoting: a quote inside a quoted field is escaped by doubling it.
QUOTING = {"quote": '"', "escape": '"'}

# Maximum number of file names in a single scan's filter.
MAX_FILES_PER_SCAN = 5_000

# Number of bytes that Spark's CSV reader inspects to detect the line separator.
_HEAD_BYTES = 1024**2

_RECORD_SCHEMA = build_schema(schemas.CSV_FIELDS, surplus=TEXT)
_LINE_SCHEMA = build_schema(value=TEXT)
_BINARY_FILE_SCHEMA = build_schema(
    path=TEXT, modificationTime=TimestampType(), length=LONG, content=BinaryType()
)


@dataclass(frozen=True, eq=False)
class UploadFolder:
    """A folder tree of CSV files with one header record and six positional fields.

    ``manifest`` is an optional listing from the storage system (``file_name``, ``etag``). Without
    it, etags are computed from file contents. ``date_formats`` lists the Spark date patterns used
    in the files in addition to year-month-day.

    File names are paths relative to the folder. With ``in_parts``, each file is instead stored in
    Spark's partition layout, ``file_name=<name>/part=<number>/``, with a header in every part.

    Spark's CSV reader can't split files in multiline mode, so files larger than ``split_above``
    bytes are read as lines in parallel and reassembled into records. If fields never contain line
    breaks, disable ``quoted_line_breaks`` to avoid that shuffle.
    """

    spark: SparkSession
    path: str
    manifest: DataFrame | None = None
    in_parts: bool = False
    date_formats: Sequence[str] = ()
    quoted_line_breaks: bool = True
    split_above: int = 1024**3

    def versions(
        self, history: DataFrame, names: Sequence[str] | None = None
    ) -> DataFrame:
        """Return ``file_name``, ``etag`` and ``size_and_time`` for all files, or just ``names``.

        Without a manifest, the etag is a checksum of the lines, so re-uploading identical content
        creates no new version. Files whose size and modification time match ``history`` aren't read.
        """
        file_filter = F.lit(True) if names is None else file_name_in(names)
        if self.manifest is not None:
            listing = self.manifest.filter(file_filter)
            return listing.selectExpr(
                "file_name", "etag", "string(NULL) AS size_and_time"
            )
        if files.get_size_bytes(self.spark, self.path) == 0:
            return schemas.create_empty_df(self.spark, VERSIONS)
        stats_expr = "concat(sum(length), '@', unix_millis(max(modificationTime))) AS size_and_time"
        stats = (
            self._listing()
            .filter(file_filter)
            .groupBy("file_name")
            .agg(F.expr(stats_expr))
        )
        etags = history.groupBy("file_name", "size_and_time").agg(
            F.expr("max(etag) AS etag")
        )
        listing = stats.join(etags, ["file_name", "size_and_time"], "left").select(
            VERSIONS.names
        )
        unmatched = collect_file_names(listing.filter("etag IS NULL"))
        if not unmatched:
            return listing
        checksums = union_by_name(
            map(self._checksums, chunk_names(unmatched, MAX_FILES_PER_SCAN))
        )
        return listing.join(checksums, "file_name", "left").selectExpr(
            "file_name", "coalesce(etag, sum) AS etag", "size_and_time"
        )

    def records(
        self, names: Sequence[str], paths: Sequence[str] | None = None
    ) -> DataFrame:
        """Read the named files as records of string fields with a ``source_file`` column.

        ``surplus`` holds the seventh field, if present. ``paths`` optionally restricts the read to
        specific paths returned by :meth:`arrivals`.
        """
        file_filter = file_name_in(names) & (
            F.lit(True) if paths is None else _file_path_in(paths)
        )
        line_seps = self._line_ends_of_large_files(file_filter)
        options = {"header": True, "multiLine": self.quoted_line_breaks, **QUOTING}
        csv_rows = self._scan(
            self.spark.read.format("csv").options(**options), _RECORD_SCHEMA
        )
        dfs = [
            csv_rows.filter(file_filter & ~_file_path_in(line_seps)).select(
                *_RECORD_SCHEMA.names, "file_name"
            )
        ]
        for line_sep in set(line_seps.values()):
            path_filter = _file_path_in(
                path for path in line_seps if line_seps[path] == line_sep
            )
            fields = F.from_csv("text", F.lit(_RECORD_SCHEMA.simpleString()), QUOTING)
            parsed = assemble_records(self._lines(path_filter, line_sep)).withColumn(
                "fields", fields
            )
            dfs.append(parsed.select("fields.*", "file_name"))
        return union_by_name(dfs).withColumnRenamed("file_name", "source_file")

    def arrivals(self, files_per_batch: int) -> DataFrame:
        """Stream the ``path`` and ``file_name`` of each file or part as it arrives."""
        reader = files.stream_reader(self.spark).option(
            "maxFilesPerTrigger", files_per_batch
        )
        listing = self._scan(reader.format("binaryFile"), _BINARY_FILE_SCHEMA)
        return listing.selectExpr("_metadata.file_path AS path", "file_name")

    def _checksums(self, names: Sequence[str]) -> DataFrame:
        """Checksum each file from its lines and line numbers, regardless of how Spark splits it."""
        block_keys = ["path", "block"]
        lines = self._lines(file_name_in(names)).withColumn(
            "place", F.monotonically_increasing_id()
        )
        hashed = materialize(lines.withColumn("text", F.xxhash64("text")))
        blocks = hashed.groupBy("file_name", *block_keys)
        blocks = blocks.agg(F.expr("count(*) AS lines"), F.expr("max(place) AS last"))
        end_line = F.sum("lines").over(
            Window.partitionBy("file_name").orderBy(*block_keys)
        )
        offsets = materialize(
            blocks.select(*block_keys, (end_line - F.col("last")).alias("shift"))
        )
        hash_sum_expr = "sum(CAST(xxhash64(text, place + shift) AS DECIMAL(28)))"
        lines_by_file = hashed.join(offsets, block_keys).groupBy("file_name")
        return lines_by_file.agg(
            F.expr(f"concat(count(*), ':', {hash_sum_expr}) AS sum")
        )

    def _line_ends_of_large_files(self, file_filter: Column) -> dict[str, str]:
        """Map the path of each file that must be read as lines to its first line's separator."""
        if (
            not self.quoted_line_breaks
            or files.get_size_bytes(self.spark, self.path) <= self.split_above
        ):
            return {}
        large_files = self._listing().filter(
            file_filter & (F.col("length") > self.split_above)
        )
        line_seps = {}
        for uri, path in large_files.select("_metadata.file_path", "path").collect():
            head = files.read_head(self.spark, path, _HEAD_BYTES)
            line_seps[uri] = "\r" if re.match(rb"[^\r\n]*\r(?!\n)", head) else "\n"
        return line_seps

    def _lines(self, file_filter: Column, line_sep: str | None = None) -> DataFrame:
        """Read lines split on LF or ``line_sep``, or on any standard line ending by default."""
        options = {"lineSep": line_sep} if line_sep else {}
        lines = self._scan(
            self.spark.read.format("text").options(**options), _LINE_SCHEMA
        )
        return lines.filter(file_filter).selectExpr(
            "file_name",
            "_metadata.file_path AS path",
            "_metadata.file_block_start AS block",
            (
                r"explode(split(value, '\n')) AS text"
                if line_sep == "\r"
                else "value AS text"
            ),
        )

    def _listing(self) -> DataFrame:
        return self._scan(self.spark.read.format("binaryFile"), _BINARY_FILE_SCHEMA)

    def _scan(
        self, reader: DataFrameReader | DataStreamReader, schema: StructType
    ) -> DataFrame:
        """Read all files and add ``file_name``. Filters on that column let Spark prune files."""
        if self.in_parts:
            return reader.schema(build_schema(schema, PART_FOLDERS)).load(self.path)
        start = len(files.uri_of(self.spark, self.path).rstrip("/")) + 2
        rel_path = f"substring(_metadata.file_path, {start})"
        name_expr = f"if(contains({rel_path}, '%'), url_decode(replace({rel_path}, '+', '%2B')), {rel_path})"
        rows = reader.schema(schema).load(self.path, recursiveFileLookup=True)
        return rows.withColumn("file_name", F.expr(name_expr))


def collect_file_names(listing: DataFrame) -> list[str]:
    """Collect the sorted file names to the driver.

    The result is no larger than the file index that Spark already holds in memory.
    """
    return sorted(name for (name,) in listing.select("file_name").collect())


def file_name_in(names: Sequence[str]) -> Column:
    """Build a predicate that matches rows whose ``file_name`` is in ``names``."""
    return F.col("file_name").isin(list(names))


def chunk_names(names: Sequence[str], size: int) -> Iterator[Sequence[str]]:
    """Split ``names`` into chunks of at most ``size`` items."""
    return (names[start : start + size] for start in range(0, len(names), size))


def _file_path_in(paths: Iterable[str]) -> Column:
    return F.col("_metadata.file_path").isin(list(paths))
