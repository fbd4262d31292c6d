"""File utilities built on the Hadoop FileSystem API, so they support any URI Spark can read."""

from functools import lru_cache

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.streaming import DataStreamReader

_SMALL_LISTING_THRESHOLD = 4

# Unlike Snappy, zstd also compresses random IDs and strings too varied for dictionary encoding.
_PARQUET_CODEC = {
    "parquet.compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
}


@lru_cache(maxsize=8)
def _get_hadoop_handles(spark: SparkSession):
    """Return Hadoop's ``Path`` class and the session's Hadoop conf, which are costly to look up."""
    return (
        spark._jvm.org.apache.hadoop.fs.Path,
        spark._jsparkSession.sessionState().newHadoopConf(),
    )


def resolve(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``path``."""
    path_class, hadoop_conf = _get_hadoop_handles(spark)
    hadoop_path = path_class(path)
    return hadoop_path.getFileSystem(hadoop_conf), hadoop_path


def uri_of(spark: SparkSession, path: str) -> str:
    """Return ``path`` as an absolute, escaped URI matching Spark's ``_metadata.file_path``."""
    fs, hadoop_path = resolve(spark, path)
    _, qualified_path = resolve(spark, fs.makeQualified(hadoop_path).toString())
    return qualified_path.toUri().toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = resolve(spark, path)
    return fs.exists(hadoop_path)


def get_size_bytes(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a folder."""
    fs, hadoop_path = resolve(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names directly inside ``folder``, or an empty list if it doesn't exist."""
    fs, hadoop_path = resolve(spark, folder)
    statuses = fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else []
    if len(statuses) <= _SMALL_LISTING_THRESHOLD:
        return sorted(
            statuses[index].getPath().getName() for index in range(len(statuses))
        )
    # Fetch all paths as one "{path,path}" string, since a Py4J call costs more than listing a file.
    apache = spark._jvm.org.apache
    paths = apache.commons.lang3.ArrayUtils.toString(
        apache.hadoop.fs.FileUtil.stat2Paths(statuses)
    )
    parent = statuses[0].getPath().getParent().toString().rstrip("/")
    return sorted(f",{paths[1:-1]}".split(f",{parent}/")[1:])


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create ``folder`` and its parents if they don't exist."""
    fs, hadoop_path = resolve(spark, folder)
    fs.mkdirs(hadoop_path)


def writer(rows: DataFrame) -> DataFrameWriter:
    """Return a writer that omits the ``_SUCCESS`` marker, for output never read while incomplete.

    Parquet is compressed with Zstandard unless the session configures a codec.
    """
    base_writer = rows.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
    )
    session_codec = rows.sparkSession.conf.get(
        "spark.sql.parquet.compression.codec", None
    )
    return base_writer if session_codec else base_writer.options(**_PARQUET_CODEC)


def stream_reader(spark: SparkSession) -> DataStreamReader:
    """Return a stream reader that includes files over a week old, which Spark skips by default."""
    return spark.readStream.option("maxFileAge", "36500d")


def publish(spark: SparkSession, staging_path: str, target: str) -> None:
    """Rename a fully written file or folder to ``target``, which must not already exist."""
    fs, hadoop_path = resolve(spark, target)
    if fs.exists(hadoop_path):
        raise FileExistsError(target)
    fs.mkdirs(hadoop_path.getParent())
    if not fs.rename(resolve(spark, staging_path)[1], hadoop_path):
        raise OSError(f"could not rename {staging_path} to {target}")


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 file, failing if it already exists."""
    fs, hadoop_path = resolve(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file."""
    return read_head(spark, path, 1024**2).decode()


def read_head(spark: SparkSession, path: str, size: int) -> bytes:
    """Read up to ``size`` bytes from the start of a file."""
    fs, hadoop_path = resolve(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readNBytes(size))
    finally:
        stream.close()
