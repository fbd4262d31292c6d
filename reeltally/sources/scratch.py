"""Scratch folders on storage shared by all executors."""

import atexit
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import SparkSession

from reeltally.sources import files

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_scoped_folders: ContextVar[list[str]] = ContextVar("scratch_folders")


def shared_folder(spark: SparkSession) -> str:
    """Return ``spark.checkpoint.dir``, falling back to the SparkContext's checkpoint directory.

    If neither is set, a local session gets a temporary folder that is deleted at process exit.
    On a cluster this raises instead, since other nodes couldn't access a driver-local folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if sc.master.split("[")[0] != "local":
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    temp_dir = tempfile.TemporaryDirectory(
        prefix="reeltally-", ignore_cleanup_errors=True
    )
    atexit.register(temp_dir.cleanup)
    sc.setCheckpointDir(temp_dir.name)
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the shared folder."""
    folder = f"{shared_folder(spark)}/reeltally-{purpose}-{uuid.uuid4().hex}"
    _scoped_folders.get([]).append(folder)
    return folder


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete this scope's scratch folders on exit, invalidating any DataFrames that read them."""
    created_folders: list[str] = []
    token = _scoped_folders.set(created_folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in created_folders:
            fs, path = files.resolve(spark, folder)
            fs.delete(path, True)
