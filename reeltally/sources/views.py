"""Named queries that reflect the current state of their source tables."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame


@dataclass(frozen=True)
class View:
    """A non-materialized view over stored tables.

    A DataFrame is bound to the files it was created from. A view is defined once, and each read
    reflects all builds and resets so far, including those made by other applications.
    """

    name: str
    read: Callable[[], DataFrame]

    def register(self) -> DataFrame:
        """Register the current snapshot as a temporary view under ``name`` and return it."""
        snapshot = self.read()
        snapshot.createOrReplaceTempView(self.name)
        return snapshot
