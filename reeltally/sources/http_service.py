"""Metadata service implementation that calls the live HTTP API from the executors."""

import logging
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from typing import ClassVar

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reeltally.sources import files, http_client
from reeltally.sources.scratch import new_scratch_path, shared_folder

log = logging.getLogger(__name__)

# Pickle the client module by value so that executors don't need this package installed.
cloudpickle.register_pickle_by_value(http_client)


@dataclass(frozen=True)
class HttpService:
    """Requests each title at most once per fetch, using ``connections`` parallel tasks.

    Titles are hash-partitioned and sorted, so all tasks advance through the sort order at a similar
    rate. Once a refusal or failure is recorded in the journal, no task requests a later title.
    """

    url: str
    connections: int = 4
    read_key: Callable[[], str] = http_client.key_from_environment
    send: http_client.Transport = http_client.http_get
    metered: ClassVar[bool] = True

    def answers(self, titles: DataFrame) -> DataFrame:
        spark = titles.sparkSession
        if spark.conf.get("spark.speculation", "false").lower() == "true":
            raise RuntimeError(
                "switch spark.speculation off: twin tasks would repeat requests"
            )
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(shared_folder(spark))
        # Partition by a hash: with the title itself, Spark would reuse the deduplication shuffle.
        repartitioned = titles.repartition(self.connections, F.xxhash64("title"))
        # Checkpoint to drop the shuffle dependency, so Spark retries tasks, never the whole stage.
        sorted_titles = repartitioned.sortWithinPartitions("title").checkpoint()
        fetch_partition = self.task(_create_journal_folder(spark))
        return sorted_titles.mapInArrow(
            fetch_partition, "title string, status int, body string"
        )

    def task(self, journal_uri: str | None) -> Callable:
        """Build the ``mapInArrow`` function that fetches replies for one partition of titles."""
        return partial(
            http_client.work_through,
            url=self.url,
            read_key=self.read_key,
            send=self.send,
            journal_uri=journal_uri,
        )


def _create_journal_folder(spark: SparkSession) -> str | None:
    """Create a shared journal folder and return its URI, or None if PyArrow can't open it."""
    folder = new_scratch_path(spark, "requests")
    files.make_folder(spark, folder)
    uri = files.uri_of(spark, folder)
    try:
        http_client.Journal(uri)
    except (OSError, ValueError) as exc:
        log.warning(
            "no journal (%s): a lost task leaves its titles to the next fetch", exc
        )
        return None
    return uri
