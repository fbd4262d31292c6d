"""The metadata service interface and an implementation that replays recorded replies."""

from dataclasses import dataclass
from typing import ClassVar, Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reeltally.operators.merge import greatest_per_key

# The service signals that it will reject further requests with one of these HTTP statuses, or with
# one of these phrases (case-insensitive) in the Error field of the response body.
REFUSAL_STATUSES = (401, 403, 429)
LIMIT_PHRASES = ("limit", "too many requests")

# Sentinel status for a title whose reply is unknown because its task was lost.
UNANSWERED = -1


class MetadataService(Protocol):
    """Interface for fetching metadata. Each request to a ``metered`` service consumes quota."""

    metered: ClassVar[bool]

    def answers(self, titles: DataFrame) -> DataFrame:
        """Return ``title``, ``status`` and ``body`` for a DataFrame of distinct titles.

        A null status means that the service has no data for the title. Titles that sort after a
        refused or failed request may be omitted.
        """


@dataclass(frozen=True, eq=False)
class RecordedService:
    """Replays a table of recorded replies, each effective from fetch run ``from_run`` onward."""

    replies: DataFrame
    run_no: int = 1
    metered: ClassVar[bool] = False

    def current(self) -> DataFrame:
        """Return the latest ``status`` and ``body`` for each ``title`` as of this run."""
        eligible = self.replies.filter(F.col("from_run") <= self.run_no)
        return greatest_per_key(
            eligible, ["title"], ["from_run", "status", "body"]
        ).drop("from_run")

    def answers(self, titles: DataFrame) -> DataFrame:
        return titles.join(self.current(), "title", "left")
