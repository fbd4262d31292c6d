"""Executor-side HTTP client for the metadata service, with at-most-once request semantics."""

import hashlib
import json
import os
from collections.abc import Callable, Iterator
from functools import partial
from http.client import HTTPException
from urllib.error import HTTPError
from urllib.parse import urlencode
from urllib.request import urlopen

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext

from reeltally.sources.service import LIMIT_PHRASES, REFUSAL_STATUSES, UNANSWERED

TIMEOUT_SECONDS = 10
API_KEY_ENV_VAR = "METADATA_SERVICE_SECRET"

# Sentinel status for a timeout or connection error. It fails the fetch.
NO_CONNECTION = 0

Reply = tuple[int, str | None]
Transport = Callable[[str, float], Reply]

_LOST_REPLY = (UNANSWERED, None)
_REPLY_ARROW_SCHEMA = pa.schema(
    [("title", pa.string()), ("status", pa.int32()), ("body", pa.string())]
)


def key_from_environment() -> str:
    """Read the API key from the executor's environment, keeping it out of query plans and logs."""
    if not os.environ.get(API_KEY_ENV_VAR):
        raise RuntimeError(f"set {API_KEY_ENV_VAR} in the environment of the executors")
    return os.environ[API_KEY_ENV_VAR]


def http_get(url: str, timeout: float) -> Reply:
    """Send a GET request and return the status and body.

    Transport errors report only the exception type, since the message may contain the API key.
    """
    try:
        try:
            response = urlopen(url, timeout=timeout)
        except HTTPError as error_response:
            response = error_response
        with response:
            return response.status, response.read().decode(errors="replace")
    except (OSError, HTTPException) as exc:
        return NO_CONNECTION, type(exc).__name__


def work_through(
    batches: Iterator[pa.RecordBatch],
    *,
    url: str,
    read_key: Callable[[], str],
    send: Transport,
    journal_uri: str | None,
) -> Iterator[pa.RecordBatch]:
    """Request titles in order, stopping once any task has ended the fetch at an earlier title."""
    journal = Journal(journal_uri) if journal_uri else InMemoryJournal()
    api_key = read_key()
    for batch in batches:
        replies = []
        for title in batch.column("title").to_pylist():
            if journal.ended_before(title):
                yield pa.RecordBatch.from_pylist(replies, _REPLY_ARROW_SCHEMA)
                return
            request_url = (
                f"{url}?{urlencode({'apikey': api_key, 't': title, 'type': 'movie'})}"
            )
            status, body = journal.once(
                title, partial(send, request_url, TIMEOUT_SECONDS)
            )
            replies.append({"title": title, "status": status, "body": body})
            if is_terminal_reply(status, body):
                journal.end_at(title)
        yield pa.RecordBatch.from_pylist(replies, _REPLY_ARROW_SCHEMA)


class Journal:
    """Records requests and replies on shared storage so that retried tasks don't resend them."""

    def __init__(self, uri: str) -> None:
        self._system, self._folder = fs.FileSystem.from_uri(
            uri.replace("s3a://", "s3://", 1)
        )
        if self._system.get_file_info(self._folder).type != fs.FileType.Directory:
            raise FileNotFoundError(uri)

    def once(self, title: str, send_request: Callable[[], Reply]) -> Reply:
        """Return the reply for ``title``, sending the request only if no earlier attempt did.

        If that attempt failed before recording its reply, the title is reported as unanswered and
        deferred to the next fetch.
        """
        entry_path = f"{self._folder}/{_entry_name(title)}"
        if self._system.get_file_info(entry_path).is_file:
            return tuple(self._read(entry_path) or _LOST_REPLY)
        self._write(entry_path, None)
        reply = send_request()
        self._write(entry_path, reply)
        return reply

    def end_at(self, title: str) -> None:
        """Write a stop marker so that all tasks skip titles that sort after ``title``."""
        self._system.create_dir(f"{self._folder}/ends")
        self._write(f"{self._folder}/ends/{_entry_name(title)}", title)

    def ended_before(self, title: str) -> bool:
        """Return whether any task has written a stop marker for an earlier title."""
        selector = fs.FileSelector(f"{self._folder}/ends", allow_not_found=True)
        stop_titles = (
            self._read(marker.path) for marker in self._system.get_file_info(selector)
        )
        return any(
            stop_title is not None and stop_title < title for stop_title in stop_titles
        )

    def _read(self, path: str) -> object:
        with self._system.open_input_stream(path) as stream:
            return _try_parse_json(stream.read())

    def _write(self, path: str, value: object) -> None:
        with self._system.open_output_stream(path) as stream:
            stream.write(json.dumps(value).encode())


class InMemoryJournal:
    """Task-local fallback used when a shared :class:`Journal` is unavailable."""

    ended = False

    def once(self, title: str, send_request: Callable[[], Reply]) -> Reply:
        """Send only on the first task attempt, since a retry can't tell what was already sent."""
        return send_request() if TaskContext.get().attemptNumber() == 0 else _LOST_REPLY

    def end_at(self, title: str) -> None:
        self.ended = True

    def ended_before(self, title: str) -> bool:
        return self.ended


def is_terminal_reply(status: int, body: str | None) -> bool:
    """Return whether this reply ends the fetch, meaning that no later reply will be stored."""
    if status == UNANSWERED:
        return False
    payload = _try_parse_json(body)
    if status in REFUSAL_STATUSES or not isinstance(payload, dict):
        return True
    error = payload.get("Error")
    if payload.get("Response") == "True" or not isinstance(error, str):
        return False
    return any(phrase in error.lower() for phrase in LIMIT_PHRASES)


def _entry_name(title: str) -> str:
    return hashlib.sha256(title.encode()).hexdigest()


def _try_parse_json(text: str | bytes) -> object:
    try:
        return json.loads(text)
    except ValueError:
        return None
