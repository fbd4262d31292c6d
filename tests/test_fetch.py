"""Tests for fetching metadata. The API key and all responses are synthetic."""

import io
import time
import uuid
from collections import Counter
from functools import partial
from pathlib import Path
from unittest import mock
from urllib.error import HTTPError, URLError
from urllib.parse import parse_qs, urlsplit

import pyarrow as pa
import pytest

from reeltally import schemas
from reeltally.plans import queries
from reeltally.plans.fetch import fetch_metadata
from reeltally.plans.replies import classify_replies
from reeltally.sources import files, http_client
from reeltally.sources.http_service import HttpService
from reeltally.sources.service import UNANSWERED, RecordedService
from tests.awkward import INVALID_BODIES, RATE_LIMIT_BODIES, NON_OBJECT_BODIES
from tests.brute_force import classify_reply
from tests.support import (
    SimulatedCrash,
    bronze_revenue,
    make_found_response,
    create_dataframe,
    report,
    collect_row_counts,
    create_session,
    run_and_open_warehouse,
    write_dataset,
)

API_KEY = "made-up-key"
TITLES = ["A & Ä", "B", "C", "D"]


@pytest.fixture
def lacking_metadata(spark, warehouse):
    revenue_rows = (report("r", "2024-01-01", title, 1) for title in TITLES * 2)
    warehouse.bronze_revenue.append(bronze_revenue(spark, *revenue_rows))
    return warehouse


def get_stored_titles(warehouse):
    return sorted(
        title for (title,) in warehouse.bronze_movies.read().select("title").collect()
    )


def wire(log_folder, rate_limited_title, url, timeout):
    """Fake the HTTP transport and log each request to a separate file."""
    query = parse_qs(urlsplit(url).query)
    assert (query["apikey"], query["type"], timeout) == ([API_KEY], ["movie"], 10)
    (title,) = query["t"]
    Path(log_folder, uuid.uuid4().hex).write_text(title, encoding="utf-8")
    return (
        (429, "Slow down.")
        if title == rate_limited_title
        else (200, make_found_response(f"id of {title}"))
    )


def make_http_service(log_folder, rate_limited_title=None, connections=2):
    transport = partial(wire, log_folder, rate_limited_title)
    return HttpService(
        "https://metadata.invalid/", connections, partial(str, API_KEY), transport
    )


@pytest.fixture
def requests(tmp_path_factory):
    return tmp_path_factory.mktemp("requests")


def read_logged_requests(log_folder):
    return sorted(path.read_text(encoding="utf-8") for path in log_folder.iterdir())


def test_spark_and_http_client_classify_responses_consistently(spark):
    bodies = [
        make_found_response("tt1"),
        make_found_response("tt1", Error="limit"),
        *INVALID_BODIES,
        *RATE_LIMIT_BODIES,
        *NON_OBJECT_BODIES,
    ]
    responses = [
        (status, body) for status in (200, 401, 403, 404, 429, 500) for body in bodies
    ]
    responses_df = create_dataframe(
        spark, responses, "status int, body string"
    ).selectExpr("*", "body AS text")
    outcome_by_verdict = {
        "insert": "accepted",
        "skip": "skipped",
        "stop": "stopped",
        "fail": "failed",
    }
    for status, body, verdict in collect_row_counts(
        classify_replies(responses_df), "status", "text", "verdict"
    ):
        assert outcome_by_verdict[verdict] == classify_reply(status, body)
        assert http_client.is_terminal_reply(status, body) == (
            verdict in ("stop", "fail")
        )


@pytest.mark.parametrize(
    ("reply", "outcome"),
    [((200, RATE_LIMIT_BODIES[0]), "stopped"), ((502, "<html>"), "failed")],
)
def test_stores_only_results_before_terminal_response(
    spark, lacking_metadata, reply, outcome
):
    responses = [
        (TITLES[0], 1, 500, make_found_response("tt1")),
        ("C", 1, *reply),
        ("D", 1, 200, make_found_response("tt4")),
    ]
    service = RecordedService(
        create_dataframe(spark, responses, schemas.SERVICE_REPLIES)
    )
    result = fetch_metadata(lacking_metadata, service)
    assert (result.outcome, result.inserted, result.skipped, result.end_title) == (
        outcome,
        1,
        1,
        "C",
    )
    assert get_stored_titles(lacking_metadata) == TITLES[:1]


def test_http_fetch_stops_at_rate_limit_and_resumes_from_same_title(
    lacking_metadata, requests
):
    result = fetch_metadata(
        lacking_metadata, make_http_service(requests, "C", connections=1)
    )
    assert (result.outcome, result.end_status, read_logged_requests(requests)) == (
        "stopped",
        429,
        TITLES[:3],
    )

    assert (
        fetch_metadata(lacking_metadata, make_http_service(requests)).outcome
        == "completed"
    )
    assert read_logged_requests(requests) == sorted([*TITLES, "C"])
    assert get_stored_titles(lacking_metadata) == TITLES


def wire_that_times_out(log_folder, slow_title, url, timeout):
    status, body = wire(log_folder, slow_title, url, timeout)
    time.sleep(0.02 if status == 200 else 1)
    return (
        (status, body) if status == 200 else (http_client.NO_CONNECTION, "TimeoutError")
    )


def test_successful_requests_are_not_repeated_after_timeout(spark, warehouse, requests):
    titles = [f"Title {number:03}" for number in range(200)]
    revenue_rows = (report("r", "2024-01-01", title, 1) for title in titles)
    warehouse.bronze_revenue.append(bronze_revenue(spark, *revenue_rows))
    transport = partial(wire_that_times_out, requests, titles[5])
    failing_service = HttpService(
        "https://metadata.invalid/", 4, partial(str, API_KEY), transport
    )
    result = fetch_metadata(warehouse, failing_service)
    assert (result.outcome, result.inserted, result.unreached) == ("failed", 5, 194)

    assert (
        fetch_metadata(warehouse, make_http_service(requests, connections=4)).outcome
        == "completed"
    )
    assert read_logged_requests(requests) == sorted([*titles, titles[5]])
    assert get_stored_titles(warehouse) == titles


def test_rate_limit_in_one_task_stops_other_tasks_at_same_title(requests, tmp_path):
    task = make_http_service(requests, "B").task(tmp_path.as_uri())
    for partition_titles in (["B", "E"], ["A", "C", "D"]):
        list(task([pa.record_batch({"title": partition_titles})]))
    assert read_logged_requests(requests) == ["A", "B"]


def test_fetch_with_lost_responses_is_incomplete(spark, lacking_metadata):
    service = RecordedService(
        create_dataframe(spark, [("B", 1, UNANSWERED, "")], schemas.SERVICE_REPLIES)
    )
    result = fetch_metadata(lacking_metadata, service)
    assert (result.outcome, result.skipped, result.unanswered) == ("incomplete", 3, 1)


def test_fetch_report_includes_counts_and_service_error_per_run(spark, tmp_path):
    responses_per_run = [
        (403, "No key."),
        (200, RATE_LIMIT_BODIES[0]),
        (502, "<html>"),
        (200, make_found_response("tt3")),
    ]
    response_rows = [
        ("C", run_no, *response)
        for run_no, response in enumerate(responses_per_run, start=1)
    ]
    folder = write_dataset(
        tmp_path,
        bronze_revenue=[report("r", "2024-01-01", title, 1) for title in TITLES],
        service_replies=[("B", 1, 200, make_found_response("tt2")), *response_rows],
    )
    assert sorted(queries.metadata_fetch_report(spark, folder).collect()) == [
        (1, 4, 1, 1, 1, "refused", "C", 403, "No key."),
        (2, 3, 0, 1, 1, "limit_reached", "C", 200, RATE_LIMIT_BODIES[0]),
        (3, 3, 0, 1, 1, "failed", "C", 502, "<html>"),
        (4, 3, 1, 2, 0, "completed", None, None, None),
    ]


def test_body_must_be_single_json_object_regardless_of_session_conf(spark):
    strict_session = create_session(
        spark, {"spark.sql.variant.allowDuplicateKeys": "false"}
    )
    malformed_bodies = [
        make_found_response("tt1") + suffix
        for suffix in (',"x":1', "}]<html>", "]", ',"x"]', ",{}", ',"')
    ]
    duplicate_key_body = '{"Response":"True","imdbID":"tt1","imdbID":"tt2"} '
    responses = [(200, body) for body in [*malformed_bodies, duplicate_key_body]]
    responses_df = create_dataframe(
        strict_session, responses, "status int, body string"
    )
    verdict_counts = collect_row_counts(
        classify_replies(responses_df), "verdict", "imdb_id"
    )
    assert verdict_counts == {
        ("fail", None): len(malformed_bodies),
        ("insert", "tt2"): 1,
    }


def test_accepted_log_entries_are_written_to_bronze(spark, tmp_path):
    responses = [
        ("A", 200, make_found_response("tt1", Year="2020")),
        ("B", 429, ""),
        ("C", 200, make_found_response("tt3")),
    ]
    log_rows = [
        (call_no, 1, None, *response) for call_no, response in enumerate(responses)
    ]
    folder = write_dataset(tmp_path / "data", reply_log=log_rows)
    warehouse = run_and_open_warehouse(
        queries.reply_log_accept, spark, folder, tmp_path
    )
    stored_df = warehouse.bronze_movies.read().selectExpr(
        "title", "imdb_id", "response:Year::string"
    )
    assert collect_row_counts(stored_df) == {("A", "tt1", "2020"): 1}


def test_recomputed_tasks_do_not_resend_requests(spark, requests):
    titles_df = create_dataframe(spark, [(title,) for title in TITLES], "title string")
    responses_df = make_http_service(requests).answers(titles_df)
    expected = Counter(
        (title, 200, make_found_response(f"id of {title}")) for title in TITLES
    )
    assert (
        collect_row_counts(responses_df)
        == collect_row_counts(responses_df.select("*"))
        == expected
    )
    assert read_logged_requests(requests) == TITLES


def test_all_connections_are_used(spark, requests):
    titles_df = spark.range(200).selectExpr("string(id % 100) AS title").distinct()
    responses_df = make_http_service(requests, connections=8).answers(titles_df)
    assert len(collect_row_counts(responses_df.selectExpr("spark_partition_id()"))) == 8


def test_request_from_crashed_task_is_deferred_to_next_fetch(tmp_path):
    journal = http_client.Journal(tmp_path.as_uri())
    request = mock.Mock(side_effect=SimulatedCrash)
    with pytest.raises(SimulatedCrash):
        journal.once("A", request)
    assert journal.once("A", request) == (UNANSWERED, None)
    request.assert_called_once()


def test_fetch_succeeds_when_journal_storage_is_unavailable(lacking_metadata, requests):
    with mock.patch.object(files, "uri_of", return_value="unknown://folder"):
        assert fetch_metadata(
            lacking_metadata, make_http_service(requests)
        ).inserted == len(TITLES)
    assert read_logged_requests(requests) == TITLES


def test_retried_task_sends_no_requests_without_persistent_journal():
    request = mock.Mock()
    with mock.patch.object(http_client, "TaskContext") as task_context:
        task_context.get().attemptNumber.return_value = 1
        assert http_client.InMemoryJournal().once("A", request) == (UNANSWERED, None)
    request.assert_not_called()


@pytest.mark.parametrize(
    ("failure", "reply"),
    [
        (HTTPError("", 429, "", None, io.BytesIO(b"Slow down.")), (429, "Slow down.")),
        (URLError(f"no route for {API_KEY}"), (http_client.NO_CONNECTION, "URLError")),
        (TimeoutError(), (http_client.NO_CONNECTION, "TimeoutError")),
    ],
)
def test_http_errors_become_responses_without_leaking_api_key(failure, reply):
    with mock.patch.object(http_client, "urlopen", side_effect=failure):
        assert (
            http_client.http_get(f"https://metadata.invalid/?apikey={API_KEY}", 10)
            == reply
        )


def test_api_key_is_read_from_environment(monkeypatch):
    monkeypatch.delenv(http_client.API_KEY_ENV_VAR, raising=False)
    with pytest.raises(RuntimeError, match=http_client.API_KEY_ENV_VAR):
        http_client.key_from_environment()
    monkeypatch.setenv(http_client.API_KEY_ENV_VAR, API_KEY)
    assert http_client.key_from_environment() == API_KEY
