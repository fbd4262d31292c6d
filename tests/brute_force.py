"""Brute-force reference implementations for logic that has no SQL definition."""

import json
from collections import Counter
from dataclasses import dataclass, field


def edit_distance(source: str, target: str) -> int:
    row = list(range(len(target) + 1))
    for i, source_char in enumerate(source, start=1):
        prev_row, row = row, [i]
        for j, target_char in enumerate(target, start=1):
            row.append(
                min(
                    prev_row[j] + 1,
                    row[-1] + 1,
                    prev_row[j - 1] + (source_char != target_char),
                )
            )
    return row[-1]


def find_near_pairs(probes, targets, max_distance: int) -> list[tuple[str, str, int]]:
    """Return (probe, target, distance) for every pair within ``max_distance`` edits.

    The character-set prefilter is safe because an edit introduces at most one new character.
    """
    candidates = (
        (probe, target, edit_distance(probe, target))
        for probe in probes
        for target in targets
        if abs(len(probe) - len(target)) <= max_distance
        and len(set(probe) - set(target)) <= max_distance
    )
    return [pair for pair in candidates if pair[2] <= max_distance]


def normalize_title(title: str) -> str:
    return title.strip(" ").upper()


def parse_json_object(body: str) -> dict | None:
    try:
        payload = json.loads(body)
    except ValueError:
        return None
    return payload if isinstance(payload, dict) else None


def classify_reply(status: int, body: str) -> str:
    payload = parse_json_object(body)
    if status in (401, 403, 429):
        return "stopped"
    if payload is None:
        return "failed"
    if payload.get("Response") == "True":
        return "accepted"
    error = payload["Error"].lower() if isinstance(payload.get("Error"), str) else ""
    return "stopped" if "limit" in error or "too many requests" in error else "skipped"


def _rating_sources(payload: dict) -> list:
    ratings = payload.get("Ratings")
    entries = list(ratings.values()) if isinstance(ratings, dict) else ratings
    if not isinstance(entries, list):
        return []
    return [
        entry.get("Source") if isinstance(entry, dict) else None for entry in entries
    ]


@dataclass
class InMemoryWarehouse:
    """Reference model that stores each table as a list of tuples starting with the merge key.

    ``revenue`` holds (id, date, title, revenue), ``movies`` holds (title, body) and ``replies``
    holds the recorded service replies.
    """

    revenue: list
    movies: list
    replies: list
    layers: dict = field(default_factory=dict)

    def fetch(self, run_no: int) -> str:
        known_title_keys = {normalize_title(title) for title, _ in self.movies}
        titles = {title for _, _, title, _ in self.revenue if title is not None}
        latest_replies = {
            title: reply for title, run, *reply in sorted(self.replies) if run <= run_no
        }
        for title in sorted(titles & set(latest_replies)):
            outcome = (
                "skipped"
                if normalize_title(title) in known_title_keys
                else classify_reply(*latest_replies[title])
            )
            if outcome == "accepted":
                self.movies.append((title, latest_replies[title][1]))
            elif outcome != "skipped":
                return outcome
        return "completed"

    def merge_silver(self) -> None:
        valid_responses = [
            (payload["imdbID"], normalize_title(title), payload)
            for title, payload in (
                (title, parse_json_object(body) or {}) for title, body in self.movies
            )
            if payload.get("Response") == "True" and payload.get("imdbID") is not None
        ]
        valid_revenue = [row for row in self.revenue if None not in row[1:]]
        self._merge(
            "silver_revenue",
            [(r[0], r[1], normalize_title(r[2])) for r in valid_revenue],
        )
        self._merge(
            "silver_movies",
            [(imdb_id, title_key) for imdb_id, title_key, _ in valid_responses],
        )
        ratings = [
            (imdb_id, source)
            for imdb_id, _, payload in valid_responses
            for source in _rating_sources(payload)
        ]
        self._merge("silver_ratings", ratings, key_size=2)

    def merge_gold(self) -> None:
        revenue = self.layers["silver_revenue"]
        movies = self.layers["silver_movies"]
        dim_row_counts = Counter(
            self._merge("dim_movie", [(imdb_id,) for imdb_id, _ in movies])
        )
        facts_per_title = Counter(
            title_key
            for imdb_id, title_key in movies
            for _ in range(dim_row_counts[(imdb_id,)])
        )
        facts = [
            (report_id, day)
            for report_id, day, title_key in revenue
            for _ in range(facts_per_title[title_key])
        ]
        self._merge("dim_date", list({(day,) for _, day in facts}))
        self._merge("fact_revenue", facts)

    def sizes(self) -> Counter:
        tables = {
            "bronze_revenue": self.revenue,
            "bronze_movies": self.movies,
            **self.layers,
        }
        return Counter({name: len(rows) for name, rows in tables.items()})

    def _merge(self, table_name: str, source: list, key_size: int = 1) -> list:
        target = self.layers.setdefault(table_name, [])
        existing_keys = {row[:key_size] for row in target if None not in row[:key_size]}
        target.extend(row for row in source if row[:key_size] not in existing_keys)
        return target
