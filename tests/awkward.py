"""A small edge-case dataset that is far dirtier than real data.

All data is synthetic, including the malformed CSV and JSON. Keys are heavily skewed: one title, one
report id and one movie id each make up about a third of their table, and most keys have duplicates.
"""

import json
import random
from datetime import date, datetime, timedelta
from pathlib import Path

from tests.support import (
    make_bronze_movie_row,
    make_found_response,
    report,
    write_dataset,
)

SKEWED_TITLE = "The Endless Matinee"
TITLES = [
    *(
        "Harbor Lights",
        " harbor lights  ",
        "HARBOR LIGHTS",
        "Harbor Lihgts",
        "Harbour Lights",
    ),
    *(
        "Harbor Lights\t",
        "",
        "   ",
        'Say "When", Then',
        "Two\nLines",
        "L'été à Øen",
        "l'ÉTÉ À øen",
    ),
    *(
        "霧の港 🎞 Story",
        "霧の港 Story",
        "～ Tilde Tale",
        "🎞 Tilde Tale",
        "tt03",
        "Long " * 60,
    ),
    *(f"Film Number {number}" for number in range(24)),
]
UNKNOWN_TITLES = [
    "Aa New",
    "aa new ",
    "Bb New",
    "Cc New",
    "Dd New",
    "Ee New",
    "Film Nombre 1",
]
DISTRIBUTORS = [
    None,
    "",
    "  ",
    "-",
    "All",
    "Quillmere Films",
    " Quillmere Films ",
    "Zed",
    "ábaco",
]
LOAD_TIMESTAMPS = [
    "2020-01-09",
    "2021-01-20",
    "2021-12-31T23:59:59.999999",
    "2022-01-01",
    "2023-03-01T08:00",
]
PEOPLE = [
    "Ann Alder",
    "Bo Birch",
    " Cy Cedar",
    "Di Dogwood ",
    "Zoë Zelkova",
    "N/A",
    "",
    "bo birch",
]

FIELD_VALUES = {
    "Year": ["2020", 2020, None],
    "Released": [
        "05 May 2019",
        "5 jan 2021",
        "31 Feb 2019",
        "N/A",
        "2019-03-08",
        "05  May 2019",
    ],
    "Genre": ["Drama", "Drama, War,Drama", "N/A", " , ", None, "drama,Comedy , N/A"],
    "Director": ["Ann Alder", "Ann Alder, Bo Birch", "N/A", None],
    "Metascore": ["54", 71, "66.5", " 58 ", "tbd", "N/A", "-0.5", "5\n"],
    "imdbRating": ["6.1", "7.25", "100", "99.95", "7,5", "N/A", "6.2"],
    "imdbVotes": ["1,234", "485", "1.2K", "N/A", "9" * 39],
    "BoxOffice": ["$5,000", "$12,345.50", "$0", "€1.234", "N/A", "-$40", "$300,000"],
    "Plot": ["A café.", "", None],
    "plot": ["wrongly cased"],
    "Extra": [True, 1.5, {"a": 1}, [1], "N/A"],
}
RATING_VALUES = [
    "7.9/10",
    "85/100",
    "87%",
    "75",
    "4/5",
    "100/10",
    "7.555/10",
    " 8 /10",
    "N/A",
    60,
]
INVALID_BODIES = [
    '{"Response":"False","Error":"No such film."}',
    '{"Response":true,"imdbID":"tt01"}',
    '{"response":"True","imdbID":"tt01"}',
    '{"Response":"True","imdbID":null}',
    '{"Response":"False","Error":["limit"]}',
    "{}",
]
NON_OBJECT_BODIES = [
    "",
    "<html>down</html>",
    '{"Response":"Tr',
    '["True"]',
    "null",
    make_found_response("tt01") + "x",
]
RATE_LIMIT_BODIES = [
    '{"Error":"Request LIMIT reached!"}',
    '{"Response":"False","Error":"Too Many Requests"}',
]

HEADER = "id,date,title,revenue,theaters,distributor"
EDGE_CASE_RECORDS = [
    "c1,2024-01-05,Harbor Lights,100,2,Zed",
    "c1,2024-01-05,Harbor Lights,100,2,Zed",
    '"c2","2024-1-6","Say ""When"", Then","12.5","-2.5","NULL"',
    'c3,2024-01-07,"Two\nLines",+007,,null',
    'c4,2024-01-07,"Three\n\n""quoted"", lines\n",5,1,"and\nmore"',
    "c5,2024-01-08, Aa New ,3",
    "c6,2024-01-08,Zz New,3,4,Zed,extra,fields",
    "",
    "   ",
    '""',
    ",,,,,",
    '#c7,2024-01-09,back\\slash,1,1,12" Single',
    "NULL,2024-01-09,Harbor Lights,999999999999999999.4,9999999999,Null",
    "c8,2024-01-09,Overflow,999999999999999999.5,1,Zed",
    "c9,2024-01-09,Overflow,1,10000000000,Zed",
    "c10,2024-02-30,No Such Day,bad,1,Zed",
    "c11,2024,Bare Year,1,1,Zed",
    "c12, 2024-01-09,Padded,1,1,Zed",
    'c13,2024-01-09,Dollars,"$1,234",1,Zed',
    "c14,2024-01-09,Exponent,1e3,1,Zed",
    'null,2024-01-09,Line End,"5\n",1,Zed',
    'c16,0001-01-01,"Windows\r\nline\rends",-0,-0.4,nul\0char',
    'c17,1582-10-10,"ends in \\",1,1,""""',
    "\0c18,9999-12-31,\ufeffmark,1,1,\\N",
    "c15;2024-01-09;Semicolons;1;1;Zed",
    HEADER,
]


def _make_revenue_rows(rng: random.Random) -> list[tuple]:
    rows = []
    for i in range(1500):
        title = rng.choice(
            [SKEWED_TITLE, *rng.sample([*TITLES, *UNKNOWN_TITLES, None], 2)]
        )
        start = rng.choice(
            [date(2020, 12, 20)] * 3 + [date(2018, 6, 1), date(2021, 12, 25)]
        )
        rows.append(
            report(
                rng.choice(["hot", "hot", None, "", f"r{rng.randrange(150)}", f"u{i}"]),
                rng.choice([start + timedelta(rng.randrange(45))] * 20 + [None]),
                title,
                rng.choice([100] * 8 + [None, 0, -50, 200, 7, 40_000]),
                rng.choice([None, 0, -1, 3, 599, 600]),
                rng.choice(DISTRIBUTORS[len(title or "") % 7 :]),
                rng.choice(LOAD_TIMESTAMPS),
            )
        )
    tied_rows = [
        report(f"t{n}", "2019-02-03", f"Tie {n}", 9, 1, "Quillmere Films")
        for n in range(60)
    ]
    negative_row = report("l1", "2017-02-03", "Tie 60", -1250, None, "Losses Ltd")
    return [
        *rows,
        *rows[:40],
        *tied_rows,
        negative_row,
        report("z1", "2016-01-03", "Tie 61", 0),
        *_make_extreme_rows(),
    ]


def _make_extreme_rows() -> list[tuple]:
    """Return rows whose sums overflow 64 bits and rows with boundary dates."""
    max_revenue, start = 10**18 - 1, date(2015, 3, 1)
    days = [start + timedelta(n) for n in range(9)] + [start] * 12
    rows = [
        report(f"x{n}", day, "Vast Sums", max_revenue, 10**10 - 1)
        for n, day in enumerate(days)
    ]
    rows.append(
        report("x0", start, "Vast Debts", -max_revenue, loaded=LOAD_TIMESTAMPS[-1])
    )
    boundary_dates = ("0001-01-01", "1582-10-10", "1969-12-31", "9999-12-24")
    return rows + [report(day, day, "Far Days", 5) for day in boundary_dates]


def _make_ratings(rng: random.Random):
    def make_rating():
        source = rng.choice(["Poll", "Poll", "Critics", "Meter", "poll", None])
        return {"Source": source, "Value": rng.choice([*RATING_VALUES, None])}

    ratings = [make_rating() for _ in range(rng.randrange(5))]
    return rng.choice(
        [ratings] * 6
        + [[None, "text", make_rating()], {"a": make_rating(), "b": 1}, "N/A", None]
    )


def _make_response_body(rng: random.Random, imdb_id: str, title: str) -> str:
    fields = {name: rng.choice(values) for name, values in FIELD_VALUES.items()}
    fields["Title"] = rng.choice([title, title, f" {title}", rng.choice(TITLES), None])
    fields["Actors"] = ",".join(rng.choices(PEOPLE, k=rng.randrange(4)))
    fields["Ratings"] = _make_ratings(rng)
    sampled_fields = {
        name: value for name, value in fields.items() if rng.random() < 0.9
    }
    payload = {"Response": "True", "imdbID": imdb_id, **sampled_fields}
    return json.dumps(
        payload, ensure_ascii=rng.random() < 0.5, indent=rng.choice([None, 1])
    )


def _make_movie_rows(rng: random.Random) -> list[tuple]:
    rows = [
        make_bronze_movie_row(
            SKEWED_TITLE,
            _make_response_body(rng, "tt99", SKEWED_TITLE),
            LOAD_TIMESTAMPS[0],
        )
    ] * 2
    for _ in range(60):
        title = rng.choice(TITLES[:-4])
        imdb_id = rng.choice(
            ["tt00", f"tt{rng.randrange(30):02d}", f"tt{rng.randrange(30):02d}"]
        )
        rows.append(
            make_bronze_movie_row(
                title,
                _make_response_body(rng, imdb_id, title),
                rng.choice(LOAD_TIMESTAMPS),
            )
        )
    rows += [
        make_bronze_movie_row(rng.choice(TITLES[-6:]), body)
        for body in INVALID_BODIES + NON_OBJECT_BODIES
    ]
    for n in range(62):
        rows.append(
            make_bronze_movie_row(
                f"Tie {n}",
                make_found_response(f"tie{n}", imdbRating="6.1"),
                LOAD_TIMESTAMPS[n % 5],
            )
        )
    for loaded_at, votes in zip(LOAD_TIMESTAMPS, ["1", "1", "2", None, "1"]):
        rows.append(
            make_bronze_movie_row(
                "Unplayed", make_found_response("tt77", imdbVotes=votes), loaded_at
            )
        )
    extreme_body = make_found_response(
        "tt78", BoxOffice="9" * 30, Released="10 Oct 1582", Director="Ann Alder"
    )
    return (
        rows
        + rows[5:10]
        + [
            make_bronze_movie_row(title, extreme_body)
            for title in ("Vast Sums", "Far Days") * 2
        ]
    )


def _make_uploads() -> dict[str, list[tuple]]:
    records_by_file = {
        "2024/odd records.csv": [HEADER, *EDGE_CASE_RECORDS],
        "2024/deep/100% [a+b] é.csv": [
            "c0,2024-01-01,Data As Header,1,1,Zed",
            *EDGE_CASE_RECORDS[:4],
        ],
        "blank_header.csv": ["", *EDGE_CASE_RECORDS[:2]],
        "loaded.csv": [HEADER, *EDGE_CASE_RECORDS[:3]],
        "copy.csv": [HEADER, *EDGE_CASE_RECORDS[:3]],
        "rewritten.csv": [HEADER, "r1,2021-01-01,Harbor Lights,55,1,Aaa"],
        "header_only.csv": [HEADER],
        "all_bad.csv": [HEADER, "x,1.1.2024,Dotted,1,1,Zed"],
        "no_records.csv": [],
        "_hidden/.a=b:c*{d}?.csv.gz": [HEADER, *EDGE_CASE_RECORDS[:1]],
        "007": [HEADER, *EDGE_CASE_RECORDS[:1]],
    }
    etag_overrides = {"copy.csv": "etag of loaded.csv"}
    first_loaded_at = datetime(2021, 1, 1)
    return {
        "stage_files": [
            (
                name,
                etag_overrides.get(name, f"etag of {name}"),
                datetime(2024, month, 9),
            )
            for month, name in enumerate(records_by_file, start=1)
        ],
        "stage_records": [
            (name, 3 * i - 4, text)
            for name, records in {
                **records_by_file,
                "unlisted.csv": [HEADER, *EDGE_CASE_RECORDS],
            }.items()
            for i, text in reversed(list(enumerate(records)))
        ],
        "load_history": [
            ("loaded.csv", "etag of loaded.csv", first_loaded_at),
            ("loaded.csv", "etag of loaded.csv", datetime(2021, 2, 1)),
            ("loaded.csv", "older", first_loaded_at),
            ("rewritten.csv", "older", first_loaded_at),
            ("gone.csv", "etag of all_bad.csv", first_loaded_at),
        ],
    }


def _make_service_replies() -> list[tuple]:
    """Return replies for three fetch runs.

    Run 1 is rate limited at "Cc New", run 2 hits an outage at "Ee New", and run 3 completes.
    """
    return [
        (" Aa New ", 1, 200, make_found_response("tt80", Title="Unlimited")),
        ("Aa New", 0, 500, make_found_response("tt80", Error="limit", Year=2024)),
        ("aa new ", 1, 200, make_found_response("tt80")),
        ("Bb New", 1, 404, INVALID_BODIES[0]),
        ("Bb New", 3, 200, make_found_response("tt00")),
        ("Cc New", 1, 200, RATE_LIMIT_BODIES[0]),
        ("Cc New", 2, 200, '{"Response": "True"}'),
        ("Dd New", 1, 200, make_found_response("tt81", Ratings=[{"Value": "5/10"}])),
        ("Ee New", 2, 502, NON_OBJECT_BODIES[1]),
        ("Ee New", 3, 200, make_found_response("tt82")),
        ("Never Asked", 1, 429, ""),
        ("Zz New", 1, 200, make_found_response("tt83")),
    ]


def _make_reply_log(rng: random.Random) -> list[tuple]:
    non_terminal_replies = [
        (200, make_found_response("tt01")),
        (500, make_found_response(7)),
        *((200, body) for body in INVALID_BODIES),
    ]
    terminal_replies = [
        (401, make_found_response("tt01")),
        (403, ""),
        (429, "Slow down."),
    ]
    terminal_replies += [(200, body) for body in RATE_LIMIT_BODIES + NON_OBJECT_BODIES]
    calls = []
    for call_id in range(400):
        run_id = rng.choice([0, rng.randrange(40), rng.randrange(40)])
        is_terminal = call_id == 333 or (run_id != 0 and rng.random() < 0.15)
        called_at = datetime(2024, 1, 1) + timedelta(hours=rng.randrange(999))
        reply = rng.choice(terminal_replies if is_terminal else non_terminal_replies)
        calls.append(
            (
                call_id,
                0 if call_id == 333 else run_id,
                called_at,
                TITLES[run_id],
                *reply,
            )
        )
    rng.shuffle(calls)
    return calls


def write_edge_case_dataset(output_dir: Path, seed: int = 7) -> str:
    """Write the edge-case dataset and return its directory."""
    rng = random.Random(seed)
    return write_dataset(
        output_dir,
        bronze_revenue=_make_revenue_rows(rng),
        bronze_movies=_make_movie_rows(rng),
        service_replies=_make_service_replies(),
        reply_log=_make_reply_log(rng),
        **_make_uploads(),
    )
