"""Small test tables of edge-case rows. All content, including the corrupted text, is synthetic."""

from __future__ import annotations

import json
import random
from datetime import date, datetime, timedelta
from pathlib import Path

from tests.support import append_rows
from tickertone.sources import schemas

TOPICS = ["Gold", "Gold", "Crude Oil", "Café 100%", "S&P500", "007", "Electricity"]
TITLES = [
    None,
    "",
    "NA",
    "null",
    " NA",
    "Gold rises",
    "gold rises",
    "Gold rises ",
    "GOLD FALLS, falls and falls",
    'Oil "really" rises\\falls',
    "L'ÉTÉ: le café rises",
    "line\r\nbreak\nrises\r",
    "市場 rises 😀",
    "123 456",
    "crude-oil rises",
    "Crude soil",
    "S&P 500 falls",
    "rises " * 3000 + "gold",
]
LINKS = [None, "", "N/A", *(f"https://news.example/{number}" for number in range(6))]
TIMES = [
    None,
    "NaN",
    "2021-02-30 10:00:00",
    "2021-03-01 24:00:00",
    " 2021-03-01 10:00:00",
    "2021-03-01 10:00:00\n",
    "2021-3-1 10:00:00",
    "2021-03-01T10:00:00",
    "2021-03-01",
    "0000-01-01 00:00:00",
    "1969-12-31 23:59:59",
    "2019-02-28 23:59:59",
    "2019-03-01 00:00:00",
    "2021-02-28 12:00:00",
    "2021-03-01 00:00:00",
    "2021-03-01 06:00:00",
    "2021-03-01 12:00:01",
    "2021-03-02 09:30:00",
    "2023-03-01 00:00:00",
    "2023-03-01 00:00:01",
    "2023-03-02 00:00:00",
]
DAYS = [
    None,
    "nan",
    "Yesterday",
    "2021-03-01",
    "2021-03-02",
    "2021-03-09",
    "2021-03-01 10:00:00",
    "2024-01-01",
]
EPOCHS = [
    None,
    -1,
    0,
    1614556800,
    1614556799,
    1614643200,
    1614643201,
    1614600000000,
    253402300799,
]
TRADING_DAYS = ["3/1/2021", "03/02/2021", "2/26/2021"]
PRICE_DAYS = [
    None,
    "NA",
    "2/30/2021",
    "2021-03-01",
    " 3/1/2021",
    "3/1/21",
    *TRADING_DAYS * 4,
]
PRICES = [
    None,
    "#N/A",
    "1e3",
    "1.",
    " 2",
    "-",
    *["1,200.50", "1200.5", "0", "-3.25", "7"] * 8,
]
LOADS = [
    datetime(2021, 6, 1),
    datetime(2021, 12, 31, 23, 59, 59),
    datetime(2022, 1, 1),
    datetime(2022, 6, 1),
]
KEYWORDS = {
    "Gold.txt": ["  GOLD\t", "gold", r"\bfalls?\b", "(unclosed"],
    "Café 100%.txt": ["été", "*"],
    "S&P500.txt": ["zzz", ""],
    "007.txt": ["[broken"],
    "Unknown.txt": ["gold"],
    "Crude Oil": ["never"],
}


def make_article_json(
    article_id: int, title: str = "Gold rises", seendate: str = "20210301T101500Z"
) -> dict[str, str]:
    return {
        "url": f"https://news.example/{article_id}",
        "url_mobile": "",
        "title": title,
        "seendate": seendate,
    }


def make_response_body(n_articles: int) -> str:
    return json.dumps(
        {
            "articles": [
                make_article_json(article_id) for article_id in range(n_articles)
            ]
        }
    )


RESPONSE_BODIES = [
    None,
    "",
    "Too many calls.\n",
    "{}",
    "[]",
    '[{"articles": [{}]}]',
    "null",
    make_response_body(0),
    make_response_body(2),
    make_response_body(250),
    make_response_body(251),
    make_response_body(2)[:-9],
    make_response_body(1) + " trailing",
    "Error: " + make_response_body(1),
    make_response_body(1).replace("Gold", 'Gold "really"'),
    make_response_body(1).replace("Gold", "up\\down"),
    make_response_body(1).replace("Gold", "Gold\n"),
    make_response_body(1).replace("Gold", "Gold\t"),
    make_response_body(1).replace('"', "'"),
    '{"articles": null}',
    '{"articles": "none"}',
    '{"articles": [null, 1, {}], "n": 3}',
    '{"articles": [], "score": NaN}',
    '{"articles": [{"title": null},]}',
    json.dumps(
        {
            "articles": [
                make_article_json(1, title, "20190301T000000Z") for title in TITLES[1:]
            ]
        }
    ),
    json.dumps(
        {
            "articles": [
                make_article_json(1, seendate=day)
                for day in ("20210230T101500Z", "2021-03-01 10:15:00")
            ]
        }
    ),
]


def write(output_dir: Path) -> str:
    rng = random.Random(7)
    choice = rng.choice

    def make_file_name(feed: str) -> str:
        standard_names = [
            f"{feed}_{choice(TOPICS)}_2019.csv",
            f"{feed.lower()}_{choice(TOPICS)}.csv",
        ]
        return choice(
            [
                *standard_names * 8,
                f"{feed}.csv",
                "RSS_Gold.csv",
                "Reddit_Gold_x.csv",
                "notes.csv",
            ]
        )

    def make_response_row(response_id: int) -> tuple:
        start = choice(
            [datetime(2019, 2, 28, 23), datetime(2021, 3, 1), datetime(2023, 2, 28, 23)]
        )
        start += timedelta(seconds=choice([0, 0, 1800, 3600, 3601]))
        end = start + timedelta(
            seconds=choice([-5, 1800, 3599, 3600, 3601, 7200, 40 * 86400])
        )
        search = choice(
            [
                ("Gold", "gold,crude oil", "eng"),
                ("Café 100%", "L été, ,", "fra"),
                ("", "s&p 500", "xxx"),
            ]
        )
        body = (
            RESPONSE_BODIES[response_id]
            if response_id < len(RESPONSE_BODIES)
            else choice([*RESPONSE_BODIES, *[make_response_body(250)] * 8])
        )
        return (
            response_id,
            *search,
            choice(["recursive", "recursive", "iterative"]),
            start,
            end,
            LOADS[0],
            body,
        )

    def make_article_row(file_name: str, url: str | None, seen_at: str | None) -> tuple:
        domain = choice([None, "", "a", "b", "c", "Z"])
        lang = choice([None, "English", "English", "english", "French"])
        return (
            file_name,
            url,
            choice([None, ""]),
            choice(TITLES),
            seen_at,
            None,
            domain,
            lang,
            choice([None, "X", "Y"]),
        )

    burst_rows = [
        make_article_row(
            "gdelt_Gold.csv", f"https://burst.example/{n}", "2021-03-02 09:31:00"
        )
        for n in range(900)
    ]
    markets = [None, "Gold", "FTSE", "gold", "é", "😀", "\uffff", *"abcdefghijklmnop"]
    tables = {
        "SEARCH_RESPONSES": [
            make_response_row(response_id) for response_id in range(90)
        ],
        "ARTICLES": [
            make_article_row(make_file_name("GDELT"), choice(LINKS), choice(TIMES))
            for _ in range(500)
        ]
        * 2
        + burst_rows,
        "HEADLINES": [
            (make_file_name("GoogleNews"), choice(TITLES), choice(DAYS), choice(LINKS))
            for _ in range(200)
        ],
        "FORUM_POSTS": [
            (
                n % 9,
                make_file_name("Reddit"),
                choice(TITLES),
                choice(EPOCHS),
                choice(LINKS),
                None,
                choice([None, 1]),
                choice(LOADS),
            )
            for n in range(300)
        ],
        "MICRO_POSTS": [
            (
                n % 50,
                make_file_name("Twitter"),
                choice(TITLES),
                choice(DAYS),
                choice(LINKS),
            )
            for n in range(200)
        ]
        * 2,
        "FILTER_KEYWORDS": [
            (name, line_number, line)
            for name, lines in KEYWORDS.items()
            for line_number, line in enumerate(lines, 1)
        ],
        "TITLE_LABELS": [
            (
                n,
                choice([*TITLES, "unused"]),
                choice([None, "positive", "negative", "POSITIVE"]),
                choice([None, 0.9]),
                timestamp,
            )
            for n, timestamp in enumerate(LOADS * 30)
        ],
        "WORD_WEIGHTS": [
            ("rises", 1.5),
            ("falls", -2.0),
            ("été", 0.25),
            ("市場", -0.5),
        ],
        "PRICE_QUOTES": [
            (
                choice(TOPICS[:5]),
                choice(PRICE_DAYS),
                *rng.choices(PRICES, k=4),
                "1K",
                choice(["NA", "USD"]),
                choice(LOADS),
            )
            for _ in range(150)
        ]
        * 2
        + [("Broken", "never", "x", None, None, None, None, None, LOADS[0])],
        "DAILY_RETURNS": [
            (study, market, *point)
            for study, market, scenario in _SERIES
            for point in _generate_points(rng, scenario, 0.0)
        ],
        "DAILY_SENTIMENT": [
            (study, feed, market, choice(["daily"] * 9 + ["all"]), *point)
            for study, market, scenario in _SERIES[:-1]
            for feed in ("gdelt", "reddit", "Radio")
            for point in _generate_points(rng, scenario, 0.5)
        ],
        "MARKET_LINKS": [
            (choice(markets), choice(markets), choice([None, 0.0, -0.5, 2.0]))
            for _ in range(22)
        ]
        * 2
        + [("alone", "alone", 1.0)],
    }
    for name, rows in tables.items():
        rng.shuffle(rows)
        append_rows(output_dir, getattr(schemas, name), rows)
    return str(output_dir)


_SERIES = [
    ("one", "Gold", "dense"),
    ("one", "Crude Oil", "dense"),
    ("one", "Café 100%", "early"),
    ("one", "S&P500", "constant"),
    ("one", "Nordic Electricity", "dense"),
    ("two", "Gold", "single"),
    ("two", "007", "null"),
    ("two", "é", "outside"),
    ("alone", "Gold", "dense"),
]


def _generate_points(
    rng: random.Random, scenario: str, baseline: float
) -> list[tuple[date | None, float | None]]:
    boundary_days = [date(2019, 2, 28), date(2019, 3, 1), None]
    recent_days = [date(2023, 3, 5) - timedelta(rng.randrange(130)) for _ in range(260)]
    days = {
        "early": [day - timedelta(40) for day in recent_days],
        "single": [date(2023, 1, 17)],
        "outside": [date(2018, 1, 1), date(2023, 3, 2), None],
    }.get(scenario, boundary_days + recent_days)
    if scenario in ("constant", "null"):
        return [
            (day, baseline + 0.1 if scenario == "constant" else None) for day in days
        ]
    return [
        (day, None if rng.random() < 0.05 else baseline + rng.gauss(0, 0.05))
        for day in days
    ]
