"""Small edge-case input tables, skewed so that one listing accounts for a third of the rows.

All data, including the deliberately malformed lines, is synthetic.
"""

import datetime as dt
import json
import math
import random

from tests.support import at, landing_lines
from wagelens.schema import SOURCE_KEY_BY_COLUMN

AMOUNTS = [
    None,
    math.nan,
    math.inf,
    -5.0,
    -0.0,
    0.0,
    49.5,
    50.0,
    999.0,
    1000.0,
    99_999.0,
    1e5,
    3e6,
]
AMOUNTS += [60_000.0 + 2_500 * step for step in range(40)]
FIELD_VALUES = {
    "job_url": [None, "", *(f"job/{i}" for i in range(60)), "JOB/1"],
    "site": [None, "indeed", "indeed", "linkedin", "glassdoor", "unknown", "Indeed"],
    "title": [
        None,
        "",
        "  ",
        "Data Analyst",
        " data analyst ",
        "SENIOR Data Analyst",
        "Sr. Developer Analyst",
        "Engineer / Scientist",
        "Senior Engineer (100%)",
        "Ingénieur Données 😀",
        "Seniority Clerk\n",
    ],
    "company": [
        None,
        "",
        " ",
        "Acme",
        "ACME ",
        "Prophecy Games",
        "prophecy games",
        "Pineapple Metals",
        "Facebook (Meta)",
        "CAFÉ Ünï",
        "😀 Labs",
        "～ Labs",
        *(f"Firm {i}" for i in range(20)),
    ],
    "company_url": [None] * 300 + ["", *(f"page/{i}" for i in range(20))],
    "location": [
        None,
        "",
        "San Francisco, CA",
        "San Francisco, CA",
        " austin, tx, us ",
        "Austin, TX",
        "Remote, US",
        ", CA",
        "Reno, NV\n",
    ],
    "job_type": [None, "", "fulltime", "fulltime", "Fulltime", "fulltime, contract"],
    "date_posted": [
        None,
        "",
        "2024-02-30",
        "2024-3-1",
        "2024-03-01\n",
        "2024-03-01T00:00:00",
        "2023-12-31",
        "2024-01-30",
        "2024-03-01",
        "2024-03-02",
        "2024-03-09",
        "2024-06-20",
        "2024-06-21",
        "2024-06-30",
        "2024-07-01",
    ],
    "pay_interval": [
        None,
        "yearly",
        "yearly",
        "yearly",
        "hourly",
        "Hourly",
        "monthly",
        "odd",
    ],
    "min_amount": AMOUNTS,
    "max_amount": AMOUNTS,
    "currency": [None, "", "USD", "usd", "EUR", "eur", "GBP", "XXX"],
    "is_remote": [None, True, False],
    "num_urgent_words": [None, 0, 1, -2],
    "benefits": [None, "", " , ", "Gym, gym ,dental", "dental,,pension", "\tgym"],
    "emails": [None, "", "\\N", "\\\\N", "desk@example.com"],
}
WORDS = ["SQL", "sql,", "nosql", "C++", "c++11", "R", "r&d"]
WORDS += ["machine learning", "machine  learning"]
WORDS += [
    "東京",
    "x++",
    "++",
    "Éclair",
    '"quoted"',
    "back\\slash\\",
    "a\xa0b",
    "pay",
    "team",
    "😀",
]
SEPARATORS = [" ", " ", " ", "  ", "\n", "\r\n", "\t", "\x0b", "\x0c"]
INVALID_LINES = [
    "",
    " \t",
    "{'title': 'x'}",
    '{"title": "cut',
    "{} {}",
    "[{}]",
    "null",
    '{"a": 1,}',
]


def _random_description(rng: random.Random) -> str | None:
    if rng.random() < 0.15:
        return rng.choice([None, "", " \n", " pay "])
    words = rng.choices(WORDS, k=rng.randint(1, 9))
    return "".join(word + rng.choice(SEPARATORS) for word in words)


def _random_posting(rng: random.Random) -> dict:
    posting = {name: rng.choice(values) for name, values in FIELD_VALUES.items()}
    if rng.random() < 1 / 3:
        salary = rng.choice([120_000.0] * 9 + [130_000.0])
        posting |= {
            "job_url": "job/crowded",
            "title": "Data Analyst",
            "company": "Acme",
            "location": "San Francisco, CA",
            "pay_interval": "yearly",
            "min_amount": salary,
            "max_amount": salary,
        }
    return posting | {"description": _random_description(rng)}


def _random_json_line(rng: random.Random) -> str:
    if rng.random() < 0.08:
        return rng.choice(INVALID_LINES)
    record = {
        SOURCE_KEY_BY_COLUMN[name]: v
        for name, v in _random_posting(rng).items()
        if v != math.inf
    }
    type_mismatches = [
        {"min_amount": "5"},
        {"is_remote": 1},
        {"emails": ["a", {"b": 1}]},
    ]
    overrides = [{}, {}, {"Title": "x"}, *type_mismatches]
    return json.dumps(record | rng.choice(overrides), ensure_ascii=rng.random() < 0.5)


def _random_request(rng: random.Random, request_id: int) -> dict:
    return {
        "request_id": request_id,
        "requested_at": at(rng.choice([-1, 0, 1, 8, 9, 121]), rng.choice([0, 12, 23])),
        "site_name": rng.choice(
            [None, [], ["indeed", "indeed"], ["linkedin", None, "indeed"]]
        ),
        "search_term": rng.choice(
            [None, "", "A", "ER", "analyst", "(100%)", "ES 😀", "a.a"]
        ),
        "location": rng.choice([None, None, "", "Austin, TX"]),
        "results_wanted": rng.choice([None, -1, 0, 1, 3, 2**31 - 1]),
        "hours_old": rng.choice([None, -30, -5, 0, 24, 25, 2**31 - 1]),
    }


def generate_tables(seed: int = 0, num_postings: int = 900) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    raw_postings = [
        {
            "posting_id": posting_id,
            "loaded_at": at(rng.randrange(12), rng.choice([0, 12, 23])),
            **_random_posting(rng),
        }
        for posting_id in rng.sample(range(-num_postings, num_postings), num_postings)
    ]
    lines_by_file = {
        file_id: [_random_json_line(rng) for _ in range(8)] for file_id in range(20)
    }
    requests = [_random_request(rng, request_id) for request_id in range(120)]
    skill_terms = [("sql", "SQL"), ("sql", "sql"), ("c++", "C++"), ("r", "r")]
    skill_terms += [
        ("ml", "machine learning"),
        ("stats", "R"),
        ("tokyo", "東京"),
        ("plus", "++"),
    ]
    skill_terms += [("", "pay"), ("x", ""), (None, "pay")]
    skill_terms += [("slash", "back\\slash\\"), ("nothing", None)]
    aliases = [
        ("Acme", "acme"),
        ("Acme", "ACM"),
        ("Acme", "acme"),
        ("Cafés", "café"),
        ("Any", "e"),
    ]
    aliases += [
        ("Meta", "(meta"),
        ("Dots", "a.m"),
        ("Empty", ""),
        ("Null", None),
        (None, "firm"),
    ]
    rates = [("EUR", 3, 1.1), ("EUR", 4, None), ("EUR", 5, math.nan), ("EUR", 6, 0.0)]
    rates += [("EUR", 8, 1.2)]
    rates += [("GBP", 30, 1.3), ("eur", 1, 9.0), ("USD", 1, 2.0), ("XXX", 1, -1.0)]
    resume_texts = [
        None,
        "",
        " ",
        "unheard of",
        "SQL sql C++ team",
        "SQL sql C++ team",
        "pay 東京 Éclair",
    ]
    return {
        "raw_postings": raw_postings,
        "landing_lines": landing_lines(lines_by_file | {20: ["{}"], 21: INVALID_LINES}),
        "search_requests": requests + requests[:15],
        "skill_terms": [
            {"skill": skill, "phrase": phrase} for skill, phrase in skill_terms
        ],
        "employer_aliases": [
            {"employer": name, "name_fragment": fragment} for name, fragment in aliases
        ],
        "exchange_rates": [
            {"currency": currency, "rate_date": dt.date(2024, 3, day), "usd_rate": rate}
            for currency, day, rate in rates
        ],
        "resumes": [
            {"resume_id": i, "resume_text": text} for i, text in enumerate(resume_texts)
        ],
    }
