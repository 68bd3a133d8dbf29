"""Small input tables that combine all edge cases. All data, including the corrupt CSV, is synthetic."""

import random
from datetime import date, datetime, timedelta
from pathlib import Path

from tests.builders import write_tables

EDGE_CASE_IDS = [
    "",
    " ",
    "p 1 ",
    "P1",
    "007",
    "7",
    "a,b",
    'say "hi"',
    "it's",
    "back\\slash\\",
    "two\nlines",
    "cr\r\nlf",
]
EDGE_CASE_IDS += [
    "ñu",
    "n\N{COMBINING TILDE}u",
    "\N{FULLWIDTH TILDE}",
    "\N{GRINNING FACE}",
    "null",
    "#hash",
    "x" * 1700,
]
PRODUCTS = [*EDGE_CASE_IDS, *[f"p{number}" for number in range(60)]]
ACTIVE = [
    "K7Q2ZP0XW4M9TB1RC8VD",
    "A",
    "a",
    "A ",
    "",
    "NO'SUCH",
    'comma,quote"',
    "\N{GRINNING FACE}",
]
ADVERTISERS = [*ACTIVE, "3HN5YJ6EAL0UG2SF9XWB", "GONE"]
MODEL_LABELS = ["modelo_1", "modelo_2", "modelo_3", "MODELO_1", "", "a/b=c ñ"]
DAYS = [
    date(2023, 4, 20) + timedelta(days=offset)
    for offset in (0, 1, 2, 4, 7, 8, 9, 11, 12, 17)
]
EDGE_CASE_DATES = [
    None,
    "",
    "31/02/2023",
    "2023-4-28",
    " 2023-04-28",
    "2023-04-28\n",
    "2023-04-28T10:00:00",
    "04/28/2023",
]
EDGE_CASE_DATES += [
    "2023-04-28 24:00:00",
    "28/04/23",
    "0000-01-01",
    "1/1/1970",
    "2032-04-28",
    "1500-03-01",
    "28/004/2023",
]

UPLOAD_BODIES = [
    "",
    "\N{BYTE ORDER MARK}",
    "\n\r\n",
    "advertiser_id,product_id,type,date",
    "advertiser_id,product_id,date\nA,p1,1/5/2023\nA,p1,1/5/2023\n",
    "\N{BYTE ORDER MARK}date,type,product_id,advertiser_id\r\n2023-05-02,click,007,A\r\n\r\n"
    "02/05/2023,, p ,A\r\n",
    '"","advertiser_id","product_id","type","date"\n"1","A","a,""b""","","2023-05-03 10:00:00"\n'
    '"2","","p","x","1/5/2023"',
    'advertiser_id,product_id,type,date\nA,"open,click,1/5/2023\nA,"p"x,click,1/5/2023\n'
    'A,p"q,click,1/5/2023\nA,"""",,1/5/2023',
    "advertiser_id,product_id,type,date\nA,p1,click\nA,p1,click,1/5/2023,\n,,,\n,p1,click,soon\n \nA,p2,hover,2/5/2023",
    "advertiser_id,product_id,type,date,date\nA,p1,click,never,1/5/2023\n"
    "A,p2,click,1/5/2023,never\nA,p3,click,,1/5/2023",
    "Advertiser_id,product_id,type,date\nA,p1,click,never\nA,p1",
    "advertiser_id,product_id,type\nA,p1,click",
    '"advertiser_id,product_id,type,date\nA,p1,click,1/5/2023',
    'advertiser_id,product_id,type,date\nA,"'
    + 'long "" field,' * 3000
    + '",click,1/5/2023',
]


def write_edge_case_tables(folder: Path, seed: int = 7) -> str:
    return write_tables(folder, **generate_edge_case_tables(seed))


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    event_types = ["impression"] * 6 + ["click"] * 3 + ["Click", "", None]
    ads = [
        (advertiser, product, rng.choice(event_types), date_str, received_at)
        for advertiser, product, date_str, received_at in _generate_events(rng, 5000)
    ]
    ads += [("A", "p1", "click", "2023-04-29", datetime(2023, 4, 29, 9))] * 40
    views = _generate_events(rng, 4000)
    views += [
        (advertiser, product, "2023-04-21", datetime(2023, 4, 21))
        for advertiser in "STU"
        for product in ("t1", "t2")
    ]
    return {
        "ads_views": ads,
        "product_views": views,
        "active_advertisers": [
            (advertiser,)
            for advertiser in [*ACTIVE, "A", None, "SILENT", "B" * 20 + "\n"]
        ],
        "published_lists": _generate_published_lists(rng),
        "api_requests": _generate_requests(rng),
        "log_files": _generate_uploads(),
    }


def _generate_events(rng: random.Random, count: int) -> list[tuple]:
    events = []
    for _ in range(count):
        day = rng.choice(DAYS)
        formatted_dates = [
            f"{day}",
            f"{day} 23:59:59",
            f"{day:%d/%m/%Y}",
            f"{day.day}/{day.month}/{day.year}",
        ]
        date_str = rng.choice(
            EDGE_CASE_DATES if rng.random() < 0.05 else formatted_dates
        )
        delay = timedelta(
            hours=rng.choice([0, 0, 6, 6, 12, 19, 19, 30, 72, 200]),
            microseconds=rng.choice([0, 0, -1]),
        )
        advertiser = (
            ACTIVE[0] if rng.random() < 0.4 else rng.choice([*ADVERTISERS, None])
        )
        events.append(
            (
                advertiser,
                rng.choice([*PRODUCTS, None]),
                date_str,
                datetime(*day.timetuple()[:3]) + delay,
            )
        )
    return events + events[:100]


def _generate_published_lists(rng: random.Random) -> list[tuple]:
    entries = [
        (day, advertiser, product, label)
        for day in DAYS[:7]
        for advertiser in ADVERTISERS
        for label in MODEL_LABELS
        if rng.random() < (0.8 if label in MODEL_LABELS[:2] else 0.15)
        and (day, label) != (DAYS[1], "modelo_2")
        for product in rng.choices(PRODUCTS, k=rng.choice([1, 3, 15, 35]))
    ]
    row_numbers = rng.sample(range(-100_000, 300_000), len(entries))
    return [
        (row_no, *entry) for row_no, entry in zip(row_numbers, entries, strict=True)
    ]


def _generate_requests(rng: random.Random) -> list[tuple]:
    requests = [
        (
            request_id,
            datetime(2023, 4, 27, 20) + timedelta(minutes=rng.randrange(600)),
            rng.choice(
                [
                    "recommendation",
                    "recommendation",
                    "overlap",
                    "history",
                    "variations",
                    "stats",
                    "ping",
                ]
            ),
            rng.choice([*ADVERTISERS, None, "' OR '1'='1"]),
            rng.choice(
                [*EDGE_CASE_DATES, None, None]
                if rng.random() < 0.3
                else [str(day) for day in DAYS]
            ),
            rng.choice(
                [*MODEL_LABELS, None] if rng.random() < 0.3 else MODEL_LABELS[:2]
            ),
        )
        for request_id in range(700)
    ]
    return requests + requests[:60]


def _generate_uploads() -> list[tuple]:
    noon = datetime(2023, 5, 8, 12)
    valid_csv_template = "advertiser_id,product_id,type,date\nA,{},click,1/5/2023"
    files = [
        (f"{log_name}/{number}.csv", log_name, noon, body)
        for log_name in ("ads_views", "product_views", "")
        for number, body in enumerate(UPLOAD_BODIES)
    ]
    files += [
        ("replaced.csv", "ads_views", noon, valid_csv_template.format("tied")),
        ("replaced.csv", "ads_views", noon, valid_csv_template.format("latest")),
        (
            "replaced.csv",
            "ads_views",
            noon - timedelta(hours=1),
            valid_csv_template.format("older"),
        ),
    ]
    return [(file_id, *file) for file_id, file in enumerate(files)]
