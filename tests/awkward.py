"""Small synthetic test tables with malformed text and skewed keys.

One race, one horse, one trainer and one meeting each account for about a third of their table's rows.
"""

from datetime import date
from random import Random

from furlong.schemas import HORSE_RESULTS, RECORD_COLUMNS
from tests import documents
from tests.support import at

_BLANKS = [None, ""]
_HORSES = [f"Horse {letter}{number}" for letter in "AbÉ" for number in range(25)] + [
    "horse a1",
    "Horse A1 ",
    "😀",
]
_DAYS = [
    "2014-12-31",
    "2015-01-01",
    "2019-07-31",
    "2019-08-01",
    "2019-08-31",
    "2019-10-23",
    "2020-01-15",
]
_DAYS += [
    "2020-07-30",
    "2020-07-31",
    "2023-07-31",
    "2023-08-01",
    "2025-06-30",
    "2025-07-01",
]
_TIMES = [
    "2020-01-04T05:00:00.000Z",
    "2020-10-04T02:30:00+10:00",
    "2020-01-04T05:00Z",
    "2020-02-30T05:00:00Z",
    "TBA",
]
_MONEY = ["$31,000", "$1,250,000", "900.50", "$5,000 + bonus", "TBA", "\xa0$700 ", "$0"]
_NUMBERS = [
    "1",
    "2",
    " 3 ",
    "4.0",
    "4.5",
    "-2",
    "1e1",
    "5f",
    "NaN",
    "1,001",
    "$4.60",
    "-",
    " ",
    "99999999999",
]
_POSITIONS = [
    "1st",
    "1st",
    "2nd",
    "3rd",
    "4th",
    "7th",
    "12th",
    "0th",
    "01",
    " 1st",
    "=2nd",
    "FF",
    "99999999999th",
]
_RATES = ["25%", " 25 ", "-40%", "12.5%", "—", "-", "None", "n/a", "1,200%", "%"]
_RECORDS = [
    "0: 0-0-0",
    "1: 0-0-0",
    "2: 1-0-0",
    "12: 3 - 2-1 ",
    "3:\xa01-1-0",
    "8%",
    "4: 1–0–0",
    "5: 1-1",
]
_CLASSES = [
    "3YO+ Fillies & Mares, BM70, Handicap",
    "Open 2YO Restricted Maiden",
    "50-64 SW",
]

_RUNNER_VALUES = {
    "finish_position": _POSITIONS,
    "name": _HORSES + ["Hot Horse"] * 40,
    "barrier": _NUMBERS,
    "age": ["3yo", "4yo", "4YO", "5f", "6"],
    "sex": ["G", "m"],
    "trainer": ["Hot Yard"] * 4
    + ["HOT YARD", "Ann Oak", "Bo Elm", "Cy Ash", "Di Fir", " "],
    "jockey": [
        "Ed Fox",
        "ED FOX",
        "Flo Owl",
        "Ann Oak",
        *[f"Rider {number}" for number in range(14)],
    ],
    "weight": ["(58kg)", "(58kg cd 56.5kg)", "W: (54.5kg)", "57kg", "(57KG)"],
    "sire": _HORSES[:12] + ["NorthxSouth"],
    "dam": _HORSES[8:30],
    "position_400m": _POSITIONS,
    "position_800m": _POSITIONS,
    "margin": ["2.5L", "1LL", "3l", "NK", "0.4"],
    "sp": ["1.00", "1.01", "2.00", "2.00", "3.00", "4.60", " 8.5 ", "21", "101"] * 6
    + _NUMBERS,
    "flucs": [
        "$4.00, $4.20, $4.20, $3.90, $5",
        "$1.00, $2,001.50 then $1,00",
        "$3",
        "SCR",
        "$2, $3, " * 400,
    ],
    "form_letters": [
        "t d (HT)",
        "HT",
        "t HT",
        "(g)(D/A)",
        "None",
        "none",
        "éHT",
        "b\xa0o",
        "s h n",
    ],
    "rating": ["55", "61.5", "72", "90", "0", "-3", "N/A"],
    "best_win": ["$4.80", "4.8$", "$1,001", "SP"],
    "last_race": ["3/9 1400m, 21d", " FF/12\xa03200m,7d ", "3/9 1400m", "trial"],
    "sire_all": ["7%", " 12.5 %", "-"],
    "sire_starts": ["486", "1,204", "7%"],
    "last_10": ["12x30", "f1L6", "x", "12X", "1234567890123", "- ?"],
    **dict.fromkeys(
        ["prize", "avg_earn"],
        ["$3,440", "$45K", "$1.25m", "$ 45 K", " 9k ", "-$5", "NZ$4K"],
    ),
    **dict.fromkeys(["win_percent", "place_percent", "tj_win_percent", "roi"], _RATES),
    **dict.fromkeys(RECORD_COLUMNS, _RECORDS),
}


class _EdgeCaseGenerator(Random):
    def pick(self, values: list):
        """Return a random value, or occasionally None or an empty string."""
        return self.choice(_BLANKS if self.random() < 0.06 else values)

    def meeting(self, index: int) -> dict:
        return {
            "meeting_id": str(index),
            "name": self.pick(
                ["River Park", "river park", " River Park\xa0", "Érin Downs"]
            ),
            "slug": self.pick(["river", "erin", f"meet-{index}"]),
            "date_utc": (
                self.pick(_DAYS * 2 + ["2019-02-29", "1/8/2019", "2019-8-1"])
                if index
                else _DAYS[3]
            ),
            "address": self.pick([" 1 Course Rd\t", " "]),
            "state": self.pick(["NT", "nt", "VIC"]),
            "rail_position": self.pick(["True", "+3m"]),
            "track_comments": self.pick(["N/A", "n/a", "N/A ", "Watered"]),
            "penetrometer": self.choice([None, 4.5, float("nan")]),
            "weather_last_updated": self.pick(_TIMES),
            "meeting_total_prize": self.choice(
                [None, 0.0, 31_000.0, 62_000.0, float("nan")]
            ),
        }

    def race(self, race_id: str | None) -> dict:
        return {
            "race_id": race_id,
            "meeting_id": self.pick(["0"] * 20 + [str(number) for number in range(44)]),
            "slug": self.pick(["plate", "cup"]),
            "name": self.pick(["Summer Plate"]),
            "distance": self.choice([None, 0, 1200, 1200, 1200, 1600]),
            "event_class": self.pick(_CLASSES),
            "track_type": self.pick(["Turf"]),
            "start_time": self.pick(_TIMES),
            "track_condition_overall": self.pick(
                ["Good", "good", "Soft", "Heavy", "Synthetic", "N/A", "n/a"]
            ),
            "track_condition_surface": self.pick(["Turf", "Turf", "turf"]),
            "is_abandoned": self.choice([None, False, False, False, True]),
        }

    def details(self, race_id: str) -> dict:
        return {
            "race_id": race_id,
            **{
                f"{prize}_prize": self.pick(_MONEY)
                for prize in ("total", "first", "second", "third")
            },
            "winning_time": self.pick(
                [f"1:1{self.randrange(4)}.25"] * 6
                + ["1:09.5 (hand)", "58.32", "0:00.00"]
            ),
            "sectional_time": self.pick(
                ["0:34.50 at 600m", "0:34.50\xa0at 600m", "0:34.50"]
            ),
        }

    def runner(self, meeting_id: str | None, race_id: str, running_number: str) -> dict:
        values = {
            name: self.pick(_RUNNER_VALUES.get(name, ["7%"]))
            for name in HORSE_RESULTS.columns
        }
        use_random_meeting = meeting_id is None or self.random() < 0.05
        meeting_id = str(self.randrange(44)) if use_random_meeting else meeting_id
        return {
            **values,
            "meeting_id": meeting_id,
            "race_id": race_id,
            "running_number": running_number,
        }

    def field(self, race: dict, size: int) -> list[dict]:
        running_numbers = self.sample(
            ["", "St", "5e", "5E", "1a", *map(str, range(1, size + 2))], size
        )
        return [
            self.runner(race["meeting_id"], race["race_id"], number)
            for number in running_numbers
        ]

    def loads(self, rows: list[dict]) -> list[dict]:
        load_rows = [
            {**row, "load_id": index, "landed_at": at(self.randrange(6))}
            for index, row in enumerate(rows)
        ]
        return self.delivered(load_rows)

    def delivered(self, rows: list[dict]) -> list[dict]:
        """Duplicate some rows and shuffle the result to simulate unordered, at-least-once delivery."""
        rows = rows + self.sample(rows, len(rows) // 8)
        return self.sample(rows, len(rows))

    def some(self, fields: dict) -> dict:
        return {name: value for name, value in fields.items() if self.random() < 0.9}

    def listed_event(self) -> dict:
        return self.some(
            {
                "id": self.pick(
                    [self.randrange(110, 150), str(self.randrange(110, 150))]
                ),
                "name": f"Plate {self.randrange(1000)}",
                "eventNumber": self.randrange(9),
                "distance": self.pick([1200, "1600", "1200m", 1200.0, 1200.5, 2**31]),
                "trackCondition": self.choice(
                    [{"overall": "Good", "rating": 4}] * 40 + [None]
                ),
                "isAbandoned": self.pick([True, False, "true", 1]),
            }
        )

    def listed_meeting(self) -> dict:
        country = self.choice([{"name": "Australia"}] * 30 + [None])
        venue = {"address": " 1 Course Rd ", "state": "other", "country": country}
        return self.some(
            {
                "id": self.pick([self.randrange(35, 60), str(self.randrange(35, 60))]),
                "name": f"Park {self.randrange(1000)}",
                "meetingDateUtc": self.pick(_DAYS),
                "penetrometer": self.pick([0, 4.69, "5.1", "soft"]),
                "venue": self.choice([venue] * 30 + [None]),
                "events": self.choice(
                    [[self.listed_event() for _ in range(self.randrange(4))]] * 30
                    + [None, [None]]
                ),
            }
        )

    def body(self) -> str | None:
        meetings = [self.listed_meeting() for _ in range(self.randrange(4))]
        group = self.choice(["Australia", "AUSTRALIA"])
        errors = self.choice([None, []])
        valid_body = documents.feed_body(*meetings, group=group, errors=errors)
        invalid_bodies = [
            documents.feed_body(*meetings, errors=[{"message": "busy"}]),
            documents.feed_body(*meetings, group=self.choice([None, "Australia "])),
            self.choice(
                [valid_body[:-3], f"{valid_body} x", "[]", " ", '{"data": null}']
            ),
        ]
        return self.pick([valid_body] * 3 + invalid_bodies)

    def html(self, kind: str) -> str | None:
        headings = [
            "1. Ash",
            "2. Elm",
            "2. ELM",
            "3.St. Fir",
            "Oak",
            "Yew",
            "",
            "4e. Caf&eacute; <b>Noir</b>",
        ]
        blocks = [
            getattr(self, f"{kind}_block")(self.choice(headings))
            for _ in range(self.randrange(7))
        ]
        labels = ["Prize:", "1st", "Time::", "Going:"]
        values = [" $9,000 <i>*</i>", " <b>1:10.25</b><b>2</b>", "", "a<br> b"]
        details = [
            documents.detail_row(self.choice(labels), self.choice(values))
            for _ in range(self.randrange(5))
        ]
        ignored_markup = f"<!-- {self.results_block('9. Hidden')} --><script>x = '{self.form_block('9. Hidden')}'</script>"
        return self.pick([f"<html><body>{ignored_markup}{''.join(details + blocks)}"])

    def results_block(self, heading: str) -> str:
        columns = [
            ("400m", "5th"),
            ("800m / 400m", "6th"),
            ("800m", "7th"),
            ("Margin", "2L"),
            ("Margin",),
        ]
        margins = self.sample(columns, 3)
        odds = self.sample(
            [("SP", "4.60", "1.90"), ("SP",), ("Tote SP", "9.00"), ("SP", "5.00")], 2
        )
        info = {
            "barrier": "((3))",
            "trainer": "<b>T:</b> Ann T: Oak ",
            "jockey": "J: Ed&nbsp;",
            "age": "4yo",
        }
        pedigree = self.choice(["North x South x East", "<a>North</a> x <a>South</a>"])
        tables = documents.result_table("margin", *margins), documents.result_table(
            "odds", *odds
        )
        return documents.result_block(
            heading, self.choice(_POSITIONS), *tables, **self.some(info), sire=pedigree
        )

    def overview_block(self, heading: str) -> str:
        content = self.choice(
            ["", documents.html_tag("selection-scratched form-letters", "t d")]
        )
        return documents.overview_block(
            heading, str(self.randrange(99)), self.random() < 0.2, content
        )

    def form_block(self, heading: str) -> str:
        extras = [("FLUCS (fixed):", "$2, <b>$3</b>"), ("Sire:", "North")]
        extras += [("All:", "6%"), ("All:", ""), ("Wet:", "9%"), ("Dry", "7%")]
        career = f"{self.randrange(30)}: 1-0-0"
        grid = [
            ("Career", career),
            ("Career", None),
            ("Wet", "2: 0-1-0"),
            ("wet", "0"),
            ("ROI $", "-5%"),
        ]
        return documents.form_block(
            heading, self.sample(extras, 2), self.sample(grid, 4), self.random() < 0.2
        )


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate rows for every input table, keyed by table name."""
    generator = _EdgeCaseGenerator(seed)
    races = [generator.race(str(number)) for number in range(120)]
    runners = generator.field({"race_id": "0", "meeting_id": "0"}, 330)
    for race in [*races[20:], generator.race("unknown")]:
        runners += generator.field(race, generator.randrange(1, 13))
    reloaded = (
        generator.choices(runners, k=120)
        + [runners[0]] * 60
        + generator.field(races[1], 9)
    )
    corrections = [
        generator.choice(
            [
                row,
                {**row, "sp": None},
                generator.runner(
                    row["meeting_id"], row["race_id"], row["running_number"]
                ),
            ]
        )
        for row in reloaded
    ]
    feed = [
        {
            "feed_date": date.fromisoformat(day),
            "landed_at": at(minute + 1e-6),
            "attempt": attempt,
            "body": generator.body(),
        }
        for day in _DAYS
        for minute in range(4)
        for attempt in generator.sample(range(1, 7), generator.randrange(1, 4))
    ]
    pages = [
        {
            "meeting_id": "stale",
            "race_id": race_id,
            "page_kind": kind,
            "landed_at": at(minute),
            "attempt": attempt,
            "status": generator.choice([200] * 9 + [203, 429, None]),
            "html": generator.html(kind),
        }
        for race_id in map(str, range(90, 130))
        for minute in generator.sample(range(0, 400, 5), generator.randrange(1, 3))
        for kind in ("results", "overview", "form")
        for attempt in generator.sample(range(1, 7), generator.randrange(1, 4))
    ]
    error_targets = [
        *_DAYS[:3],
        "2016-05-05",
        "2017-13-40",
        "river/plate",
        "erin/cup",
        "a/b/c",
        "no such",
    ]
    suffixes = [
        f"{retry_text}: {message}"
        for retry_text in ("", " after 5 tries")
        for message in ("", "a: b\nc")
    ]
    log_lines = [
        f"Error on {target}{suffix}" for target in error_targets for suffix in suffixes
    ] * 2 + ["Heading", *_BLANKS]
    return {
        "meetings": [generator.meeting(index) for index in range(40)],
        "races": races,
        "race_details": [
            generator.details(race_id) for race_id in ["unknown", *map(str, range(105))]
        ],
        "horse_results": runners,
        "runner_loads": generator.loads(corrections),
        "race_loads": generator.loads(
            [
                generator.race(generator.pick([str(generator.randrange(100, 140))]))
                for _ in range(90)
            ]
        ),
        "error_log": [
            {"line_id": index, "line_text": text}
            for index, text in enumerate(log_lines)
        ],
        "landed_feed": generator.delivered(feed),
        "landed_pages": generator.delivered(pages),
    }
