"""Generators for random synthetic data with low cardinality and many ties and malformed values."""

import json
import random
from datetime import date
from pathlib import Path

from quillwake.schemas import STAFF_FIELDS
from tests.support.build import T0, utc_datetime, append_table_file, make_record

_WIKIS = ["w", "w", "w", "wP", "W", "", None]
_TITLES = ["Page"] * 6 + ["age", "page", "Pagé", "Page\u0301", "😀", "～", "", None]
_USERS = ["Ann"] * 4 + ["Bob"] * 4 + ["ann", "Page", "😀", "～", "Cy ", "Di", "", None]
_COMMENTS = [
    "a",
    "A",
    "a ",
    "",
    None,
    "[[Page]] [[ age |x]]",
    "[[[😀#s]]] [[]]",
    {"x": [1, None]},
]
_MALFORMED_VALUES = [
    None,
    b"",
    b"\xc3(",
    b"plain",
    b"[]",
    b"null",
    b'{"wiki":"w"',
    b'{"wiki":"w"} x',
]


def make_random_event(dice: random.Random, now: int) -> dict:
    event_time = now + dice.choice(
        [0] * 9 + [1, -1, 59, 60, 61, -600, -601, 3600, -3601, -86_400]
    )
    edge_case_times = [
        f" {event_time} ",
        f"+{event_time}",
        f"{event_time}.9",
        event_time * 1000,
        "soon",
        0,
        -1,
        None,
    ]
    revision = dice.randrange(1, 120)
    fields = {
        "meta": dice.choice(
            [{"id": f"e{dice.randrange(250)}"}] * 12 + [{"id": ""}, {}, "hidden"]
        ),
        "timestamp": dice.choice([event_time] * 40 + edge_case_times),
        "wiki": dice.choice(["w"] * 8 + _WIKIS),
        "title": dice.choice(_TITLES),
        "title_url": dice.choice(["u", "u", None]),
        "user": dice.choice(_USERS),
        "comment": dice.choice(_COMMENTS),
        "type": dice.choice(["edit"] * 6 + ["new", "log", "log", "categorize", None]),
        "bot": dice.choice([False] * 14 + [True, True, "false", "False", 0, None]),
        "length": {
            "old": dice.choice([5, 9, 70, None, "n/a"]),
            "new": dice.choice([5, 9, "007"]),
        },
        "revision": {
            "new": revision,
            "old": revision - dice.choice([1, 1, 1, 2, 0, -1]),
        },
        "log_params": dice.choice(
            [
                [],
                *(
                    {"filter": 7, "actions": a}
                    for a in ("warn, tag,warn", " ,", None, "none")
                ),
            ]
        ),
        dice.choice(["extra", "Title", "minor"]): dice.choice(
            [1, 1.5, None, [], {}, "x", True]
        ),
    }
    return {key: value for key, value in fields.items() if dice.random() > 0.02}


def topic_records(dice: random.Random, count: int = 1_200) -> list[dict]:
    """Generate topic records in offset order, with send times in bursts around midnight."""
    records, now, offset = [], T0 - 9_000, 0
    for _ in range(count):
        now += dice.choice(
            [0] * 150 + [1, 5, 20] * 40 + [300, 600, 900, 901, 1800, 1801]
        )
        offset += dice.choice([1] * 12 + [2, 20_000])
        value = make_random_event(dice, now)
        if records and dice.random() < 0.15:
            value = dice.choice(
                [dice.choice(records)["value"], dice.choice(_MALFORMED_VALUES)]
            )
        sent_at = now + dice.choice([0, 0, 0, 0.0005, -40])
        records.append(make_record(offset, value, sent_at, dice.choice([0, 0, 1])))
    return records


def feed_lines(dice: random.Random) -> list[tuple]:
    """Generate feed lines in capture order, interleaving the feeds' connections."""
    noise_lines = [
        "",
        None,
        ":ok",
        "event: message",
        'data:{"timestamp":1}',
        'Data: {"timestamp":1}',
    ]
    invalid_payloads = [
        "",
        "{",
        "[]",
        "{}",
        '{"timestamp":null}',
        '{"timestamp":"5"}',
        '{"timestamp":5.0}',
    ]
    lines = []
    for conn in (1, 2, 4, 7):
        for feed in range(12):
            seq, now = 0, T0 - 70 + 20 * conn
            for _ in range(dice.randrange(14)):
                seq += dice.choice([1, 1, 1, 9_000])
                now += dice.choice([0, 1, 2, 3, 5, 8, -2, -9, -25])
                payload = json.dumps({**make_random_event(dice, now), "timestamp": now})
                line = f"data: {dice.choice(invalid_payloads) if dice.random() < 0.03 else payload}"
                line = dice.choice(noise_lines) if dice.random() < 0.2 else line
                lines += [
                    (f"f{feed}", conn, seq, line, utc_datetime(now))
                ] * dice.choice([1, 1, 1, 2])
    return lines


def feed_runs(dice: random.Random) -> list[tuple]:
    return [
        (f"f{feed}", utc_datetime(T0 + dice.choice([0, 0.001, 10])))
        for feed in range(1, 14)
    ]


def lake_changes(dice: random.Random, count: int = 1_500) -> list[dict]:
    def to_string(value: object) -> str | None:
        return value if value is None or isinstance(value, str) else json.dumps(value)

    rows = []
    for _ in range(count):
        day = dice.choice([1, 2, 3, 4, 7, 9, 9, 9, 10])
        event = make_random_event(
            dice, T0 + (day - 9) * 86_400 + dice.randrange(-60, 90)
        )
        row = {key: to_string(value) for key, value in event.items()}
        row["meta_id"] = dice.choice(
            [f"e{dice.randrange(150, 1_500)}"] * 12 + ["", None]
        )
        row["user"] = None if row.get("user") == "Di" else row.get("user")
        row["meta_topic"], row["meta_partition"] = "up", dice.choice(["0", "00", None])
        row["meta_offset"] = dice.choice(
            [str(dice.randrange(16_000, 17_000))] * 9 + ["-1", "07"]
        )
        row["ts"] = f"202501{day + dice.choice([0, 0, 0, 1]):02}"
        rows += [row] * dice.choice([1] * 9 + [2])
    return rows


def mart_before(dice: random.Random) -> list[tuple]:
    timestamps = [None, *(utc_datetime(T0 + second) for second in range(20))]
    days = [utc_datetime(T0 + day * 86_400) for day in (-10, -3, -1, 0)]
    keys = {
        (dice.choice(_TITLES), dice.choice(timestamps), dice.choice(days)): 0
        for _ in range(150)
    }
    return [
        (title, "u", timestamp, "0", dice.randrange(3), day)
        for title, timestamp, day in keys
    ]


def staff_csv_lines(dice: random.Random) -> list[tuple]:
    """Generate six daily CSV exports. The third has malformed lines; the fourth has no data rows."""
    malformed_lines = [
        'a"b,,,,,,,1,',
        '"a,,,,,,,1,',
        '"a"b,,,,,,,1,',
        "a,b",
        ",,,,,,,1,,",
        ",,,,,,,1.0,",
        " ",
    ]
    rows = []
    for day in range(1, 7):
        for part in "ab":
            lines = [",".join(STAFF_FIELDS), "", *(malformed_lines if day == 3 else [])]
            for _ in range(0 if day == 4 else 25):
                job = dice.choice(
                    ["Clerk", "Clerk", '"Clerk"', "clerk ", '"A, ""B"""', "", '""']
                )
                salary = dice.choice(
                    ["100", "100", "100", "+7", "-3", '"12"', "", str(2**55 + 1)]
                )
                email = dice.choice([f"p{dice.randrange(12)}@staff.example"] * 9 + [""])
                lines.append(
                    f'Al, Bo,{job},{dice.choice(["X", "X", ""])},{email},"1, Way",5,{salary},-'
                )
            file_name = f"staff-2025010{day}-{part}.csv"
            rows += [
                (file_name, n, date(2025, 1, day), line)
                for n, line in enumerate(lines, 1)
            ]
    return rows


def api_responses(dice: random.Random) -> list[tuple]:
    bodies = [
        "{}",
        " [1,\n 2] ",
        "null",
        "7",
        '"x"',
        None,
        "",
        "[1,]",
        "{'a':1}",
        "NaN",
        "1 2",
    ]
    return [
        (
            doc_id,
            f"v1/{dice.randrange(15)}",
            utc_datetime(T0 + dice.randrange(3)),
            dice.choice(bodies),
        )
        for doc_id in dice.sample(range(-5, 200), 60)
    ]


def write_dataset(data_dir: Path, seed: int) -> None:
    generators = topic_records, feed_lines, feed_runs, lake_changes, mart_before
    for generate_rows in (*generators, staff_csv_lines, api_responses):
        rng = random.Random(seed)
        rows = generate_rows(rng)
        rng.shuffle(rows)
        for part in range(3):
            append_table_file(data_dir, generate_rows.__name__, rows[part::3])
