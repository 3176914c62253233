"""Generate small, random versions of all input tables, covering the edge cases the feeds allow.

All data is synthetic, and much of it is deliberately malformed. Values come from short lists, so
nulls, ties, duplicates and boundary timestamps are common. One hot user has a third of all rows.
"""

from __future__ import annotations

import json
from datetime import datetime, timedelta
from random import Random

from tests.building import (
    CLICK_HEADER,
    at,
    encode_avro_body,
    encode_avro_frame,
    avro_schema,
    make_file_lines,
    payload,
)

HOT_USER = 7
# This user has many impressions with the same timestamp.
HIGH_VOLUME_USER = 4
ONE_MICROSECOND = timedelta(microseconds=1)

USERS = [None, 0, -5, 1, 2, 3, 4, 2**62, *[HOT_USER] * 4]
CREATIVES = [None, 0, 10, 10, 11, 12]
CAMPAIGNS = [None, 0, 20, 20, 21]
CONVERSION_TYPES = [
    None,
    "",
    "  ",
    "click",
    "click",
    " CLICK ",
    "signup",
    "Purchase",
    "purchase",
    "ÉCHO",
]
SITES = [
    None,
    "",
    " ",
    "a.test",
    " A.test ",
    "https://www.a.test:80/x?y",
    "www.www.b",
    "Ж.test",
]
TIMESTAMP_STRINGS = [
    "2025-03-09T02:30:00",
    "2025-03-09 02:30:00.123456",
    "2025-03-09T23:59:59.5Z",
    "2025-03-09T00:10:00+05:30",
    "2025-03-09T23:50:00-00:30",
    "2025-02-29T10:00:00",
    "2025-03-09T24:00:00",
    "2025-03-09",
]
AVRO_SCHEMAS = {
    1: avro_schema(
        bid_request_id="long", user_id=["null", "long"], auction_details="string"
    ),
    300: avro_schema(
        secure="boolean",
        ad_targeting_criteria=["string", "null"],
        user_id=["long", "null"],
        auction_details=["null", "string"],
        bid_request_id="long",
    ),
}


def make_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    """Return the rows of each input table in the format expected by `write_tables`."""
    rng = Random(seed)
    burst_times = [at(30, seconds=10 * n) for n in range(55)]
    impressions = [_random_impression(rng, key, _time(rng)) for key in range(150)]
    impressions += [
        (1000 + n, 10, HOT_USER, time, "a.test") for n, time in enumerate(burst_times)
    ]
    events = [_random_event(rng, key, _time(rng)) for key in range(150)]
    events += [
        (1000 + n, time, 3, 20, "click") for n, time in enumerate(burst_times[:12])
    ]
    events += [(2000, at(5), 99, 20, "signup")]
    bids = [_random_bid(rng, key) for key in range(80)]
    staged_burst = [(*row, at(30.25)) for row in impressions[150:]]
    impressions += [
        (10_000 * n, rng.choice(CREATIVES), HIGH_VOLUME_USER, at(), "")
        for n in range(1, 26)
    ]
    return {
        "ad_impressions": impressions,
        "clicks_conversions": events,
        "bid_requests": bids,
        "ad_impressions_stg": _random_staging_rows(rng, impressions, _random_impression)
        + staged_burst,
        "clicks_conversions_stg": _random_staging_rows(rng, events, _random_event),
        "bid_requests_stg": _random_staging_rows(
            rng, bids, lambda rng, key, _: _random_bid(rng, key)
        ),
        "user_profiles": 2 * [_profile(rng) for _ in range(40)],
        "impression_messages": _wrap_in_envelopes(
            rng, [(_random_payload(rng),) for _ in range(300)]
        ),
        "click_file_lines": _random_click_files(rng),
        "bid_messages": _wrap_in_envelopes(
            rng, [_random_bid_message(rng, index / 900) for index in range(900)]
        ),
        "bid_avro_frames": _wrap_in_envelopes(
            rng, [(_random_avro_frame(rng),) for _ in range(200)]
        ),
        "bid_avro_schemas": list(AVRO_SCHEMAS.items()),
    }


def _maybe_edge_case(rng: Random, default: object, *edge_cases: object) -> object:
    return default if rng.random() < 0.85 else rng.choice(edge_cases)


def _time(rng: Random) -> datetime | None:
    base_time = at(
        rng.choice([0, 24, 48, 192, 216]) + rng.choice([0, 0.5, 2.5, 12, 23.5])
    )
    return _maybe_edge_case(
        rng,
        base_time,
        None,
        base_time + ONE_MICROSECOND,
        base_time - ONE_MICROSECOND,
        datetime(1970, 1, 1),
    )


def _random_impression(rng: Random, key: int | None, time: datetime | None) -> tuple:
    return key, rng.choice(CREATIVES), rng.choice(USERS), time, rng.choice(SITES)


def _random_event(rng: Random, key: int | None, time: datetime | None) -> tuple:
    return (
        key,
        time,
        rng.choice(USERS),
        rng.choice(CAMPAIGNS),
        rng.choice(CONVERSION_TYPES),
    )


def _random_bid(rng: Random, key: int | None) -> tuple:
    details = {
        "auction_id": _maybe_edge_case(rng, 5, "5", 5.0, 5.5, 10**20, None),
        "floor_cents": _maybe_edge_case(rng, rng.randrange(5) * 25, "25", -1, True),
        "exchange": rng.choice(["east", " EAST ", "", 3, "west"]),
        "slot": _maybe_edge_case(rng, "300x250", None, ["300x250"]),
        "device_id": _maybe_edge_case(rng, f"d{rng.randrange(400)}", "", 7, None),
    }
    criteria = {
        "country": _maybe_edge_case(rng, "XA", 1),
        "device": "phone",
        "segments": _maybe_edge_case(
            rng, rng.sample(["a", " A", "É", "", 1, None, ["b"]], 3), "a", []
        ),
    }
    json_fields = [
        _maybe_edge_case(rng, json.dumps(doc), None, "", "[]", '{"cut')
        for doc in (details, criteria)
    ]
    return key, rng.choice(USERS), *json_fields


def _profile(rng: Random) -> tuple:
    user = rng.choice(USERS[1:])
    time = at(rng.choice([-48, 0, 12, 24, 200]))
    return (
        user,
        time,
        *[rng.choice([None, value, value]) for value in ("XA", "phone", "18-24")],
    )


def _random_staging_rows(
    rng: Random, target_rows: list[tuple], make_record
) -> list[tuple]:
    """Generate inserts, updates and duplicates. Some updates only replace 0 or '' with null."""
    hour = timedelta(hours=1)
    rows = []
    for _ in range(160):
        loaded_at = at(rng.choice([0, 24, 48]) + rng.choice([0, 0.5, 1, 2.5, 12]))
        delay = rng.choice(
            [
                0 * hour,
                hour / 2,
                hour / 2,
                hour,
                hour + ONE_MICROSECOND,
                -ONE_MICROSECOND,
                50 * hour,
            ]
        )
        time = _maybe_edge_case(rng, loaded_at - delay, None, at(9000))
        rows.append(
            (
                *make_record(
                    rng, _maybe_edge_case(rng, rng.randrange(190), None, 1), time
                ),
                loaded_at,
            )
        )
    for key, *values in rng.sample(target_rows, 50):
        updated_values = [
            None if value in (0, "") or rng.random() < 0.1 else value
            for value in values
        ]
        rows.append((key, *updated_values, at(rng.choice([12, 60]))))
    duplicates = [
        (*row[:-1], row[-1] + rng.choice([0, 0.25]) * hour)
        for row in rng.sample(rows, 50)
    ]
    return rows + duplicates


def _wrap_in_envelopes(rng: Random, bodies: list[tuple]) -> list[tuple]:
    """Wrap message bodies in envelopes spanning three days, with gaps in the partition offsets."""
    offsets, messages = {0: 32_760, 1: 5}, []
    for index, body in enumerate(bodies):
        partition = rng.choice([0, 0, 1])
        offsets[partition] += _maybe_edge_case(rng, 1, 1, 2, 40_000)
        received_at = at(72 + 144 * index // len(bodies) / 2)
        messages.append((index, partition, offsets[partition], received_at, *body))
    return messages


def _random_payload(rng: Random) -> str | None:
    def random_id_literal(number: int) -> str | None:
        edge_cases = (
            None,
            "null",
            "true",
            f'"{number}"',
            f'"{number}"',
            f"{number}.0",
            "1.5",
            "2e3",
        )
        return _maybe_edge_case(rng, str(number), *edge_cases, str(2**63), '"x"')

    text = payload(
        impression_id=random_id_literal(rng.randrange(190)),
        ad_creative_id=random_id_literal(10),
        user_id=random_id_literal(rng.choice([0, -5, HOT_USER])),
        timestamp=_maybe_edge_case(
            rng,
            json.dumps(_maybe_edge_case(rng, TIMESTAMP_STRINGS[0], *TIMESTAMP_STRINGS)),
            None,
            "5",
        ),
        website=json.dumps(
            _maybe_edge_case(rng, rng.choice(SITES[1:]), None, "é" * 255, "é" * 256)
        ),
        extra=rng.choice([None, None, '{"user_id":"x"}', "[1]", "0.25"]),
    )
    return _maybe_edge_case(
        rng, text, None, "", text[:-1], text + "}", f"[{text}]", "7", '{"a":1,"a":1}'
    )


def _random_click_files(rng: Random) -> list[tuple]:
    def random_csv_line(columns: list[str]) -> str:
        fields = {
            "click_conversion_id": _maybe_edge_case(
                rng, str(rng.randrange(190)), "", " 5 ", '"6"', "7.0"
            ),
            "event_timestamp": _maybe_edge_case(
                rng, TIMESTAMP_STRINGS[0], "", *TIMESTAMP_STRINGS
            ),
            "user_id": _maybe_edge_case(rng, "3", "", "-5", "+5", str(2**63)),
            "ad_campaign_id": rng.choice(["", "20", "21"]),
            "conversion_type": _maybe_edge_case(
                rng, rng.choice(CONVERSION_TYPES[1:]), '"a,""b"""', "x" * 51
            ),
        }
        line = ",".join(fields.get(name.strip('"'), "other") for name in columns)
        return _maybe_edge_case(
            rng, line, "", f'{line},"open', f"{line},more", line[:24], CLICK_HEADER
        )

    default_columns = CLICK_HEADER.split(",")
    arrivals = [
        (80, default_columns),
        (81, [f'"{name}"' for name in reversed(default_columns)]),
        (82, default_columns[1:]),
        (100, [*default_columns[:-1], "Conversion_Type"]),
        (101, default_columns),
        (125, ["user_id", "note", *default_columns]),
        (125, default_columns),
    ]
    lines = make_file_lines(99, at(126), ["no,records"])
    for file_id, (hour, columns) in enumerate(arrivals):
        records = [random_csv_line(columns) for _ in range(40)]
        lines += make_file_lines(file_id, at(hour), [",".join(columns), *records])
    return lines


def _random_bid_message(rng: Random, progress: float) -> tuple:
    """Generate a bid message. Records that cause batch rejection occur only during part of day two."""
    if rng.random() < 0.05:
        return "timed out", None, None, None, None
    user = None if 0.6 < progress < 0.61 else rng.choice([0, 3])
    text_fields = [
        _maybe_edge_case(rng, "{}", "", "é" * 255, "é" * 256) for _ in range(2)
    ]
    return None, _maybe_edge_case(rng, rng.randrange(190), None), user, *text_fields


def _random_avro_frame(rng: Random) -> bytes | None:
    schema_id = rng.choice(list(AVRO_SCHEMAS))
    record = {
        "bid_request_id": rng.randrange(100),
        "user_id": rng.choice(USERS),
        "auction_details": rng.choice(["", "{}", "é" * 200]),
        "ad_targeting_criteria": _maybe_edge_case(rng, "{}", None),
        "secure": True,
    }
    body = encode_avro_body(AVRO_SCHEMAS[schema_id], record)
    frame = encode_avro_frame(schema_id, body)
    invalid_frames = (
        None,
        frame[:3],
        frame[:-1],
        frame + b"\0",
        b"\1" + frame[1:],
        encode_avro_frame(2, body),
    )
    return _maybe_edge_case(rng, frame, *invalid_frames)
