"""Generate a small synthetic market dataset with deliberate edge cases and corrupt rows for testing."""

import json
import math
from random import Random

from tests.builders import END, START, utc_datetime
from wickwork.config import DAY, EPOCH_SECONDS_LIMIT, HOUR

# 2025-03-09 02:30 UTC. As a local time in New York, 02:30 that day is skipped by daylight saving time.
DST_GAP_TIMESTAMP = 1_741_487_400

EDGE_CASE_IDS = [
    "",
    "AAA-USD ",
    "aaa-usd",
    'a,"b"\\\r\nc',
    "NaN",
    "\U0001f56f-USD",
    "\uffee-USD",
    "#null",
]
PAIRS = [
    "AAA-USD",
    "BBB-USD",
    "BBB-AAA",
    "CCC-BBB",
    "DDD-CCC",
    "DDD-EEE",
    "USD-FFF",
    "GGG-HHH",
    "CCC-AAA",
]

BAD_CANDLES = [
    None,
    [],
    [START, 5, 6, 5, 6],
    [START, 5, 6, 5, 6, 1, 9],
    [0, 5, 6, 5, 6, 1],
    [-1, 0, 6, 5, 6, -1],
    [EPOCH_SECONDS_LIMIT, 5, 6, 5, 6, 1],
    [1e300, 5, 6, 5, 6, 1],
    [math.nan, 5, 6, 5, 6, 1],
    [None, 5, 6, 5, 6, 1],
    [END, 5, math.inf, 5, 6, 1],
    [END, -math.inf, 6, 5, 6, 1],
    [END, 5, 6, 5, None, 1],
    [END, 5, 6, 5, 6, math.nan],
    [END, 5, 6, 0, 6, 1],
    [END, 5, 6, 5, 6, -0.01],
    [END, 6, 5, 5, 6, 1],
]
BAD_ELEMENTS = [
    7,
    "text",
    f"[{START},1,2,1,2,3]",
    {"a": [1]},
    True,
    [START, "5", 6, True, [6], 1],
]
TIME_BOUNDS = [
    None,
    "",
    "2025-11-17",
    "2025-11-18T05:30:00+05:30",
    "2025-11-19T10:00:01",
    "2025-11-20T23:59:59Z",
    "2025-03-09T02:30:00",
    "2025-10-31T19:00:00-05:00",
    "1960-01-01",
    "9999-12-31T23:59:59Z",
]
INVALID_TIME_BOUNDS = [
    "yesterday",
    "2025-11-31",
    "2025-11-17T24:00:00",
    " 2025-11-17",
    "2025-11-17\n",
]


def generate_tables(seed: int = 7) -> dict[str, list[tuple]]:
    rng = Random(seed)
    stored_candles = _generate_stored_candles(rng)
    return {
        "stored_candles": stored_candles,
        "raw_candles": _generate_raw_candles(rng, stored_candles),
        "products": [(pair, *pair.split("-")) for pair in [*PAIRS, "NONE-USD"]]
        + [("", "", "USD")],
        "api_responses": _generate_responses(rng),
        "raw_archives": _generate_archives(rng),
        "load_requests": _generate_requests(rng),
        "trades": _generate_trades(rng),
    }


def _generate_ohlcv(rng: Random, base_price: float = 10.0) -> tuple[float, ...]:
    """Generate open, high, low, close and volume from a small set of values so ties and duplicates are common."""
    low, open_price, close, high = sorted(
        round(base_price + rng.randint(-9, 9) / 100, 3) for _ in range(4)
    )
    if rng.random() < 0.5:
        open_price, close = close, open_price
    if rng.random() < 0.03:
        close = high + 1
    return open_price, high, low, close, rng.choice([0.0, 1.0, 1.0, 2.5, 3.0, 40.0])


def _generate_raw_candle(rng: Random, ts: float) -> list[float]:
    open_price, high, low, close, volume = _generate_ohlcv(rng)
    return [ts, low, high, open_price, close, volume]


def _generate_stored_candles(rng: Random) -> list[tuple]:
    candles = {}
    for product in PAIRS:
        base_price = 10.0
        for hour in range(-rng.randint(60, 130), rng.randint(1, 60)):
            base_price += rng.randint(-5, 5) / 100
            if rng.random() < 0.9 and not -20 <= hour <= -18:
                candles[product, START + hour * HOUR] = _generate_ohlcv(rng, base_price)
            if rng.random() < 0.03:
                candles[product, START + hour * HOUR + 17] = _generate_ohlcv(
                    rng, base_price
                )
    for product in EDGE_CASE_IDS:
        for timestamp in rng.sample(
            [DST_GAP_TIMESTAMP, START - 1, START, END, END + 1], 2
        ):
            candles[product, timestamp] = _generate_ohlcv(rng)
    for step in range(70):
        price = 2.675 if step < 9 else 0.004
        flat_ohlcv = (price, price, price, price, 0.0)
        candles["SPARSE-USD", START - step * 4 * DAY] = (
            flat_ohlcv if step < 20 else _generate_ohlcv(rng)
        )
        candles["FLAT-USD", START + (step - 60) * HOUR] = (0.1, 0.1, 0.1, 0.1, 0.0)
    candles["EPOCH-USD", 0] = (2.67, 2.68, 2.67, 2.68, 1.0)
    rows = [(*key, *values) for key, values in candles.items()]
    return rng.sample(rows, len(rows))


def _generate_raw_candles(rng: Random, stored_candles: list[tuple]) -> list[tuple]:
    boundary_timestamps = [
        START - 0.5,
        START,
        END,
        END + 0.5,
        END + 1,
        DST_GAP_TIMESTAMP + 0.25,
    ]
    candles = [
        (product, _generate_raw_candle(rng, ts))
        for product in ["AAA-USD", "NEW-USD", ""]
        for ts in boundary_timestamps
    ]
    candles += [(rng.choice(PAIRS[:2]), candle) for candle in BAD_CANDLES] + [
        ("BAD-USD", None)
    ]
    for product, timestamp, open_price, high, low, close, volume in rng.sample(
        stored_candles, 40
    ):
        candles += [
            (product, [timestamp, low, high, open_price, close, volume])
        ] * rng.randint(1, 3)
    for _ in range(600):
        ts = START + rng.randint(-30, 70) * HOUR + rng.choice([0] * 12 + [0.5, 17])
        candles.append(
            (rng.choice(PAIRS[:2] * 6 + EDGE_CASE_IDS), _generate_raw_candle(rng, ts))
        )
    first_version = _generate_raw_candle(rng, START + HOUR)
    second_version = _generate_raw_candle(rng, START + HOUR)
    candles += [
        ("AAA-USD", rng.choice([first_version, second_version])) for _ in range(20)
    ]

    rng.shuffle(candles)
    fetch_times = [
        utc_datetime(START + DAY),
        utc_datetime(START + DAY, -1),
        utc_datetime(START + 2 * HOUR),
        utc_datetime(START + 3 * DAY, 250),
    ]
    rows = [
        (3 * seq - 50, record[0], rng.choice(fetch_times), record[1])
        for seq, record in enumerate(candles)
    ]
    rows.append(
        (
            2**62,
            "AAA-USD",
            utc_datetime(DST_GAP_TIMESTAMP),
            _generate_raw_candle(rng, START),
        )
    )
    return rows + rng.sample(rows, 60)


def _generate_elements(rng: Random) -> list:
    valid_candles = [
        _generate_raw_candle(rng, START + rng.randint(0, 5) * HOUR)
        for _ in range(rng.randint(0, 5))
    ]
    return valid_candles + rng.sample(
        BAD_CANDLES + BAD_ELEMENTS, rng.choice([0, 0, 1, 3])
    )


def _generate_responses(rng: Random) -> list[tuple]:
    invalid_bodies = [
        None,
        "",
        "[[1,2",
        "{}",
        "null",
        "5",
        "[1] trailing",
        "[1],[2]",
        "['a']",
        '"[]"',
    ]
    bodies = [
        json.dumps(_generate_elements(rng)) for _ in range(40)
    ] + invalid_bodies * 3
    bodies.append(json.dumps(BAD_CANDLES + BAD_ELEMENTS))
    rng.shuffle(bodies)
    requests = [
        (
            rng.choice(PAIRS[:3] + EDGE_CASE_IDS[:2]),
            *rng.sample(TIME_BOUNDS[2:] + INVALID_TIME_BOUNDS[:1], 2),
            rng.choice([3600, 3600, 300]),
        )
        for _ in range(45)
    ]
    return [
        (
            response_id,
            *rng.choice(requests),
            utc_datetime(END),
            rng.choice([200] * 6 + [None, 503]),
            body,
        )
        for response_id, body in enumerate(bodies)
    ]


def _generate_archives(rng: Random) -> list[tuple]:
    products = PAIRS[:2] + EDGE_CASE_IDS
    documents = [
        json.dumps(
            {product: _generate_elements(rng) for product in rng.sample(products, 2)},
            indent=2,
        )
        for _ in range(25)
    ]
    documents += [
        "",
        "{}",
        "[]",
        '{"A": null}',
        '{"A": [], "B": 5}',
        documents[0][:-1],
        documents[1] + "}",
    ]
    return [
        (archive_id, utc_datetime(START + rng.randint(0, 3)), text)
        for archive_id, text in enumerate(documents)
    ]


def _generate_requests(rng: Random) -> list[tuple]:
    product_lists = [
        None,
        [],
        [None],
        ["AAA-USD", "AAA-USD", None],
        ["UNKNOWN"],
        EDGE_CASE_IDS,
        ["SPARSE-USD", *PAIRS],
    ]
    starts = TIME_BOUNDS[:-2] * 2 + INVALID_TIME_BOUNDS
    ends = TIME_BOUNDS[:-1] * 3 + INVALID_TIME_BOUNDS
    rows = [
        (
            request_id,
            rng.choice(product_lists),
            rng.choice(starts),
            rng.choice(ends),
            rng.random() < 0.3,
        )
        for request_id in range(60)
    ]
    return [
        *rows,
        (99, ["EPOCH-USD", "SPARSE-USD", "NEW-USD"], *TIME_BOUNDS[-2:], False),
    ]


def _generate_trades(rng: Random) -> list[tuple]:
    trades = []
    for _ in range(500):
        ts = START + rng.choice([0, 0, DAY - HOUR]) + 300 * rng.randint(0, 30)
        traded_at = utc_datetime(ts, rng.choice([0, 0, 1, -1]))
        received_at = utc_datetime(ts + rng.choice([0, 1, 1, HOUR, 2 * HOUR, 2 * DAY]))
        price = rng.choice([10.0, 10.2, 9.8] + [10 + rng.randint(-15, 15) / 100] * 6)
        product = rng.choice(PAIRS[:2] * 5 + EDGE_CASE_IDS[:4])
        trades.append((product, traded_at, received_at, price, rng.randint(1, 8) / 4))
    for ts in (-HOUR - 0.5, -0.5, 0, HOUR, DST_GAP_TIMESTAMP, DST_GAP_TIMESTAMP + 300):
        trades.append(
            (
                "EPOCH-USD",
                utc_datetime(ts),
                utc_datetime(ts + 1),
                rng.uniform(1, 2),
                1.0,
            )
        )
    trades.append(
        ("AAA-USD", utc_datetime(START + 400 * DAY), utc_datetime(START), 10.0, 1.0)
    )
    trades.append(("AAA-USD", None, utc_datetime(START), 10.0, 1.0))
    for invalid_value in (None, 0.0, -1.0, math.nan, math.inf):
        trades += [
            ("AAA-USD", utc_datetime(START), utc_datetime(START), *amounts)
            for amounts in ((invalid_value, 1.0), (10.0, invalid_value))
        ]
    rng.shuffle(trades)
    rows = [(2**60 + index, *trade) for index, trade in enumerate(trades)]
    return rows + rng.sample(rows, 50)
