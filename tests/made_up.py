"""Synthetic input tables for the tests. All tickers, pages, requests and data quality issues are fictional."""

from __future__ import annotations

import math
import random
import uuid
from collections.abc import Iterable, Iterator, Sequence
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from candlemill.sources.tables import SCHEMAS

ARROW_TYPES = {
    "bigint": pa.int64(),
    "string": pa.string(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}
REFERENCE_TIMESTAMP = datetime(2025, 4, 7, 12, tzinfo=UTC)
CSV_HEADER = "Date,Open,High,Low,Close,Volume,Dividends,Stock Splits,Ticker"

TICKERS = [
    "AAA",
    "aaa",
    "AAA ",
    "^IDX",
    "B-B.JP",
    "ÉCO",
    "Ｚ",
    "😀",
    'Q"T',
    "#1",
    "FLAT",
    "UP",
    "ONE",
    "",
]
SECTORS = [
    "Technology",
    "Technology",
    "technology",
    "Financials",
    "Food, Drink & Farming",
    "",
    None,
]
COUNTRIES = [
    "United States",
    "United  States",
    "Brazil",
    "Japan",
    "France",
    "Other",
    "",
    None,
]
INVALID_PRICES = [None, math.nan, math.inf, -math.inf, 0.0, -3.5]
EDGE_CASE_NUMBERS = ["", "0", "-2", "+3.", ".5", "1e2", "1.5E-1"]
INVALID_NUMBERS = [
    "n/a",
    "NaN",
    "inf",
    " 1",
    "1 ",
    "1d",
    "0x10",
    "1e",
    ".",
    "-",
    "1_0",
    "١",
]
INVALID_DATES = [
    "2025-02-30",
    "2025-1-2",
    "2025-01-02T10:00:00",
    "2025-01-02 25:00:00",
    "2025-01-02+09:00",
    "soon",
]


def append_rows(
    data_dir: Path, table_name: str, rows: Iterable[Sequence | dict]
) -> str:
    """Append rows (tuples, or dicts that may omit columns) to a table as a Parquet file and return ``data_dir``."""
    schema = pa.schema(
        (name, ARROW_TYPES[dtype])
        for name, dtype in map(str.split, SCHEMAS[table_name].split(","))
    )
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    table_dir = data_dir / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    # Write to a temporary name, then rename, so a running streaming query never reads a partial file.
    pq.write_table(pa.Table.from_pylist(records, schema), table_dir / "_incomplete")
    (table_dir / "_incomplete").rename(table_dir / f"{uuid.uuid4().hex}.parquet")
    return str(data_dir)


def make_daily_bar_rows(
    closes_by_ticker: dict[str, Sequence[float]], start_date: date = date(2024, 1, 1)
) -> list[dict]:
    """Build ``daily_bars`` rows with the given close prices on consecutive days."""
    bars = [
        {
            "ticker": ticker,
            "trade_date": start_date + timedelta(offset),
            "close_price": float(close),
        }
        for ticker, closes in closes_by_ticker.items()
        for offset, close in enumerate(closes)
    ]
    return [
        {**bar, "bar_id": bar_id, "fetch_id": 1, "fetched_at": REFERENCE_TIMESTAMP}
        for bar_id, bar in enumerate(bars)
    ]


def write_dirty_tables(data_dir: Path, seed: int = 7) -> str:
    """Write all input tables with injected data quality issues and return ``data_dir``."""
    rng = random.Random(seed)
    symbols = [*TICKERS, "GHOST", "%5EIDX", None]
    tables = {
        "daily_bars": _generate_daily_bars(rng),
        "crypto_bars": _shuffle_and_number_rows(
            rng, _generate_candles(rng, ["VELQ-USD", "AAA", "FLAT", "UP", "ONE"])
        ),
        "archive_bars": _generate_archive_bars(rng),
        "bar_files": _generate_bar_files(rng),
        "price_lines": _shuffle_and_number_rows(rng, _generate_price_lines(rng)),
        "spot_ticks": _generate_spot_ticks(rng),
        "data_requests": _shuffle_and_number_rows(rng, _generate_requests(rng)),
        "instruments": [
            ("UP", "Up", "Technology", "Canada"),
            *(
                (
                    rng.choice(symbols),
                    rng.choice(['A "B", Inc.', "Øl", "", None]),
                    rng.choice(SECTORS),
                    country,
                )
                for country in COUNTRIES * 4
            ),
        ],
        "master_tickers": [
            (rng.choice([*symbols, "T1", "T2", "T3", "T4"]),) for _ in range(40)
        ],
        "watch_lists": [
            (rng.choice(symbols), rng.choice(["a", "A", "", None])) for _ in range(50)
        ],
        "work_tickets": [
            (
                REFERENCE_TIMESTAMP + timedelta(hours=6 * rng.randrange(40)),
                1,
                rng.choice(["P", "p ", "", None]),
                status,
            )
            for status in ["Vencida", "Vencida", "vencida", None] * 40
        ],
        "web_pages": [],
    }
    for table_name, rows in tables.items():
        append_rows(data_dir, table_name, rows)
    return str(data_dir)


def _maybe_inject_fault(
    rng: random.Random, probability: float, faults: Sequence, value
):
    return rng.choice(faults) if rng.random() < probability else value


def _shuffle_and_number_rows(rng: random.Random, rows: Iterable[tuple]) -> list[tuple]:
    shuffled = list(rows)
    rng.shuffle(shuffled)
    return [(row_id, *row) for row_id, row in enumerate(shuffled, start=-5)]


def _generate_candles(rng: random.Random, tickers: Sequence[str]) -> Iterator[tuple]:
    """Yield OHLCV rows by ticker and date, with date gaps, multiple revisions per date and low-cardinality values."""
    date_ranges = {
        date(1969, 12, 25): 12,
        date(2019, 12, 20): 25,
        date(2021, 3, 15): 40,
        date(2023, 12, 20): 480,
    }
    days = [
        start + timedelta(offset)
        for start, length in date_ranges.items()
        for offset in range(length)
    ]
    for ticker in tickers:
        num_days = {"ONE": 1, "aaa": 25, "UP": 200}.get(ticker, rng.randrange(60, 300))
        for day in rng.sample(days, num_days):
            for _ in range(rng.choice([1, 1, 1, 2, 4])):
                if ticker in ("FLAT", "UP"):
                    prices = [0.1 if ticker == "FLAT" else 5 + days.index(day) / 7] * 4
                else:
                    prices = [
                        _maybe_inject_fault(
                            rng,
                            0.1,
                            INVALID_PRICES,
                            rng.choice([10.0, 10.5, 11.0, 9.37]),
                        )
                        for _ in range(4)
                    ]
                yield ticker, day, *prices, _maybe_inject_fault(
                    rng, 0.15, [None, 0, 2**40], rng.randrange(3) * 100
                )


def _generate_daily_bars(rng: random.Random) -> list[tuple]:
    def generate_extra_fields() -> tuple:
        corporate_actions = (
            _maybe_inject_fault(rng, 0.05, [None, math.nan, 0.25], 0.0)
            for _ in range(3)
        )
        return (
            *corporate_actions,
            rng.randrange(5),
            REFERENCE_TIMESTAMP + timedelta(hours=rng.randrange(2)),
        )

    return _shuffle_and_number_rows(
        rng,
        (
            (*candle, *generate_extra_fields())
            for candle in _generate_candles(rng, TICKERS)
        ),
    )


def _generate_archive_bars(rng: random.Random) -> Iterator[tuple]:
    for ticker, day, *ohlcv in _generate_candles(
        rng, ["AAA", "AAA ", "FLAT", "GONE", "", None]
    ):
        bar_time = datetime(
            day.year,
            day.month,
            day.day,
            rng.choice([0, 23]),
            59,
            59,
            rng.choice([0, 999_999]),
            UTC,
        )
        numeric_strings = [
            _maybe_inject_fault(
                rng,
                0.4,
                [*EDGE_CASE_NUMBERS, *INVALID_NUMBERS, "0.1 USD", "0\n", None],
                "0.0",
            )
            for _ in range(2)
        ]
        row = (
            ticker,
            _maybe_inject_fault(rng, 0.05, [None], bar_time),
            *ohlcv,
            *numeric_strings,
            rng.choice(SECTORS),
        )
        yield from [row] * rng.choice([1, 1, 2])


def _generate_bar_files(rng: random.Random) -> Iterator[tuple]:
    directories = [
        "in/node-01",
        "in/node-1/node-234",
        "in",
        "in/a_b",
        "in/_old",
        "_in",
        "in/validation_results/x",
    ]
    for file_index in range(150):
        ticker = rng.choice(
            [*TICKERS, "a.csv", "_U", *(f"T{index}" for index in range(40))]
        )
        path = f"{rng.choice(directories[:4] * 4 + directories)}/{file_index}/{ticker}{rng.choice(['.csv'] * 12 + ['.csv.tmp'])}"
        yield path, REFERENCE_TIMESTAMP, _maybe_inject_fault(
            rng, 0.06, ["", "\n\r\n", CSV_HEADER], _generate_bar_file_text(rng, ticker)
        )


def _generate_bar_file_text(rng: random.Random, ticker: str) -> str:
    header = CSV_HEADER.split(",") + _maybe_inject_fault(
        rng, 0.2, [["Capital Gains"], ["Close"], ["x", "x"], [""]], []
    )
    header = [
        _maybe_inject_fault(rng, 0.02, [name.lower(), f" {name}"], name)
        for name in header
        if rng.random() > 0.02
    ]
    if rng.random() < 0.2:
        rng.shuffle(header)
    edge_case_rate = rng.choice([0, 0.05])
    error_rate = rng.choice([0, 0, 0, 0.004])
    time_suffix = rng.choice(["", " 00:00:00", " 00:00:00+09:00", " 23:30:00-05:00"])
    spread = rng.choice([0, 1, 1])
    lines = [",".join(header)]
    for offset in range(rng.choice([-4, -4, 9]), rng.choice([20, 62, 62])):
        day = date(2025, 1, 1) + timedelta(
            _maybe_inject_fault(rng, edge_case_rate, [0, 7], offset)
        )
        date_str = _maybe_inject_fault(
            rng,
            2 * error_rate,
            INVALID_DATES,
            _maybe_inject_fault(
                rng, edge_case_rate, ["", f"{day}"], f"{day}{time_suffix}"
            ),
        )
        text_fields = {
            "Date": date_str,
            "Ticker": _maybe_inject_fault(rng, 2 * error_rate, ["", "AAA"], ticker),
        }
        numeric_fields = {
            "High": f"{5 + spread}.0",
            "Low": f"{5 - spread}",
            "Volume": "1200.9",
        }
        fields = [
            text_fields.get(
                name,
                _maybe_inject_fault(
                    rng,
                    error_rate,
                    INVALID_NUMBERS,
                    _maybe_inject_fault(
                        rng, edge_case_rate, EDGE_CASE_NUMBERS, default
                    ),
                ),
            )
            for name, default in (
                (name, numeric_fields.get(name, "5")) for name in header
            )
        ]
        fields = _maybe_inject_fault(
            rng,
            error_rate,
            [fields * 2, header],
            _maybe_inject_fault(rng, edge_case_rate, [fields[:3], []], fields),
        )
        lines.append(",".join(fields))
    return (
        rng.choice(["", "\n"])
        + rng.choice(["\n", "\r\n"]).join(lines)
        + rng.choice(["", "\n"])
    )


def _generate_price_lines(rng: random.Random) -> Iterator[tuple]:
    for _ in range(900):
        day = rng.choice([date(2023, 3, 30), date(2022, 11, 25)]) + timedelta(
            rng.randrange(12)
        )
        date_str = _maybe_inject_fault(
            rng,
            0.2,
            ["Date", "2023-04-31", f" {day}", f"{day} 00:00:00", f"{day}9"],
            f"{day}",
        )
        prices = [
            _maybe_inject_fault(
                rng, 0.4, EDGE_CASE_NUMBERS + INVALID_NUMBERS, rng.choice(["9.5", "10"])
            )
            for _ in range(2)
        ]
        fields = [date_str, rng.choice(TICKERS), *prices]
        yield rng.choice(["A b.csv", "%=.csv"]), ",".join(
            _maybe_inject_fault(rng, 0.1, [[], fields[:3], [*fields, ""]], fields)
        )
    yield "lonely.csv", "2023-04-04,NONE,,"


def _generate_spot_ticks(rng: random.Random) -> list[tuple]:
    def make_payload(amount: str) -> str:
        return f'{{"data":{{"amount":{amount},"base":"X"}}}}'

    valid_payload = make_payload('"1.5"')
    edge_case_payloads = [
        *map(
            make_payload,
            [
                "1.5",
                "null",
                '"-1"',
                '"1."',
                '".5"',
                '"1e3"',
                '"1\\n"',
                '"\\u0031"',
                '["1"]',
                '"007.10"',
            ],
        ),
        *(
            None,
            "",
            "<html>",
            "null",
            "[]",
            '"1"',
            '{"amount":"1"}',
            '{"data":"1"}',
            '{"Data":{"amount":"1"}}',
        ),
        *(
            f"{valid_payload} x",
            f"{valid_payload}}}",
            f"{valid_payload},{valid_payload}",
            f"[{valid_payload}]",
            f" {valid_payload}\n",
            valid_payload[:-1],
            valid_payload.replace('"', "'"),
        ),
        *(
            f'{valid_payload},"x":1',
            '{"fee":{"amount":"9"}, "data": {"x": {"amount": "8"}, "amount": "2"}}',
        ),
    ]
    polls = [
        (
            rng.choice(["velq", "VELQ", "ormu"]),
            REFERENCE_TIMESTAMP
            + timedelta(
                hours=12 * rng.randrange(3), seconds=rng.choice([-0.001, 0, 59.9, 60])
            ),
            _maybe_inject_fault(
                rng, 0.5, edge_case_payloads, make_payload(f'"{rng.randrange(99)}.50"')
            ),
        )
        for _ in range(400)
    ]
    ticks = _shuffle_and_number_rows(rng, [*polls, ("mute", REFERENCE_TIMESTAMP, None)])
    return ticks + rng.sample(ticks, 60)


def _generate_requests(rng: random.Random) -> Iterator[tuple]:
    date_strings = "1969-12-28 2021-04-01 2024-01-31 2024-02-29 2024-03-02 2025-03-01 2025-02-29 2024-3-1".split()
    for _ in range(120):
        requested_at = datetime(
            2025,
            rng.choice([1, 3]),
            rng.choice([1, 31]),
            rng.choice([0, 23]),
            tzinfo=UTC,
        )
        start = rng.choice(date_strings)
        end = rng.choice(date_strings)
        periods = [
            "",
            ",",
            ", Default DATE range",
            ",x,use default date range",
            f",{start}",
            f", {start} to {end} , x",
        ]
        chat_text = rng.choice(
            ["aaa", " AAA ", "éco", "FLAT", "GHOST", ""]
        ) + rng.choice([*periods, f", {start} to", ",x"])
        yield "chat", requested_at, _maybe_inject_fault(rng, 0.05, [None], chat_text)

        select_list = rng.choice(
            [
                "*",
                "Close",
                "Ticker,Date ,  Low",
                "Open, Open",
                "close",
                "*, Low",
                "Low,",
            ]
        )
        ticker_list = rng.choice(
            [
                "AAA",
                "'AAA ', aaa,AAA , 'AAA'",
                "^IDX, GHOST",
                "''",
                "AAA,",
                "'AAA",
                "",
                None,
                None,
            ]
        )
        query = (
            f"SELECT {select_list} FROM bars WHERE Date BETWEEN {start} AND '{end}' "
            f"{'' if ticker_list is None else f'AND Ticker IN ({ticker_list})'} "
            f"ORDER BY Date DESC LIMIT {rng.choice([0, 7, 10**20])}"
        )
        variants = [None, query.lower(), f"{query}; DROP TABLE bars", f" {query} "]
        yield "builder", requested_at, _maybe_inject_fault(rng, 0.2, variants, query)
