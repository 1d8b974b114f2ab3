"""A small synthetic market dataset covering the edge cases that the table schemas allow."""

from __future__ import annotations

import hashlib
import math
import random
from datetime import date, timedelta

from tests.builders import (
    HEADER,
    make_bar,
    chicago,
    make_csv_lines,
    instrument,
    make_minute_bars,
    numbered_lines,
    run,
    staged,
)

NO_BREAK_SPACE = "\N{NO-BREAK SPACE}"


def make_edge_case_tables(seed: int = 7) -> dict[str, list]:
    rng = random.Random(seed)
    bars = _make_bars(rng)
    files = _make_import_files()
    first_file_hash = hashlib.sha256(
        "".join(f"{line}\n" for line in files[1][-1]).encode()
    ).hexdigest()
    return {
        "instruments": [
            *map(instrument, range(1, 7)),
            instrument(7, "sym1"),
            instrument(8, "SYM1 "),
        ],
        "imports": [
            run(
                1,
                status="success",
                ts_min_utc=0,
                ts_max_utc=chicago("2024-10-30 12:00"),
                row_count_inserted=2**31 - 1,
                row_count_updated=9,
            ),
            run(2, merge_policy="overwrite", started_at_utc=1_700_000_500),
            run(3, started_at_utc=1_600_000_000, source_hash=first_file_hash),
            run(4, merge_policy="overwrite", instrument_id=2),
            run(
                5,
                status="success",
                instrument_id=3,
                source_hash=first_file_hash,
                ts_min_utc=0,
            ),
            run(6, error_summary="first line\nsecond line"),
        ],
        "bars_1m": bars,
        "staged_bars": _make_staged_bars(rng, bars),
        "import_files": [
            (file_id, *file_spec[:-1], 1_750_000_000 - file_id // 3)
            for file_id, file_spec in files.items()
        ],
        "import_lines": [
            line
            for line in numbered_lines(
                {file_id: file_spec[-1] for file_id, file_spec in files.items()}
                | {99: [HEADER]}
            )
            if line[:2] not in {(2, 4), (2, 5), (14, 1)}
        ]
        + [(2, 2**40, "far beyond the others")],
        "analysis_requests": _make_analysis_requests(rng),
        "gap_requests": _make_gap_requests(random.Random(seed)),
        "chart_requests": [
            (1, 1, -(2**63), 2**63 - 1, None, None, None),
            (
                2,
                1,
                chicago("2024-11-03 00:30"),
                chicago("2024-11-03 03:00"),
                20241103,
                "ON",
                16,
            ),
            (3, 1, 5, 4, 20241103, None, None),
            (4, 2, None, 2**40, 20241029, "rth", None),
            (5, None, 0, 2**40, 20241029, "RTH", 0),
            (6, 5, -(2**40), 2**40, 20241030, None, 0),
            (7, 2, 0, None, 20241029, None, 3),
        ],
        "window_specs": [
            (1, "ON", 1020, 509),
            (2, None, 0, 1439),
            (3, "one", 61, 61),
            (4, "roll", 930, 1049),
            (5, "ON", 1020, 509),
            (6, "wrap", 1385, 94),
            (-7, "bad", -1, 5),
            (8, "open", None, 5),
            (-9, "all", 1, 0),
        ],
        "market_calendar": [
            (20241029, "early_close", 700, None),
            (20241029, "early_close", 650, None),
            (20241030, "early_close", None, None),
            (20241031, "early_close", 2**31 - 1, None),
            (20241101, "early_close", -5, None),
            (20241104, "early_close", 300, None),
            (20241105, "holiday", None, None),
            (20241105, "early_close", 700, None),
            (20241106, "Holiday", None, None),
            (None, "holiday", None, None),
            (20241107, None, 600, None),
        ],
    }


def _make_random_walk_bars(
    rng: random.Random,
    instrument_id: int,
    start_ts: int,
    minutes: int,
    price: float,
    drift: float,
) -> list[dict]:
    bars = []
    for offset in range(minutes):
        close = price + round(rng.gauss(drift, 1)) / 4
        high = max(price, close) + rng.randrange(2) / 4
        low = min(price, close) - rng.randrange(2) / 4
        values = {
            "high": high,
            "low": low,
            "close": close,
            "volume": rng.choice([0, 3, 40, 2**32 + 1]),
        }
        import_id = rng.choice([None, 1, 5])
        bars.append(
            make_bar(
                start_ts + 60 * offset,
                price,
                instrument_id=instrument_id,
                source_import_id=import_id,
                **values,
            )
        )
        price = close
    return bars


def _make_bars(rng: random.Random) -> list[dict]:
    """Generate 24-hour data for three instruments across a weekend and the autumn DST change, plus edge-case bars."""
    bars = []
    for day in range(14):
        session_start = chicago(f"{date(2024, 10, 27) + timedelta(day)} 17:00")
        drift = rng.gauss(0, 0.08)
        minutes = (
            chicago(f"{date(2024, 10, 28) + timedelta(day)} 17:00") - session_start
        ) // 60
        for instrument_id, base_price in ((1, 100), (2, 0), (3, -30)):
            day_bars = _make_random_walk_bars(
                rng,
                instrument_id,
                session_start,
                minutes,
                base_price + rng.randrange(-8, 8),
                drift,
            )
            missing_rate = rng.choice(
                [
                    0,
                    0,
                    0,
                    0.02,
                    0.02,
                    0.15 if instrument_id == 3 else 0,
                    1 if instrument_id == 3 else 0,
                ]
            )
            bars += [row for row in day_bars if rng.random() >= missing_rate]
    instrument_3_bars = [row for row in bars if row["instrument_id"] == 3]
    edge_cases = [
        {"high": math.nan},
        {"high": math.inf},
        {"low": -math.inf},
        {"open": math.nan},
        {"close": 999.0},
        {"high": 20.0},
    ]
    for row, overrides in zip(
        rng.sample(instrument_3_bars, len(edge_cases)), edge_cases
    ):
        row.update(overrides)
    return [
        *bars,
        # Bars not aligned to the minute that overfill a bucket, and a bar whose trading date contradicts its timestamp.
        *make_minute_bars(chicago("2024-10-29 09:00") + 30, 5),
        make_bar(
            chicago("2024-10-28 09:00") + 1,
            high=160.0,
            low=40.0,
            trading_date_ct_int=20241108,
        ),
        *make_minute_bars("2024-10-29 08:30", 450, 50.0, instrument_id=4),
        *make_minute_bars("2024-11-07 08:30", 450, 50.0, instrument_id=4),
        *make_minute_bars("2024-11-08 08:30", 405, 51.0, instrument_id=4),
        make_bar("2024-10-30 16:30", instrument_id=5),
        make_bar(-90, instrument_id=5, trading_date_ct_int=20240230),
        make_bar(2**33, instrument_id=5, trading_date_ct_int=-7),
    ]


def _make_staged_bars(rng: random.Random, bars: list[dict]) -> list[dict]:
    new_bars = _make_random_walk_bars(
        rng, 1, chicago("2024-12-01 17:00"), 1400, 100, 0.05
    )
    new_bars += _make_random_walk_bars(rng, 6, chicago("2024-12-02 08:00"), 90, 5, 0)
    rows = new_bars + rng.sample(bars, 200)
    edge_cases = [
        {"high": 500.0},
        {"close": -1.0},
        {"volume": 77},
        {"high": math.nan},
        {"low": math.nan},
        {"open": None},
        {"volume": -1},
        {"trades_count": -1},
        {"ct_minute_of_day": 1440},
        {"instrument_id": 404},
        {"instrument_id": None},
        {"ts_start_utc": None},
        {"trading_date_ct_int": 20250115},
        {"trading_date_ct_int": 99},
        {"ct_minute_of_day": 3},
        {"high": -999.0},
        {},
    ]
    rows += [row | rng.choice(edge_cases) for row in rng.choices(rows, k=400)]
    rows += [new_bars[940] | {"volume": volume} for volume in range(900)]
    rows = [
        row | {"source_import_id": rng.choice([None, 1, 2, 2, 3, 3, 4, 404])}
        for row in rows
    ]
    rows.append(new_bars[0] | {"source_import_id": 6, "low": None})
    rng.shuffle(rows)
    staged_rows = staged(rows, first_id=-20)
    return staged_rows + staged_rows[:50]


def _make_import_files() -> dict[int, tuple]:
    """Return a mapping of file ID to (file name, symbol, time zone, merge policy, lines)."""
    clean_lines = [HEADER, *make_csv_lines("2024-10-28 08:50", 40)]
    dirty_lines = [
        f'"Note, if any",{NO_BREAK_SPACE}Time\t,C,O,H,L,V,VOL,"# OF TRADES",vol',
        *(
            f'"a ""b"", c",11/3/2024 1:{minute}, 2 ,"1",3e0,+.5,x,y,\t7.9,-0.5'
            for minute in range(30)
        ),
        *("", "   ", ",", "short", HEADER),
        ",1730620800,1,1,1,1,,,1,1,extra",
        ",20241103  2:5:07,1.,1,1,1,,,1,3000000000",
        *(
            f",2024-11-04 09:00,{number},1,1,1,,,1,1"
            for number in (
                "nan",
                "inf",
                "1d",
                "0x1p3",
                "1_0",
                '"1,234.50"',
                "1e999",
                ".",
            )
        ),
        *(
            f",2024-11-04 09:00,1,1,{high},1,,,{trades},{volume}"
            for high, trades, volume in (
                (0, 1, 1),
                (1, -1, 1),
                (0, -1, -1),
                (1, 1, "1e19"),
            )
        ),
        *(
            f",{timestamp},1,1,1,1,,,1,1"
            for timestamp in (
                "2024-02-30 09:00",
                "2024-11-04T09:00",
                "2024-11-04",
                "2024-11-04 24:00",
                "253402300800",
            )
        ),
    ]
    return {
        1: ("a.csv", "SYM1", None, None, clean_lines),
        2: (
            "a.csv",
            "SYM1",
            "America/New_York",
            "overwrite",
            [
                HEADER,
                *make_csv_lines("2024-10-28 09:55", 20, 7)[::-1],
                "1730124001,1,2,0,1,5,5",
            ],
        ),
        3: ("b.CSV", "NEW", None, "overwrite", dirty_lines),
        4: (
            "c.csv",
            "NEW",
            "UTC",
            "skip",
            [
                HEADER,
                *make_csv_lines("2024-11-03 06:20", 30),
                *make_csv_lines("2024-11-03 06:45", 3, 1),
            ],
        ),
        5: ("d.csv", "sym1", None, None, clean_lines),
        6: ("e.txt", "REFUSED", None, None, clean_lines),
        7: (".csv", "SYM1", None, None, clean_lines),
        8: ("f.csv", "SYM1", "+02:00", None, clean_lines),
        9: ("g.csv", "SYM1", None, "Skip", clean_lines),
        10: (
            "h.csv",
            "SYM2",
            None,
            None,
            [HEADER, *make_csv_lines("2025-03-09 01:50", 15)],
        ),
        11: (
            "i.csv",
            "SYM2",
            None,
            None,
            [HEADER, *make_csv_lines("2025-03-10 09:00", 15, step_minutes=5)],
        ),
        12: ("j.csv", "SYM2", None, None, [HEADER]),
        13: ("k.csv", "EMPTY", None, None, []),
        14: ("l.csv", "SYM2", None, None, [HEADER, *clean_lines]),
        15: ("m.csv", "SYM2", None, None, [HEADER.replace(",", ";"), "1;2"]),
        16: (
            "n.csv",
            "SYM2",
            "Asia/Kolkata",
            None,
            [HEADER, *make_csv_lines("2040-01-02 09:00", 3)],
        ),
        17: ("o.csv", "SYM2", None, None, clean_lines[:2]),
        18: (
            "p.csv",
            "SYM1",
            None,
            "overwrite",
            [HEADER, *make_csv_lines("2024-10-28 09:10", 9, 55)],
        ),
    }


def _make_analysis_requests(rng: random.Random) -> list[dict]:
    windows = [
        (510, 959),
        (1020, 509),
        (510, 569),
        (570, 959),
        (515, 700),
        (1385, 94),
        (60, 119),
        (960, 1019),
        (61, 61),
    ]
    edge_cases = [
        {"x_start": -1},
        {"y_end": 1440},
        {"x_tol": math.nan},
        {"y_tol": 1.5},
        {"policy_mode": "strict"},
        {"direction": "UP"},
        {"order_rule": None},
        {"rolling_length_days": 0},
        {"start_date": 20250101},
        {"instrument_id": None},
        {"x_end": None},
        {"instrument_id": 404},
        {"start_date": -(2**31), "end_date": 2**31 - 1},
        {"rolling_length_days": 2**31 - 1},
        {"policy_mode": "STRICT"},
        {"policy_mode": "STRICT", "x_tol": 0.0, "y_tol": 0.0},
        {"x_start": 2**31 - 1, "x_end": -(2**31)},
    ]
    requests = []
    for request_id, overrides in enumerate(edge_cases + [{}] * 50):
        bounds = dict(
            zip(
                ("x_start", "x_end", "y_start", "y_end"),
                rng.choice(windows) + rng.choice(windows),
            )
        )
        choices = {
            "instrument_id": [1, 1, 2, 3, 4, 5],
            "start_date": [20241000, 20241030],
            "end_date": [20241104, 20241199],
            "order_rule": ["ANY", "ANY", "Y_ENDS_BEFORE_X_START"],
            "direction": ["up", "down", "either", "both"],
            "min_break_size": [None, -1.0, 0.25, 4.0],
            "policy_mode": ["ALLOW_MISSING_UP_TO"],
            "x_tol": [0.0, 0.1, 1.0],
            "y_tol": [0.3, 1.0],
            "rolling_length_days": [1, 3, 5],
        }
        requests.append(
            {"request_id": request_id}
            | bounds
            | {name: rng.choice(values) for name, values in choices.items()}
            | overrides
        )
    return requests


def _make_gap_requests(rng: random.Random) -> list[dict]:
    windows = [
        (510, 959),
        (510, 569),
        (1020, 509),
        (930, 1049),
        (959, 959),
        (1385, 94),
        (0, 1439),
    ]
    edge_cases = [
        {"instrument_id": None},
        {"instrument_id": 404},
        {"fill_b_end": 1440, "x_tol": 2.0},
        {"policy_mode": "STRICT", "x_tol": 0.5},
        {"y_tol": math.nan},
        {"start_date": 20241105, "end_date": 20241104},
    ]
    requests = []
    for request_id in range(80):
        candidate_windows = windows[: rng.choice([3, len(windows)])]
        request = {
            "gap_request_id": request_id,
            "instrument_id": rng.randint(1, 6),
            "start_date": rng.choice(
                [-(2**31), 20241030, 20241103, 20241107, 20241107]
            ),
            "end_date": rng.choice([20241107, 2**31 - 1]),
            "policy_mode": "ALLOW_MISSING_UP_TO",
            "x_tol": rng.choice([0.0, 0.1, 1.0]),
            "y_tol": rng.choice([0.0, 0.1, 1.0]),
        }
        if request["instrument_id"] == 4:
            request["start_date"] = 20241107
        for name in ("close", "open", "fill_a", "fill_b"):
            request[f"{name}_start"], request[f"{name}_end"] = rng.choice(
                candidate_windows
            )
        requests.append(
            request | (edge_cases[request_id] if request_id < len(edge_cases) else {})
        )
    return requests
