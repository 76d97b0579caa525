"""Generate synthetic market data for tests, with deliberately injected data quality issues."""

from __future__ import annotations

import math
import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

START = datetime(2022, 12, 1)
PRICES = ("open_price", "high_price", "low_price", "close_price")
INVALID_PRICES = (None, math.nan, math.inf, -math.inf, 0.0, -3.5)

_TYPES = {
    **dict.fromkeys([*PRICES, "price", "ratio"], pa.float64()),
    **dict.fromkeys(["trading_date", "traded_at"], pa.timestamp("us")),
    **dict.fromkeys(
        ["ticker", "exchange_code", "remark", "issuer_name", "sector"], pa.string()
    ),
    **dict.fromkeys(["output_name", "kind"], pa.string()),
    "ex_date": pa.date32(),
    "window_rows": pa.int32(),
    "settlement": pa.struct([("price", pa.float64()), ("basis", pa.string())]),
    "flags": pa.list_(pa.string()),
}


def write_market(output_dir: Path, empty: bool = False, seed: int = 7) -> str:
    """Write all tables, with their rows in random order."""
    rng = random.Random(seed)
    delivered_bars = _simulate_deliveries(_generate_all_bars(rng), rng)
    cutoff = len(delivered_bars) * 9 // 10
    updates = delivered_bars[cutoff - 5 :] + delivered_bars[cutoff + 3 : cutoff + 9] * 2
    index_bars = _simulate_deliveries(
        _generate_random_walk(rng, None, _generate_timestamps(600, hours=10, skip=12)),
        rng,
    )
    date_only_bars = [
        bar | {"trading_date": _to_date(bar["trading_date"])}
        for bar in delivered_bars[::3]
    ]
    fund_rows = [_to_fund_row(bar) for bar in date_only_bars]
    date_override = {"trading_date": pa.date32()}
    tables = {
        "price_bars": _build_arrow_table(delivered_bars[:cutoff]),
        "bar_updates": _build_arrow_table(updates),
        "index_bars": _build_arrow_table(index_bars, volume=pa.float64()).drop_columns(
            ["ticker", "exchange_code", "remark"]
        ),
        "fund_prices": _build_arrow_table(
            fund_rows, close_price=pa.decimal128(14, 4), **date_override
        ),
        "contract_bars": _build_arrow_table(
            [_to_futures_row(bar, rng) for bar in date_only_bars], **date_override
        ),
        "trade_ticks": _build_arrow_table(_trades(rng)),
        "listings": _build_arrow_table(_build_listings()),
        "stock_splits": _build_arrow_table(_splits()),
        "indicator_specs": _build_arrow_table(_build_specs()),
    }
    for name, table in tables.items():
        shuffled = table.take(rng.sample(range(len(table)), len(table)))
        pq.write_table(shuffled[: 0 if empty else None], output_dir / f"{name}.parquet")
    return str(output_dir)


def _build_arrow_table(rows: list[dict], **type_overrides: pa.DataType) -> pa.Table:
    schema = pa.schema(
        [(name, (_TYPES | type_overrides).get(name, pa.int64())) for name in rows[0]]
    )
    return pa.Table.from_pylist(rows, schema)


def _generate_timestamps(
    count: int, hours: float = 24, skip: int = 0
) -> list[datetime]:
    return [START + timedelta(hours=hours * step) for step in range(skip, skip + count)]


def _to_date(timestamp: datetime | None) -> date | None:
    return timestamp and timestamp.date()


def _generate_random_walk(
    rng: random.Random,
    ticker: str | None,
    timestamps: list[datetime],
    swing: float = 0.02,
) -> list[dict]:
    """Generate random-walk bars with a sinusoidal market factor shared by all tickers."""
    bars, level = [], rng.uniform(20, 200)
    for timestamp in timestamps:
        level *= math.exp(rng.gauss(0, swing))
        close = round(
            level * (1 + 4 * swing * math.sin((timestamp - START).days / 6)), 2
        )
        high, low = (
            round(close * (1 + sign * swing * rng.random()), 2) for sign in (1, -1)
        )
        bars.append(
            {
                "ticker": ticker,
                "trading_date": timestamp,
                **dict(zip(PRICES, (rng.choice([high, low]), high, low, close))),
                "volume": rng.randrange(1, 9000),
                "exchange_code": "NIGHT" if ticker == "BUSY" else "MAIN",
                "remark": rng.choice([None, None, "", "更正"]),
            }
        )
    return bars


def _generate_all_bars(rng: random.Random) -> list[dict]:
    bars = _generate_random_walk(rng, "BUSY", _generate_timestamps(1500, hours=4.5))
    for ticker in ("AAA", "aaa", " AAA", "BBB", "Öl株", "𝔸", "ＷＩＤＥ"):
        bars += _generate_random_walk(
            rng,
            ticker,
            [day for day in _generate_timestamps(290) if rng.random() > 0.04],
        )
    bars += _generate_random_walk(
        rng, "PAUSED", _generate_timestamps(25) + _generate_timestamps(130, skip=150)
    )
    bars += _generate_random_walk(
        rng, "FLAT", _generate_timestamps(170, skip=100), swing=0
    )
    bars += _generate_random_walk(
        rng, "NEW", _generate_timestamps(15, skip=275)
    ) + _generate_random_walk(rng, "BRIEF", _generate_timestamps(5))
    return (
        bars
        + _generate_random_walk(rng, "", _generate_timestamps(30))
        + _generate_random_walk(rng, None, _generate_timestamps(20, hours=340))
    )


def _simulate_deliveries(bars: list[dict], rng: random.Random) -> list[dict]:
    """Simulate late, duplicate and corrupt bars, and assign IDs in arrival order."""
    arrivals = []
    for bar in bars:
        on_time = [0]
        late = [rng.randrange(200)]
        duplicated = [0, rng.randrange(90)]
        for delay in rng.choices([on_time, late, duplicated], [95, 2, 3])[0]:
            arrivals.append(
                (bar["trading_date"] + timedelta(days=delay), _inject_fault(bar, rng))
            )
    arrivals.sort(key=lambda arrival: arrival[0])
    return [{"bar_id": 10**10 + 7 * i, **bar} for i, (_, bar) in enumerate(arrivals)]


def _inject_fault(bar: dict, rng: random.Random) -> dict:
    faults = [
        {rng.choice(PRICES): rng.choice(INVALID_PRICES)},
        {"close_price": rng.choice(INVALID_PRICES)},
        {"volume": rng.choice([None, 0, -100])},
        {"high_price": bar["low_price"], "low_price": bar["high_price"]},
        {rng.choice(["trading_date", "exchange_code"]): None},
        dict.fromkeys([*PRICES, "volume"]),
        {},
    ]
    return bar | rng.choices(faults, [8, 8, 6, 3, 6, 0.5, 970])[0]


def _to_fund_row(bar: dict) -> dict:
    close = bar["close_price"]
    price = Decimal(str(close)) if close is not None and math.isfinite(close) else None
    key_fields = {name: bar[name] for name in ("bar_id", "ticker", "trading_date")}
    return key_fields | {"close_price": price}


def _to_futures_row(bar: dict, rng: random.Random) -> dict:
    return {
        "bar_id": bar["bar_id"],
        "contract_id": bar["trading_date"] and bar["trading_date"].month,
        **{name: bar[name] for name in ("ticker", "trading_date", *PRICES, "volume")},
        "settlement": rng.choice([None, {}, {"price": 1.5, "basis": "last"}]),
        "flags": rng.choice([None, [], ["thin", "roll", "thin"]]),
        "feed_checksum": rng.choice([None, 2**62 + 1]),
    }


def _trades(rng: random.Random) -> list[dict]:
    """Generate trades spanning a spring-forward DST transition in the session time zone."""
    trades = []
    for trade_id in range(2500):
        seconds = trade_id // 3 * 50 - rng.choices([0, 20_000], [97, 3])[0]
        trade = {
            "trade_id": trade_id,
            "ticker": rng.choice(
                ["BUSY", "BUSY", "BUSY", "AAA", "PAUSED", "NEW", "UNLISTED"]
            ),
            "traded_at": datetime(2023, 3, 11, 18) + timedelta(seconds=seconds),
            "price": round(rng.uniform(90, 110), 2),
            "quantity": rng.randrange(1, 500),
        }
        faults = [
            {"ticker": rng.choice([None, ""])},
            {"traded_at": None},
            {"price": rng.choice(INVALID_PRICES)},
            {"quantity": rng.choice([None, 0, -5])},
            {},
        ]
        trades.append(trade | rng.choices(faults, [1, 1, 1, 1, 96])[0])
    return trades + trades[::40] + [trades[1001]] * 300


def _build_listings() -> list[dict]:
    rows = [
        ("AAA", "Energy", 2),
        *(
            (ticker, "Energy", 1)
            for ticker in ("AAA", "aaa", "BBB", "𝔸", "ＷＩＤＥ", "FLAT", "BRIEF")
        ),
        *((ticker, None, 2) for ticker in ("BUSY", "PAUSED", " AAA", "Öl株")),
        ("Öl株", "Retail", None),
        (None, "Retail", 1),
    ]
    columns = ("listing_id", "issuer_name", "ticker", "sector", "peer_group_id")
    return [
        dict(zip(columns, (listing_id, "Inc.", *row)))
        for listing_id, row in enumerate(rows)
    ]


def _splits() -> list[dict]:
    spring = date(2023, 3, 1)
    summer = date(2023, 7, 15)
    rows = [
        ("AAA", spring, 3.0),
        ("AAA", spring, 2.0),
        ("AAA", summer, 0.1),
        ("BUSY", spring, 4.0),
        ("BUSY", date(2030, 1, 1), 1.5),
        ("BBB", spring, 2.0),
        ("BBB", spring, None),
        ("BBB", summer, math.nan),
        ("aaa", summer, 0.0),
        ("aaa", None, 2.0),
        (None, spring, 2.0),
    ]
    columns = ("split_id", "ticker", "ex_date", "ratio")
    return [dict(zip(columns, (split_id, *row))) for split_id, row in enumerate(rows)]


def _build_specs() -> list[dict]:
    kinds = ("rsi", "roc", "williams_r", "cmf", "vwap", "atr", "eom")
    rows = [(kind, window) for kind in kinds for window in (1, 90)]
    rows += [
        ("RSI", 14),
        ("rsi", 0),
        ("atr", None),
        ("obv", 5),
        (None, 5),
        ("roc", 2**31 - 1),
    ]
    return [
        {"spec_id": spec_id, "output_name": kind, "kind": kind, "window_rows": window}
        for spec_id, (kind, window) in enumerate(rows)
    ]
