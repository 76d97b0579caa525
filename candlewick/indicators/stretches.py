"""Fixed-size summaries of segments of consecutive valid bars, for computing default indicators.

Adjacent summaries can be merged. Each stores the last bars, for rolling windows; the first bars,
to seed averages; and decayed sums, which represent every EMA and running total. The sums exclude
both boundary bars: the first has no previous close yet, and the last may still be superseded by a
newer version. Bars are referenced by their index in an array of bars.
"""

from __future__ import annotations

import numpy as np

from candlewick.indicators.volume import EASE_OF_MOVEMENT_SCALE

# Window sizes used by the default catalogue.
SHORT = 14
LONG = 20
SMOOTHING = 3
CHANGE_ROWS = 12
FAST, SLOW, SIGNAL = 12, 26, 9

# The index of each sum, and its per-bar decay factor.
GAINS, LOSSES, RANGES, FAST_MOVES, SLOW_MOVES, SIGNAL_MOVES, FLOW, ROUGH_BALANCE = (
    range(8)
)
DECAY_FACTORS = np.array(
    [1 - 1 / SHORT] * 3 + [1 - 2 / (n + 1) for n in (FAST, SLOW, SIGNAL)] + [1, 1]
)

BAR_DTYPE = np.dtype(
    [
        ("bar_id", "i8"),
        ("trading_date", "M8[us]"),
        ("high_price", "f8"),
        ("low_price", "f8"),
        ("close_price", "f8"),
        ("volume", "i8"),
    ]
)
# ``head`` is oldest first, ``tail`` newest first. ``balance`` sums signed volume, modulo 2 ** 64.
SEGMENT_DTYPE = np.dtype(
    [
        ("count", "i8"),
        ("head", "i4", SLOW),
        ("tail", "i4", LONG),
        ("sums", "f8", len(DECAY_FACTORS)),
        ("balance", "i8"),
    ]
)


def create_single_bar_segments(num_bars: int) -> np.ndarray:
    """Create one segment per bar."""
    segments = np.zeros(num_bars, SEGMENT_DTYPE)
    segments["count"] = 1
    segments["head"][:, 0] = segments["tail"][:, 0] = np.arange(num_bars)
    return segments


def joined(bars: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge segments pairwise. If the boundary bars share a date, keep the one from ``right``."""
    left_last = bars[left["tail"][:, 0]]
    right_first = bars[right["head"][:, 0]]
    right_count = right["count"]
    superseded = (
        (left["count"] > 0)
        & (right_count > 0)
        & (left_last["trading_date"] == right_first["trading_date"])
    )
    left_count = left["count"] - superseded

    merged = np.empty(len(left), SEGMENT_DTYPE)
    merged["count"] = left_count + right_count
    merged["head"] = _splice_rows(left["head"], left_count, right["head"], 0)
    merged["tail"] = _splice_rows(right["tail"], right_count, left["tail"], superseded)
    merged["sums"] = (
        _apply_decay(left["sums"], right_count - superseded) + right["sums"]
    )
    merged["balance"] = left["balance"] + right["balance"]

    penultimate_close = bars["close_price"][left["tail"][:, 1]]
    left_close = np.where(superseded, penultimate_close, left_last["close_price"])
    _accumulate_bar(
        merged,
        (left_count > 1) & (right_count > 0) & ~superseded,
        left_last,
        penultimate_close,
        right_count,
    )
    _accumulate_bar(
        merged,
        (left_count > 0) & (right_count > 1),
        right_first,
        left_close,
        right_count - 1,
    )
    return merged


def compute_last_indicators(
    bars: np.ndarray, segments: np.ndarray
) -> dict[str, np.ma.MaskedArray]:
    """Compute default indicators at the last bar of segments that begin at their series' start."""
    count = segments["count"]
    segments = segments.copy()
    head = bars[segments["head"]]
    tail = bars[segments["tail"]]
    _accumulate_bar(
        segments, count > 0, head[:, 0], head["close_price"][:, 0], count - 1
    )
    _accumulate_bar(
        segments, count > 1, tail[:, 0], tail["close_price"][:, 1], np.zeros_like(count)
    )

    with np.errstate(all="ignore"):
        indicators = _compute_cumulative_indicators(
            segments["sums"], head, count
        ) | _compute_window_indicators(tail)
    masked = {
        name: np.ma.array(values, mask=(count < min_periods) | ~np.isfinite(values))
        for name, (min_periods, values) in indicators.items()
    }
    overflowed = abs(segments["sums"][:, ROUGH_BALANCE] - segments["balance"]) > 2.0**63
    return masked | {"obv": np.ma.array(segments["balance"], mask=overflowed)}


def _compute_cumulative_indicators(
    sums: np.ndarray, head: np.ndarray, count: np.ndarray
) -> dict[str, tuple]:
    """Return ``(min_periods, values)`` per indicator, adjusting zero-seeded sums to true seeds."""
    closes = head["close_price"]
    head_terms = _compute_sum_terms(head, np.hstack([closes[:, :1], closes[:, :-1]]))

    def compute_sums_at(row: int) -> np.ndarray:
        return _apply_decay(head_terms[:, :row], np.arange(row)[::-1]).sum(1)

    atr_correction = (
        head_terms[:, :SHORT, RANGES].sum(1) - compute_sums_at(SHORT)[:, RANGES]
    )
    atr = (
        sums[:, RANGES] + atr_correction * DECAY_FACTORS[RANGES] ** (count - SHORT)
    ) / SHORT
    (line, signal), (first_line, first_signal) = _macd(sums), _macd(
        compute_sums_at(SLOW)
    )
    signal += (first_line - first_signal) * DECAY_FACTORS[SIGNAL_MOVES] ** (
        count - SLOW
    )
    gains, losses = sums[:, GAINS], sums[:, LOSSES]
    return {
        "rsi_14d": (
            SHORT,
            np.where(losses == 0, 100, 100 - 100 / (1 + gains / losses)),
        ),
        "macd_12_26": (SLOW, line),
        "macds_9d": (SLOW + SIGNAL - 1, signal),
        "macdh_12_26_9": (SLOW + SIGNAL - 1, line - signal),
        "adi": (1, sums[:, FLOW]),
        "atr_14d": (SHORT, atr),
    }


def _macd(sums: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the MACD line and zero-seeded signal. Close minus EMA is a decayed sum of changes."""
    signal_decay = DECAY_FACTORS[SIGNAL_MOVES]

    def get_residual(index: int) -> np.ndarray:
        return DECAY_FACTORS[index] * sums[:, index]

    def smooth_residual(index: int) -> np.ndarray:
        scale = (
            DECAY_FACTORS[index]
            * (1 - signal_decay)
            / (DECAY_FACTORS[index] - signal_decay)
        )
        return scale * (get_residual(index) - get_residual(SIGNAL_MOVES))

    return get_residual(SLOW_MOVES) - get_residual(FAST_MOVES), smooth_residual(
        SLOW_MOVES
    ) - smooth_residual(FAST_MOVES)


def _compute_window_indicators(tail: np.ndarray) -> dict[str, tuple]:
    """Return ``(min_periods, values)`` per indicator from the last bars, ordered newest first."""
    high, low, close, volume = _unpack_hlcv(tail)
    windows = [slice(lag, lag + SHORT) for lag in range(SMOOTHING)]
    highest = np.column_stack([high[:, window].max(1) for window in windows])
    lowest = np.column_stack([low[:, window].min(1) for window in windows])
    stochastic = 100 * (close[:, :SMOOTHING] - lowest) / (highest - lowest)
    change = (high[:, 0] - high[:, 1]) + (low[:, 0] - low[:, 1])
    raw_eom = (
        change * (high[:, 0] - low[:, 0]) / (2 * volume[:, 0]) * EASE_OF_MOVEMENT_SCALE
    )
    lagged_close = close[:, CHANGE_ROWS]
    total_volume = volume.sum(1)
    middle = close.mean(1)
    offset = 2 * (close - close[:, :1]).std(1)
    return {
        "stochk_14d": (SHORT, stochastic[:, 0]),
        "stochd_14d": (SHORT + SMOOTHING - 1, stochastic.mean(1)),
        "wr_14d": (SHORT, stochastic[:, 0] - 100),
        "roc_12d": (CHANGE_ROWS + 1, 100 * (close[:, 0] - lagged_close) / lagged_close),
        "cmf_20d": (LONG, _money_flow(tail).sum(1) / total_volume),
        "eom_14d": (SHORT, raw_eom),
        "vwap_20d": (LONG, ((high + low + close) / 3 * volume).sum(1) / total_volume),
        "bbh_20d": (LONG, middle + offset),
        "bbl_20d": (LONG, middle - offset),
        "bbw_20d": (LONG, 200 * offset / middle),
    }


def _accumulate_bar(
    segments: np.ndarray,
    mask: np.ndarray,
    bar: np.ndarray,
    prev_close: np.ndarray,
    lag: np.ndarray,
) -> None:
    """Add a bar's terms, decayed by ``lag`` bars, to the sums in place where ``mask`` is true."""
    segments["sums"] += np.where(
        mask[:, None], _apply_decay(_compute_sum_terms(bar, prev_close), lag), 0
    )
    segments["balance"] += np.where(mask, _signed_volume(bar, prev_close), 0)


def _compute_sum_terms(bar: np.ndarray, prev_close: np.ndarray) -> np.ndarray:
    high, low, close, _ = _unpack_hlcv(bar)
    change = close - prev_close
    true_range = np.maximum(high, prev_close) - np.minimum(low, prev_close)
    ema_terms = [
        np.maximum(change, 0),
        np.maximum(-change, 0),
        true_range,
        change,
        change,
        change,
    ]
    return np.stack(
        [*ema_terms, _money_flow(bar), _signed_volume(bar, prev_close)], axis=-1
    )


def _money_flow(bar: np.ndarray) -> np.ndarray:
    high, low, close, volume = _unpack_hlcv(bar)
    return (
        ((close - low) - (high - close)) / np.where(high > low, high - low, 1) * volume
    )


def _signed_volume(bar: np.ndarray, prev_close: np.ndarray) -> np.ndarray:
    return np.where(bar["close_price"] < prev_close, -bar["volume"], bar["volume"])


def _unpack_hlcv(bar: np.ndarray) -> tuple[np.ndarray, ...]:
    return (
        bar["high_price"],
        bar["low_price"],
        bar["close_price"],
        bar["volume"].astype(float),
    )


def _apply_decay(sums: np.ndarray, lag: np.ndarray) -> np.ndarray:
    return sums * DECAY_FACTORS ** lag[:, None]


def _splice_rows(
    prefix: np.ndarray,
    prefix_len: np.ndarray,
    suffix: np.ndarray,
    offset: np.ndarray | int,
) -> np.ndarray:
    """Concatenate ``prefix[:prefix_len]`` and ``suffix[offset:]`` per row, keeping the width."""
    width = prefix.shape[1]
    positions = np.arange(width)
    indices = (
        positions
        + (positions >= prefix_len[:, None]) * (width - prefix_len + offset)[:, None]
    )
    return np.take_along_axis(np.hstack([prefix, suffix]), indices, axis=1)
