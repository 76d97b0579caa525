"""A catalogue is the ordered list of indicators to compute, with their inputs and column names."""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, field, replace
from numbers import Integral


@dataclass(frozen=True)
class Entry:
    """The specification of one indicator to compute.

    Attributes:
        kind: The name of a built-in or registered indicator.
        inputs: The input columns, in the indicator's argument order. May include earlier outputs.
        outputs: The column name for each result to keep. An existing column is replaced.
        params: The indicator's parameters.
    """

    kind: str
    inputs: Sequence[str]
    outputs: Mapping[str, str]
    params: Mapping[str, object] = field(default_factory=dict)

    def __post_init__(self) -> None:
        if isinstance(self.inputs, str) or not self.inputs:
            raise ValueError(
                f"The inputs of {self.kind!r} must be a list of column names"
            )
        if not isinstance(self.outputs, Mapping) or not self.outputs:
            raise ValueError(
                f"The outputs of {self.kind!r} must map results to column names"
            )

    @property
    def label(self) -> str:
        """The entry's display name in warnings and reports."""
        return f"{self.kind} ({', '.join(self.outputs.values())})"

    @property
    def warmup_rows(self) -> int:
        """The number of leading null rows per series: the largest integer parameter minus one.

        Every integer parameter counts, even if it is not a window size; pass a float to exclude it.
        """
        integer_params = [
            int(value) for value in self.params.values() if isinstance(value, Integral)
        ]
        return max([1, *integer_params]) - 1


Catalogue = Sequence[Entry]


@dataclass(frozen=True)
class BarColumns:
    """A dataset's column names for the bar fields. ``sequence`` is the arrival order column."""

    ticker: str = "ticker"
    date: str = "trading_date"
    high: str = "high_price"
    low: str = "low_price"
    close: str = "close_price"
    volume: str = "volume"
    sequence: str = "bar_id"

    @classmethod
    def detect(cls, columns: Collection[str]) -> BarColumns:
        """Return the naming convention, snake case or title case, that matches the most columns."""
        conventions = (
            cls(),
            cls("Ticker", "TradingDate", "High", "Low", "Close", "Volume"),
        )
        return max(
            conventions,
            key=lambda names: sum(name in columns for name in vars(names).values()),
        )


def default_catalogue(names: BarColumns = BarColumns()) -> list[Entry]:
    """Return the twelve standard indicators, which produce seventeen columns."""
    close = [names.close]
    high_low = [names.high, names.low]
    volume = [names.volume]
    prices = high_low + close
    return [
        Entry("rsi", close, {"rsi": "rsi_14d"}, {"window": 14}),
        Entry(
            "stochastic",
            prices,
            {"k": "stochk_14d", "d": "stochd_14d"},
            {"window": 14, "smoothing": 3},
        ),
        Entry("williams_r", prices, {"williams_r": "wr_14d"}, {"window": 14}),
        Entry(
            "macd",
            close,
            {"line": "macd_12_26", "signal": "macds_9d", "histogram": "macdh_12_26_9"},
            {"fast": 12, "slow": 26, "signal": 9},
        ),
        Entry("roc", close, {"roc": "roc_12d"}, {"window": 12}),
        Entry("obv", close + volume, {"obv": "obv"}),
        Entry("cmf", prices + volume, {"cmf": "cmf_20d"}, {"window": 20}),
        Entry("adi", prices + volume, {"adi": "adi"}),
        Entry("eom", high_low + volume, {"eom": "eom_14d"}, {"window": 14}),
        Entry("vwap", prices + volume, {"vwap": "vwap_20d"}, {"window": 20}),
        Entry(
            "bollinger",
            close,
            {"upper": "bbh_20d", "lower": "bbl_20d", "width": "bbw_20d"},
            {"window": 20, "deviations": 2},
        ),
        Entry("atr", prices, {"atr": "atr_14d"}, {"window": 14}),
    ]


def output_columns(catalogue: Catalogue) -> list[str]:
    """Return the catalogue's distinct output columns, in order."""
    return list(
        dict.fromkeys(name for entry in catalogue for name in entry.outputs.values())
    )


INDICATOR_COLUMNS = tuple(output_columns(default_catalogue()))


def select_default_entries(*columns: str) -> list[Entry]:
    """Return the subset of the default catalogue that produces only the given columns."""
    unknown_columns = set(columns) - set(INDICATOR_COLUMNS)
    if unknown_columns:
        raise ValueError(f"Not in the default catalogue: {sorted(unknown_columns)}")
    return renamed(default_catalogue(), {name: name for name in columns})


def prefix_outputs(catalogue: Catalogue, prefix: str) -> list[Entry]:
    """Prefix every output column name and update references to it in later entries."""
    entries, seen_outputs = [], set()
    for entry in catalogue:
        inputs = [
            prefix + name if name in seen_outputs else name for name in entry.inputs
        ]
        outputs = {result: prefix + name for result, name in entry.outputs.items()}
        entries.append(replace(entry, inputs=inputs, outputs=outputs))
        seen_outputs.update(entry.outputs.values())
    return entries


def renamed(catalogue: Catalogue, mapping: Mapping[str, str]) -> list[Entry]:
    """Keep only the outputs listed in ``mapping`` and rename them to the mapped names."""
    entries = []
    for entry in catalogue:
        outputs = {
            result: mapping[name]
            for result, name in entry.outputs.items()
            if name in mapping
        }
        if outputs:
            entries.append(replace(entry, outputs=outputs))
    return entries
