"""Test that long volume-weighted windows are summed in chunks and match a direct rolling sum."""

from __future__ import annotations

import re

import numpy as np
import pandas as pd

from candlewick import Entry, enrich
from tests.builders import override_rows, frame, values, make_zigzag_bars

INPUT_COLUMNS = ["high_price", "low_price", "close_price", "volume"]


def test_long_windows_use_short_frames_and_preserve_nulls(spark, either_route, capsys):
    bars = override_rows(
        override_rows(make_zigzag_bars(700), [230], volume=None),
        [450],
        close_price=None,
    )
    bars = override_rows(bars, range(500, 580), volume=0)
    windows = (49, 61, 200)
    entries = [
        Entry("vwap", INPUT_COLUMNS, {"vwap": f"v{window}"}, {"window": window})
        for window in windows
    ]
    enriched_df = enrich(frame(spark, bars), entries, strict=True)
    enriched_df.explain("formatted")
    assert (
        max(
            map(
                int,
                re.findall(r"RowFrame, -(\d+), currentrow", capsys.readouterr().out),
            )
        )
        < 25
    )

    bars_pdf = pd.DataFrame(bars)
    result = values(enriched_df)
    traded_value = (
        (bars_pdf.high_price + bars_pdf.low_price + bars_pdf.close_price)
        / 3
        * bars_pdf.volume
    )
    for window in windows:
        volume = bars_pdf.volume.rolling(window).sum()
        expected = traded_value.rolling(window).sum() / volume.where(volume != 0)
        np.testing.assert_allclose(
            np.array(result[f"v{window}"], float), expected, rtol=1e-12
        )
