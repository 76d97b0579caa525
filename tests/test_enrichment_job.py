"""End-to-end tests for the enrichment job, run through the CLI."""

from __future__ import annotations

import json
from pathlib import Path

import pandas as pd
import pytest
from pytest import approx
from candlewick.cli import main
from tests.builders import make_flat_bars, make_rising_bars, values, make_zigzag_bars

# Dummy connection settings for tests.
POSTGRES_ENV = {
    "PG_HOST": "db.example",
    "PG_PORT": "5432",
    "PG_DBNAME": "market",
    "PG_USER": "loader",
    "PG_PASSWORD": "not-a-secret",
}


@pytest.fixture
def root(tmp_path):
    """Return a directory of pandas-written datasets: title-case columns, nanosecond timestamps, no IDs."""
    bars = pd.DataFrame(
        make_rising_bars() + make_flat_bars() + make_zigzag_bars()
    ).drop(columns="bar_id")
    bars.columns = ["Ticker", "TradingDate", "High", "Low", "Close", "Volume"]
    bars.to_parquet(tmp_path / "panel.parquet")
    bars[["Ticker", "Close"]].assign(Close=bars.Close - 50).to_parquet(
        tmp_path / "closes.parquet"
    )
    return tmp_path


def test_cli_runs_catalogue_and_reports_result(spark, root, capsys):
    entry = {
        "kind": "roc",
        "inputs": ["Close"],
        "outputs": {"roc": "roc"},
        "params": {"window": 2},
    }
    (root / "catalogue.json").write_text(json.dumps([entry]))
    options = ["--local-root", str(root), "--database", f"{root}/db"]
    assert main(["panel", *options, "--catalogue", f"{root}/catalogue.json"]) == 0
    summary = json.loads(capsys.readouterr().out)["summary"]
    assert (summary["row_count"], summary["feature_count"]) == (120, 1)
    assert main(["absent", *options]) == 1
    assert json.loads(capsys.readouterr().out)["status"] == "not_found"


def test_cli_requires_database_config(monkeypatch, capsys):
    monkeypatch.delenv("PG_HOST", raising=False)
    with pytest.raises(SystemExit):
        main(["panel"])
    assert "PG_HOST" in capsys.readouterr().err
