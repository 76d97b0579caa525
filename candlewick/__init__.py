"""Technical indicators over price bars, on Spark."""

import sys

from pyspark import cloudpickle

from candlewick.indicators.catalogue import (
    BarColumns,
    Entry,
    default_catalogue,
    renamed,
)
from candlewick.indicators.enrich import enrich, enrich_by_date
from candlewick.indicators.registry import (
    register_class,
    register_formula,
    register_function,
    register_stateful,
)
from candlewick.sources.parquet import read_bars

__all__ = [
    "BarColumns",
    "Entry",
    "default_catalogue",
    "enrich",
    "enrich_by_date",
    "read_bars",
    "register_class",
    "register_formula",
    "register_function",
    "register_stateful",
    "renamed",
]

# Pickle the package's code by value so that it does not have to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
