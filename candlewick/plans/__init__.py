"""Predefined queries over a folder of market data tables, each a function of ``(spark, folder)``.

Each query binds the library's jobs and analyses to the tables in ``candlewick.sources.tables``. Any
data it writes goes to a new location under the cluster's shared folder. To retain results or use
different parameters, call the underlying functions directly.
"""
