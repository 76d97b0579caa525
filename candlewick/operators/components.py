"""Connected components of an undirected graph."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    greatest,
    least,
    posexplode,
    when,
)

from candlewick.operators.lookup import join_lookup
from candlewick.scratch import checkpoint


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Return each connected ``node`` with its ``root``, the smallest node in its component.

    ``edge_list`` has two columns, the endpoints of an edge. Edges are first merged locally within
    each batch, which resolves most components if related edges are co-located. The rest are merged
    by alternating large-star and small-star passes (Kiveris et al., 2014). The number of passes
    grows with the logarithm of a component's size rather than with its diameter.
    """
    src, dst = (col(name) for name in edge_list.columns)
    edges = edge_list.where(src != dst).select(
        greatest(src, dst).alias("node"), least(src, dst).alias("root")
    )
    edges = checkpoint(edges.mapInArrow(_merge_batches, edges.schema).distinct())
    while not _is_star_forest(edges):
        edges = checkpoint(_small_star(checkpoint(_large_star(edges))))
    return edges.unionByName(edges.select(col("root").alias("node"), "root").distinct())


def _is_star_forest(edges: DataFrame) -> bool:
    """Return True if no node has multiple roots or is both a child and a root."""
    endpoints = edges.select(posexplode(array("node", "root")).alias("is_root", "node"))
    counts = endpoints.groupBy("node").agg(
        count_if(col("is_root") == 0).alias("roots"), F.max("is_root").alias("is_root")
    )
    return counts.where(col("roots") + col("is_root") > 1).isEmpty()


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = edges.groupBy(col("node").alias("root")).agg(
        F.min("root").alias("least")
    )
    joined = join_lookup(edges, min_neighbours, ["root"])
    return joined.select("node", coalesce("least", "root").alias("root")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_neighbours = edges.groupBy("node").agg(F.min("root").alias("least"))
    joined = join_lookup(edges, min_neighbours, ["node"])
    child = when(col("root") == col("least"), col("node")).otherwise(col("root"))
    return joined.select(child.alias("node"), col("least").alias("root")).distinct()


def _merge_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        nodes = pc.unique(pa.concat_arrays(batch.columns)).sort()
        src, dst = (
            pc.index_in(endpoints, nodes).to_numpy() for endpoints in batch.columns
        )
        roots = np.arange(len(nodes))
        while (roots[src] != roots[dst]).any():
            endpoints = roots[src], roots[dst]
            np.minimum.at(roots, np.maximum(*endpoints), np.minimum(*endpoints))
            while (roots != roots[roots]).any():
                roots = roots[roots]
        children = np.flatnonzero(roots != np.arange(len(nodes)))
        yield pa.record_batch(
            [nodes.take(children), nodes.take(roots[children])], batch.schema.names
        )
