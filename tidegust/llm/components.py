"""Fully distributed connected components for graphs with integer node ids."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidegust.llm.tasks import Columns, map_batches
from tidegust.operators.joins import join_summaries
from tidegust.runtime import materialize_as_table

EDGE_SCHEMA = "node long, root long"

_MAX_EDGES_IN_MEMORY = 1_000_000


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Map each node to the minimum id in its component, given (``node``, ``root``) edges.

    The node with the minimum id has no output row. Edges with a null endpoint are ignored.

    Each iteration contracts the edges within each partition into stars. A node in several stars
    then hooks their roots onto the smallest one, and pointer jumping redirects every edge to its
    root's root. No step adds edges, and path lengths halve. Ids are pre-aggregated and joined as
    summaries, so a very large star does not cause partition skew. Every iteration is materialized
    to survive executor loss.
    """
    node = F.col("node")
    root = F.col("root")
    min_root = F.col("least")
    # Materializing gives full partitions and avoids a second Python worker beside the upstream one.
    edges_df = materialize_as_table(
        edges_df.filter(node != root).select("node", "root")
    )
    while True:
        stars_df = materialize_as_table(
            map_batches(edges_df, _contract_edges, EDGE_SCHEMA)
        )
        node_stats_df = materialize_as_table(
            stars_df.union(stars_df.select("root", F.lit(None)))
            .groupBy("node")
            .agg(
                F.min(root).alias("least"),
                F.count("*").alias("degree"),
                ((F.min(root) < F.max(root)) | (F.count(root) < F.count("*"))).alias(
                    "is_joint"
                ),
            )
            .filter(min_root.isNotNull())
        )
        shared_nodes_df = node_stats_df.filter("is_joint").drop("is_joint")
        if shared_nodes_df.isEmpty():
            return node_stats_df.select("node", min_root.alias("root"))
        hooked_df = join_summaries(
            stars_df, shared_nodes_df, ["node"], "degree", "left"
        ).select(
            F.when(min_root < root, root).otherwise(node).alias("node"),
            F.coalesce(min_root, root).alias("root"),
        )
        root_parents_df = shared_nodes_df.withColumnRenamed("node", "root")
        shortcut_df = join_summaries(
            hooked_df, root_parents_df, ["root"], "degree", "left"
        )
        edges_df = shortcut_df.select("node", F.coalesce(min_root, root).alias("root"))


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= _MAX_EDGES_IN_MEMORY:
            yield _to_star_edges(pa.Table.from_batches(buffer))
            buffer = []
    if buffer:
        yield _to_star_edges(pa.Table.from_batches(buffer))


def _to_star_edges(edges: pa.Table) -> Columns:
    node_ids, endpoints = np.unique(
        [edges["node"].to_numpy(), edges["root"].to_numpy()], return_inverse=True
    )
    endpoints = endpoints.reshape(2, -1)
    parents = np.arange(len(node_ids))
    while (endpoints[0] != endpoints[1]).any():
        np.minimum.at(parents, endpoints.max(axis=0), endpoints.min(axis=0))
        while ((grandparents := parents[parents]) != parents).any():
            parents = grandparents
        endpoints = parents[endpoints]
    is_non_root = node_ids[parents] != node_ids
    return {"node": node_ids[is_non_root], "root": node_ids[parents[is_non_root]]}
