"""Iterative processing of graphs stored as edge tables, including connected components."""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rallylab.operators.relational import (
    get_broadcast_threshold,
    join_lookup,
    get_shuffle_partitions,
)
from rallylab.workspace import IterationCheckpointer, materialize

_BYTES_PER_VALUE = 64
_HOPS_PER_CHECKPOINT = 3
_MAX_SHORTCUT_LENGTH = 1 << 30


class Graph:
    """Directed ``edges`` from ``src`` to ``dst``, materialized once for reuse across iterations."""

    def __init__(self, edges: DataFrame, partition_by: Sequence[str] = ()):
        self.edges = materialize(edges, partition_by)
        self._degrees = (
            self.edges.select(F.explode(F.array("src", "dst")).alias("node"))
            .groupBy("node")
            .count()
        )
        node_bytes = F.octet_length(F.col("node").cast("string")) + _BYTES_PER_VALUE
        stats = self._degrees.agg(
            F.sum("count").alias("ends"), F.sum(node_bytes).alias("bytes")
        ).first()
        self.is_empty = stats.ends is None
        self._ends = stats.ends
        self._fits_broadcast = self.is_empty or stats.bytes <= get_broadcast_threshold(
            edges
        )

    @cached_property
    def _hubs(self) -> DataFrame:
        """Skewed nodes with more than one task's share of the edges. There are always fewer hubs than tasks."""
        num_shards = F.ceil(
            F.col("count") / self._ends * get_shuffle_partitions(self.edges)
        )
        return F.broadcast(
            materialize(
                self._degrees.select("node", num_shards.alias("_shards")).where(
                    "_shards > 1"
                )
            )
        )

    def attach(
        self, node_values: DataFrame, *endpoints: str, edges: DataFrame | None = None
    ) -> DataFrame:
        """Join a table of ``node`` and ``value`` to the given edge endpoints, as ``<endpoint>_value``.

        Uses a broadcast join if the estimated size of all nodes fits the threshold. Otherwise each hub's edges are
        salted across several tasks, and its value is replicated to each. Pass ``edges`` to join only a subset.
        """
        df = self.edges if edges is None else edges
        for endpoint in endpoints:
            lookup_df = node_values.select(
                F.col("node").alias(endpoint), F.col("value").alias(f"{endpoint}_value")
            )
            df = (
                df.join(F.broadcast(lookup_df), endpoint)
                if self._fits_broadcast
                else self._salted_join(df, lookup_df, endpoint)
            )
        return df

    def _salted_join(
        self, edges: DataFrame, lookup_df: DataFrame, join_key: str
    ) -> DataFrame:
        hubs_df = self._hubs.withColumnRenamed("node", join_key)
        num_shards = F.coalesce("_shards", F.lit(1))
        salted_df = edges.join(hubs_df, join_key, "left").withColumn(
            "_salt", F.pmod(F.xxhash64("src", "dst"), num_shards)
        )
        replicated_df = lookup_df.join(hubs_df, join_key, "left").withColumn(
            "_salt", F.explode(F.sequence(F.lit(0), num_shards - 1))
        )
        return (
            salted_df.drop("_shards")
            .join(replicated_df.drop("_shards").hint("merge"), [join_key, "_salt"])
            .drop("_salt")
        )


def _build_shortcut_edges(edges: DataFrame) -> DataFrame:
    """Build edges that bypass each node of degree two. Each application doubles their length along a chain."""
    neighbor_pairs_df = (
        edges.where(F.col("length").between(1, _MAX_SHORTCUT_LENGTH))
        .groupBy("src")
        .agg(
            F.min("dst").alias("a"),
            F.max("dst").alias("b"),
            F.sum("length").alias("length"),
            F.count("*").alias("n"),
        )
        .where((F.col("n") == 2) & (F.col("a") != F.col("b")))
    )
    both_directions = [
        F.struct(F.col(src).alias("src"), F.col(dst).alias("dst"))
        for src, dst in ("ab", "ba")
    ]
    return neighbor_pairs_df.select(F.inline(F.array(*both_directions)), "length")


def find_connected_components(agent_matches: DataFrame, baseline: str) -> DataFrame:
    """Return each agent's opponent count, connected component and distance in hops from ``baseline``.

    Propagates the minimum name and the shortest distance along the edges until convergence. A chain of agents
    would need one iteration per agent, so progressively longer shortcut edges are added along chains.
    """
    length = F.col("length")
    pairs_df = agent_matches.select(
        F.col("agent").alias("src"),
        F.explode(F.array("agent", "opponent")).alias("dst"),
    ).distinct()
    graph = Graph(
        pairs_df.withColumn("length", (F.col("src") != F.col("dst")).cast("long"))
    )
    initial_state = F.struct(
        F.col("src").alias("group_name"),
        F.when(F.col("src") == baseline, length).alias("hops"),
    )
    agents_df = graph.edges.where(length == 0).select(
        F.col("src").alias("node"), initial_state.alias("value")
    )

    # Each agent's zero-length self-loop carries its current state into the next iteration.
    next_state = F.struct(
        F.min("src_value.group_name").alias("group_name"),
        F.min(F.col("src_value.hops") + length).alias("hops"),
    )
    hop_aggs = next_state.alias("value"), F.max(
        F.when(length == 0, F.col("src_value"))
    ).alias("before")
    edges = shortcuts_df = graph.edges
    checkpointer = IterationCheckpointer()
    while True:
        for _ in range(_HOPS_PER_CHECKPOINT):
            agents_df = (
                graph.attach(agents_df, "src", edges=edges)
                .groupBy(F.col("dst").alias("node"))
                .agg(*hop_aggs)
            )
        agents_df = checkpointer.advance(agents_df)
        if agents_df.where(F.col("value") != F.col("before")).isEmpty():
            break
        shortcuts_df = materialize(_build_shortcut_edges(shortcuts_df))
        edges = edges if shortcuts_df.isEmpty() else edges.unionByName(shortcuts_df)

    opponent_counts_df = graph.edges.groupBy(F.col("src").alias("agent")).agg(
        F.sum(length).alias("opponents")
    )
    members_df = agents_df.select(F.col("node").alias("agent"), "value.*")
    component_sizes_df = members_df.groupBy("group_name").agg(
        F.count("*").alias("group_size")
    )
    return (
        join_lookup(members_df, component_sizes_df, ["group_name"], "agent")
        .join(opponent_counts_df, "agent")
        .select(
            "agent",
            "opponents",
            "group_name",
            "group_size",
            F.col("hops").cast("int").alias("baseline_hops"),
        )
    )
