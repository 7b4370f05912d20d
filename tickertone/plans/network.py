"""Graph jobs on the directed market network. `input_dir` may also be a single CSV file (A, B, Importance)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tickertone.operators import clusters, links
from tickertone.operators.centrality import page_rank
from tickertone.operators.links import HAS_BOTH_ENDPOINTS, MAJOR_MARKETS
from tickertone.operators.reach import compute_hop_distances
from tickertone.session import resolve_output_dir, run_concurrently
from tickertone.sources.left_out import reports_left_out
from tickertone.sources.schemas import MARKET_LINKS
from tickertone.sources.sinks import read_partitioned, write_csv
from tickertone.sources.tables import read_table


def link_counts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Rank markets by out-degree and by in-degree."""
    return links.rank_by_degree(read_table(spark, input_dir, MARKET_LINKS))


@reports_left_out
def network_export(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    majors: Sequence[str] = MAJOR_MARKETS,
) -> DataFrame:
    """Write `edges` (from, to, Importance) and `nodes` (name, id) for a graph viewer, and return the edges.

    Links with a missing endpoint are written to `quarantine`.
    """
    market_links = read_table(spark, input_dir, MARKET_LINKS)
    edges = links.build_edge_table(market_links)
    export = edges.toDF("from", "to", "Importance")
    nodes = links.build_node_table(market_links, majors).selectExpr(
        "market AS name", "node_id AS id"
    )
    output_root = resolve_output_dir(spark, output_dir)
    run_concurrently(
        spark,
        lambda: write_csv(export, f"{output_root}/edges"),
        lambda: write_csv(nodes, f"{output_root}/nodes"),
        lambda: write_csv(
            market_links.filter(f"NOT ({HAS_BOTH_ENDPOINTS})"),
            f"{output_root}/quarantine",
        ),
    )
    return read_partitioned(spark, f"{output_root}/edges", export.schema, by=()).toDF(
        *edges.columns
    )


def network_nodes(
    spark: SparkSession, input_dir: str, *, majors: Sequence[str] = MAJOR_MARKETS
) -> DataFrame:
    """List the network's nodes with their incoming and outgoing neighbours and link weights."""
    return links.build_node_table(read_table(spark, input_dir, MARKET_LINKS), majors)


def link_influence_rank(
    spark: SparkSession, input_dir: str, *, damping: float = 0.85
) -> DataFrame:
    """Rank markets by their PageRank, with links weighted by absolute importance."""
    return page_rank(read_table(spark, input_dir, MARKET_LINKS), damping)


def link_components(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find the connected components of the network."""
    return clusters.connected_components(read_table(spark, input_dir, MARKET_LINKS))


def link_reach(
    spark: SparkSession, input_dir: str, *, majors: Sequence[str] = MAJOR_MARKETS
) -> DataFrame:
    """Compute the hop distance from each major market to every market reachable along directed links."""
    return compute_hop_distances(read_table(spark, input_dir, MARKET_LINKS), majors)


def link_communities(spark: SparkSession, input_dir: str) -> DataFrame:
    """Detect communities of markets with dense internal links and sparse external links."""
    return clusters.detect_communities(read_table(spark, input_dir, MARKET_LINKS))
