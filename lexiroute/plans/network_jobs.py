"""Air-network jobs over ``airports`` (vertices) and ``routes`` (edges)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexiroute.operators import backbone
from lexiroute.operators import graph as gr
from lexiroute.session import scratch_path
from lexiroute.sources.tables import read_table


def route_graph(spark: SparkSession, tables_dir: str) -> gr.PropertyGraph:
    return gr.PropertyGraph(read_table(spark, tables_dir, "airports"), read_table(spark, tables_dir, "routes"))


def property_graph(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The route edges of the airport graph, unchanged, after the column check."""
    return route_graph(spark, tables_dir).edges


def degrees(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Route ends per airport id, highest first."""
    return gr.degrees(route_graph(spark, tables_dir))


def in_degrees(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Routes arriving at each airport id, highest first."""
    return gr.in_degrees(route_graph(spark, tables_dir))


def out_degrees(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Routes leaving each airport id, highest first."""
    return gr.out_degrees(route_graph(spark, tables_dir))


def in_out_degrees(spark: SparkSession, tables_dir: str) -> DataFrame:
    """In- and out-degree of ids that both receive and send routes."""
    return gr.in_out_degrees(route_graph(spark, tables_dir))


def transfer_ratios(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Airports ranked by how balanced their arriving and departing routes are."""
    return gr.transfer_ratios(route_graph(spark, tables_dir))


def triangle_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Undirected triangles through each airport."""
    return gr.triangle_counts(route_graph(spark, tables_dir))


def graph_size(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Airport and route row counts."""
    return gr.graph_size(route_graph(spark, tables_dir))


def global_triangle_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct triangles and distinct undirected edges of the network."""
    return gr.global_triangle_count(route_graph(spark, tables_dir))


def clustering_coefficient(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per airport, the share of its neighbour pairs that are connected."""
    return gr.clustering_coefficient(route_graph(spark, tables_dir))


def degree_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of airports per total route degree, isolated airports included."""
    return gr.degree_distribution(route_graph(spark, tables_dir))


def airline_network_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per airline: routes, airports served, directed pairs and codeshares."""
    return gr.airline_network_summary(read_table(spark, tables_dir, "routes"))


def reciprocal_routes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per directed airport pair: routes each way and whether both ways are served."""
    return gr.reciprocal_routes(read_table(spark, tables_dir, "routes"))


def route_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exactly repeated route rows collapsed, with their number of copies."""
    return gr.route_dedup(read_table(spark, tables_dir, "routes"))


def route_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-row health check of the route table."""
    return gr.route_quality_report(route_graph(spark, tables_dir))


def duplicate_airport_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """IATA codes held by more than one airport."""
    return gr.duplicate_airport_codes(read_table(spark, tables_dir, "airports"))


def run_route_network_job(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    """The whole network job: check the graph, write the degree, in-degree, out-degree,
    transfer-ratio and triangle tables and the vertex/edge counts under ``out_dir``, and
    return the per-airport report read back from its written table."""
    g = route_graph(spark, tables_dir)
    outputs = {
        "degrees": gr.degrees(g),
        "in_degrees": gr.in_degrees(g),
        "out_degrees": gr.out_degrees(g),
        "transfer_ratios": gr.transfer_ratios(g),
        "triangle_counts": gr.triangle_counts(g),
        "graph_size": gr.graph_size(g),
        "airport_report": gr.airport_report(g),
    }
    for name, df in outputs.items():
        df.write.mode("overwrite").parquet(f"{out_dir}/{name}")
    return spark.read.parquet(f"{out_dir}/airport_report")


def route_network_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per airport: degrees, transfer balance and triangles, after writing the job's tables."""
    return run_route_network_job(spark, tables_dir, scratch_path(spark, "route-network"))


# Iterative jobs ---------------------------------------------------------------------

HUB = "VQX"
LANDMARKS = ("VQX", "JRB", "KZD")


def connected_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weakly connected components of the route network, labelled by smallest airport id."""
    from lexiroute.operators import graph_iterative as gi

    return gi.connected_components(route_graph(spark, tables_dir))


def strongly_connected_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Strongly connected components along directed routes, labelled by smallest id."""
    from lexiroute.operators import graph_iterative as gi

    return gi.strongly_connected_components(route_graph(spark, tables_dir))


def hops_from_hub(spark: SparkSession, tables_dir: str, hub: str = HUB) -> DataFrame:
    """Fewest route legs from the hub's airports to every reachable airport."""
    from lexiroute.operators import graph_iterative as gi

    g = route_graph(spark, tables_dir)
    return gi.hops_from(g, g.vertices.where(F.col("iata") == F.lit(hub)).select("id"))


def hops_to_landmarks(spark: SparkSession, tables_dir: str, landmarks=LANDMARKS) -> DataFrame:
    """Fewest route legs from every airport to each landmark hub it can reach."""
    from lexiroute.operators import graph_iterative as gi

    g = route_graph(spark, tables_dir)
    return gi.hops_to_targets(g, gi.landmark_targets(g.vertices, landmarks))


def route_pagerank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """PageRank of every airport over the directed route network, reset probability 0.15."""
    from lexiroute.operators import graph_iterative as gi

    return gi.pagerank(route_graph(spark, tables_dir))


def route_communities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Airport communities by label propagation over routes."""
    from lexiroute.operators import graph_iterative as gi

    return gi.label_propagation(route_graph(spark, tables_dir))


def approx_triangle_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated number of triangles in the network from as many sampled pairs of edges as it takes."""
    from lexiroute.operators import graph_iterative as gi

    return gi.approx_triangle_count(route_graph(spark, tables_dir))


def airline_critical_airports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per airline, the airports whose closure would split its route network."""
    from lexiroute.operators.resilience import critical_airports

    return critical_airports(route_graph(spark, tables_dir))


def airport_betweenness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many of the shortest connections between all pairs of airports run through each airport."""
    return backbone.betweenness(route_graph(spark, tables_dir))


def airport_core_numbers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How deep each airport lies in the densely connected core of the network."""
    return backbone.core_numbers(route_graph(spark, tables_dir))


def shortest_connecting_routes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shortest airport links that keep every connected part of the network connected."""
    return backbone.shortest_connecting_links(route_graph(spark, tables_dir))
