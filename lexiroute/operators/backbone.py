"""What holds the airport network together: airports on shortest paths, its dense core, and the
shortest links that keep it connected.

Core numbers and links are found in rounds of joins and grouped aggregates over edge tables, which end when nothing
is left to do.  Shortest paths are searched from many airports side by side."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lexiroute.operators.airports import EARTH_RADIUS_KM, position, usable_coordinates
from lexiroute.operators.graph import PropertyGraph, materialized_simple_edges, simple_degrees, vertex_ids
from lexiroute.operators.graph_iterative import known_directed_edges
from lexiroute.sources.tables import stored

STARTS_PER_BLOCK = 128
STARTS_AT_ONCE = 32
EDGES_PER_PIECE = 1 << 16
EDGES_AT_ONCE = 1 << 14


def _summed(values: np.ndarray, tails: np.ndarray, heads: np.ndarray) -> np.ndarray:
    """For every vertex, the values at the tails of its edges, summed; edges are sorted by head."""
    out = np.zeros_like(values)
    live = values.any(axis=1)[tails]
    tails, heads = tails[live], heads[live]
    for i in range(0, len(heads), EDGES_AT_ONCE):
        at = heads[i: i + EDGES_AT_ONCE]
        first = np.flatnonzero(np.concatenate([[True], at[1:] != at[:-1]]))
        out[at[first]] += np.add.reduceat(values[tails[i: i + EDGES_AT_ONCE]], first, axis=0)
    return out


def path_shares(starts: np.ndarray, src: np.ndarray, dst: np.ndarray, n: int) -> np.ndarray:
    """For each of ``n`` vertices, its share of the shortest paths from ``starts``, summed over all their ends."""
    to_dst, to_src = np.argsort(dst, kind="stable"), np.argsort(src, kind="stable")
    each, hops = np.arange(len(starts)), np.full((n, len(starts)), -1, np.int32)
    paths, depends = np.zeros((2, n, len(starts)))
    hops[starts, each], paths[starts, each], level = 0, 1, 0
    while (hops == level).any():
        onward = _summed(np.where(hops == level, paths, 0), src[to_dst], dst[to_dst])
        new = (hops < 0) & (onward > 0)
        level += 1
        hops[new], paths[new] = level, onward[new]
    for level in range(level - 1, 1, -1):
        owed = _summed(np.divide(1 + depends, paths, out=np.zeros_like(paths), where=hops == level), dst[to_src], src[to_src])
        depends += np.where(hops == level - 1, paths * owed, 0)
    return depends.sum(axis=1)


def _shares_of_block(block: pa.Table) -> pa.Table:
    """Search from all starts of a block, a few at a time, over the edges that come with it."""
    src, dst = (np.concatenate([x.values.to_numpy() for x in block.column(c)]) for c in ("srcs", "dsts"))
    ids, ends = np.unique(np.concatenate([src, dst]), return_inverse=True)
    starts, total = np.searchsorted(ids, block.column("starts")[0].values.to_numpy()), np.zeros(len(ids))
    for i in range(0, len(starts), STARTS_AT_ONCE):
        total += path_shares(starts[i: i + STARTS_AT_ONCE], ends[:len(src)], ends[len(src):], len(ids))
    return pa.table({"id": pa.array(ids, pa.int64()), "depends": pa.array(total)})


def betweenness(g: PropertyGraph) -> DataFrame:
    """For every vertex, its share of the shortest directed paths between each pair of other vertices, summed
    over all pairs.

    Starts are dealt into blocks.  For each block, a breadth-first search counts shortest paths level by level;
    going back from the last level, each vertex then collects what depends on it.  The work grows with vertices times
    edges.  A task holds the ends of all edges, and counts for a few starts only."""
    edges = stored(known_directed_edges(g).where("src <> dst").select(F.col("src").cast("long"), F.col("dst").cast("long")), "backbone")
    starts = edges.select(F.col("src").alias("id")).distinct()
    blocks, pieces = (max(1, -(-df.count() // size)) for df, size in ((starts, STARTS_PER_BLOCK), (edges, EDGES_PER_PIECE)))
    dealt = starts.groupBy(F.pmod(F.xxhash64("id"), F.lit(blocks)).alias("block")).agg(F.collect_list("id").alias("starts"))
    packed = edges.groupBy(F.pmod(F.xxhash64("src", "dst"), F.lit(pieces))).agg(
        F.collect_list(F.struct("src", "dst")).alias("e")).select(F.col("e.src").alias("srcs"), F.col("e.dst").alias("dsts"))
    shares = dealt.crossJoin(packed).repartition(blocks, "block").groupBy("block").applyInArrow(_shares_of_block, "id long, depends double")
    return vertex_ids(g).join(shares.groupBy("id").agg(F.sum("depends").alias("_sum")), "id", "left").select(
        "id", F.coalesce("_sum", F.lit(0.0)).alias("betweenness"))


def core_numbers(g: PropertyGraph) -> DataFrame:
    """For every vertex, the greatest k such that it belongs to a set whose members each have k neighbours in it.

    All start with their number of neighbours.  In each round, a vertex takes the greatest k for which k of its
    neighbours still hold k or more; when no value falls any more, these are the core numbers.  Neighbours are
    counted by value, so the neighbours of a hub never meet in one group."""
    edges = materialized_simple_edges(g)
    both = stored(edges.select(F.col("a").alias("id"), F.col("b").alias("_of")).unionByName(
        edges.select(F.col("b").alias("id"), F.col("a").alias("_of"))), "backbone")
    cores = stored(simple_degrees(edges).select("id", F.col("deg").cast("int").alias("core")), "backbone")
    while True:
        values = (both.join(cores.select("id", F.col("core").alias("_theirs")), "id")
                      .join(cores.select(F.col("id").alias("_of"), "core"), "_of")
                      .groupBy(F.col("_of").alias("id"), "core", F.least("_theirs", "core").alias("value")).agg(F.count(F.lit(1)).alias("n")))
        holding = F.sum("n").over(Window.partitionBy("id").orderBy(F.col("value").desc()))
        new = stored(values.withColumn("_holding", holding).groupBy("id", "core")
                     .agg(F.max(F.least("value", "_holding")).cast("int").alias("_new")), "backbone")
        cores = new.select("id", F.col("_new").alias("core"))
        if new.where("_new < core").isEmpty():
            return vertex_ids(g).join(cores, "id", "left").select("id", F.coalesce("core", F.lit(0)).alias("core"))


def _settled_roots(up: DataFrame) -> DataFrame:
    """Follow ``up`` from each ``id`` to the end of its chain, in steps that double."""
    while True:
        onward = up.select(F.col("id").alias("up"), F.col("up").alias("_next"))
        up = stored(up.join(onward, "up").select("id", F.col("_next").alias("up"), (F.col("up") != F.col("_next")).alias("_moved")), "backbone")
        if up.where("_moved").isEmpty():
            return up.select("id", "up")
        up = up.select("id", "up")


def shortest_connecting_links(g: PropertyGraph) -> DataFrame:
    """The links that remain when every link is dropped whose ends are also joined by shorter ones:
    ``(a, b, length_m, component, component_length_m)``, ties in length broken by ``a`` and ``b``.

    In each round, every group of joined airports takes its shortest link to another group, and groups that
    are linked merge.  At least every second group disappears, so few rounds are needed."""
    places = usable_coordinates(g.vertices)
    pairs = materialized_simple_edges(PropertyGraph(places, g.edges))
    a, b = (places.select(F.col("id").alias(end), *position(end)) for end in ("a", "b"))
    links = pairs.join(a, "a").join(b, "b").select("a", "b", _metres("a", "b").alias("length_m"))
    links = stored(links.select("*", F.col("a").alias("_a"), F.col("b").alias("_b")), "backbone")
    groups = stored(pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct().withColumn("group", F.col("id")), "backbone")
    chosen = links.limit(0)
    while not links.isEmpty():
        ends = links.select(F.explode(F.array(F.struct(F.col("_a").alias("id"), F.col("_b").alias("up")),
                                              F.struct(F.col("_b").alias("id"), F.col("_a").alias("up")))).alias("e"), "length_m", "a", "b")
        best = stored(ends.groupBy("e.id").agg(F.min(F.struct("length_m", "a", "b", "e.up")).alias("r")).select("id", "r.*"), "backbone")
        chosen = chosen.select("a", "b", "length_m").unionByName(best.select("a", "b", "length_m").distinct())
        # Two groups that choose each other would go round in a circle: the smaller one stays.
        back = best.select(F.col("id").alias("up"), F.col("up").alias("_back"))
        up = best.join(back, "up").select("id", F.when((F.col("_back") == F.col("id")) & (F.col("id") < F.col("up")), F.col("id")).otherwise(F.col("up")).alias("up"))
        roots = _settled_roots(up)
        groups = stored(_renamed(groups, "group", roots), "backbone")
        links = stored(_renamed(_renamed(links, "_a", roots), "_b", roots).where("_a <> _b"), "backbone")
    named = groups.join(groups.groupBy("group").agg(F.min("id").alias("component")), "group").select(F.col("id").alias("a"), "component")
    found = stored(chosen.select("a", "b", "length_m").join(named, "a"), "backbone")
    return found.join(found.groupBy("component").agg(F.sum("length_m").alias("component_length_m")), "component").select(
        "a", "b", "length_m", "component", "component_length_m")


def _renamed(df: DataFrame, name: str, roots: DataFrame) -> DataFrame:
    """Replace the group in column ``name`` by the one it merged into."""
    return df.join(roots.select(F.col("id").alias(name), F.col("up").alias("_root")), name, "left").withColumn(
        name, F.coalesce("_root", name)).drop("_root")


def _metres(one: str, other: str) -> Column:
    """Great-circle distance in whole metres between two points on the unit sphere."""
    chord = F.sqrt(sum((F.col(f"{one}{c}") - F.col(f"{other}{c}")) ** 2 for c in "xyz"))
    return F.round(2000 * EARTH_RADIUS_KM * F.asin(F.least(chord / 2, F.lit(1.0)))).cast("bigint")
