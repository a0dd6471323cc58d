"""Iterative graph algorithms on the airport network: components, reachability, PageRank,
communities and a sampled triangle estimate.

Each round is a join of a per-vertex table with the edge table followed by an aggregate,
so rounds cost one shuffle of edge-sized data and the per-vertex state stays partitioned.
The state is cached between rounds and written to the session's checkpoint folder every
few rounds, which bounds the lineage a lost executor would have to recompute.  Loops end
on convergence (no change, or a proven error bound), not on a fixed guess.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import count

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lexiroute.operators.graph import PropertyGraph, materialized_simple_edges, oriented_edges, simple_edges, triangles, vertex_ids
from lexiroute.session import checkpoint_root

CHECKPOINT_EVERY = 5


class _State:
    """Round-to-round holder of a small DataFrame: cached, checkpointed periodically."""

    def __init__(self, df: DataFrame):
        checkpoint_root(df.sparkSession)
        self.rounds = 0
        self.df = df.checkpoint(eager=True)
        self._cached = None

    def advance(self, new: DataFrame):
        """Make ``new`` the state; returns the previously cached frame, to be released
        once the new state has been computed by an action."""
        self.rounds += 1
        prev = self._cached
        if self.rounds % CHECKPOINT_EVERY == 0:
            new = new.checkpoint(eager=True)
            self._cached = None
        else:
            new = new.cache()
            self._cached = new
        self.df = new
        return prev

    @staticmethod
    def release(prev) -> None:
        if prev is not None:
            prev.unpersist()


def known_directed_edges(g: PropertyGraph) -> DataFrame:
    """Distinct directed pairs ``(src, dst)`` with both ends in the vertex table."""
    ids = vertex_ids(g)
    e = g.edges.select("src", "dst").where(F.col("src").isNotNull() & F.col("dst").isNotNull())
    return (e.join(ids.withColumnRenamed("id", "src"), "src", "left_semi")
             .join(ids.withColumnRenamed("id", "dst"), "dst", "left_semi")
             .distinct())


def _min_label_propagation(labels: DataFrame, edges: DataFrame) -> DataFrame:
    """Propagate the smallest label along ``edges`` (``src`` -> ``dst``) until stable.

    ``labels`` holds ``(id, label)``; the result gives every vertex the smallest label
    among the vertices that reach it (itself included)."""
    state = _State(labels)
    edges = edges.select(F.col("src").alias("id"), F.col("dst").alias("_to")).cache()
    while True:
        cur = state.df
        offers = (cur.join(edges, "id")
                     .select(F.col("_to").alias("id"), F.col("label").alias("offer"))
                     .groupBy("id").agg(F.min("offer").alias("offer")))
        new = (cur.join(offers, "id", "left")
                  .select("id", F.least("label", F.coalesce("offer", "label")).alias("label"),
                          (F.col("offer") < F.col("label")).alias("_changed")))
        old = state.advance(new)
        changed = state.df.where(F.col("_changed")).limit(1).count()
        state.df = state.df.drop("_changed")
        state.release(old)
        if changed == 0:
            break
    edges.unpersist()
    return state.df


def connected_components(g: PropertyGraph) -> DataFrame:
    """Weakly connected components: every vertex labelled with the smallest id in its
    component; a vertex without edges is its own component."""
    e = known_directed_edges(g)
    both = e.unionByName(e.select(F.col("dst").alias("src"), F.col("src").alias("dst"))).distinct()
    labels = vertex_ids(g).select("id", F.col("id").alias("label"))
    return _min_label_propagation(labels, both).select("id", F.col("label").alias("component"))


def strongly_connected_components(g: PropertyGraph) -> DataFrame:
    """Strongly connected components by forward-backward colouring.

    Each pass colours every remaining vertex with the smallest id among the remaining
    vertices that reach it.  A vertex whose colour is its own id is a root; the vertices
    of that colour that the root reaches backwards (within the colour) form its
    component, whose smallest id is the root.  Assigned vertices leave the graph and the
    pass repeats until none remain."""
    checkpoint_root(g.vertices.sparkSession)
    edges = known_directed_edges(g).checkpoint(eager=True)
    remaining = vertex_ids(g).checkpoint(eager=True)
    done = None
    while True:
        if remaining.limit(1).count() == 0:
            break
        live = (edges.join(remaining.withColumnRenamed("id", "src"), "src", "left_semi")
                     .join(remaining.withColumnRenamed("id", "dst"), "dst", "left_semi")).checkpoint(eager=True)
        colour = _min_label_propagation(remaining.select("id", F.col("id").alias("label")), live) \
            .withColumnRenamed("label", "colour").checkpoint(eager=True)
        c_src = colour.select(F.col("id").alias("src"), F.col("colour").alias("cs"))
        c_dst = colour.select(F.col("id").alias("dst"), F.col("colour").alias("cd"))
        same = (live.join(c_src, "src").join(c_dst, "dst").where(F.col("cs") == F.col("cd"))
                    .select(F.col("dst").alias("src"), F.col("src").alias("dst")))
        roots = colour.where(F.col("id") == F.col("colour"))
        reached = _reach(roots.select("id", F.col("colour").alias("component")), same)
        found = reached.join(colour, "id").where(F.col("component") == F.col("colour")).select("id", "component")
        found = found.checkpoint(eager=True)
        done = found if done is None else done.unionByName(found).checkpoint(eager=True)
        remaining = remaining.join(found, "id", "left_anti").checkpoint(eager=True)
    if done is None:
        return vertex_ids(g).select("id", F.col("id").alias("component")).limit(0)
    return done


def _reach(seeds: DataFrame, edges: DataFrame) -> DataFrame:
    """Vertices reachable from the seeds along ``edges``, each with its seed's label
    (``component``); seeds reach themselves.  Breadth-first, one round per level."""
    edges = edges.select(F.col("src").alias("id"), F.col("dst").alias("_to"))
    reached = seeds.checkpoint(eager=True)
    frontier = reached
    while True:
        nxt = (frontier.join(edges, "id")
                       .select(F.col("_to").alias("id"), "component")
                       .groupBy("id").agg(F.min("component").alias("component"))
                       .join(reached, "id", "left_anti")).checkpoint(eager=True)
        if nxt.limit(1).count() == 0:
            break
        reached = reached.unionByName(nxt).checkpoint(eager=True)
        frontier = nxt
    return reached


def hops_from(g: PropertyGraph, start_ids: DataFrame) -> DataFrame:
    """Fewest directed edges from any start vertex to each reachable vertex."""
    checkpoint_root(g.vertices.sparkSession)
    edges = known_directed_edges(g).select(F.col("src").alias("id"), F.col("dst").alias("_to")).checkpoint(eager=True)
    seen = start_ids.select("id").distinct().withColumn("hops", F.lit(0)).checkpoint(eager=True)
    frontier = seen
    for level in count(1):
        nxt = (frontier.join(edges, "id").select(F.col("_to").alias("id"))
                       .distinct().join(seen, "id", "left_anti")
                       .withColumn("hops", F.lit(level))).checkpoint(eager=True)
        if nxt.limit(1).count() == 0:
            break
        seen = seen.unionByName(nxt).checkpoint(eager=True)
        frontier = nxt
    return seen.select("id", F.col("hops").cast("int"))


def hops_to_targets(g: PropertyGraph, targets: DataFrame) -> DataFrame:
    """For every vertex and target label, the fewest directed edges to any target vertex
    carrying that label; ``targets`` holds ``(id, landmark)``.  All labels advance in one
    breadth-first search over the reversed edges."""
    checkpoint_root(g.vertices.sparkSession)
    rev = known_directed_edges(g).select(F.col("dst").alias("id"), F.col("src").alias("_to")).checkpoint(eager=True)
    seen = targets.select("id", "landmark").distinct().withColumn("hops", F.lit(0)).checkpoint(eager=True)
    frontier = seen
    for level in count(1):
        nxt = (frontier.join(rev, "id")
                       .select(F.col("_to").alias("id"), "landmark").distinct()
                       .join(seen, ["id", "landmark"], "left_anti")
                       .withColumn("hops", F.lit(level))).checkpoint(eager=True)
        if nxt.limit(1).count() == 0:
            break
        seen = seen.unionByName(nxt).checkpoint(eager=True)
        frontier = nxt
    return seen.select("id", "landmark", F.col("hops").cast("int"))


def pagerank(g: PropertyGraph, reset_probability: float = 0.15, relative_tolerance: float = 5e-4) -> DataFrame:
    """PageRank of every vertex over edges between known vertices, parallel edges adding
    weight; the rank of vertices without out-edges is spread evenly.

    Iterates until the proven distance to the fixed point, (d / (1 - d)) times the L1
    change of the last round, is below ``relative_tolerance`` times the smallest possible
    rank (1 - d) / N, so every value is within that relative error of the exact one."""
    spark = g.vertices.sparkSession
    checkpoint_root(spark)
    d = 1.0 - reset_probability
    ids = vertex_ids(g).checkpoint(eager=True)
    n = ids.count()
    if n == 0:
        return ids.select("id", F.lit(0.0).alias("pagerank"))
    known = ids
    e = (g.edges.select("src", "dst").where(F.col("src").isNotNull() & F.col("dst").isNotNull())
               .join(known.withColumnRenamed("id", "src"), "src", "left_semi")
               .join(known.withColumnRenamed("id", "dst"), "dst", "left_semi")
               .groupBy("src", "dst").agg(F.count(F.lit(1)).alias("w")))
    out_w = e.groupBy("src").agg(F.sum("w").alias("wsum"))
    weighted = (e.join(out_w, "src").select(F.col("src").alias("id"), F.col("dst").alias("_to"),
                                            (F.col("w") / F.col("wsum")).alias("p"))
                 .checkpoint(eager=True))
    has_out = out_w.select(F.col("src").alias("id"), F.lit(True).alias("_has_out")).checkpoint(eager=True)
    base = ids.join(has_out, "id", "left").select("id", F.coalesce("_has_out", F.lit(False)).alias("_has_out"))
    state = _State(base.withColumn("pagerank", F.lit(1.0 / n)))
    bound = relative_tolerance * reset_probability / n * (1.0 - d) / d
    dangling = state.df.where(~F.col("_has_out")).agg(F.coalesce(F.sum("pagerank"), F.lit(0.0))).first()[0]
    while True:
        cur = state.df
        contrib = (cur.join(weighted, "id")
                      .select(F.col("_to").alias("id"), (F.col("pagerank") * F.col("p")).alias("c"))
                      .groupBy("id").agg(F.sum("c").alias("c")))
        new = (cur.join(contrib, "id", "left")
                  .select("id", "_has_out",
                          (F.lit(reset_probability / n) + F.lit(d) * (F.coalesce("c", F.lit(0.0)) + F.lit(dangling / n)))
                          .alias("pagerank"), F.col("pagerank").alias("_old")))
        old = state.advance(new)
        stats = state.df.agg(F.sum(F.abs(F.col("pagerank") - F.col("_old"))).alias("delta"),
                             F.coalesce(F.sum(F.when(~F.col("_has_out"), F.col("pagerank"))), F.lit(0.0)).alias("dangling")).first()
        state.release(old)
        state.df = state.df.drop("_old")
        dangling = stats["dangling"]
        if stats["delta"] <= bound:
            break
    return state.df.select("id", "pagerank")


def label_propagation(g: PropertyGraph) -> DataFrame:
    """Communities by label propagation over the undirected simple graph: in the result, no
    vertex has more neighbours in another community than in its own.

    In each round, vertices move to the community that most of their neighbours are in (ties to
    the smallest label) if that is more than in their own.  Two neighbours would spoil each
    other's gain only if one moves to the community that the other leaves; then one of them waits.
    So every round raises the number of edges inside communities, and the rounds come to an end."""
    checkpoint_root(g.vertices.sparkSession)
    e = simple_edges(g)
    both = e.select(F.col("a").alias("id"), F.col("b").alias("_to")).unionByName(
        e.select(F.col("b").alias("id"), F.col("a").alias("_to"))).checkpoint(eager=True)
    cur = vertex_ids(g).select("id", F.col("id").alias("community")).checkpoint(eager=True)
    for number in count(1):
        votes = (cur.join(both, "id")
                    .groupBy(F.col("_to").alias("id"), F.col("community").alias("label")).agg(F.count(F.lit(1)).alias("n")))
        best = votes.join(cur, "id").groupBy("id", "community").agg(
            F.min(F.struct((-F.col("n")).alias("neg"), "label")).alias("b"),
            F.sum(F.when(F.col("label") == F.col("community"), F.col("n")).otherwise(0)).alias("here"))
        moves = (best.where(-F.col("b.neg") > F.col("here"))
                     .select("id", F.col("community").alias("left"), F.col("b.label").alias("joined"),
                             F.struct(F.xxhash64("id", F.lit(number)), "id").alias("order")).checkpoint(eager=True))
        if moves.isEmpty():
            break
        others = moves.join(both, "id").select(F.col("_to").alias("id"), F.struct("left", "joined", "order").alias("other"))
        waiting = moves.join(others, "id").where(
            (F.col("other.order") > F.col("order"))
            & ((F.col("other.left") == F.col("joined")) | (F.col("other.joined") == F.col("left")))).select("id")
        going = moves.join(waiting, "id", "left_anti").select("id", "joined")
        cur = cur.join(going, "id", "left").select("id", F.coalesce("joined", "community").alias("community")).checkpoint(eager=True)
    return cur


ENOUGH_CLOSED = 2_500  # sampled triangles, for a standard error of about 2%


def approx_triangle_count(g: PropertyGraph, samples: int = 1_000_000, seed: int = 7) -> DataFrame:
    """Estimated number of triangles from a sample of wedges (pairs of edges that share an end).

    Edges start at the end with fewer neighbours, so each triangle closes exactly one wedge, and
    the estimate is the number of wedges times the share of sampled ones that are closed.  About ``samples``
    wedges are drawn first, then eight times as many, until ``ENOUGH_CLOSED`` are closed.  A graph with
    fewer wedges than that takes is counted exactly."""
    e = materialized_simple_edges(g)
    spokes = (oriented_edges(e).withColumn("nth", F.row_number().over(Window.partitionBy("u").orderBy("v")) - 1)
                               .checkpoint(eager=True))
    # The nth edge of a vertex forms n wedges with those before it (counted from 0).
    wedges = spokes.agg(F.coalesce(F.sum("nth"), F.lit(0))).first()[0]
    while samples < wedges:
        draws = F.floor(F.col("nth") * F.lit(samples / wedges) + F.rand(seed)).cast("int")
        drawn = (spokes.select("u", F.col("v").alias("w"), "nth", F.explode(F.array_repeat(F.lit(1), draws)))
                       .select("u", "w", F.floor(F.rand(seed + 1) * F.col("nth")).cast("int").alias("nth")))
        pairs = drawn.join(spokes, ["u", "nth"]).select(F.least("v", "w").alias("a"), F.greatest("v", "w").alias("b"))
        joined = pairs.join(e.select("a", "b", F.lit(1).alias("closed")), ["a", "b"], "left")
        n, closed = joined.agg(F.count(F.lit(1)), F.count("closed")).first()
        if closed >= ENOUGH_CLOSED:
            return e.sparkSession.range(1).select(F.lit(wedges * closed / n).alias("est_triangles"))
        samples, seed = samples * 8, seed + 2
    return triangles(e).agg(F.count(F.lit(1)).cast("double").alias("est_triangles"))


def landmark_targets(vertices: DataFrame, codes: Sequence[str]) -> DataFrame:
    return vertices.where(F.col("iata").isin(list(codes))).select("id", F.col("iata").alias("landmark"))
