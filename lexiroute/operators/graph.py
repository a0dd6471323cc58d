"""The airport network as a property graph: airports are vertices (``id``), routes are
directed edges (``src`` -> ``dst``).

Edges are taken as delivered: repeated rows, parallel routes, self-loops, null ends and
ends missing from the vertex table all occur.  Degree operators count edge ends as they
are; triangle operators work on the simple undirected graph over known vertices.

The vertex table keeps a fixed size as the data grows (one row per airport), so per-vertex
tables are broadcast behind a row-count check; edge-sized tables are always shuffled.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


ROUTE_COLS = ["airline", "airline_id", "source_airport", "src", "destination_airport", "dst",
              "codeshare", "stops", "equipment"]


@dataclass(frozen=True)
class PropertyGraph:
    """A directed multigraph: a vertex table with ``id`` and an edge table with ``src``
    and ``dst``; both are kept unchanged."""

    vertices: DataFrame
    edges: DataFrame

    def __post_init__(self):
        missing = [c for c in ("id",) if c not in self.vertices.columns]
        missing += [c for c in ("src", "dst") if c not in self.edges.columns]
        if missing:
            raise ValueError(f"graph tables lack required columns: {missing}")


def vertex_ids(g: PropertyGraph) -> DataFrame:
    return g.vertices.select("id").where(F.col("id").isNotNull()).distinct()


def _order_degree(df: DataFrame, col: str) -> DataFrame:
    return df.orderBy(F.col(col).desc(), F.col("id").asc_nulls_last())


def degrees(g: PropertyGraph) -> DataFrame:
    """Edge ends per id (a self-loop counts twice; a null end forms the null id), highest first."""
    ends = g.edges.select(F.explode(F.array("src", "dst")).alias("id"))
    return _order_degree(ends.groupBy("id").agg(F.count(F.lit(1)).alias("degree")), "degree")


def in_degrees(g: PropertyGraph) -> DataFrame:
    """Edges arriving at each ``dst`` value, highest first."""
    return _order_degree(g.edges.groupBy(F.col("dst").alias("id")).agg(F.count(F.lit(1)).alias("in_degree")), "in_degree")


def out_degrees(g: PropertyGraph) -> DataFrame:
    """Edges leaving each ``src`` value, highest first."""
    return _order_degree(g.edges.groupBy(F.col("src").alias("id")).agg(F.count(F.lit(1)).alias("out_degree")), "out_degree")


def _end_counts(edges: DataFrame) -> DataFrame:
    """In- and out-degree of every end value in one aggregation over tagged ends."""
    ends = edges.select(F.explode(F.array(
        F.struct(F.col("dst").alias("id"), F.lit(1).alias("i"), F.lit(0).alias("o")),
        F.struct(F.col("src").alias("id"), F.lit(0).alias("i"), F.lit(1).alias("o")))).alias("e"))
    return ends.groupBy(F.col("e.id").alias("id")).agg(
        F.sum("e.i").cast("bigint").alias("in_degree"), F.sum("e.o").cast("bigint").alias("out_degree"))


def in_out_degrees(g: PropertyGraph) -> DataFrame:
    """Ids that both receive and send edges, with both counts (null id excluded)."""
    c = _end_counts(g.edges)
    return c.where(F.col("id").isNotNull() & (F.col("in_degree") > 0) & (F.col("out_degree") > 0))


def transfer_ratios(g: PropertyGraph) -> DataFrame:
    """in/out ratio and its distance to 1, most balanced first (ties by id)."""
    io = in_out_degrees(g)
    ratio = F.col("in_degree").cast("double") / F.col("out_degree").cast("double")
    return (io.withColumn("ratio", ratio).withColumn("dist", F.abs(F.col("ratio") - F.lit(1.0)))
              .orderBy(F.col("dist").asc(), F.col("id").asc()))


def graph_size(g: PropertyGraph) -> DataFrame:
    """Vertex and edge row counts, repeated rows included, in one aggregation."""
    tagged = (g.vertices.select(F.lit(1).alias("v"), F.lit(0).alias("e"))
              .unionByName(g.edges.select(F.lit(0).alias("v"), F.lit(1).alias("e"))))
    return tagged.agg(F.sum("v").cast("bigint").alias("n_vertices"), F.sum("e").cast("bigint").alias("n_edges")) \
                 .select(F.coalesce("n_vertices", F.lit(0)).cast("bigint").alias("n_vertices"),
                         F.coalesce("n_edges", F.lit(0)).cast("bigint").alias("n_edges"))


def simple_edges(g: PropertyGraph) -> DataFrame:
    """Distinct undirected edges ``(a, b)`` with ``a < b`` between known vertices."""
    ids = vertex_ids(g)
    e = (g.edges.select("src", "dst")
               .where(F.col("src").isNotNull() & F.col("dst").isNotNull() & (F.col("src") != F.col("dst"))))
    e = (e.join(ids.withColumnRenamed("id", "src"), "src", "left_semi")
          .join(ids.withColumnRenamed("id", "dst"), "dst", "left_semi"))
    return e.select(F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b")).distinct()


def materialized_simple_edges(g: PropertyGraph) -> DataFrame:
    """:func:`simple_edges` written once to the session's checkpoint folder.

    The triangle jobs read the edge set three times (degrees, oriented wedges, closing
    edges); materializing it once keeps the scan, the filters and the distinct from being
    planned again for each read."""
    from lexiroute.session import checkpoint_root

    checkpoint_root(g.edges.sparkSession)
    return simple_edges(g).checkpoint(eager=True)


def simple_degrees(edges_ab: DataFrame) -> DataFrame:
    """Neighbour count of every vertex of the simple graph."""
    return (edges_ab.select(F.explode(F.array("a", "b")).alias("id"))
                    .groupBy("id").agg(F.count(F.lit(1)).alias("deg")))


def oriented_edges(edges_ab: DataFrame) -> DataFrame:
    """Each undirected edge once as ``(u, v)``, from the end with fewer neighbours (ties: the
    smaller id), so no vertex starts more than the square root of twice the edges."""
    deg = simple_degrees(edges_ab)
    da = deg.select(F.col("id").alias("a"), F.col("deg").alias("da"))
    db = deg.select(F.col("id").alias("b"), F.col("deg").alias("db"))
    e = edges_ab.join(da, "a").join(db, "b")
    a_first = (F.col("da") < F.col("db")) | ((F.col("da") == F.col("db")) & (F.col("a") < F.col("b")))
    return e.select(F.when(a_first, F.col("a")).otherwise(F.col("b")).alias("u"),
                    F.when(a_first, F.col("b")).otherwise(F.col("a")).alias("v"))


def triangles(edges_ab: DataFrame) -> DataFrame:
    """Every triangle once, as ``(x, y, z)``.

    Each edge is oriented from its lower (degree, id) end to the higher one, so a vertex
    keeps at most about sqrt(2m) out-edges however many routes a hub has.  Pairs of
    out-edges sharing a tail are wedges; a wedge closed by an edge is a triangle.  The
    total work is O(m^1.5) for m edges (Suri and Vassilvitskii, WWW 2011).
    """
    oriented = oriented_edges(edges_ab)
    o2 = oriented.select("u", F.col("v").alias("w"))
    wedges = oriented.join(o2, "u").where(F.col("v") < F.col("w"))
    closing = edges_ab.select(F.col("a").alias("_a"), F.col("b").alias("_b"))
    closed = wedges.join(closing, (F.least("v", "w") == F.col("_a")) & (F.greatest("v", "w") == F.col("_b")), "left_semi")
    return closed.select(F.col("u").alias("x"), F.col("v").alias("y"), F.col("w").alias("z"))


def triangle_counts(g: PropertyGraph) -> DataFrame:
    """Triangles through each vertex of the simple undirected graph; 0 when none."""
    corners = triangles(materialized_simple_edges(g)).select(F.explode(F.array("x", "y", "z")).alias("id"))
    counts = corners.groupBy("id").agg(F.count(F.lit(1)).alias("count"))
    return (vertex_ids(g).join(counts, "id", "left")
                         .select("id", F.coalesce("count", F.lit(0)).cast("bigint").alias("count")))


def global_triangle_count(g: PropertyGraph) -> DataFrame:
    """Number of distinct triangles and of distinct undirected edges, one row."""
    e = materialized_simple_edges(g)
    tagged = (triangles(e).select(F.lit(1).alias("t"), F.lit(0).alias("m"))
              .unionByName(e.select(F.lit(0).alias("t"), F.lit(1).alias("m"))))
    return tagged.agg(F.coalesce(F.sum("t"), F.lit(0)).cast("bigint").alias("n_triangles"),
                      F.coalesce(F.sum("m"), F.lit(0)).cast("bigint").alias("n_edges"))


def clustering_coefficient(g: PropertyGraph) -> DataFrame:
    """Per vertex: neighbours, triangles, and the share of neighbour pairs that are linked."""
    e = materialized_simple_edges(g)
    deg = simple_degrees(e)
    counts = (triangles(e).select(F.explode(F.array("x", "y", "z")).alias("id"))
              .groupBy("id").agg(F.count(F.lit(1)).alias("triangles")))
    base = vertex_ids(g).join(deg, "id", "left").join(counts, "id", "left")
    n = F.coalesce("deg", F.lit(0)).cast("bigint")
    t = F.coalesce("triangles", F.lit(0)).cast("bigint")
    coef = F.when(n >= 2, t.cast("double") / (n * (n - 1) / F.lit(2.0)))
    return base.select("id", n.alias("neighbours"), t.alias("triangles"), coef.alias("coefficient"))


def degree_distribution(g: PropertyGraph) -> DataFrame:
    """How many vertices have each degree (ends equal to their id), isolated ones as 0."""
    ends = g.edges.select(F.explode(F.array("src", "dst")).alias("id")).where(F.col("id").isNotNull())
    d = ends.groupBy("id").agg(F.count(F.lit(1)).alias("degree"))
    per_vertex = g.vertices.select("id").join(d, "id", "left").select(F.coalesce("degree", F.lit(0)).cast("bigint").alias("degree"))
    return per_vertex.groupBy("degree").agg(F.count(F.lit(1)).alias("n_airports"))


def airline_network_summary(edges: DataFrame) -> DataFrame:
    """Per airline: routes, distinct airports served, distinct directed pairs, codeshares."""
    rows = edges.groupBy("airline").agg(
        F.count(F.lit(1)).alias("n_routes"),
        F.sum(F.when(F.col("codeshare") == "Y", 1).otherwise(0)).cast("bigint").alias("n_codeshare"))
    ends = (edges.select("airline", F.explode(F.array("src", "dst")).alias("id"))
                 .where(F.col("id").isNotNull()).distinct()
                 .groupBy("airline").agg(F.count(F.lit(1)).alias("n_airports")))
    pairs = (edges.where(F.col("src").isNotNull() & F.col("dst").isNotNull())
                  .select("airline", "src", "dst").distinct()
                  .groupBy("airline").agg(F.count(F.lit(1)).alias("n_pairs")))
    out = rows.join(ends, "airline", "left").join(pairs, "airline", "left")
    return out.select("airline", "n_routes", F.coalesce("n_airports", F.lit(0)).cast("bigint").alias("n_airports"),
                      F.coalesce("n_pairs", F.lit(0)).cast("bigint").alias("n_pairs"), "n_codeshare")


def reciprocal_routes(edges: DataFrame) -> DataFrame:
    """Per directed pair with routes: rows each way and whether both ways are served."""
    pairs = (edges.where(F.col("src").isNotNull() & F.col("dst").isNotNull() & (F.col("src") != F.col("dst")))
                  .groupBy("src", "dst").agg(F.count(F.lit(1)).alias("n_forward")))
    rev = pairs.select(F.col("dst").alias("src"), F.col("src").alias("dst"), F.col("n_forward").alias("n_reverse"))
    out = pairs.join(rev, ["src", "dst"], "left")
    n_rev = F.coalesce("n_reverse", F.lit(0)).cast("bigint")
    return out.select("src", "dst", "n_forward", n_rev.alias("n_reverse"), (n_rev > 0).alias("reciprocated"))


def route_dedup(edges: DataFrame, cols=ROUTE_COLS) -> DataFrame:
    """One row per distinct route row (nulls equal), with the number of copies."""
    return edges.groupBy(*cols).agg(F.count(F.lit(1)).alias("n_copies"))


def route_quality_report(g: PropertyGraph, cols=ROUTE_COLS) -> DataFrame:
    """One-row health check: null, dangling and self-loop ends and repeated rows.

    Rows are first collapsed to distinct rows with a copy count (one shuffle); every
    figure is then a weighted sum over the distinct rows."""
    ids = vertex_ids(g).withColumn("_k", F.lit(1))
    distinct_rows = route_dedup(g.edges, cols)
    s = distinct_rows.join(ids.select(F.col("id").alias("src"), F.col("_k").alias("_ks")), "src", "left") \
                     .join(ids.select(F.col("id").alias("dst"), F.col("_k").alias("_kd")), "dst", "left")
    w = F.col("n_copies")

    def wsum(cond):
        return F.sum(F.when(cond, w).otherwise(0)).cast("bigint")

    agg = s.agg(
        F.coalesce(F.sum(w), F.lit(0)).cast("bigint").alias("n_rows"),
        wsum(F.col("src").isNull()).alias("n_null_src"),
        wsum(F.col("dst").isNull()).alias("n_null_dst"),
        wsum(F.col("src").isNotNull() & F.col("_ks").isNull()).alias("n_dangling_src"),
        wsum(F.col("dst").isNotNull() & F.col("_kd").isNull()).alias("n_dangling_dst"),
        wsum(F.col("src").isNotNull() & (F.col("src") == F.col("dst"))).alias("n_self_loops"),
        F.count(F.lit(1)).alias("_distinct"))
    return agg.select("n_rows", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in
                                  ["n_null_src", "n_null_dst", "n_dangling_src", "n_dangling_dst", "n_self_loops"]],
                      (F.col("n_rows") - F.col("_distinct")).cast("bigint").alias("n_repeated"))


def duplicate_airport_codes(vertices: DataFrame) -> DataFrame:
    """IATA codes held by more than one airport, with the sorted airport ids."""
    return (vertices.where(F.col("iata").isNotNull())
                    .groupBy("iata").agg(F.count(F.lit(1)).alias("n_airports"),
                                         F.array_sort(F.collect_list("id")).alias("ids"))
                    .where(F.col("n_airports") >= 2))


def airport_report(g: PropertyGraph) -> DataFrame:
    """Per vertex: degree, in- and out-degree, transfer ratio and distance, triangles."""
    c = _end_counts(g.edges).where(F.col("id").isNotNull())
    tri = triangle_counts(g)
    base = g.vertices.select("id").join(c, "id", "left").join(tri, "id", "left")
    i = F.coalesce("in_degree", F.lit(0)).cast("bigint")
    o = F.coalesce("out_degree", F.lit(0)).cast("bigint")
    ratio = F.when((i >= 1) & (o >= 1), i.cast("double") / o.cast("double"))
    return base.select("id", (i + o).alias("degree"), i.alias("in_degree"), o.alias("out_degree"),
                       ratio.alias("ratio"), F.abs(ratio - F.lit(1.0)).alias("dist"),
                       F.coalesce("count", F.lit(0)).cast("bigint").alias("triangles"))



def two_hop_motif(g: PropertyGraph, origin: str, via: str, dest: str, key: str = "iata") -> DataFrame:
    """Every path a -e1-> b -e2-> c whose vertices carry the codes ``origin``, ``via`` and
    ``dest`` in column ``key``, as structs ``a, e1, b, e2, c``.

    Vertices are filtered to the three codes before any edge is joined (an unfiltered hub
    would pair all its in-edges with all its out-edges); edges are then kept only when
    both ends are among the matching vertices, and the two legs meet on ``b``.  Vertices
    travel as structs so their columns cannot clash with edge columns of the same name."""
    v = g.vertices

    def pick(code):
        return v.where(F.col(key) == F.lit(code)).select(F.col("id").alias("_id"), F.struct(*v.columns).alias("_v"))

    a, b, c = pick(origin), pick(via), pick(dest)
    e = g.edges.select(F.col("src").alias("_s"), F.col("dst").alias("_d"), F.struct(*g.edges.columns).alias("_e"))
    leg1 = (e.join(a.select(F.col("_id").alias("_s"), F.col("_v").alias("a")), "_s")
             .join(b.select(F.col("_id").alias("_d"), F.col("_v").alias("b")), "_d")
             .select(F.col("_d").alias("_b"), "a", F.col("_e").alias("e1"), "b"))
    leg2 = (e.join(b.select(F.col("_id").alias("_s")), "_s", "left_semi")
             .join(c.select(F.col("_id").alias("_d"), F.col("_v").alias("c")), "_d")
             .select(F.col("_s").alias("_b"), F.col("_e").alias("e2"), "c"))
    return leg1.join(leg2, "_b").select("a", "e1", "b", "e2", "c")
