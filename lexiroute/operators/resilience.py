"""Airports on which an airline's route network depends."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexiroute.operators.graph import PropertyGraph, vertex_ids


def critical_airports(g: PropertyGraph) -> DataFrame:
    """Per airline, the airports whose closure splits its network: the number of parts left
    (``n_parts``) and of airports outside the largest (``n_cut_off``).

    Routes count once per pair of airports, whatever their direction.  An airline's pairs meet in one
    task, as a depth-first search needs all of them; there are at most as many as pairs of airports,
    however many routes are listed."""
    ids = vertex_ids(g)
    pairs = (g.edges.where("src != dst").select("airline", F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b")).distinct()
                    .join(ids.withColumnRenamed("id", "a"), "a", "left_semi").join(ids.withColumnRenamed("id", "b"), "b", "left_semi"))

    def cut_points(key: tuple, edges: pd.DataFrame) -> pd.DataFrame:
        nodes, ends = np.unique(edges[["a", "b"]].to_numpy(), return_inverse=True)
        ends = ends.reshape(-1, 2)
        both = np.concatenate([ends, ends[:, ::-1]])
        both = both[np.argsort(both[:, 0])]
        to, first = both[:, 1].tolist(), np.searchsorted(both[:, 0], np.arange(len(nodes) + 1)).tolist()
        following, parent = first[:-1], [-1] * len(nodes)
        seen, low, size, cut = [0] * len(nodes), [0] * len(nodes), [1] * len(nodes), [[] for _ in nodes]
        clock, rows = 0, []
        for root in range(len(nodes)):
            if seen[root]:
                continue
            component, path = [], [root]
            while path:
                v = path[-1]
                if not seen[v]:
                    clock += 1
                    seen[v] = low[v] = clock
                    component.append(v)
                if following[v] < first[v + 1]:
                    w = to[following[v]]
                    following[v] += 1
                    if not seen[w]:
                        parent[w] = v
                        path.append(w)
                    elif w != parent[v]:
                        low[v] = min(low[v], seen[w])
                    continue
                path.pop()
                above = parent[v]
                if above >= 0:
                    size[above] += size[v]
                    low[above] = min(low[above], low[v])
                    if low[v] >= seen[above]:  # nothing below v leads past its parent
                        cut[above].append(size[v])
            others = len(component) - 1
            for v in component:
                parts = [*cut[v], others - sum(cut[v])]
                parts = [p for p in parts if p]
                if len(parts) > 1:
                    rows.append((key[0], nodes[v], len(parts), others - max(parts)))
        return pd.DataFrame(rows, columns=["airline", "id", "n_parts", "n_cut_off"])

    return pairs.groupBy("airline").applyInPandas(cut_points, "airline string, id long, n_parts long, n_cut_off long")
