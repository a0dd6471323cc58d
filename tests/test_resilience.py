"""Critical airports, compared with closing every airport in turn."""

import random

from lexiroute.operators.graph import PropertyGraph
from lexiroute.operators.resilience import critical_airports


def parts_of(nodes, edges):
    left, sizes = set(nodes), []
    while left:
        reached, front = set(), [left.pop()]
        while front:
            v = front.pop()
            reached.add(v)
            front += [w for a, b in edges for w in ((b,) if a == v else (a,) if b == v else ()) if w in left]
            left -= set(front)
        sizes.append(len(reached))
    return sizes


def by_closing_each(airline, edges):
    nodes, rows = {v for e in edges for v in e}, []
    for v in nodes:
        component, front = {v}, [v]
        while front:
            x = front.pop()
            new = {w for e in edges if x in e for w in e} - component
            component |= new
            front += new
        sizes = parts_of(component - {v}, [e for e in edges if v not in e])
        if len(sizes) > 1:
            rows.append((airline, v, len(sizes), sum(sizes) - max(sizes)))
    return rows


def test_critical_airports(spark):
    rnd = random.Random(3)
    routes, expected = [], []
    for airline, n, m in [("AA", 12, 12), ("BB", 20, 22), ("CC", 9, 20), ("DD", 30, 24), ("EE", 2, 3)]:
        rows = [(rnd.randrange(n), rnd.randrange(n)) for _ in range(m)]
        routes += [(airline, a, b) for a, b in rows] + [(airline, rows[0][0], rows[0][1]), (airline, 1, None), (airline, 0, 99)]
        expected += by_closing_each(airline, sorted({(min(e), max(e)) for e in rows if e[0] != e[1]}))
    g = PropertyGraph(spark.range(30), spark.createDataFrame(routes, "airline string, src long, dst long"))
    assert len(expected) > 10 and sorted(map(tuple, critical_airports(g).collect())) == sorted(expected)
