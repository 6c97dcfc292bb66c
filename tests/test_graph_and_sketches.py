"""Station graph algorithms against NumPy and union-find; sketch error bounds."""

import numpy as np
from pyspark.sql import functions as F

from velotrack.operators import graph, sketches
from velotrack.sources.tables import read_trips


def test_pagerank_matches_power_iteration(spark, data_dir):
    trips = read_trips(spark, str(data_dir / "sf0.001"))
    pdf = trips.select("start_station_id", "end_station_id").toPandas()
    nodes = sorted(set(pdf.start_station_id) | set(pdf.end_station_id))
    idx = {v: i for i, v in enumerate(nodes)}
    n = len(nodes)
    m = np.zeros((n, n))
    for s, e in zip(pdf.start_station_id, pdf.end_station_id):
        if s != e:
            m[idx[s], idx[e]] += 1
    out = m.sum(axis=1)
    r = np.full(n, 1.0 / n)
    for _ in range(1000):
        dangling = r[out == 0].sum()
        flow = (r[out > 0] / out[out > 0]) @ m[out > 0]
        r = 0.15 / n + 0.85 * (flow + dangling / n)
    got = {row.station_id: row.rank for row in graph.pagerank(trips).collect()}
    assert len(got) == n
    assert max(abs(got[v] - r[idx[v]]) for v in nodes) < 1e-8


def test_components_match_union_find(spark, data_dir):
    trips = read_trips(spark, str(data_dir / "odd"))
    pdf = trips.select("start_station_id", "end_station_id").toPandas()
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for s, e in zip(pdf.start_station_id, pdf.end_station_id):
        a, b = find(s), find(e)
        if a != b:
            parent[max(a, b)] = min(a, b)
    groups = {}
    for v in parent:
        groups.setdefault(find(v), []).append(v)
    expected = {v: min(g) for g in groups.values() for v in g}
    got = {r.station_id: r.component_id for r in graph.components(trips).collect()}
    assert got == expected


def test_sketch_error_bounds(spark, data_dir):
    trips = read_trips(spark, str(data_dir / "sf0.01"))
    exact = trips.groupBy(F.to_date("starttime").alias("date")).agg(F.countDistinct("bike_id").alias("n"))
    est = sketches.distinct_bikes_daily(trips).join(exact, "date")
    assert est.filter(F.abs(F.col("distinct_bikes") - F.col("n")) > 0.05 * F.col("n")).count() == 0
    q = {r.ym: r for r in sketches.duration_quantiles(trips).collect()}
    pdf = trips.select(
        (F.year("starttime") * 100 + F.month("starttime")).alias("ym"), "tripduration"
    ).toPandas()
    for ym, g in pdf.groupby("ym"):
        v = np.sort(g.tripduration.values)
        n = len(v)
        for p, col in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
            lo = v[max(int(np.ceil(max(p - 0.01, 0) * n)) - 1, 0)]
            hi = v[min(int(np.ceil(min(p + 0.01, 1) * n)) - 1, n - 1)]
            assert lo <= getattr(q[ym], col) <= hi
    n = trips.count()
    top = {r.station_id: r.est_departures for r in sketches.top_start_stations(trips).collect()}
    true = trips.groupBy("start_station_id").count().toPandas().set_index("start_station_id")["count"]
    assert all(abs(top[s] - true[s]) <= 0.001 * n for s in top)
    twentieth = true.sort_values(ascending=False).iloc[19]
    assert set(true[true > twentieth + 0.002 * n].index) <= set(top)


def test_stratified_sample_bounds(spark, data_dir):
    trips = read_trips(spark, str(data_dir / "sf0.1"))
    ym = (F.year("starttime") * 100 + F.month("starttime")).alias("ym")
    strata = trips.groupBy(ym, "gender").count().toPandas().set_index(["ym", "gender"])["count"]
    kept = sketches.stratified_sample(trips).groupBy(ym, "gender").count().toPandas()
    kept = kept.set_index(["ym", "gender"])["count"]
    for key, m in strata.items():
        k = kept.get(key, 0)
        slack = 4 * np.sqrt(0.0099 * m) + 1
        assert 0.01 * m - slack <= k <= 0.01 * m + slack
