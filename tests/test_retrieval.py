"""Exact nearest-neighbour search against brute force (vectors built here, with ties)."""

import datetime as dt

import numpy as np

from gridcast.jobs.news import embed_text
from gridcast.operators.retrieval import compared, nearest

T0 = dt.datetime(2026, 1, 1)


def _brute(vecs, keys, qvecs, qkeys, k):
    out = set()
    for qk, q in zip(qkeys, qvecs):
        d = np.sqrt(((vecs - q) ** 2).sum(1))
        order = sorted(range(len(keys)), key=lambda j: (round(d[j], 9), keys[j]))[:k]
        out |= {(qk[0], qk[1], r + 1, keys[j][0], keys[j][1]) for r, j in enumerate(order)}
    return out


def test_nearest_equals_brute_force(spark):
    rng = np.random.default_rng(5)
    n = 400
    vecs = rng.normal(size=(n, 16)).astype(np.float32)
    vecs[10] = vecs[11]  # an exact tie
    keys = [(f"Z{i % 3}", T0 + dt.timedelta(hours=i)) for i in range(n)]
    idx = spark.createDataFrame([(z, t, f"event {i}", v.tolist()) for i, ((z, t), v) in enumerate(zip(keys, vecs))],
                                "zone string, ts timestamp_ntz, text_context string, vector array<float>")
    q = idx.selectExpr("zone AS query_zone", "ts AS query_ts", "vector")
    got = {(r.query_zone, r.query_ts, r.rank, r.zone, r.ts) for r in nearest(q, idx, 3).collect()}
    assert got == _brute(vecs.astype(np.float64), keys, vecs.astype(np.float64), keys, 3)


def test_nearest_with_tiny_index(spark):
    idx = spark.createDataFrame([("Z", T0, "only", [1.0, 0.0])],
                                "zone string, ts timestamp_ntz, text_context string, vector array<float>")
    q = spark.createDataFrame([("Q", T0, [0.0, 1.0])], "query_zone string, query_ts timestamp_ntz, vector array<float>")
    rows = nearest(q, idx, 3).collect()
    assert len(rows) == 1 and rows[0].rank == 1 and abs(rows[0].distance - 2 ** 0.5) < 1e-9


def _market_events(spark, n):
    """Made-up market situations: a price, renewables and a load that vary on their own."""
    rng = np.random.default_rng(n)
    rows = [(f"Z{i % 5}", T0 + dt.timedelta(minutes=15 * i),
             f"Price {p:.2f} EUR/MWh, renewables {r:.0f} MW, load {g:.0f} MW.")
            for i, (p, r, g) in enumerate(rng.uniform([150, 0, 20_000], [500, 40_000, 70_000], (n, 3)))]
    return embed_text(spark.createDataFrame(rows, "zone string, ts timestamp_ntz, text_context string"))


def test_compared_rows_grow_slower_than_the_index(spark):
    share = []
    for n in (1_000, 16_000):
        idx = _market_events(spark, n)
        q = idx.limit(50).selectExpr("zone AS query_zone", "ts AS query_ts", "vector")
        share.append(compared(q, idx, 3).count() / 50 / n)
    assert share[0] < 0.5 and share[1] < share[0] / 1.7


def test_vector_holds_the_figures_of_the_text(spark):
    texts = ["the German electricity price hit -12.50 EUR/MWh. Total renewable generation was 3000.00 MW against a "
             "grid load of 45000.00 MW.", "renewables n/a MW, load 500 MW", "No figures", None]
    rows = embed_text(spark.createDataFrame([(t,) for t in texts], "text_context string")).collect()
    got = [[round(x, 4) for x in r.vector] for r in rows]
    assert got == [[-0.125, 0.3, 4.5], [0.0, 0.0, 0.05], [0.0, 0.0, 0.0], [0.0, 0.0, 0.0]]


def test_only_nearest_rows_of_a_bucket_are_passed_on(spark):
    idx = _market_events(spark, 3_000)
    copies = idx.unionByName(idx.selectExpr("'A' || zone AS zone", "ts", "text_context", "vector"))
    q = copies.selectExpr("zone AS query_zone", "ts AS query_ts", "vector")
    assert compared(q, copies, 3).count() < 60 * copies.count()
    first = nearest(q, copies, 3).where("rank <= 2").groupBy("query_zone", "query_ts").agg({"distance": "max", "zone": "min"})
    assert first.where("`max(distance)` = 0 AND `min(zone)` LIKE 'AZ%'").count() == 6_000
