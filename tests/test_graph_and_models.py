"""Connected components, the rating fit and the approximate queries against
brute-force or exact versions."""

import os

import numpy as np
from pyspark.ml.linalg import SparseVector
from pyspark.sql import functions as F

from matchlake import entry_points as ep
from matchlake.functions.columns import lineup_used
from matchlake.operators import components, lineups, ratings
from matchlake.sources import tables


def _union_find(nodes, edges):
    parent = {v: v for v in nodes}

    def find(v):
        while parent[v] != v:
            parent[v] = parent[parent[v]]
            v = parent[v]
        return v

    for u, v in edges:
        ru, rv = find(u), find(v)
        if ru != rv:
            parent[max(ru, rv)] = min(ru, rv)
    comp = {v: find(v) for v in nodes}
    return comp


def test_components_small_graph(spark):
    # a chain, a star, a lone node and a repeated edge
    edges = [(5, 4), (4, 3), (3, 2), (2, 1), (10, 11), (10, 12), (10, 13), (12, 13), (5, 4)]
    nodes = sorted({v for e in edges for v in e} | {99})
    nd = spark.createDataFrame([(v,) for v in nodes], "v long")
    ed = spark.createDataFrame(edges, "u long, v long")
    got = {r.v: r.component for r in components.connected_components(nd, ed).collect()}
    assert got == _union_find(nodes, edges)


def test_coplay_components_brute_force(spark, sf001):
    recs = tables.match_records(spark, sf001).collect()
    nodes, edges = set(), []
    for r in recs:
        if r.players is None:
            continue
        for side in (True, False):
            accts = sorted({
                p.account_id for p in r.players
                if p is not None and p.account_id is not None and p.account_id > 0
                and p.account_id != 4294967295 and p.player_slot is not None
                and ((p.player_slot & 128) == 0) == side
            })
            nodes.update(accts)
            edges += [(accts[0], a) for a in accts[1:]]
    want = _union_find(nodes, edges)
    got = ep.run_account_coplay_components(spark, sf001).collect()
    assert {r.account_id: r.component for r in got} == want
    sizes = {}
    for c in want.values():
        sizes[c] = sizes.get(c, 0) + 1
    assert all(r.size == sizes[r.component] for r in got)


def _newton_ratings(x, y, iters=50):
    """Penalised logistic regression by Newton's method (intercept unpenalised)."""
    n, k = x.shape
    xa = np.hstack([np.ones((n, 1)), x])
    w = np.zeros(k + 1)
    pen = np.ones(k + 1)
    pen[0] = 0.0
    for _ in range(iters):
        p = 1 / (1 + np.exp(-xa @ w))
        g = xa.T @ (y - p) - pen * w
        h = (xa * (p * (1 - p))[:, None]).T @ xa + np.diag(pen)
        w = w + np.linalg.solve(h, g)
    return w


def test_hero_strength_rating_is_the_maximiser(spark, sf001):
    recs = tables.match_records(spark, sf001, ("hero_id", "player_slot"))
    rows = {}
    for r in lineups.lineup_sides(recs.withColumn("rid", F.monotonically_increasing_id()), "rid").collect():
        rows.setdefault(r.rid, {})[r.is_radiant] = r
    heroes = sorted({h for m in rows.values() for s in m.values() for h in s.lineup if h != 0})
    idx = {h: i for i, h in enumerate(heroes)}
    x = np.zeros((len(rows), len(heroes)))
    y = np.zeros(len(rows))
    for i, m in enumerate(rows.values()):
        for h in m[True].lineup:
            if h:
                x[i, idx[h]] += 1
        for h in m[False].lineup:
            if h:
                x[i, idx[h]] -= 1
        y[i] = 1.0 if m[True].won else 0.0
    w = _newton_ratings(x, y)
    got = {r.hero_id: r.rating for r in ep.run_hero_strength_rating(spark, sf001).collect()}
    assert set(got) == set(heroes)
    for h in heroes:
        assert abs(got[h] - w[1 + idx[h]]) < 1e-3, (h, got[h], w[1 + idx[h]])


def test_approx_queries_within_bounds(spark, sf001):
    recs = tables.match_records(spark, sf001)
    named = recs.select("lobby_type", F.explode("players").alias("p")).where(
        F.col("p.account_id").isNotNull() & (F.col("p.account_id") != 4294967295)
    )
    exact = {r.lobby_type: r.n for r in named.groupBy("lobby_type").agg(F.countDistinct("p.account_id").alias("n")).collect()}
    got = {r.lobby_type: r.accounts for r in ep.run_approx_distinct_named_accounts(spark, sf001).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[k] - exact[k]) <= 0.05 * exact[k] for k in exact)
    per_hero = named.where(F.col("p.hero_id").isNotNull()).groupBy(F.col("p.hero_id").alias("h")).agg(
        F.countDistinct("p.account_id").alias("n"))
    exact_h = {r.h: r.n for r in per_hero.collect()}
    got_h = {r.hero_id: r.accounts for r in ep.run_approx_accounts_per_hero(spark, sf001).collect()}
    assert set(got_h) == set(exact_h)
    assert all(abs(got_h[k] - exact_h[k]) <= 0.05 * exact_h[k] for k in exact_h)

    rows = lineups.leave_one_out(lineups.lineup_sides(recs))
    n = rows.count()
    games = {r.four: r["count"] for r in rows.groupBy("four").count().collect()}
    top = sorted(games.values(), reverse=True)
    g100 = top[99] if len(top) >= 100 else 0
    heavy = {r.four: r.games_estimate for r in ep.run_approx_heavy_four_keys(spark, sf001).collect()}
    assert len(heavy) <= 100
    for four, est in heavy.items():
        assert games[four] >= g100 - 0.001 * n
        assert abs(est - games[four]) <= 0.001 * n
    for four, g in games.items():
        if g > g100 + 0.001 * n:
            assert four in heavy

    q = ep.run_approx_duration_quantiles(spark, sf001).collect()
    uniq = tables.unique_records(spark, sf001).where(F.col("duration").isNotNull())
    durs = {}
    for r in uniq.select("lobby_type", "duration").collect():
        durs.setdefault(r.lobby_type, []).append(r.duration)
    for r in q:
        d = sorted(durs[r.lobby_type])
        for val, quant in ((r.p50, 0.5), (r.p90, 0.9), (r.p99, 0.99)):
            assert val in d
            ranks = [i + 1 for i, v in enumerate(d) if v == val]
            target = quant * len(d)
            assert min(abs(rk - target) for rk in ranks) <= 0.01 * len(d) + 1


def test_draft_model_beats_constant_guess(spark, sf001, workdir):
    """Scored on the landed feed it never trained on: log loss at most that of
    always guessing the training Radiant share (plus 0.01 below 50,000 rows)."""
    from matchlake.operators import ratings

    train = tables.match_records(spark, sf001, ("hero_id", "player_slot"))
    score = ep.usable_page_matches(spark, sf001)
    scored, model, report = ratings.train_and_score(train, score)
    slack = -0.005 if report["training_rows"] >= 50_000 else 0.01
    assert report["model_log_loss"] <= report["baseline_log_loss"] + slack
    rows = scored.collect()
    assert all(0.0 <= r.p_radiant_win <= 1.0 for r in rows)
    assert len({r.match_seq_num for r in rows}) == len(rows)
    out = ep.run_draft_win_model(spark, sf001, os.path.join(workdir, "draft"))
    assert out.count() == len(rows)
    assert os.path.isdir(os.path.join(workdir, "draft", "model"))


def test_one_component_holds_almost_all(spark):
    """A star, a long chain hanging from it, and a pair of its own."""
    edges = [(7, 1000 + i) for i in range(20_000)] + [(21_000 + i, 20_999 + i) for i in range(300)] + [(1, 2)]
    nodes = {v for e in edges for v in e}
    got = components.connected_components(
        spark.createDataFrame([(v,) for v in nodes], "v long"), spark.createDataFrame(edges, "u long, v long")
    )
    assert {r.v: r.component for r in got.collect()} == {v: 1 if v in (1, 2) else 7 for v in nodes}


def test_very_large_hero_id(spark, sf001):
    """Hero 1 under another name must get the rating that hero 1 had."""
    recs = tables.match_records(spark, sf001, ("hero_id", "player_slot"))
    big = 2_000_000_000
    renamed = F.transform(
        "players", lambda p: F.when(p["hero_id"] == 1, p.withField("hero_id", F.lit(big))).otherwise(p)
    )
    want = {r.hero_id: r for r in ratings.hero_strength_rating(recs).collect()}
    got = {r.hero_id: r for r in ratings.hero_strength_rating(recs.withColumn("players", renamed)).collect()}
    assert got.keys() == want.keys() - {1} | {big}
    assert abs(got[big].rating - want[1].rating) < 1e-3 and got[big].games == want[1].games


def test_drafts_are_stored_by_the_heroes_in_them(spark, sf001):
    recs = tables.match_records(spark, sf001, ("hero_id", "player_slot"))
    drafts = ratings.draft_features(recs, ratings.hero_ids(recs), "radiant_win")
    assert all(isinstance(r.features, SparseVector) for r in drafts.limit(50).collect())
    plan = drafts._jdf.queryExecution().optimizedPlan().toString()
    assert "Generate inline" in plan  # lineups are made before heroes are counted in them


def test_matches_to_score_are_read_once(spark, sf001):
    recs = tables.match_records(spark, sf001, ("hero_id", "player_slot"))
    read = spark.sparkContext.accumulator(0)

    @F.udf("long")
    def counted(number):
        read.add(1)
        return number

    numbered = tables.distinct_matches(recs).where(lineup_used()).limit(200).localCheckpoint()
    marked = numbered.withColumn("lobby_type", counted.asNondeterministic()("lobby_type").cast("int"))
    scored, _, _ = ratings.train_and_score(recs, marked)
    assert scored.count() == read.value == 200
