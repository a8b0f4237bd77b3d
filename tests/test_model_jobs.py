"""Model jobs are checked by their laws: a k-means fixed point, the likelihood optimum of
the logistic model (against a small Newton solver), and well-formed recommendations/topics."""
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from vaultflow.operators import models
from vaultflow.operators.models import recommend_items, text_topics, user_segments
from vaultflow.plans import model_jobs as mj
from vaultflow.session import cut_lineage


def test_cluster_groups_is_fixed_point(spark, data_root):
    folder = f"{data_root}/sf0.01"
    out = mj.cluster_groups(spark, folder).toPandas()
    groups = spark.read.parquet(f"{folder}/chat_groups.parquet").select("id").distinct().count()
    assert len(out) == groups and out.group_id.is_unique
    assert out.cluster.nunique() <= 8
    x = out[["x1", "x2", "x3", "x4"]].to_numpy()
    means = out.groupby("cluster")[["x1", "x2", "x3", "x4"]].mean()
    d = ((x[:, None, :] - means.to_numpy()[None, :, :]) ** 2).sum(axis=2)
    own = d[np.arange(len(out)), [list(means.index).index(c) for c in out.cluster]]
    assert np.all(own <= d.min(axis=1) + 1e-9)


def newton_logistic(x, y, iters=100):
    w = np.zeros(x.shape[1])
    for _ in range(iters):
        p = 1 / (1 + np.exp(-x @ w))
        g = x.T @ (y - p)
        h = (x * (p * (1 - p))[:, None]).T @ x
        w += np.linalg.solve(h, g)
    return w


def test_leave_model_matches_newton(spark, data_root):
    folder = f"{data_root}/sf0.01"
    spells = mj.spell_features(spark, folder)
    train = spells.filter(F.col("start_dt") < F.lit(mj.LEAVE_TRAIN_BEFORE).cast("timestamp_ntz")).toPandas()
    end_limit = train.start_dt + np.timedelta64(30, "D")
    y = (train.end_dt.notna() & (train.end_dt <= end_limit)).astype(float).to_numpy()
    x = np.column_stack([np.ones(len(train)), train.invited, train.known, train.log_size])
    w = newton_logistic(x, y)
    got = mj.predict_member_leave(spark, folder).toPandas()
    feats = spells.filter(F.col("end_dt").isNull()).toPandas().merge(got, on=["group_id", "user_id", "start_dt"])
    xs = np.column_stack([np.ones(len(feats)), feats.invited, feats.known, feats.log_size])
    expected = 1 / (1 + np.exp(-xs @ w))
    assert len(feats) == len(got) > 0
    assert np.allclose(feats.p_leave.to_numpy(), expected, atol=1e-5)


def test_recommendations_exclude_joined_groups(spark, data_root):
    folder = f"{data_root}/sf0.001"
    recs = mj.recommend_groups(spark, folder)
    assert recs.count() > 0
    joined = spark.read.parquet(f"{folder}/group_log.parquet").filter(
        F.col("event").isin("add", "create")).select("user_id", "group_id")
    assert recs.join(joined, ["user_id", "group_id"]).count() == 0
    assert recs.groupBy("user_id").agg(F.max("rank").alias("m")).filter("m > 10").count() == 0


def test_topics_cover_every_message(spark, data_root):
    folder = f"{data_root}/sf0.001"
    rows = mj.message_topics(spark, folder).collect()
    assert len({r.message_id for r in rows}) == len(rows) > 0
    assert all(0 <= r.topic < mj.TOPICS and 0 < r.topic_weight <= 1 and r.top_terms for r in rows)


def test_topics_divide_the_messages(spark, data_root):
    sizes = [r["count"] for r in mj.message_topics(spark, f"{data_root}/sf0.01").groupBy("topic").count().collect()]
    assert len(sizes) > 1 and max(sizes) < 0.8 * sum(sizes)


@pytest.mark.parametrize("partitions", [1, 2, 4, 8])
def test_topics_label_messages_of_rare_words(spark, partitions):
    # made-up messages: two themes, and one message whose only word occurs nowhere else
    themes = ["goal match team score", "bread flour oven yeast"]
    rows = [(i, themes[i % 2].split()) for i in range(60)] + [(60, ["unheard"])]
    out = {r.id: r for r in text_topics(spark.createDataFrame(rows, "id int, tokens array<string>").repartition(partitions),
                                       "id", "tokens", 2).collect()}
    assert len(out) == 61 and out[60].topic is not None
    assert {out[i].topic for i in range(0, 60, 2)} != {out[i].topic for i in range(1, 60, 2)}
    assert set(themes[0].split()) <= set(out[0].top_terms)


def test_recommendations_fill_k_for_heavy_users(spark):
    # made-up memberships: user 1 is in 30 of 40 groups, others in a few
    rows = [(1, g) for g in range(30)] + [(u, g) for u in range(2, 40) for g in range(25 + u % 12, 28 + u % 12)]
    pairs = spark.createDataFrame(rows, "user_id bigint, group_id bigint")
    out = recommend_items(pairs, "user_id", "group_id", 5, segments=4)
    assert "CartesianProduct" not in out._jdf.queryExecution().toString()
    recs = out.collect()
    heavy = [r.group_id for r in recs if r.user_id == 1]
    assert len(heavy) == 5 and not set(heavy) & set(range(30))
    per_user = Counter(r.user_id for r in recs)
    assert set(per_user.values()) == {5} and len(per_user) == 39


def test_recommendations_are_the_best_of_all_unseen_items(spark, monkeypatch):
    # made-up memberships: two circles of users, each with groups of its own, and one shared group
    rng = random.Random(3)
    rows = {(u, 100 * (u % 2) + g) for u in range(80) for g in rng.sample(range(12), 5)} | {(u, 500) for u in range(60)}
    pairs = spark.createDataFrame(sorted(rows), "u int, g int")
    segments = cut_lineage(user_segments(pairs, "u", "g", 2, 1024, 1))
    monkeypatch.setattr(models, "user_segments", lambda *_: segments)
    segment = {r.u: r.segment for r in segments.collect()}
    got = {(r.u, r["rank"]): (r.g, r.score) for r in recommend_items(pairs, "u", "g", 4, segments=2).collect()}
    groups = {g for _, g in rows}
    for u in range(80):
        peers = [v for v in segment if segment[v] == segment[u]]
        score = {g: sum((v, g) in rows for v in peers) / len(peers) + 0.1 * sum((v, g) in rows for v in range(80)) / 80
                 for g in groups if (u, g) not in rows}
        best = sorted(score.values(), reverse=True)[:4]
        mine = [got[u, r] for r in range(1, 5)]
        assert all(abs(score[g] - s) < 1e-9 and abs(s - b) < 1e-9 for (g, s), b in zip(mine, best))
