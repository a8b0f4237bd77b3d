"""Model jobs on Spark MLlib: k-means segments, a leave-risk model, group recommendations
and message topics.

MLlib fits distributed models from DataFrames; only the fitted parameters (a few centres,
weights or a topic matrix over hashed words, all of fixed size) reach the driver.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression, NaiveBayes
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IDF, CountVectorizerModel, HashingTF, Normalizer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vaultflow.operators.graph import rank_within
from vaultflow.session import cut_lineage, spread_by

MAX_REFINE_ROUNDS = 500
SMOOTHING = 0.001   # of word counts; larger values favour topics with many texts


def _nearest(features: list[str], centers: list[list[float]]) -> F.Column:
    """Index of the nearest centre (squared Euclidean), as a built-in expression."""
    dists = [reduce(lambda a, b: a + b, [(F.col(f) - F.lit(float(c[j]))) ** 2
                                         for j, f in enumerate(features)])
             for c in centers]
    return F.least(*[F.struct(d.alias("d"), F.lit(i).alias("i")) for i, d in enumerate(dists)])["i"]


def kmeans_fixed_point(df: DataFrame, features: list[str], k: int, seed: int = 1,
                       label: str = "cluster") -> DataFrame:
    """k-means labels that form a fixed point: every row is nearest to its cluster's mean.

    MLlib's k-means|| initialisation and Lloyd iterations give the starting centres;
    Lloyd rounds then continue (means of the current labels, reassign to the nearest) until
    no label changes.  Each round collects at most ``k`` means.
    """
    assembled = VectorAssembler(inputCols=features, outputCol="_v").transform(df)
    model = KMeans(k=k, seed=seed, maxIter=100, tol=0.0, featuresCol="_v").fit(assembled)
    centers = [list(map(float, c)) for c in model.clusterCenters()]
    data = cut_lineage(df.withColumn(label, _nearest(features, centers).cast("int")))
    for _ in range(MAX_REFINE_ROUNDS):
        means = data.groupBy(label).agg(*[F.avg(f).alias(f) for f in features]).orderBy(label).collect()
        centers = [[m[f] for f in features] for m in means]
        # the nearest index points into this round's means; map it back to that cluster's id
        ids = [m[label] for m in means]
        nearest = F.element_at(F.array(*[F.lit(i) for i in ids]), _nearest(features, centers) + 1)
        new = cut_lineage(data.withColumn("_next", nearest.cast("int")))
        moved = new.filter(F.col("_next") != F.col(label)).count()
        data = new.withColumn(label, F.col("_next")).drop("_next")
        if moved == 0:
            return data
    raise RuntimeError(f"clusters have not settled after {MAX_REFINE_ROUNDS} rounds")


def logistic_fit_score(train: DataFrame, score: DataFrame, features: list[str], label: str,
                       out: str = "p") -> DataFrame:
    """Unregularised logistic regression fitted on ``train``; ``score`` gains P(label=1)."""
    asm = VectorAssembler(inputCols=features, outputCol="_x")
    lr = LogisticRegression(featuresCol="_x", labelCol=label, regParam=0.0, elasticNetParam=0.0,
                            maxIter=200, tol=1e-12, fitIntercept=True)
    model = lr.fit(asm.transform(train).withColumn(label, F.col(label).cast("double")))
    scored = model.transform(asm.transform(score))
    return scored.withColumn(out, vector_to_array("probability")[1]).drop("_x", "rawPrediction",
                                                                          "probability", "prediction")


EVERYONE = -1            # the popularity list over all users, beside those of the segments
OVERALL_WEIGHT = 0.1     # how much overall popularity adds to that within a user's segment


def user_segments(pairs: DataFrame, user: str, item: str, segments: int, buckets: int, seed: int) -> DataFrame:
    """``(user, segment)``: users with similar items share a segment.

    Items are hashed into ``buckets``, so a user's vector stays small however many items they
    have.  Rare buckets weigh more (IDF), and k-means groups the vectors by direction.
    """
    held = (pairs.select(user, F.pmod(F.xxhash64(item), F.lit(buckets)).cast("string").alias("_b")).distinct()
            .groupBy(user).agg(F.collect_set("_b").alias("_buckets")))
    counts = CountVectorizerModel.from_vocabulary([str(b) for b in range(buckets)], "_buckets", "_tf")
    vectors = cut_lineage(counts.transform(held).select(user, "_tf"))
    fitted = Pipeline(stages=[
        IDF(inputCol="_tf", outputCol="_idf"), Normalizer(inputCol="_idf", outputCol="_unit"),
        KMeans(featuresCol="_unit", predictionCol="segment", k=segments, seed=seed)]).fit(vectors)
    return fitted.transform(vectors).select(user, "segment")


def recommend_items(pairs: DataFrame, user: str, item: str, k: int, segments: int = 32,
                    buckets: int = 1024, seed: int = 1) -> DataFrame:
    """The best ``k`` items that each user does not have yet: ``(user, item, score, rank)``.

    An item's score is its share of users in the user's segment plus a tenth of its share of
    all users.  Both popularity lists are ranked once.  A user with ``j`` items finds the
    best ``k`` new ones among the first ``k + j`` places of the two lists, so the candidates
    number about twice the input rows plus ``2 * k`` a user, and nobody is scored against all
    items.  Places are looked up by an equality join, whose hot keys adaptive execution splits.
    """
    seen = cut_lineage(pairs.select(user, item).filter(F.col(user).isNotNull() & F.col(item).isNotNull()).distinct())
    segment_of = cut_lineage(user_segments(seen, user, item, segments, buckets, seed))
    sizes = segment_of.groupBy("segment").agg(F.count("*").alias("_size"))
    overall = seen.groupBy(item).agg((F.count("*") * OVERALL_WEIGHT / segment_of.count()).alias("_overall"))
    within = (seen.join(segment_of, user).groupBy("segment", item).agg(F.count("*").alias("_n"))
              .join(sizes, "segment").join(overall, item)
              .select("segment", item, (F.col("_n") / F.col("_size") + F.col("_overall")).alias("score")))
    lists = within.unionByName(overall.select(F.lit(EVERYONE).alias("segment"), item, F.col("_overall").alias("score")))
    places = rank_within(lists.withColumn("_worst", -F.col("score")), "segment", ["_worst", item], "place")

    first = segment_of.select(user, F.explode(F.expr(f"sequence(1L, {k}L)")).alias("place"))
    further = rank_within(seen, user, [item], "_have").select(user, (F.col("_have") + k).alias("place"))
    wanted = (first.unionByName(further).join(segment_of, user)
              .withColumn("segment", F.explode(F.array("segment", F.lit(EVERYONE)))))
    found = wanted.join(places, ["segment", "place"]).select(user, item, "score")
    rows = 2 * (seen.count() + k * segment_of.count())
    scores = (spread_by(found, rows, user, item).groupBy(user, item).agg(F.max("score").alias("score"))
              .join(seen, [user, item], "left_anti"))
    best_first = Window.partitionBy(user).orderBy(F.desc("score"), item)
    return spread_by(scores, rows, user).withColumn("rank", F.row_number().over(best_first)).filter(F.col("rank") <= k)


def _anchor_words(docs: DataFrame, tokens_col: str, k: int) -> list[str]:
    """Up to ``k`` words that each stand for a theme: the most common word of the texts that hold none
    of those before it.  Words of more than a ``k``-th of all texts belong to no theme."""
    words = docs.select(F.array_distinct(tokens_col).alias("_words")).withColumn("_word", F.explode("_words"))
    limit = max(docs.count() / k, 1)
    usual = cut_lineage(words.groupBy("_word").agg(F.count("*").alias("_n")).filter(F.col("_n") <= limit).select("_word"))
    anchors: list[str] = []
    while len(anchors) < k:
        left = words.filter(~F.arrays_overlap("_words", F.array(*map(F.lit, anchors)).cast("array<string>")))
        best = (left.groupBy("_word").agg(F.count("*").alias("_n")).join(usual, "_word", "left_semi")
                .orderBy(F.desc("_n"), "_word").first())
        if best is None:
            break
        anchors.append(best._word)
    return anchors


def text_topics(docs: DataFrame, id_col: str, tokens_col: str, k: int, features: int = 1 << 16,
                terms: int = 8, rounds: int = 5) -> DataFrame:
    """Main topic of each document with a word: ``(id, topic, topic_weight, top_terms)``.

    A short text mostly has one topic, so each topic is a distribution of words, and each text
    belongs to the topic that explains its words best.  The fit starts from texts that share a
    common word, and then estimates the words of each topic and the topic of each text in turn.
    Words are hashed into ``features`` buckets, so no vocabulary is held anywhere and rare
    words count too.  ``topic_weight`` is the probability of the topic, and the terms of a
    topic are words that are frequent in its texts and rare in others.
    """
    docs = cut_lineage(docs.select(id_col, tokens_col))
    themes = F.array(*map(F.lit, _anchor_words(docs, tokens_col, k))).cast("array<string>")
    hashed = cut_lineage(HashingTF(inputCol=tokens_col, outputCol="_tf", numFeatures=features).transform(docs))
    first = F.array_position(themes, F.get(F.array_intersect(themes, F.col(tokens_col)), F.lit(0)))
    learn = hashed.select("_tf", (first - 1).cast("double").alias("label")).filter("label IS NOT NULL")
    for _ in range(rounds):
        model = NaiveBayes(featuresCol="_tf", smoothing=SMOOTHING).fit(learn)
        shares = cut_lineage(model.transform(hashed).select(
            id_col, tokens_col, "_tf", F.col("prediction").alias("label"),
            F.array_max(vector_to_array("probability")).alias("topic_weight")))
        learn = shares.select("_tf", "label")
    labelled = shares.select(id_col, tokens_col, F.col("label").cast("int").alias("topic"), "topic_weight")
    counts = (labelled.select("topic", F.explode(tokens_col).alias("term"))
              .groupBy("topic", "term").agg(F.count("*").alias("_n")))
    weight = F.col("_n") * F.col("_n") / F.sum("_n").over(Window.partitionBy("term"))
    place = F.row_number().over(Window.partitionBy("topic").orderBy(F.desc("_w"), "term"))
    top = (counts.withColumn("_w", weight).withColumn("_place", place).filter(F.col("_place") <= terms)
           .groupBy("topic").agg(F.array_sort(F.collect_list(F.struct("_place", "term")))["term"].alias("top_terms")))
    return labelled.join(F.broadcast(top), "topic").select(id_col, "topic", "topic_weight", "top_terms")
