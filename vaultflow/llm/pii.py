"""Find personal data with high-recall candidates and gradient-boosted trees.

Four kinds have firm rules: e-mail and IP addresses, payment cards and international phone
numbers.  A wider generator also proposes every other stretch that looks like a number, an
account, a key or an address written out.  Boosted trees learn the format of personal data
from finds that something else than their format confirms, such as a firm rule or ``tel:``
before them, and from finds that something refutes, such as a failed check digit or a unit
behind them.  Finds without such evidence are scored but never learnt from.  A threshold
calibrated on other rows selects what is added to the certain finds.

Everything runs as DataFrame functions.  Patterns are possessive and anchored to the start
of a run of characters, which finds the same matches as the plain ones in linear time.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vaultflow.session import WorkTables

KINDS = ("email", "ip", "card", "phone")
# addresses spelt out, mixed keys, and long numbers with separators, each as a whole
SPELT_OUT = r"(?<![._-])[A-Za-z0-9._-]{2,}+\x20?[\[(]at[\])]\x20?[A-Za-z0-9.-]{2,}+"
KEY_OR_NUMBER = (r"(?<![_-])(?=[0-9_-]*+[A-Za-z])[A-Za-z0-9_-]{16,}+"
                 r"|(?<![0-9][().\x20/-]{1,3})(?=\(?[0-9][0-9().\x20/-]{5})"
                 r"\(?[0-9]++(?![A-Za-z_])(?:[().\x20/-]{1,3}+[0-9]++(?![A-Za-z_]))*+")
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    "other": rf"(?<![A-Za-z0-9])(?:{SPELT_OUT}|{KEY_OR_NUMBER})",
}
CONTEXT_CHARS = 16
MARK = "\x01"
CONFIRMED_BEFORE = (r"(?i)(?<![a-z])(?:tel|phone|fon|telefon|mobile|fax|call|e-?mail|mail|contact|account|iban|ssn|token|key|secret"
                    r"|password|passwd|pwd)[\s:=\"'.]{1,4}$")
REFUTED_BEFORE = (r"(?i)(?:[/$€£#]|(?<![a-z])(?:page|isbn|order|version|chapter|year|about|population|total|figure)[\s:=.]{1,4})$")
REFUTED_AFTER = r"(?i)^(?:/|\.html?\b|\s?(?:%|[€$£]|(?:km|kg|people|items|times|years|units|euros?|dollars)\b))"
MAX_TRAINING_ROWS = 20_000
PRECISION = 0.99


def _marked(text: Column, kind: str) -> Column:
    """``text`` with a mark on both sides of each match; texts that can't match are not searched."""
    mark = lambda pattern: F.regexp_replace(text, pattern, f"{MARK}$0{MARK}")
    if kind == "email":
        return F.when(text.contains("@"), mark(PATTERNS[kind])).otherwise(text)
    if kind == "other":
        spelt_out = text.contains("(at") | text.contains("[at")
        return F.when(spelt_out, mark(PATTERNS[kind])).otherwise(mark(f"(?<![A-Za-z0-9])(?:{KEY_OR_NUMBER})"))
    return mark(PATTERNS[kind])


def _finds(text: Column, kind: str) -> Column:
    """Matches of a kind, each with the text since the match before it and some after it."""
    def listed(parts: Column) -> Column:  # gaps and matches take turns
        return F.transform(F.filter(parts, lambda _, i: i % 2 == 1), lambda hit, i: F.struct(
            F.lit(kind).alias("kind"), i.alias("n"), F.length(F.get(parts, 2 * i)).alias("gap"), hit.alias("hit"),
            F.right(F.get(parts, 2 * i), F.lit(CONTEXT_CHARS)).alias("before"),
            F.left(F.get(parts, 2 * i + 2), F.lit(CONTEXT_CHARS)).alias("after")))
    free_of_marks = F.replace(text, F.lit(MARK), F.lit("\x02"))
    # as the only element of an array, the parts are computed once a text and not once a match
    return F.flatten(F.transform(F.array(F.split(_marked(free_of_marks, kind), MARK, -1)), listed))


def _luhn(digits: Column) -> Column:
    """Whether a string of digits passes the Luhn check."""
    def part(i: Column) -> Column:
        digit = F.substring(F.reverse(digits), i, F.lit(1)).cast("int")
        return F.when(i % 2 == 1, digit).otherwise(digit * 2 - F.when(digit > 4, 9).otherwise(0))
    return F.aggregate(F.transform(F.sequence(F.lit(1), F.length(digits)), part), F.lit(0), lambda a, b: a + b) % 10 == 0


def _certain(kind: Column, hit: Column) -> Column:
    """Whether a match fulfils the rule of its kind."""
    digits = F.regexp_replace(hit, "[^0-9]", "")
    fits = lambda low, high: F.length(digits).between(low, high)
    # leading zeros aside, more than three digits exceed 255
    small = F.forall(F.split(hit, r"\."), lambda p: F.regexp_replace(p, "^0+", "").rlike(
        r"^(?:[0-9]{0,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])$"))
    return (F.when(kind == "email", True).when(kind == "ip", small)
            .when(kind == "card", F.when(fits(16, 19), _luhn(digits)).otherwise(False))
            .when(kind == "phone", fits(8, 15)).otherwise(False))


def _plausible(hit: Column) -> Column:
    """Whether a match of the wide generator is long enough and has a digit where it needs one."""
    return hit.rlike(r"[\[(]at[\])]") | (hit.rlike("[0-9]") & (F.length(hit) >= 7))


def _label(hit: Column, before: Column, after: Column, certain: Column) -> Column:
    """1 for finds that a firm rule or their context confirms, 0 for refuted ones, else null."""
    digits = F.regexp_replace(hit, "[^0-9]", "")
    no_card = F.when(hit.rlike(r"^[0-9 -]+$") & F.length(digits).between(16, 19), ~_luhn(digits)).otherwise(False)
    no_ip = hit.rlike(r"^[0-9]+(?:\.[0-9]+){3}$") & ~_certain(F.lit("ip"), hit)
    return (F.when(certain, 1.0).when(before.rlike(CONFIRMED_BEFORE), 1.0)
            .when(no_card | no_ip | before.rlike(REFUTED_BEFORE) | after.rlike(REFUTED_AFTER), 0.0))


def _features(hit: Column) -> dict[str, Column]:
    """Format of a find as numbers; what surrounds it is left to the labels."""
    count = lambda chars: F.length(F.regexp_replace(hit, f"[^{chars}]", "")).cast("double")
    return {
        "f_length": F.length(hit).cast("double"), "f_digits": count("0-9"), "f_letters": count("A-Za-z"),
        "f_dots": count("."), "f_dashes": count("-"), "f_spaces": count(" "), "f_brackets": count("()"),
        "f_at": hit.rlike("@|[\\[(]at[\\])]").cast("double"),
        "f_groups": F.size(F.split(hit, "[^A-Za-z0-9]+")).cast("double"),
        "f_switches": F.size(F.split(hit, "(?<=[A-Za-z])(?=[0-9])|(?<=[0-9])(?=[A-Za-z])")).cast("double"),
    }


def _score(candidates: DataFrame) -> DataFrame | None:
    """``candidates`` with a ``chosen`` flag, or None where nothing can be learnt."""
    names = [c for c in candidates.columns if c.startswith("f_")]
    assembled = VectorAssembler(inputCols=names, outputCol="features").transform(
        candidates.withColumn("draw", F.xxhash64("hit")))
    labelled = assembled.filter("label is not null")
    # copies of a find count once while learning, and each kind of evidence has its share
    distinct = labelled.filter("draw % 4 <> 0").groupBy("draw", "label", "certain").agg(F.first("features").alias("features"))
    parts = [distinct.filter(which).orderBy("draw").limit(MAX_TRAINING_ROWS // 4)
             for which in ("certain", "label = 1 and not certain")]
    learn = (parts[0].unionByName(parts[1]).unionByName(
        distinct.filter("label = 0").orderBy("draw").limit(MAX_TRAINING_ROWS // 2)).select("label", "features").persist())
    if learn.select("label").distinct().count() < 2:
        learn.unpersist()
        return None
    model = GBTClassifier(maxIter=10, maxDepth=3, seed=1).fit(learn)
    learn.unpersist()
    score = F.floor(vector_to_array("probability")[1] * 100)
    # all other labelled finds, in 101 rows at most: how many have each score, and how many of them are confirmed
    tallies = (model.transform(labelled.filter("draw % 4 = 0 and not certain")).groupBy(score.alias("score"))
               .agg(F.count("*").alias("n"), F.sum("label").alias("hits")).orderBy(F.desc("score")).collect())
    threshold, n, hits = 101, 0, 0.0
    for row in tallies:
        n, hits = n + row.n, hits + row.hits
        if hits < PRECISION * n:
            break
        threshold = row.score
    return model.transform(assembled).withColumn("chosen", score >= threshold)


def _joined(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Spans of personal data in every row of ``docs``.

    Returns ``(doc_id, n_email, n_ip, n_card, n_phone, base_sha256, spans)``.  The counts
    and ``base_sha256`` cover the finds that fulfil a firm rule, and ``spans`` has all finds:
    ``kind:start:end`` in code points, the end exclusive, ordered by kind and start and
    joined by commas.  What the trees add has the kind ``other`` and never overlaps a
    certain find.  A missing text counts as empty.  Rows are judged one by one, so missing
    and repeated ids pass through.  Other columns of ``docs`` are not used.
    """
    tables = WorkTables(docs.sparkSession, "personal-data")
    text = F.coalesce(F.col(text_col), F.lit(""))
    read = tables.save(docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).cast("long").alias("doc_id"),
                                   F.concat(*(_finds(text, kind) for kind in PATTERNS)).alias("finds")))
    so_far = Window.partitionBy("row", "kind").orderBy("n")
    finds = (read.select("row", F.inline("finds"))
             .withColumn("end", F.sum(F.col("gap") + F.length("hit")).over(so_far))
             .withColumn("start", F.col("end") - F.length("hit"))
             .withColumn("certain", _certain(F.col("kind"), F.col("hit"))))
    # a candidate is free if no certain find that starts before its end ends after its start
    at = Window.partitionBy("row").orderBy("start")
    earlier, later = at.rangeBetween(Window.unboundedPreceding, 0), at.rangeBetween(0, Window.unboundedFollowing)
    finds = (finds.withColumn("last_end", F.max(F.when(F.col("certain"), F.col("end"))).over(earlier))
             .withColumn("next_start", F.min(F.when(F.col("certain"), F.col("start"))).over(later))
             .withColumn("free", (F.coalesce("last_end", F.lit(0)) <= F.col("start"))
                         & (F.coalesce("next_start", "end") >= F.col("end")))
             .filter(F.col("certain") | ((F.col("kind") == "other") & F.col("free") & _plausible(F.col("hit")))))
    label = _label(F.col("hit"), F.col("before"), F.col("after"), F.col("certain"))
    candidates = tables.save(finds.select("row", "kind", "start", "end", "certain", "hit", label.alias("label"),
                                          *(c.alias(n) for n, c in _features(F.col("hit")).items())))
    scored = _score(candidates)
    chosen = (candidates.filter("label = 1") if scored is None else scored.filter("label = 1 or chosen"))
    place = F.array_position(F.array(*map(F.lit, PATTERNS)), F.col("kind"))
    spans = tables.save(chosen.groupBy("row").agg(F.sort_array(F.collect_list(
        F.struct(place.alias("place"), "start", "end", "kind"))).alias("spans")))
    all_spans = F.coalesce("spans", F.array().cast(spans.schema["spans"].dataType))
    base = F.filter(all_spans, lambda s: s["kind"] != "other")
    found = F.transform(all_spans, lambda s: s["kind"])
    counts = [(F.size(found) - F.size(F.array_remove(found, k))).cast("long").alias(f"n_{k}") for k in KINDS]
    return read.select("row", "doc_id").join(spans, "row", "left").select(
        "doc_id", *counts, F.sha2(_joined(base).cast("binary"), 256).alias("base_sha256"), _joined(all_spans).alias("spans"))


def personal_data_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Personal data in every text of ``documents``."""
    return personal_data(spark.read.parquet(f"{sf_dir}/documents.parquet"))
