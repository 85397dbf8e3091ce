"""Classification metrics of scored rows, per group (back-test run, store, split).

ROC AUC counts tied scores as one half; average precision is the step-wise
sum over distinct scores (not a trapezoid area); precision, recall and F1 are
for the positive class at an inclusive threshold, 0 when a denominator is 0.

Ranking metrics need running sums in descending score order.  One window over
a whole group would run on a single task, so the sums are built in two levels:
scores are first counted per distinct value, values are cut into score buckets, a
running sum over the small bucket table gives each bucket's offset, and running
sums inside each bucket finish the job.  Buckets have equal widths in log-odds,
so scores crowded near 0 or 1, as for rare events, spread over many of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfsight.schema import DEFAULT_THRESHOLD

# Buckets for each unit of log-odds: none is wider than 1/16,384 of the score range.
LOG_ODDS_BUCKETS = 1 << 12
# Largest error of an approximate area under the ROC curve.
AUC_ERROR = 0.005


def threshold_decision(score: Column | str, threshold: float = DEFAULT_THRESHOLD) -> Column:
    """1 when the score is at least the threshold (inclusive), else 0."""
    s = F.col(score) if isinstance(score, str) else score
    return (s >= F.lit(threshold)).cast("int")


def _bucket(score: Column) -> Column:
    """The score's bucket: higher scores never have lower buckets."""
    inside = F.least(F.greatest(score.cast("double"), F.lit(1e-300)), F.lit(1 - 2.0 ** -53))
    return F.floor((F.ln(inside) - F.log1p(-inside)) * F.lit(LOG_ODDS_BUCKETS)).cast("int")


def _counted(df: DataFrame, score: Column, label: str, groups: list[str], hit: Column) -> DataFrame:
    """Positives and negatives per ``score``, and those among them for which ``hit`` holds."""
    pos, neg = F.col(label) == 1, F.col(label) == 0
    return df.groupBy(*groups, score.alias("_s")).agg(
        F.count_if(pos).alias("_pos"), F.count_if(neg).alias("_neg"),
        F.count_if(pos & hit).alias("_hit_pos"), F.count_if(neg & hit).alias("_hit_neg"))


def _cumulative(counted: DataFrame, groups: list[str], exact: bool) -> DataFrame:
    """Add ``_tp``/``_fp``: positives/negatives scoring at or above each score."""
    if not exact:
        w = Window.partitionBy(*groups).orderBy(F.desc("_s")).rowsBetween(
            Window.unboundedPreceding, 0)
        return counted.select("*", F.sum("_pos").over(w).alias("_tp"),
                              F.sum("_neg").over(w).alias("_fp"))
    keyed = counted.withColumn("_b", _bucket(F.col("_s")))
    per_bucket = keyed.groupBy(*groups, "_b").agg(F.sum("_pos").alias("_bp"),
                                                   F.sum("_neg").alias("_bn"))
    above = Window.partitionBy(*groups).orderBy(F.desc("_b")).rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = per_bucket.select(*groups, "_b",
                                F.coalesce(F.sum("_bp").over(above), F.lit(0)).alias("_op"),
                                F.coalesce(F.sum("_bn").over(above), F.lit(0)).alias("_on"))
    joined = keyed.join(offsets, on=[*groups, "_b"], how="inner")
    within = Window.partitionBy(*groups, "_b").orderBy(F.desc("_s")).rowsBetween(
        Window.unboundedPreceding, 0)
    return joined.select(*groups, "_s", "_pos", "_neg", "_hit_pos", "_hit_neg",
                         (F.col("_op") + F.sum("_pos").over(within)).alias("_tp"),
                         (F.col("_on") + F.sum("_neg").over(within)).alias("_fp"))


def _safe(num: Column, den: Column) -> Column:
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def _report(cum: DataFrame, groups: list[str], confusion: bool) -> DataFrame:
    pos, neg = F.col("_pos").cast("double"), F.col("_neg").cast("double")
    aggs = [F.sum("_pos").cast("bigint").alias("positives"),
            F.sum("_neg").cast("bigint").alias("negatives"),
            F.sum(pos * F.col("_fp")).alias("_a"), F.sum(pos * neg).alias("_b2"),
            F.sum(pos * F.col("_tp") / (F.col("_tp") + F.col("_fp"))).alias("_ap")]
    if confusion:
        aggs += [F.sum("_hit_pos").alias("tp"), F.sum("_hit_neg").alias("fp"),
                 F.sum(F.col("_pos") - F.col("_hit_pos")).alias("fn"),
                 F.sum(F.col("_neg") - F.col("_hit_neg")).alias("tn")]
    out = cum.groupBy(*groups).agg(*aggs)
    p, n = F.col("positives").cast("double"), F.col("negatives").cast("double")
    auc = F.when((F.col("positives") > 0) & (F.col("negatives") > 0),
                 (p * n - F.col("_a") + F.lit(0.5) * F.col("_b2")) / (p * n))
    ap = F.when(F.col("positives") > 0, F.col("_ap") / p)
    out = out.withColumn("rows", F.col("positives") + F.col("negatives")) \
             .withColumn("roc_auc", auc).withColumn("pr_auc", ap) \
             .withColumn("_tied", F.try_divide(F.lit(0.5) * F.col("_b2"), p * n))
    return out.drop("_a", "_b2", "_ap")


def ranking_metrics(df: DataFrame, score: str = "p", label: str = "label", groups=(),
                    threshold: float | None = DEFAULT_THRESHOLD) -> DataFrame:
    """Per group: rows, positives, negatives, ``roc_auc``, ``pr_auc`` and, with a
    threshold, the confusion counts ``tn``, ``fp``, ``fn``, ``tp``."""
    groups = list(groups)
    s = F.col(score).cast("double")
    hit = F.lit(False) if threshold is None else s >= F.lit(threshold)
    counted = _counted(df, s, label, groups, hit)
    return _report(_cumulative(counted, groups, True), groups, threshold is not None).drop("_tied")


def exact_roc_auc(df: DataFrame, score: str = "p", label: str = "label", groups=()) -> DataFrame:
    """Per group: ``roc_auc`` alone, NULL when a class is missing.

    Unlike average precision, the area is a sum over score buckets that need not
    know each other's rows: distinct scores are ranked inside their bucket, and the
    buckets, one row each, are ranked after that.
    """
    groups, s = list(groups), F.col(score).cast("double")
    counted = df.groupBy(*groups, _bucket(s).alias("_b"), s.alias("_s")).agg(
        F.count_if(F.col(label) == 1).cast("double").alias("_pos"), F.count_if(F.col(label) == 0).cast("double").alias("_neg"))

    def won(over: list[str], order: str) -> Column:
        lower = Window.partitionBy(*over).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
        return F.col("_pos") * F.coalesce(F.sum("_neg").over(lower), F.lit(0.0))

    pairs = counted.withColumn("_won", won([*groups, "_b"], "_s") + F.col("_pos") * F.col("_neg") / 2)
    buckets = pairs.groupBy(*groups, "_b").agg(*[F.sum(c).alias(c) for c in ("_pos", "_neg", "_won")])
    ranked = buckets.withColumn("_won", F.col("_won") + won(groups, "_b"))
    return ranked.groupBy(*groups).agg(F.try_divide(F.sum("_won"), F.sum("_pos") * F.sum("_neg")).alias("roc_auc"))


def approx_roc_auc(df: DataFrame, score: str = "p", label: str = "label", groups=(),
                   max_error: float = AUC_ERROR) -> DataFrame:
    """Per group: exact ``positives`` and ``negatives``, and ``roc_auc`` within ``max_error``.

    Scores of one bucket count as tied: one small aggregate instead of a pass over
    every distinct score.  The error is at most half the share of positive-negative
    pairs inside buckets, which the same aggregate tells.  Should that exceed
    ``max_error`` for any group, the exact areas are worked out instead.
    """
    groups = list(groups)
    counted = _counted(df, _bucket(F.col(score)), label, groups, F.lit(False))
    rough = _report(_cumulative(counted, groups, False), groups, False)
    worst = rough.agg(F.max("_tied")).first()[0]
    found = rough if worst is None or worst <= max_error else ranking_metrics(df, score, label, groups, None)
    return found.select(*groups, "positives", "negatives", "roc_auc")


def best_threshold(df: DataFrame, groups: list[str], score: str = "p", label: str = "label",
                   usual: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Per group: the score which, as an inclusive threshold, gives the highest F1.

    Adds ``precision``, ``recall`` and ``f1`` at that ``threshold`` and
    ``f1_at_usual``.  Of equally good scores the highest wins.  A group without
    positives has no threshold; its ``f1_at_usual`` is 0.  Every score is tried,
    with running counts that spread over buckets.
    """
    s = F.col(score).cast("double")
    counted = _counted(df, s, label, groups, s >= F.lit(usual))
    totals = counted.groupBy(*groups).agg(F.sum("_pos").alias("_p"), F.sum("_hit_pos").alias("_up"),
                                          F.sum("_hit_neg").alias("_un"))
    tried = _cumulative(counted, groups, True).select(*groups, "_s", "_tp", "_fp").join(totals, groups)

    def f1(tp: Column, fp: Column) -> Column:
        return _safe(2 * tp, tp + fp + F.col("_p"))

    best = F.max(F.struct(f1(F.col("_tp"), F.col("_fp")).alias("f1"), "_s", "_tp", "_fp")).alias("_best")
    usual_f1 = F.first(f1(F.col("_up"), F.col("_un"))).alias("f1_at_usual")
    found = tried.groupBy(*groups).agg(best, usual_f1, F.first("_p").alias("_p"))

    def given(value: Column) -> Column:
        return F.when(F.col("_p") > 0, value)

    tp, fp = F.col("_best._tp"), F.col("_best._fp")
    return found.select(*groups, given(F.col("_best._s")).alias("threshold"), given(_safe(tp, tp + fp)).alias("precision"),
                        given(_safe(tp, F.col("_p"))).alias("recall"), given(F.col("_best.f1")).alias("f1"), "f1_at_usual")


def confusion_counts(df: DataFrame, score: str = "p", label: str = "label", groups=(),
                     threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Per group: ``tn``, ``fp``, ``fn``, ``tp`` at the inclusive threshold.

    One partial aggregate; no ordering of scores is needed.
    """
    hit = F.col(score) >= F.lit(threshold)
    y = F.col(label) == 1
    return df.groupBy(*groups).agg(
        F.count_if(~hit & ~y).alias("tn"), F.count_if(hit & ~y).alias("fp"),
        F.count_if(~hit & y).alias("fn"), F.count_if(hit & y).alias("tp"))


def with_rates(counts: DataFrame) -> DataFrame:
    """Add positive-class ``precision``, ``recall`` and ``f1`` to confusion counts."""
    precision = _safe(F.col("tp"), F.col("tp") + F.col("fp"))
    recall = _safe(F.col("tp"), F.col("tp") + F.col("fn"))
    out = counts.withColumn("precision", precision).withColumn("recall", recall)
    return out.withColumn("f1", _safe(F.lit(2.0) * F.col("precision") * F.col("recall"),
                                      F.col("precision") + F.col("recall")))


def metrics_report(df: DataFrame, score: str = "p", label: str = "label", groups=(),
                   threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """One row per group with rows, positives, ROC AUC, average precision,
    precision, recall, F1 and the confusion counts."""
    groups = list(groups)
    out = with_rates(ranking_metrics(df, score, label, groups, threshold))
    return out.select(*groups, "rows", "positives", "roc_auc", "pr_auc", "precision", "recall",
                      "f1", "tn", "fp", "fn", "tp")
