"""Boosted-tree stock-out classifier: training with AUC early stopping, persistence, scoring.

The classifier is MLlib's ``GBTClassifier`` behind a ``VectorAssembler`` that
fixes the feature order, in one ``PipelineModel``.  MLlib stops early on
validation *loss* with a tolerance; this module applies the rule the job
asks for instead: after every boosting round the ensemble's validation ROC
AUC is measured, training stops at the first round 50 rounds past the best
round so far (or at 1,000), and the kept model has the best round's trees.

Per-round scores come from the trees themselves.  The saved model's splits and
leaf values, a small table bounded by rounds x nodes, go to every task, which adds
up a row's margin tree by tree; that gives the score of every prefix ensemble.
Ranking all validation rows again for every round would shuffle rows x rounds.
Instead each task counts its rows per round on a fine grid of scores; the summed
counts bound every round's AUC, and only rounds whose bounds leave the best one
open are ranked exactly.  The kept model is the fitted one cut after its best
round.

A tree costs a few Spark jobs however few rows it sees, and the more rows it
sees, the more trees pass before the rule fires.  ``FIT_ROWS`` bounds the rows
that trees are fitted on; every validation row takes part in choosing the round.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
from pyspark import SparkContext
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfsight.operators.metrics import exact_roc_auc
from shelfsight.schema import DEFAULT_THRESHOLD, FEATURES

MAX_ROUNDS = 1000
PATIENCE = 50
CURVE_EVERY = 50
# Round budgets of successive fits: a fit cannot resume, so a budget inside which
# the stopping rule does not fire is followed by a larger one.
BUDGET_GROWTH = 3
FIRST_BUDGET = 150
# Training rows that trees are fitted on, drawn by a hash of the row's key.
FIT_ROWS = 1_500
# Grid on which scores are counted: cells over margins from -GRID_REACH to GRID_REACH.
GRID_CELLS, GRID_REACH = 16_384, 4.0
# Trees with up to this many leaves are scored by sets of leaves, so many rows at a time.
MASK_LEAVES, SLICE_ROWS = 32, 2_048
# Margins that a task keeps before it counts them.
BLOCK_VALUES = 4_000_000

# Tree settings.  Learning rate, round budget, objective and seed are fixed by
# the job; depth 5 bounds a tree at 32 leaves, 20 rows per leaf at least, each
# split samples 80% of the features, and features are cut into 32 bins.  Every
# tree level is one pass over the cached training data, so depth sets the cost.
GBT_PARAMS = dict(lossType="logistic", stepSize=0.05, maxDepth=5, maxBins=32,
                  minInstancesPerNode=20, featureSubsetStrategy="0.8", subsamplingRate=1.0,
                  seed=42, checkpointInterval=10)


def training_settings(**overrides) -> dict:
    """All settings that decide what is trained, for telling stored models apart."""
    return {**GBT_PARAMS, "max_rounds": MAX_ROUNDS, "patience": PATIENCE, "first_budget": FIRST_BUDGET,
            "fit_rows": FIT_ROWS, **overrides}


def make_pipeline(features=FEATURES, rounds: int = MAX_ROUNDS, leaf_col: str | None = None,
                  params: dict | None = None, **overrides) -> Pipeline:
    """Assembler and classifier.  ``params`` replaces ``GBT_PARAMS`` as a whole: what it
    leaves out has MLlib's default.  ``overrides`` change single settings of either."""
    assembler = VectorAssembler(inputCols=list(features), outputCol="features",
                                handleInvalid="error")
    params = {**(GBT_PARAMS if params is None else params), **overrides, "maxIter": rounds}
    gbt = GBTClassifier(labelCol="label", featuresCol="features", **params)
    if leaf_col:
        gbt.setLeafCol(leaf_col)
    return Pipeline(stages=[assembler, gbt])


def gbt_stage(model: PipelineModel) -> GBTClassificationModel:
    return model.stages[-1]


def model_features(model: PipelineModel) -> list[str]:
    return list(model.stages[0].getInputCols())


def probability(model: PipelineModel, df: DataFrame, out_col: str = "probability") -> DataFrame:
    """``df`` with the positive-class probability in ``out_col`` (a double)."""
    scored = model.transform(df)
    keep = [c for c in df.columns if c != out_col]
    return scored.select(*keep, vector_to_array(F.col("probability"))[1].alias(out_col))


def fit_sample(train: DataFrame, id_cols: list[str], rows: int = FIT_ROWS) -> DataFrame:
    """The ``rows`` training rows with the smallest key hashes, in one partition.

    The same bound holds at every scale; with fewer rows all of them are used.
    """
    return train.orderBy(F.xxhash64(*id_cols), *id_cols).limit(rows).coalesce(1)


def first_rounds(model: PipelineModel, rounds: int) -> PipelineModel:
    """The model as it stood after ``rounds`` boosting rounds."""
    fitted = gbt_stage(model)._java_obj
    gateway = SparkContext._active_spark_context._gateway
    classes = gateway.jvm.org.apache.spark.ml
    trees = gateway.new_array(classes.regression.DecisionTreeRegressionModel, rounds)
    weights = gateway.new_array(gateway.jvm.double, rounds)
    all_trees, all_weights = fitted.trees(), fitted.treeWeights()
    for i in range(rounds):
        trees[i], weights[i] = all_trees[i], all_weights[i]
    kept = GBTClassificationModel(classes.classification.GBTClassificationModel(
        fitted.uid(), trees, weights, fitted.numFeatures(), 2))
    return PipelineModel([*model.stages[:-1], kept])


# ---------------------------------------------------------------- persistence

def features_path(model_path: str) -> str:
    return model_path.rstrip("/") + "_features"


def save_model(spark: SparkSession, model: PipelineModel, path: str,
               features: list[str] | None = None) -> None:
    """Write the model and, beside it, its ordered feature list (one name per line)."""
    model.write().overwrite().save(path)
    names = features or model_features(model)
    rows = spark.createDataFrame([(i + 1, n) for i, n in enumerate(names)], "position int, feature string")
    rows.coalesce(1).write.mode("overwrite").option("header", True).csv(features_path(path))


def load_features(spark: SparkSession, path: str) -> list[str]:
    rows = spark.read.option("header", True).schema("position int, feature string").csv(
        features_path(path)).orderBy("position").collect()
    if not rows:
        raise FileNotFoundError(f"no feature list beside the model at {path}")
    return [r.feature for r in rows]


def load_model(spark: SparkSession, path: str) -> tuple[PipelineModel, list[str]]:
    """Load a saved model and its feature list; a missing one raises an error."""
    try:
        model = PipelineModel.load(path)
    except Exception as exc:
        raise FileNotFoundError(f"no saved model at {path}") from exc
    features = load_features(spark, path)
    if features != model_features(model):
        raise ValueError(f"feature list beside {path} does not match the model")
    return model, features


# ---------------------------------------------------------- per-round scoring

@dataclass(frozen=True)
class Trees:
    """Splits and leaves of boosted trees, all filled up to one depth.

    A tree's places are counted from 1, the root; those after place i are 2i and
    2i + 1, and the last ones are leaves.  Below a leaf that lies higher, every row
    goes left.  Trees share many splits, so each different one is tried once per row.
    """

    feature: np.ndarray     # feature number of each different split
    threshold: np.ndarray   # values up to it go left
    split: np.ndarray       # trees x places: number of the split; place 0 is unused
    value: np.ndarray       # trees x leaves: weighted contribution to the margin

    def margins(self, rows: pd.DataFrame) -> Iterator[np.ndarray]:
        """Slices of the rows, each as rows x rounds: the margins after every round.

        The columns of ``rows`` are the features in model order.
        """
        values = np.ascontiguousarray(rows.to_numpy(float).T)
        score = self._by_masks() if self.value.shape[1] <= MASK_LEAVES else self._by_steps
        for start in range(0, len(rows), SLICE_ROWS):
            yield np.cumsum(score(values[:, start:start + SLICE_ROWS]), axis=1)

    def _by_masks(self) -> Callable[[np.ndarray], np.ndarray]:
        """Scoring by sets of leaves, one bit each, that a row can still reach.

        Going right at a split rules out the leaves on its left, whatever the row does
        elsewhere.  So each feature value has one set per tree, and the leftmost leaf
        that all features leave open is the row's own.
        """
        leaves, rounds = self.value.shape[1], len(self.value)
        left = np.full((len(self.feature), rounds), 0xFFFFFFFF, np.uint32)
        for place in range(1, leaves):
            width = leaves >> (place.bit_length() - 1)
            first = place * width - leaves
            ruled_out = ((1 << (width // 2)) - 1) << first
            np.bitwise_and.at(left, (self.split[:, place], np.arange(rounds)), np.uint32(0xFFFFFFFF ^ ruled_out))
        steps = []
        for feature in np.unique(self.feature):
            own = np.flatnonzero((self.feature == feature) & np.isfinite(self.threshold))
            if len(own):
                own = own[np.argsort(self.threshold[own])]
                none = np.full((1, rounds), 0xFFFFFFFF, np.uint32)
                steps.append((feature, self.threshold[own], np.bitwise_and.accumulate(np.vstack([none, left[own]]))))
        # A lone bit times this number has different upper five bits for each place of the bit.
        code = np.uint32(0x077CB531)
        by_code = np.zeros((rounds, MASK_LEAVES))
        bits = np.uint32(1) << np.arange(leaves, dtype=np.uint32)
        by_code[:, (bits * code) >> np.uint32(27)] = self.value
        starts = np.arange(rounds, dtype=np.uint32) * np.uint32(MASK_LEAVES)

        def score(values: np.ndarray) -> np.ndarray:
            reached = np.full((values.shape[1], rounds), 0xFFFFFFFF, np.uint32)
            for feature, thresholds, sets in steps:
                reached &= sets.take(np.searchsorted(thresholds, values[feature]), axis=0)
            reached &= ~reached + np.uint32(1)
            reached *= code
            reached >>= np.uint32(27)
            reached += starts
            return by_code.take(reached)

        return score

    def _by_steps(self, values: np.ndarray) -> np.ndarray:
        """Scoring from split to split, for trees with more leaves than a set has bits."""
        n, leaves = values.shape[1], self.value.shape[1]
        row, found = np.arange(n), np.empty((n, len(self.value)))
        right = np.stack([~(values[f] <= t) for f, t in zip(self.feature, self.threshold)]).ravel().view(np.int8)
        for i, (starts, value) in enumerate(zip(self.split * n, self.value)):
            at = np.ones(n, int)
            for _ in range(leaves.bit_length() - 1):
                at += at + right.take(starts.take(at) + row)
            found[:, i] = value.take(at - leaves)
        return found


def leaf_values(spark: SparkSession, gbt: GBTClassificationModel, path: str) -> Trees:
    """The model's trees as arrays, read from its node table, which is written to ``path``."""
    gbt.write().overwrite().save(path)
    nodes = {(n["tree"], n["id"]): n for n in spark.read.parquet(f"{path}/data").select(
        F.col("treeID").alias("tree"), "nodeData.id", "nodeData.prediction", "nodeData.leftChild", "nodeData.rightChild",
        F.col("nodeData.split.featureIndex").alias("feature"),
        F.get("nodeData.split.leftCategoriesOrThreshold", F.lit(0)).alias("threshold")).collect()}
    weights, leaves = gbt.treeWeights, 1 << max(t.depth for t in gbt.trees)
    known = {(0, np.inf): 0}
    split, value = np.zeros((len(weights), leaves), int), np.zeros((len(weights), leaves))
    for tree, weight in enumerate(weights):
        waiting = [(0, 1)]
        while waiting:
            at, place = waiting.pop()
            node = nodes[tree, at]
            if node["leftChild"] >= 0:
                split[tree, place] = known.setdefault((node["feature"], node["threshold"]), len(known))
                waiting += [(node["leftChild"], 2 * place), (node["rightChild"], 2 * place + 1)]
                continue
            while place < leaves:
                place *= 2
            value[tree, place - leaves] = node["prediction"] * weight
    feature, threshold = zip(*known)
    return Trees(np.array(feature), np.array(threshold), split, value)


def round_margins(model: PipelineModel, trees: Trees, df: DataFrame, id_cols: list[str],
                  rounds: list[int] | None = None) -> DataFrame:
    """(ids..., label, round, margin) for every prefix ensemble, or only ``rounds``.

    Every step is row-local; only listed rounds leave the task that scores a row.
    """
    rounds = list(range(1, len(trees.value) + 1)) if rounds is None else sorted(rounds)
    listed, used = np.array(rounds) - 1, replace(trees, split=trees.split[:rounds[-1]], value=trees.value[:rounds[-1]])

    @F.pandas_udf("array<double>")
    def margins(*features: pd.Series) -> pd.Series:
        found = [m[:, listed] for m in used.margins(pd.concat(features, axis=1))]
        return pd.Series(list(np.concatenate(found))) if found else pd.Series([], dtype=object)

    scored = df.select(*id_cols, "label", margins(*[F.col(f).cast("double") for f in model_features(model)]).alias("_m"))
    return scored.select(*id_cols, "label", F.posexplode("_m").alias("_at", "margin")).select(
        *id_cols, "label", F.array(*map(F.lit, rounds))[F.col("_at")].alias("round"), "margin")


def prefix_margin(model: PipelineModel, trees: Trees, rounds: int) -> Column:
    """The margin after ``rounds`` rounds, from the feature columns."""
    used = replace(trees, split=trees.split[:rounds], value=trees.value[:rounds])

    @F.pandas_udf("double")
    def margin(*features: pd.Series) -> pd.Series:
        return pd.Series(np.concatenate([np.zeros(0), *(m[:, -1] for m in used.margins(pd.concat(features, axis=1)))]))

    return margin(*[F.col(f).cast("double") for f in model_features(model)])


def margin_probability(margin: Column) -> Column:
    return 1 / (1 + F.exp(-2 * margin))


def auc_by_round(margins: DataFrame) -> DataFrame:
    """(round, auc): exact ROC AUC of every prefix ensemble, ranked by probability."""
    scored = margins.withColumn("probability", margin_probability(F.col("margin")))
    return exact_roc_auc(scored, score="probability", groups=["round"]).select("round", F.col("roc_auc").alias("auc"))


def stopping_point(curve: list[tuple[int, float]], patience: int = PATIENCE,
                   max_rounds: int = MAX_ROUNDS) -> tuple[int | None, int, float]:
    """(rounds_trained or None if not yet stopped, best_round, best_auc).

    The best round is the earliest with the highest AUC so far; training stops
    at the first round ``patience`` rounds past it.
    """
    best_round, best_auc = 0, float("-inf")
    for rnd, auc in sorted(curve):
        value = float("-inf") if auc is None else auc
        if value > best_auc:
            best_round, best_auc = rnd, value
        if rnd - best_round >= patience:
            return rnd, best_round, best_auc
        if rnd >= max_rounds:
            return rnd, best_round, best_auc
    return None, best_round, best_auc


def auc_bounds(model: PipelineModel, trees: Trees, df: DataFrame) -> list[tuple[int, float, float]]:
    """(round, lowest, highest) possible ROC AUC on ``df`` of every prefix ensemble.

    Scores in one cell of the grid may stand in any order, so half of their
    positive-negative pairs is the doubt.  A task sends one row per round and
    filled cell, however many rows it scores.  NaN bounds: a class is missing.
    """
    features = model_features(model)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen = np.zeros((len(trees.value), 2 * GRID_CELLS), np.int32)
        for label, margins in scored_blocks(trees, features, batches):
            cells = np.clip((margins / GRID_REACH + 1) * (GRID_CELLS / 2), 0, GRID_CELLS - 1).astype(np.int32)
            for own, at in zip(seen, 2 * cells + label):
                own += np.bincount(at, minlength=len(own))
        for i, own in enumerate(seen, 1):
            yield pd.DataFrame({"round": [i], "cells": [own.tobytes()]})

    def bound(key: tuple, counts: pd.DataFrame) -> pd.DataFrame:
        neg, pos = sum(np.frombuffer(c, np.int32).astype(float) for c in counts["cells"]).reshape(-1, 2).T
        pairs = pos.sum() * neg.sum()
        below = np.cumsum(neg) - neg
        surely, unsure = (pos @ below, pos @ neg) if pairs else (np.nan, np.nan)
        return pd.DataFrame({"round": [key[0]], "low": [surely / (pairs or 1)], "high": [(surely + unsure) / (pairs or 1)]})

    counts = labelled_features(df, features).mapInPandas(count, "round int, cells binary")
    rows = counts.groupBy("round").applyInPandas(bound, "round int, low double, high double").collect()
    return sorted((r["round"], r["low"], r["high"]) for r in rows)


def labelled_features(df: DataFrame, features: list[str]) -> DataFrame:
    return df.select(F.col("label").alias("_label"), *[F.col(f).cast("double") for f in features])


def scored_blocks(trees: Trees, features: list[str], batches: Iterator[pd.DataFrame],
                  listed: np.ndarray | slice = slice(None)) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Labels, and margins as rounds x rows, of about ``BLOCK_VALUES`` margins at a time."""
    labels, margins, size = [], [], 0
    for b in batches:
        b = b[b["_label"].isin((0, 1))]
        labels.append(b["_label"].to_numpy(np.int32))
        for m in trees.margins(b[features]):
            margins.append(m[:, listed])
            size += margins[-1].size
        if size >= BLOCK_VALUES:
            yield np.concatenate(labels), np.ascontiguousarray(np.concatenate(margins).T)
            labels, margins, size = [], [], 0
    if size:
        yield np.concatenate(labels), np.ascontiguousarray(np.concatenate(margins).T)


def ranked_slices(parts: pd.DataFrame) -> pd.DataFrame:
    """Per round and slice of scores: positives, negatives, and pairs of them won inside the slice."""
    score, pos, neg = np.frombuffer(b"".join(parts["counts"])).reshape(-1, 3).T
    rnd, cell = (np.repeat(parts[c].to_numpy(), parts["counts"].str.len() // 24) for c in ("round", "cell"))
    order = np.lexsort((score, rnd))
    score, pos, neg, rnd, cell = (x[order] for x in (score, pos, neg, rnd, cell))
    first = np.flatnonzero(np.append(True, (np.diff(score) != 0) | (np.diff(rnd) != 0)))
    pos, neg, rnd, cell = np.add.reduceat(pos, first), np.add.reduceat(neg, first), rnd[first], cell[first]
    starts = np.flatnonzero(np.append(True, (np.diff(cell) != 0) | (np.diff(rnd) != 0)))
    below = np.cumsum(neg) - neg
    below -= np.repeat(below[starts], np.diff(starts, append=len(neg)))
    sums = {"pos": pos, "neg": neg, "won": pos * (below + neg / 2)}
    return pd.DataFrame({"round": rnd[starts], "cell": cell[starts]} | {k: np.add.reduceat(v, starts) for k, v in sums.items()})


def exact_aucs(model: PipelineModel, trees: Trees, df: DataFrame, rounds: list[int]) -> DataFrame:
    """(round, auc): exact ROC AUC on ``df`` of the listed prefix ensembles, ranked by probability.

    Equal scores are counted where they arise, and counts travel as arrays, one for
    each slice of the score range.  Slices are ranked on their own, then by their sums.
    """
    rounds, features = sorted(rounds), model_features(model)
    listed, used = np.array(rounds) - 1, replace(trees, split=trees.split[:rounds[-1]], value=trees.value[:rounds[-1]])

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for label, margins in scored_blocks(used, features, batches, listed):
            for rnd, margin in zip(rounds, margins):
                score = 1 / (1 + np.exp(-2 * margin))
                order = np.argsort(score)
                score, positive = score[order], label[order]
                first = np.flatnonzero(np.diff(score, prepend=-1))
                score, pos = score[first], np.add.reduceat(positive, first, dtype=np.int64)
                counts = np.stack([score, pos, np.diff(first, append=len(label)) - pos], axis=1)
                cells = (score * GRID_CELLS).astype(int)
                starts = np.flatnonzero(np.diff(cells, prepend=-1))
                ends = np.append(starts[1:], len(cells))
                yield pd.DataFrame({"round": rnd, "cell": cells[starts],
                                    "counts": [counts[a:b].tobytes() for a, b in zip(starts, ends)]})

    def rank(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = None
        for b in batches:
            b = b if rest is None else pd.concat([rest, b])
            # The next batch may hold more of the last slice.
            last = ((b["round"] == b["round"].iloc[-1]) & (b["cell"] == b["cell"].iloc[-1])).to_numpy()
            rest = b[last]
            if not last.all():
                yield ranked_slices(b[~last])
        if rest is not None:
            yield ranked_slices(rest)

    cells = (labelled_features(df, features).mapInPandas(count, "round int, cell int, counts binary")
             .repartition("round", "cell").sortWithinPartitions("round", "cell")
             .mapInPandas(rank, "round int, cell int, pos double, neg double, won double"))
    lower = Window.partitionBy("round").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    won = F.col("won") + F.col("pos") * F.coalesce(F.sum("neg").over(lower), F.lit(0.0))
    return cells.withColumn("won", won).groupBy("round").agg(
        F.try_divide(F.sum("won"), F.sum("pos") * F.sum("neg")).alias("auc"))


def surely_reached(bounds: list[tuple[int, float, float]], best_round: int, patience: int) -> bool:
    """Whether the bounds prove that training does not stop before ``best_round``.

    It can't if rounds that surely beat all before them follow each other within
    the patience, up to the best one.
    """
    last, beaten = bounds[0][0], float("-inf")
    for rnd, low, high in bounds:
        if (low > beaten or rnd == best_round) and rnd - last > patience:
            return False
        if rnd == best_round:
            break
        if low > beaten:
            last = rnd
        beaten = max(beaten, high)
    return True


def choose_round(model: PipelineModel, trees: Trees, valid: DataFrame, id_cols: list[str],
                 patience: int = PATIENCE, max_rounds: int = MAX_ROUNDS) -> tuple[int | None, int, float]:
    """What ``stopping_point`` says of the exact AUC of every round, from as few exact ones as needed."""
    bounds = auc_bounds(model, trees, valid)
    exact: dict[int, float] = {}

    def rank(rounds: list[int]) -> None:
        missing = [r for r in rounds if r not in exact]
        if missing:
            found = exact_aucs(model, trees, valid, missing).collect()
            exact.update((r["round"], r["auc"]) for r in found)

    if not bounds or np.isnan(bounds[0][1]):
        return stopping_point([(r, None) for r, _, _ in bounds], patience, max_rounds)
    best = stopping_point([(r, (low + high) / 2) for r, low, high in bounds], patience, max_rounds)[1]
    while True:
        reach = [b for b in bounds if b[0] <= best + patience]
        top = max(low for _, low, _ in reach)
        rank([r for r, _, high in reach if high >= top])
        again = min((r for r, _, high in reach if high >= top), key=lambda r: (-exact[r], r))
        if again == best:
            break
        best = again
    if not surely_reached(bounds, best, patience):
        # Only rounds that may beat all before them decide where training stops.
        beaten = np.maximum.accumulate([float("-inf"), *(low for _, low, _ in bounds)])
        rank([r for (r, _, high), low in zip(bounds, beaten) if high >= low])
        return stopping_point([(r, exact.get(r)) for r, _, _ in bounds], patience, max_rounds)
    last = min(best + patience, max_rounds)
    return (last if last <= bounds[-1][0] else None), best, exact[best]


@dataclass
class TrainingRun:
    model: PipelineModel
    features: list[str]
    rounds_trained: int
    best_round: int
    best_valid_auc: float | None = None
    curve: DataFrame | None = None
    trees: Trees | None = None


def train_all_rounds(train: DataFrame, features=FEATURES, id_cols=("store_id", "item_id", "date"),
                     rounds: int = MAX_ROUNDS, fit_rows: int = FIT_ROWS, **overrides) -> TrainingRun:
    """Fit ``rounds`` rounds without validation data, so without early stopping."""
    sample = fit_sample(train, list(id_cols), fit_rows).cache()
    model = make_pipeline(features, rounds, **overrides).fit(sample)
    sample.unpersist()
    return TrainingRun(model, list(features), rounds, rounds)


def train_with_early_stopping(spark: SparkSession, train: DataFrame, valid: DataFrame,
                              work_dir: str, curve_path: str | None, features=FEATURES,
                              id_cols=("store_id", "item_id", "date"),
                              max_rounds: int = MAX_ROUNDS, patience: int = PATIENCE,
                              first_budget: int = FIRST_BUDGET, curve_every: int = CURVE_EVERY,
                              fit_rows: int = FIT_ROWS, **overrides) -> TrainingRun:
    """Fit on ``train`` only; ``valid`` picks the round count and is never fitted.

    Trees are fitted on at most ``fit_rows`` rows.  The first fit uses
    ``first_budget`` rounds; budgets grow threefold until the stopping rule
    fires inside one.  The kept model is the fitted one, cut after its best
    round.  ``curve`` (written to ``curve_path``)
    holds the training and validation AUC at every ``curve_every`` rounds; without
    a path there is none.
    """
    features, id_cols = list(features), list(id_cols)
    budget = min(first_budget, max_rounds)
    sample_path = f"{work_dir}/fit_rows"
    fit_sample(train, id_cols, fit_rows).write.mode("overwrite").parquet(sample_path)
    sample = spark.read.schema(train.schema).parquet(sample_path).coalesce(1)
    while True:
        model = make_pipeline(features, budget, **overrides).fit(sample)
        trees = leaf_values(spark, gbt_stage(model), f"{work_dir}/candidate_trees")
        stopped, best_round, best_auc = choose_round(model, trees, valid, id_cols, patience, max_rounds)
        if stopped is not None or budget >= max_rounds:
            rounds_trained = stopped if stopped is not None else budget
            break
        budget = min(BUDGET_GROWTH * budget, max_rounds)
    kept = first_rounds(model, best_round)
    if curve_path is None:
        return TrainingRun(kept, features, rounds_trained, best_round, best_auc, trees=trees)
    listed = list(range(curve_every, rounds_trained + 1, curve_every))
    curve = spark.createDataFrame([], "round int, train_auc double, valid_auc double")
    if listed:
        train_curve, valid_curve = (
            exact_aucs(model, trees, rows, listed).withColumnRenamed("auc", name)
            for rows, name in ((train, "train_auc"), (valid, "valid_auc")))
        curve = train_curve.join(valid_curve, "round").select(F.col("round").cast("int"), "train_auc", "valid_auc")
    curve.write.mode("overwrite").parquet(curve_path)
    curve = spark.read.parquet(curve_path)
    return TrainingRun(kept, features, rounds_trained, best_round, best_auc, curve, trees)


def decision(prob: Column, threshold: float = DEFAULT_THRESHOLD) -> Column:
    return prob >= F.lit(threshold)
