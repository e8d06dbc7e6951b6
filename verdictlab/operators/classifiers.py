"""MLlib classifiers, their tuning grids and cross-validation.

``PresentLabels`` wraps any MLlib classifier so that it trains on the labels that
are present, re-indexed 0..C-1, and predicts the true label ids. Without it, a
class missing from a training fold shifts naive Bayes' output indices and gives
wrong label ids.
"""

from __future__ import annotations

from dataclasses import dataclass
from multiprocessing.pool import ThreadPool

from pyspark import inheritable_thread_target
from pyspark.ml import Estimator, Model
from pyspark.ml.classification import LinearSVC, NaiveBayes, OneVsRest, RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.functions import vector_to_array
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from verdictlab.operators.linear_svm import best_regularisation
from verdictlab.operators.metrics import metrics_from_confusion
from verdictlab.settings import DEFAULT_SEED, K_FOLDS

_LABEL_IDX = "_label_idx"
_PRED_IDX = "_pred_idx"

# Tuning grids of the train command.
NB_SMOOTHING = [0.0, 0.2, 0.4, 0.6, 0.8, 1.0]
RF_MAX_DEPTH = [5, 7, 11, 13]
RF_NUM_TREES = [5, 7, 11, 13, 17]
SVM_REG_PARAM = [0.1, 0.2, 0.4, 0.6, 0.8, 1.0]
RF_MAX_BINS = 31
SVM_MAX_ITER = 10


class PresentLabelsModel(Model):
    def __init__(self, inner_model, present: list[float], label_col: str, prediction_col: str, extras=()):
        super().__init__()
        self.inner_model = inner_model
        self.present = present
        self.label_col = label_col
        self.prediction_col = prediction_col
        self.extras = list(extras)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        out = self.inner_model.transform(dataset)
        ids = F.array(*[F.lit(float(x)) for x in self.present])
        pred = F.element_at(ids, F.col(_PRED_IDX).cast("int") + F.lit(1))
        drop = [c for c in (_PRED_IDX, *self.extras) if c in out.columns]
        return out.withColumn(self.prediction_col, pred).drop(*drop)


class PresentLabels(Estimator):
    """Fit ``inner`` on the present labels re-indexed 0..C-1; predict true label ids.

    Tuning grids may address the inner classifier's params: ``copy`` passes them on.
    """

    def __init__(self, inner, label_col: str = "label", prediction_col: str = "prediction"):
        super().__init__()
        self.inner = inner
        self.label_col = label_col
        self.prediction_col = prediction_col
        self.present: list[float] | None = None

    def copy(self, extra=None):
        that = super().copy(extra)
        that.inner = self.inner.copy(extra)
        return that

    def _labels(self, dataset: DataFrame) -> list[float]:
        return sorted(float(r[0]) for r in dataset.select(self.label_col).distinct().collect())

    def fitMultiple(self, dataset: DataFrame, paramMaps):
        """Fit every setting; the labels of ``dataset`` are listed once for all of them."""
        informed = self.copy()
        informed.present = self._labels(dataset)
        return super(PresentLabels, informed).fitMultiple(dataset, paramMaps)

    def _fit(self, dataset: DataFrame) -> PresentLabelsModel:
        present = self.present or self._labels(dataset)
        ids = F.array(*[F.lit(x) for x in present])
        idx = (F.array_position(ids, F.col(self.label_col).cast("double")) - F.lit(1)).cast("double")
        inner = self.inner.copy()
        inner.setLabelCol(_LABEL_IDX).setPredictionCol(_PRED_IDX)
        fitted = inner.fit(dataset.withColumn(_LABEL_IDX, idx))
        extras = [
            inner.getOrDefault(p)
            for p in ("rawPredictionCol", "probabilityCol")
            if inner.hasParam(p) and inner.getOrDefault(p) not in dataset.columns
        ]
        return PresentLabelsModel(fitted, present, self.label_col, self.prediction_col, extras)


@dataclass(frozen=True)
class Classifier:
    """A caller's own classifier: any MLlib estimator with its tuning grid."""

    name: str
    estimator: Estimator
    grid: list


def make_classifier(name: str, seed: int = DEFAULT_SEED, features_col: str = "features"):
    """The MLlib estimator and its tuning grid for ``nb``, ``rf`` or ``svm``."""
    if name == "nb":
        est = NaiveBayes(featuresCol=features_col, modelType="multinomial")
        grid = ParamGridBuilder().addGrid(est.smoothing, NB_SMOOTHING).build()
    elif name == "rf":
        est = RandomForestClassifier(featuresCol=features_col, impurity="gini", maxBins=RF_MAX_BINS, seed=seed)
        grid = (
            ParamGridBuilder()
            .addGrid(est.maxDepth, RF_MAX_DEPTH)
            .addGrid(est.numTrees, RF_NUM_TREES)
            .build()
        )
    elif name == "svm":
        svc = LinearSVC(featuresCol=features_col, maxIter=SVM_MAX_ITER)
        est = OneVsRest(classifier=svc, featuresCol=features_col)
        grid = ParamGridBuilder().addGrid(svc.regParam, SVM_REG_PARAM).build()
    else:
        raise ValueError(f"unknown classifier: {name!r} (expected nb, rf or svm)")
    return est, grid


def weighted_f1(label_col: str = "label", prediction_col: str = "prediction") -> MulticlassClassificationEvaluator:
    return MulticlassClassificationEvaluator(labelCol=label_col, predictionCol=prediction_col, metricName="f1")


def cross_validate(
    classifier,
    grid,
    rows: DataFrame,
    k: int = K_FOLDS,
    fold_col: str = "fold",
    label_col: str = "label",
    parallelism: int = 4,
    seed: int = DEFAULT_SEED,
):
    """k-fold grid search on weighted F1 over the folds in ``fold_col``, then a refit
    of the best setting on all rows. Returns the fitted ``CrossValidatorModel``."""
    wrapped = PresentLabels(classifier, label_col=label_col)
    cv = CrossValidator(
        estimator=wrapped,
        estimatorParamMaps=grid,
        evaluator=weighted_f1(label_col),
        numFolds=k,
        foldCol=fold_col,
        parallelism=parallelism,
        seed=seed,
    )
    return cv.fit(rows)


def first_trees_predictions(forest: RandomForestClassificationModel, rows: DataFrame, sizes: list[int]) -> DataFrame:
    """(label, trees, prediction) for every row and each of ``sizes``: what the first
    ``trees`` trees of ``forest`` predict by the sum of their class probabilities."""
    names = [f"_tree{i}" for i in range(forest.getNumTrees)]
    for name, tree in zip(names, forest.trees):
        tree.setFeaturesCol(forest.getFeaturesCol()).setPredictionCol("").setRawPredictionCol("").setProbabilityCol(name)
        rows = tree.transform(rows)
    votes = rows.select("label", F.array(*[vector_to_array(n) for n in names]).alias("votes"))
    sized = votes.select("label", "votes", F.explode(F.array(*[F.lit(n) for n in sizes])).alias("trees"))
    first = F.slice("votes", F.lit(1), F.col("trees"))
    totals = F.array(*[F.aggregate(first, F.lit(0.0), lambda total, vote: total + vote[c]) for c in range(forest.numClasses)])
    summed = sized.select("label", "trees", totals.alias("totals"))
    return summed.select("label", "trees", (F.array_position("totals", F.array_max("totals")) - 1).alias("prediction"))


def tune_forest(
    rows: DataFrame,
    k: int = K_FOLDS,
    parallelism: int = 4,
    seed: int = DEFAULT_SEED,
    depths: list[int] = RF_MAX_DEPTH,
    sizes: list[int] = RF_NUM_TREES,
) -> RandomForestClassificationModel:
    """The forest whose depth and number of trees have the best mean weighted F1 over k folds.

    Trees of a forest grow independently, so the first n trees of a large forest are a forest
    of n trees: one fit per fold and depth serves all ``sizes``. Ties go to the smaller forest.
    ``rows`` hold label, features and fold; the best setting is refitted on all of them.
    """
    forest = RandomForestClassifier(impurity="gini", maxBins=RF_MAX_BINS, seed=seed)

    def confusion(setting: tuple[int, int]) -> list[tuple]:
        fold, depth = setting
        grown = forest.copy({forest.maxDepth: depth, forest.numTrees: max(sizes)}).fit(rows.where(F.col("fold") != fold))
        predicted = first_trees_predictions(grown, rows.where(F.col("fold") == fold), sizes)
        return [(fold, depth, *r) for r in predicted.groupBy("trees", "label", "prediction").count().collect()]

    with ThreadPool(parallelism) as pool:
        run = inheritable_thread_target(rows.sparkSession)(confusion)
        counted = pool.map(run, [(fold, depth) for depth in sorted(depths, reverse=True) for fold in range(k)], chunksize=1)
    columns = "fold int, depth int, trees int, label_id double, prediction long, n long"
    confusions = rows.sparkSession.createDataFrame([r for part in counted for r in part], columns)
    scores = metrics_from_confusion(confusions, ["fold", "depth", "trees"]).groupBy("depth", "trees").agg((F.sum("f1") / k).alias("f1"))
    best = max(scores.collect(), key=lambda r: (r["f1"], -r["trees"], -r["depth"]))
    return forest.copy({forest.maxDepth: best["depth"], forest.numTrees: best["trees"]}).fit(rows)


def tune(classifier: str | Classifier, rows: DataFrame, k: int = K_FOLDS, parallelism: int = 4, seed: int = DEFAULT_SEED) -> Model:
    """``classifier`` with its best setting by k-fold cross-validation, fitted on all ``rows``
    (label, features, fold)."""
    if classifier == "rf":
        return tune_forest(rows, k, parallelism, seed)
    if classifier == "svm":
        best = best_regularisation(rows, SVM_REG_PARAM, k, SVM_MAX_ITER)
        return PresentLabels(OneVsRest(classifier=LinearSVC(maxIter=SVM_MAX_ITER, regParam=best))).fit(rows)
    if isinstance(classifier, Classifier):
        estimator, grid = classifier.estimator, classifier.grid
    else:
        estimator, grid = make_classifier(classifier, seed)
    return cross_validate(estimator, grid, rows, k, parallelism=parallelism, seed=seed).bestModel
