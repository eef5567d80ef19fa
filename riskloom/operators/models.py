"""Classifiers for fraud labels: candidates, training, scoring, comparison and selection.

Every candidate is a ``pyspark.ml`` estimator reading the numbers and one-hot
slots of ``PreprocessModel`` and a per-row weight, so training runs on the
executors. The preprocessed training rows are persisted once and shared by
all candidates. Only fitted models and metric rows come back to the driver.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.classification import (
    DecisionTreeClassifier,
    GBTClassifier,
    LogisticRegression,
    RandomForestClassifier,
)
from pyspark.ml.feature import CountVectorizerModel, VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.operators import evaluation as EV
from riskloom.operators.neighbour_model import NeighbourClassifier

METRICS = ["accuracy", "precision", "recall", "f1", "roc_auc"]

# Labelled rows that classifiers are fitted on. Tree learners keep a dense array for each row, of the
# one-hot slots that occur among these rows, so this bounds both sides of that table.
FIT_ROWS = 4000
# One in HELD_OUT fitted rows only tells a booster when to stop: at the first round that doesn't lower their loss.
HELD_OUT = 5
# Parts of the fitted rows that a forest's tasks work on side by side. It draws rows by part, so their number is the same on every cluster.
FIT_PARTS = 4


@dataclass
class Candidate:
    name: str
    position: int
    build: Callable[[float], object]
    weight_col: str
    params: dict


def default_candidates(seed: int = 42, trees: int = 200, rounds: int = 300) -> list[Candidate]:
    """The compared classifiers, in selection order.

    ``trees`` and ``rounds`` set the ensemble sizes. ``rounds`` is a limit:
    boosters stop early on held-out rows (``HELD_OUT``). They weight
    positives by ``n / (2 * positives)`` and leave negatives at 1, the others
    use balanced weights, and neighbours have none.
    """
    return [
        Candidate(
            "random_forest",
            0,
            lambda total_w: RandomForestClassifier(
                numTrees=trees, maxDepth=10, featureSubsetStrategy="sqrt", seed=seed, weightCol="weight", maxMemoryInMB=512
            ),
            "weight",
            {"numTrees": trees, "maxDepth": 10},
        ),
        Candidate(
            "boosted_deep",
            1,
            lambda total_w: GBTClassifier(
                maxIter=rounds, maxDepth=6, stepSize=0.3, seed=seed, weightCol="booster_weight", validationIndicatorCol="held_out", validationTol=0.0
            ),
            "booster_weight",
            {"maxIter": rounds, "maxDepth": 6, "stepSize": 0.3},
        ),
        Candidate(
            "boosted_light",
            2,
            lambda total_w: GBTClassifier(
                maxIter=rounds, maxDepth=5, stepSize=0.1, seed=seed, weightCol="booster_weight", validationIndicatorCol="held_out", validationTol=0.0
            ),
            "booster_weight",
            {"maxIter": rounds, "maxDepth": 5, "stepSize": 0.1},
        ),
        Candidate(
            "logistic",
            3,
            lambda total_w: LogisticRegression(
                maxIter=1000, regParam=1.0 / max(total_w, 1.0), standardization=False, weightCol="weight"
            ),
            "weight",
            {"maxIter": 1000, "C": 1.0},
        ),
        Candidate(
            "decision_tree",
            4,
            lambda total_w: DecisionTreeClassifier(maxDepth=12, seed=seed, weightCol="weight"),
            "weight",
            {"maxDepth": 12},
        ),
        Candidate("knn", 5, lambda total_w: NeighbourClassifier(k=5), "weight", {"k": 5}),
    ]


class UsedSlots(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Adds ``used_features``: the chosen slots of a row, from its ``numeric`` and ``active_slots``.

    The work for a row follows its few active slots and not the thousands of
    chosen ones, each of which a ``VectorSlicer`` looks up in every row.
    """

    indices = Param(Params._dummy(), "indices", "chosen slots in ascending order", typeConverter=TypeConverters.toListInt)
    numbers = Param(Params._dummy(), "numbers", "how many slots are numbers; they come first", typeConverter=TypeConverters.toInt)

    def __init__(self):
        super().__init__()
        self._marks: CountVectorizerModel | None = None

    @classmethod
    def of(cls, indices: list[int], numbers: int) -> UsedSlots:
        return cls()._set(indices=indices, numbers=numbers)

    def _categories(self) -> CountVectorizerModel | None:
        """Marks the chosen categories of a row; built at the first use."""
        slots = [str(s) for s in self.getOrDefault(self.indices) if s >= self.getOrDefault(self.numbers)]
        if slots and self._marks is None:
            self._marks = CountVectorizerModel.from_vocabulary(slots, "_active", "_categories").setBinary(True)
        return self._marks

    def _transform(self, dataset: DataFrame) -> DataFrame:
        places = [i for i in self.getOrDefault(self.indices) if i < self.getOrDefault(self.numbers)]
        out, parts = dataset, []
        if places:
            numbers = array_to_vector(F.array(*[F.col("numeric")[i] for i in places]))
            # With its size declared, no row has to be read to learn it.
            out = out.withColumn("_numbers", numbers).withMetadata("_numbers", {"ml_attr": {"num_attrs": len(places)}})
            parts.append("_numbers")
        if categories := self._categories():
            out = categories.transform(out.withColumn("_active", F.col("active_slots").cast("array<string>")))
            parts.append("_categories")
        return VectorAssembler(inputCols=parts, outputCol="used_features").transform(out).drop("_active", *parts)


def fit_on_used_slots(estimator, train: DataFrame) -> PipelineModel:
    """``estimator`` fitted on the slots that aren't zero throughout ``train``, read from ``numeric`` and ``active_slots``.

    A slot that is always zero teaches nothing, so leaving it out changes no
    prediction. ``train`` has about ``FIT_ROWS`` rows.
    """
    rows = train.select("numeric", "active_slots").collect()  # bounded by FIT_ROWS
    numbers = len(rows[0]["numeric"]) if rows else 1
    used = sorted({i for r in rows for i, x in enumerate(r["numeric"]) if x != 0} | {s for r in rows for s in r["active_slots"]}) or [0]
    chosen = UsedSlots.of(used, numbers)
    if "transaction_id" in train.columns:
        train = train.withColumn("held_out", F.pmod(F.xxhash64(F.lit(HELD_OUT), "transaction_id"), F.lit(HELD_OUT)) == 0)
    # Trees split one-hot slots as categories, which they know by this description.
    kinds = {"numeric": [{"idx": i} for i, s in enumerate(used) if s < numbers], "binary": [{"idx": i} for i, s in enumerate(used) if s >= numbers]}
    described = {"ml_attr": {"attrs": {k: v for k, v in kinds.items() if v}, "num_attrs": len(used)}}
    if isinstance(estimator, RandomForestClassifier):
        train = train.repartition(FIT_PARTS)
    sliced = chosen.transform(train).withMetadata("used_features", described)
    return PipelineModel([chosen, estimator.setFeaturesCol("used_features").setLabelCol("label").fit(sliced)])


def used_slots(model: PipelineModel) -> list[int]:
    """Slots of ``features`` that the classifier reads, in the order of its weights."""
    return model.stages[0].getOrDefault("indices")


def fit_candidate(c: Candidate, train: DataFrame) -> PipelineModel:
    total_w = train.agg(F.sum(c.weight_col)).collect()[0][0] or 1.0  # one number
    estimator = c.build(total_w)
    if isinstance(estimator, NeighbourClassifier):
        return PipelineModel([estimator.fit(train)])  # reads the sparse columns as they are
    return fit_on_used_slots(estimator, train)


def score(model, df: DataFrame) -> DataFrame:
    """Adds ``score`` (fraud probability) and ``predicted`` (score above 0.5)."""
    out = model.transform(df)
    out = out.withColumn("score", vector_to_array("probability")[1])
    return out.withColumn("predicted", (F.col("score") > 0.5).cast("int")).drop("used_features", "rawPrediction", "probability", "prediction")


def metric_rows(scored: DataFrame, groups: list[str] | None = None) -> DataFrame:
    """Long rows (*groups, metric, value): accuracy, fraud-class precision, recall and F1 at 0.5, and ROC AUC."""
    groups = groups or []
    pairs = scored.select(*groups, "score", F.col("label").cast("int").alias("label"))
    rates = EV.with_rates(EV.confusion(pairs, 0.5, groups))
    auc = EV.roc_auc(pairs, groups).select(*groups, "roc_auc")
    wide = rates.join(auc, groups, "left") if groups else rates.crossJoin(auc)  # single rows without groups
    return wide.select(
        *groups,
        F.explode(F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in METRICS])).alias("m"),
    ).select(*groups, "m.metric", "m.value")


def choose(runs: DataFrame) -> DataFrame:
    """The selected candidate: highest test AUC, test F1 where AUC is missing, lower position on ties."""
    test = runs.where(F.col("split") == "test").groupBy("candidate", "position").agg(
        F.max(F.when(F.col("metric") == "roc_auc", F.col("value"))).alias("auc"),
        F.max(F.when(F.col("metric") == "f1", F.col("value"))).alias("f1"),
    )
    scored = test.withColumn("_s", F.coalesce("auc", "f1")).where(F.col("_s").isNotNull())
    return scored.orderBy(F.col("_s").desc(), F.col("position").asc()).limit(1).select("candidate")
