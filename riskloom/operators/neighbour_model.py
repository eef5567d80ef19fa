"""K-nearest-neighbour classifier as a saveable ``pyspark.ml`` stage.

The fitted rows are few (``operators.models.FIT_ROWS``) and are part of the
model, so every task compares its rows with all of them. For an exact search
among any number of rows see ``operators.mixed_neighbours``.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml import Estimator, Model
from pyspark.ml.functions import array_to_vector
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


# Rows that are compared with all fitted rows in one go.
STEP = 250
GROUPS = 64


class _Fitted:
    """Fitted rows as arrays, with the places of those that have each slot."""

    def __init__(self, packed: str):
        held = json.loads(packed)
        self.numbers, self.labels = np.array(held["numbers"], float), np.array(held["labels"], float)
        self.size, self.squares = np.array([len(s) for s in held["slots"]], float), np.square(self.numbers).sum(axis=1)
        having: dict[int, list[int]] = {}
        for i, slots in enumerate(held["slots"]):
            for s in slots:
                having.setdefault(s, []).append(i)
        self.places = {s: np.array(i) for s, i in having.items()}

    def shares(self, rows: np.ndarray, active: list[np.ndarray], k: int) -> list[float]:
        """Mean label of the ``k`` fitted rows nearest to each row.

        One matrix product gives all distances up to rounding. Only the rows
        that can be among the nearest then get their exact distance.
        """
        common = np.zeros((len(rows), len(self.labels)), np.int8)
        for i, slots in enumerate(active):
            for s in slots:
                if s in self.places:
                    common[i, self.places[s]] += 1
        own = np.square(rows).sum(axis=1)
        rough = self.squares + self.size - 2 * (rows @ self.numbers.T) - 2.0 * common
        if len(self.labels) > k:
            # The k-th smallest of some distances bounds that of all; the least ones of many groups bound it well.
            groups = max(GROUPS, k)
            each = len(self.labels) // groups
            some = rough[:, : groups * each].reshape(len(rows), groups, each).min(axis=2) if each > 1 else rough
            slack = 1e-10 * (1 + own + self.squares.max())
            possible = ~(rough > (np.partition(some, k - 1, axis=1)[:, k - 1] + slack)[:, None])
        else:
            possible = np.ones(rough.shape, bool)
        out = []
        for x, slots, shared, ok in zip(rows, active, common, possible):
            at = np.flatnonzero(ok)
            far = np.square(self.numbers[at] - x).sum(axis=1) + self.size[at] + len(slots) - 2.0 * shared[at]
            near = np.flatnonzero(far <= np.partition(far, k - 1)[k - 1]) if len(far) > k else np.arange(len(far))
            out.append(self.labels[at[near[np.argsort(far[near], kind="stable")[:k]]]].mean())
        return out


class NeighbourModel(Model, DefaultParamsReadable, DefaultParamsWritable):
    """Adds ``probability``: the share of each label among the ``k`` fitted rows nearest to a row.

    Reads ``numeric`` (scaled numbers) and ``active_slots`` (one-hot places),
    whose Euclidean distance is that of the whole feature vectors. Ties go to
    the smaller transaction id.
    """

    k = Param(Params._dummy(), "k", "number of neighbours", typeConverter=TypeConverters.toInt)
    rows = Param(Params._dummy(), "rows", "fitted rows as JSON: numbers, slots and labels in order of their ids", typeConverter=TypeConverters.toString)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        k, packed = self.getOrDefault(self.k), dataset.sparkSession.sparkContext.broadcast(self.getOrDefault(self.rows))

        @F.pandas_udf("double")
        def share(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
            fitted = _Fitted(packed.value)
            for rows, active in batches:
                out: list[float] = []
                for at in range(0, len(rows), STEP):
                    out += fitted.shares(np.stack(rows.iloc[at : at + STEP].to_numpy()).astype(float), list(active.iloc[at : at + STEP]), k)
                yield pd.Series(out, dtype=float)

        found = dataset.withColumn("_share", share("numeric", "active_slots"))
        return found.withColumn("probability", array_to_vector(F.array(1 - F.col("_share"), "_share"))).drop("_share")


class NeighbourClassifier(Estimator):
    """Keeps the rows it is fitted on: ``transaction_id, numeric, active_slots, label``. Their number must be bounded and not zero."""

    def __init__(self, k: int = 5):
        super().__init__()
        self.neighbours = k

    def _fit(self, dataset: DataFrame) -> NeighbourModel:
        rows = dataset.select("transaction_id", "numeric", "active_slots", "label").collect()
        rows.sort(key=lambda r: r.transaction_id)
        packed = {"numbers": [list(r.numeric) for r in rows], "slots": [list(r.active_slots) for r in rows], "labels": [r.label for r in rows]}
        model = NeighbourModel()
        model._set(k=self.neighbours, rows=json.dumps(packed))
        return model
