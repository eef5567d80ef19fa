"""Pipeline stages built from plain DataFrame functions.

``FunctionStage`` lets a table-to-table function of this library (for
example a feature operator) sit inside a ``pyspark.ml.Pipeline`` next to
fitted encoders and models. The function is stored by its import path, so a
saved pipeline reloads with the same step.
"""

from __future__ import annotations

import importlib
from collections.abc import Callable

from pyspark import keyword_only
from pyspark.ml import Transformer
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame


def _resolve(path: str) -> Callable[[DataFrame], DataFrame]:
    module, _, name = path.partition(":")
    return getattr(importlib.import_module(module), name)


class FunctionStage(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Applies the function named ``module:function`` to the input DataFrame."""

    function = Param(Params._dummy(), "function", "import path module:function of a DataFrame -> DataFrame function",
                     typeConverter=TypeConverters.toString)

    @keyword_only
    def __init__(self, function: str | None = None):
        super().__init__()
        kwargs = self._input_kwargs
        self._set(**kwargs)

    @classmethod
    def of(cls, fn: Callable[[DataFrame], DataFrame]) -> FunctionStage:
        return cls(function=f"{fn.__module__}:{fn.__name__}")

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return _resolve(self.getOrDefault(self.function))(dataset)
