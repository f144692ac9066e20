"""Parameter handling and persistence shared by all stages."""

from typing import Self

from pyspark.ml import Model
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import (
    DefaultParamsReadable,
    DefaultParamsReader,
    DefaultParamsWritable,
    DefaultParamsWriter,
    MLReader,
    MLWriter,
)
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, when


def make_param(name: str, doc: str, type_converter: object = None) -> Param:
    return Param(Params._dummy(), name, doc, type_converter)


def as_array(df: DataFrame, name: str) -> Column:
    """A column of vectors of either kind, as ``array<double>``."""
    if isinstance(df.schema[name].dataType, VectorUDT):
        return when(isnotnull(name), vector_to_array(col(name)))
    return col(name).cast("array<double>")


class BaseStage(Params, DefaultParamsReadable, DefaultParamsWritable):
    """Base stage that accepts params as keyword arguments. Omitted params fall back to ``defaults``."""

    defaults: dict[str, object] = {}

    def __init__(self, **kwargs: object):
        super().__init__()
        self._setDefault(**self.defaults)
        self._set(**kwargs)

    def setParams(self, **kwargs: object) -> Self:
        return self._set(**kwargs)

    def __getitem__(self, name: str) -> object:
        return self.getOrDefault(name)


class VectorOutputMixin(BaseStage):
    asVector = make_param(
        "asVector",
        "give a Vector for Spark's learners, not an array",
        TypeConverters.toBoolean,
    )

    def _output(self, array_col: Column) -> Column:
        return (
            when(isnotnull(array_col), array_to_vector(array_col))
            if self["asVector"]
            else array_col
        )


class FittedStage(BaseStage, Model):
    """A model whose ``state`` is saved alongside its params. Once loaded, it does not depend on the saved files."""

    def __init__(self, state: object = None, **kwargs: object):
        super().__init__(**kwargs)
        self.state = state

    def save_state(self, spark: SparkSession, path: str) -> None:
        raise NotImplementedError

    def load_state(self, spark: SparkSession, path: str) -> object:
        raise NotImplementedError

    def write(self) -> MLWriter:
        return _StateWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _StateReader(cls)


class _StateWriter(DefaultParamsWriter):
    def saveImpl(self, path: str) -> None:
        # Write the params last: loading requires them, so a partially saved stage can never be loaded.
        self.instance.save_state(self.sparkSession, path)
        super().saveImpl(path)


class _StateReader(DefaultParamsReader):
    def load(self, path: str) -> FittedStage:
        stage = super().load(path)
        stage.state = stage.load_state(self.sparkSession, path)
        return stage
