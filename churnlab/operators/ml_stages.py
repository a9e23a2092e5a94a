"""Pipeline stages MLlib lacks.

``PopulationScaler`` centres columns and divides by their population
standard deviation (MLlib's ``StandardScaler`` uses the sample one); a
constant column becomes 0.  Its statistics come from one aggregate and are
stored as parameters, so the stage saves and loads with the pipeline.
"""

from __future__ import annotations

from pyspark import keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCols, HasOutputCols
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class _ScalerParams(HasInputCols, HasOutputCols):
    means = Param(Params._dummy(), "means", "column means", TypeConverters.toListFloat)
    stds = Param(Params._dummy(), "stds", "population standard deviations",
                 TypeConverters.toListFloat)


class PopulationScalerModel(Model, _ScalerParams, DefaultParamsReadable, DefaultParamsWritable):
    @keyword_only
    def __init__(self, inputCols=None, outputCols=None, means=None, stds=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _transform(self, df: DataFrame) -> DataFrame:
        out = {}
        for c, o, m, s in zip(self.getInputCols(), self.getOutputCols(),
                              self.getOrDefault(self.means), self.getOrDefault(self.stds)):
            x = F.coalesce(F.col(c).cast("double"), F.lit(m))
            out[o] = (x - F.lit(m)) / F.lit(s) if s > 0 else F.lit(0.0)
        return df.withColumns(out)


class PopulationScaler(Estimator, _ScalerParams, DefaultParamsReadable, DefaultParamsWritable):
    """Fit means and population stds of ``inputCols`` (nulls skipped; a null
    value is scaled as the mean, i.e. 0)."""

    @keyword_only
    def __init__(self, inputCols=None, outputCols=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _fit(self, df: DataFrame) -> PopulationScalerModel:
        cols = self.getInputCols()
        row = df.agg(*[F.avg(F.col(c).cast("double")).alias(f"m{i}") for i, c in enumerate(cols)],
                     *[F.stddev_pop(F.col(c).cast("double")).alias(f"s{i}")
                       for i, c in enumerate(cols)]).first()
        means = [float(row[f"m{i}"] or 0.0) for i in range(len(cols))]
        stds = [float(row[f"s{i}"] or 0.0) for i in range(len(cols))]
        return PopulationScalerModel(inputCols=cols, outputCols=self.getOutputCols(),
                                     means=means, stds=stds)
