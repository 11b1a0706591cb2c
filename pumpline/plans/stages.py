"""The chain of intermediate tables of one deployment, built lazily and materialised once.

``NetworkRun`` wires the operators together: raw series, regular series, balances, complete
snapshots, candidate fits, training rows, solutions, winners, predictions and band. The large
intermediates are written as Parquet stage tables under the shared work folder and read back,
which cuts their lineage, lets later steps reuse them without recomputation, and gives the
planner real sizes for its join choices.
"""

from __future__ import annotations

import uuid
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import config
from ..functions.columns import ntz_literal
from ..operators import balance, band, ingest, learning, prediction, quality, regression, timeline, topology, training, watch
from ..session import work_dir
from ..sources.catalog import signal_kinds, signal_methods
from ..sources.tables import Inputs


def stage(df: DataFrame, path: str) -> DataFrame:
    """Write a stage table and return a DataFrame that reads it back."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def in_order(series: DataFrame) -> DataFrame:
    """Rows of a long series table in an order in which they take less space."""
    return series.sortWithinPartitions("network_id", "signal", "ts")


class NetworkRun:
    """All tables derived from one folder of input tables.

    ``series`` and ``raw`` may be given to start from stored stage tables instead of the
    warehouse tables."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        start=config.MODEL_START,
        end=config.MODEL_END,
        load_start=None,
        load_end=None,
        raw: DataFrame | None = None,
        series: DataFrame | None = None,
        stage_dir: str | None = None,
    ):
        self.spark = spark
        self.inputs = Inputs(spark, folder)
        self.start, self.end = start, end
        self.load_start, self.load_end = load_start, load_end
        self.stage_dir = stage_dir or f"{work_dir(spark)}/stages/{uuid.uuid4().hex}"
        if raw is not None:
            self.__dict__["raw"] = raw
        if series is not None:
            self.__dict__["series"] = series

    def _stage(self, df: DataFrame, name: str) -> DataFrame:
        return stage(df, f"{self.stage_dir}/{name}")

    # Inputs ---------------------------------------------------------------------------------
    @cached_property
    def measurements(self) -> DataFrame:
        m = self.inputs.measurements
        if self.load_start is not None:
            m = m.where(F.col("loaded_on") >= F.lit(self.load_start).cast("date"))
        if self.load_end is not None:
            m = m.where(F.col("loaded_on") < F.lit(self.load_end).cast("date"))
        return m

    @cached_property
    def catalog(self) -> DataFrame:
        return self.inputs.tag_catalog

    @cached_property
    def methods(self) -> DataFrame:
        return signal_methods(self.catalog)

    @cached_property
    def kinds(self) -> DataFrame:
        return signal_kinds(self.catalog)

    # Prepare --------------------------------------------------------------------------------
    @cached_property
    def named_readings(self) -> DataFrame:
        return ingest.named_readings(self.measurements, self.inputs.signals, self.catalog)

    @cached_property
    def raw(self) -> DataFrame:
        return self._stage(in_order(ingest.pivot_mean(self.named_readings, self.measurements.count())), "raw_series")

    @cached_property
    def reading_times(self) -> DataFrame:
        """Series and time of all readings with a value, some of them repeated."""
        readings = self.raw if "raw" in self.__dict__ else self.named_readings.where(F.col("value").isNotNull())
        return readings.select("network_id", "signal", "ts")

    @cached_property
    def series(self) -> DataFrame:
        if "raw" in self.__dict__:
            return self._stage(timeline.resampled_series(self.raw, self.methods), "series")
        return self._stage(timeline.resampled_readings(self.named_readings, self.methods, size=self.measurements.count()), "series")

    # Validate -------------------------------------------------------------------------------
    @cached_property
    def balance(self) -> DataFrame:
        return balance.flow_balance(self.series, self.catalog, self.inputs.areas)

    @cached_property
    def codes(self) -> DataFrame:
        """Quality codes with maintenance windows marked."""
        codes = quality.quality_codes(self.series, self.kinds)
        return quality.exclusion_codes(codes, self.catalog, self.inputs.exclusions)

    @cached_property
    def states(self) -> DataFrame:
        """Value, quality code and liveness of every series and bin."""
        return watch.signal_states(self.series, self.codes, watch.live_bins(self.reading_times), 3 * self.series.count())

    # Model ----------------------------------------------------------------------------------
    @cached_property
    def aligned(self) -> DataFrame:
        return balance.align_series(self.series, self.balance)

    @cached_property
    def snapshots(self) -> DataFrame:
        used = topology.model_signals(self.inputs.points, self.inputs.stations, self.inputs.areas)
        return self._stage(balance.complete_snapshots(self.aligned, used, self.start, self.end, self.series.count()), "snapshots")

    @cached_property
    def bins(self) -> DataFrame:
        """Values and codes of every bin, complete or not."""
        used = topology.model_signals(self.inputs.points, self.inputs.stations, self.inputs.areas)
        start, end = ntz_literal(self.start), ntz_literal(self.end)
        return self._stage(learning.network_bins(self.aligned, self.codes, used, start, end, 2 * self.series.count()), "bins")

    @cached_property
    def grid(self) -> DataFrame:
        return topology.model_grid(self.inputs.points, self.inputs.stations, self.inputs.areas)

    @cached_property
    def fit_rows(self) -> DataFrame:
        return training.fit_rows(self.snapshots, self.grid)

    @cached_property
    def training(self) -> DataFrame:
        rows = training.training_sets(self.fit_rows)
        return self._stage(rows.select("network_id", "fit_name", "ts", "feature_names", "features", "target"), "training")

    @cached_property
    def solutions(self) -> DataFrame:
        return self._stage(regression.fit_ols(self.training, self.grid), "solutions")

    @cached_property
    def metrics(self) -> DataFrame:
        return regression.fit_metrics(self.training, self.solutions)

    @cached_property
    def best(self) -> DataFrame:
        return self._stage(regression.best_model(self.metrics, self.grid), "best")

    @cached_property
    def predictions(self) -> DataFrame:
        return self._stage(prediction.predictions(self.snapshots, self.grid, self.best, self.solutions), "predictions")

    @cached_property
    def factors(self) -> DataFrame:
        return band.deviation_factor(self.predictions)

    @cached_property
    def classes(self) -> DataFrame:
        return band.prediction_classes(self.factors)

    @cached_property
    def band_parameters(self) -> DataFrame:
        return band.band_parameters(self.classes)

    @cached_property
    def limits(self) -> DataFrame:
        return band.band_limits(band.band_interpolate(self.predictions, self.band_parameters))

    @cached_property
    def prediction_table(self) -> DataFrame:
        return prediction.prediction_table(self.predictions, self.limits)
