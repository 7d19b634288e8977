"""An incident history and the profile tables derived from it, built on demand.

The clean incident table is the shared ancestor of every profile, so it is
computed once and written as Parquet under the shared checkpoint folder; each
profile table is small and is materialised the same way when first used.  Scoring jobs
then join requests against these materialised tables instead of re-running
the incident scan for each of them.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from roadpulse.operators import clean as clean_ops
from roadpulse.operators import profiles as prof
from roadpulse.operators import spatial
from roadpulse.operators.models import feature_rows
from roadpulse.operators.sampling import stratified_feed
from roadpulse.operators.scoring import (
    LinearModels,
    PlanningBundle,
    cause_plan_table,
    corridor_plan_table,
    load_models,
)
from roadpulse.session import materialize
from roadpulse.sources.store import latest_versions
from roadpulse.sources.tables import read_table


def keep(df: DataFrame) -> DataFrame:
    """Materialise a derived table in the shared checkpoint folder."""
    return materialize(df, "history")


class IncidentHistory:
    """Profiles of one incident history (the clean incident table)."""

    def __init__(self, spark: SparkSession, clean: DataFrame, persist: bool = True):
        self.spark = spark
        self._persist = persist
        self.clean = keep(clean) if persist else clean

    @classmethod
    def from_store(cls, spark: SparkSession, store: DataFrame) -> IncidentHistory:
        return cls(spark, clean_ops.clean_incidents(store))

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str) -> IncidentHistory:
        """Latest version of every incident in ``folder``/raw_incidents, cleaned."""
        return cls.from_store(spark, latest_versions(read_table(spark, folder, "raw_incidents")))

    def _keep(self, df: DataFrame) -> DataFrame:
        return keep(df) if self._persist else df

    @cached_property
    def cause_labels(self) -> DataFrame:
        return self._keep(clean_ops.cause_labels(self.clean))

    @cached_property
    def hour_shares(self) -> DataFrame:
        return self._keep(prof.cause_hour_shares(self.clean))

    @cached_property
    def weekday_shares(self) -> DataFrame:
        return self._keep(prof.cause_weekday_shares(self.clean))

    @cached_property
    def cause_profile(self) -> DataFrame:
        return self._keep(prof.cause_profile(self.clean, self.hour_shares))

    @cached_property
    def corridor_profile(self) -> DataFrame:
        return self._keep(prof.corridor_profile(self.clean))

    @cached_property
    def pair_counts(self) -> DataFrame:
        return self._keep(prof.corridor_pair_counts(self.clean))

    @cached_property
    def zone_corridors(self) -> DataFrame:
        return prof.zone_corridors(self.corridor_profile)

    @cached_property
    def days(self) -> int | None:
        return prof.observation_days(self.clean)

    @property
    def weeks(self) -> float:
        return prof.weeks_of(self.days)

    @cached_property
    def observation_span(self) -> DataFrame:
        return prof.observation_span(self.clean)

    @cached_property
    def hotspot_rates(self) -> DataFrame:
        return self._keep(prof.hotspot_rates(self.pair_counts, self.weeks, self.cause_profile))

    @cached_property
    def heat_grid(self) -> DataFrame:
        return self._keep(spatial.heat_grid(self.clean))

    @cached_property
    def junction_points(self) -> DataFrame:
        return self._keep(spatial.junction_points(self.clean))

    @cached_property
    def station_points(self) -> DataFrame:
        return self._keep(spatial.station_points(self.clean))

    @cached_property
    def selectable_causes(self) -> DataFrame:
        return prof.selectable_causes(self.cause_profile)

    @cached_property
    def feed(self) -> DataFrame:
        return stratified_feed(self.clean, self.selectable_causes)

    @cached_property
    def features(self) -> DataFrame:
        """Model feature rows (with helper columns), materialised for the fits."""
        return self._keep(feature_rows(self.clean))

    @cached_property
    def cause_plan(self) -> DataFrame:
        """Per-cause facts for scoring; triage needs no other table."""
        return self._keep(cause_plan_table(self.cause_profile, self.hour_shares))

    @cached_property
    def planning(self) -> PlanningBundle:
        return PlanningBundle(
            cause_plan=self.cause_plan,
            corridor_plan=self._keep(
                corridor_plan_table(self.corridor_profile, self.junction_points, self.station_points)
            ),
            cause_profile=self.cause_profile,
            pair_counts=self.pair_counts,
            corridor_profile=self.corridor_profile,
        )

    def profile_tables(self) -> dict[str, DataFrame]:
        """Every table of the profile bundle, by name."""
        return {
            "kpis": prof.headline_kpis(self.clean),
            "cause_profile": self.cause_profile,
            "cause_labels": self.cause_labels,
            "cause_hour_shares": self.hour_shares,
            "cause_weekday_shares": self.weekday_shares,
            "corridor_profile": self.corridor_profile,
            "pair_counts": self.pair_counts,
            "zone_corridors": self.zone_corridors,
            "observation_span": self.observation_span,
            "hotspot_rates": self.hotspot_rates,
            "junction_points": self.junction_points,
            "station_points": self.station_points,
            "heat_grid": self.heat_grid,
            "monthly_trend": prof.monthly_trend(self.clean),
            "hour_histogram": prof.hour_histogram(self.clean),
            "top_corridors": prof.top_corridors(self.clean),
            "top_causes": prof.top_causes(self.clean),
            "selectable_causes": self.selectable_causes,
            "feed": self.feed,
        }


def published_models(spark: SparkSession, folder: str) -> LinearModels:
    """The published linear model pair of ``folder``/model_weights."""
    return load_models(read_table(spark, folder, "model_weights"))
