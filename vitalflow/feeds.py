"""Feed specifications.

The four feeds differ only in column names and in which statistics their
daily summary keeps, so each one is described as data and every operator is
written once against a :class:`FeedSpec`.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T


@dataclass(frozen=True)
class Stat:
    """One output column of a daily summary: ``output = func(measure)``."""

    output: str
    func: str  # "avg", "max" or "min"
    measure: str


@dataclass(frozen=True)
class FeedSpec:
    """Everything that distinguishes one reading feed from another."""

    name: str
    time_col: str
    measures: tuple[str, ...]
    stats: tuple[Stat, ...]
    table: str
    feed_table: str

    @property
    def schema(self) -> T.StructType:
        """Fixed wire schema: id, time, then the measures (all nullable)."""
        fields = [T.StructField("id", T.StringType()), T.StructField(self.time_col, T.LongType())]
        fields += [T.StructField(m, T.DoubleType()) for m in self.measures]
        return T.StructType(fields)

    @property
    def columns(self) -> list[str]:
        return ["id", self.time_col, *self.measures]

    @property
    def stat_columns(self) -> list[str]:
        return [s.output for s in self.stats]

    @property
    def summary_schema(self) -> T.StructType:
        """Schema of the stored daily summary table."""
        fields = [
            T.StructField("id", T.StringType()),
            T.StructField("day", T.TimestampType()),
            T.StructField("daytime", T.StringType()),
        ]
        fields += [T.StructField(c, T.DoubleType()) for c in self.stat_columns]
        return T.StructType(fields)

    @property
    def main_measure(self) -> str:
        return self.measures[0]

    @property
    def low_measure(self) -> str | None:
        return self.measures[1] if len(self.measures) > 1 else None


TEMPERATURE = FeedSpec(
    name="temperature",
    time_col="upTime",
    measures=("value",),
    stats=(
        Stat("avg_temp_day", "avg", "value"),
        Stat("max_temp", "max", "value"),
        Stat("min_temp", "min", "value"),
    ),
    table="temp_avg_day",
    feed_table="temperature_feed",
)

HEART_RATE = FeedSpec(
    name="heart_rate",
    time_col="time",
    measures=("current_heart_rate",),
    stats=(
        Stat("heart_rate_avg", "avg", "current_heart_rate"),
        Stat("heart_rate_max", "max", "current_heart_rate"),
        Stat("heart_rate_min", "min", "current_heart_rate"),
    ),
    table="heart_rate_avg",
    feed_table="heart_rate_feed",
)

SPO2 = FeedSpec(
    name="spo2",
    time_col="time",
    measures=("spo2_current",),
    stats=(
        Stat("spo2_avg", "avg", "spo2_current"),
        Stat("spo2_max", "max", "spo2_current"),
        Stat("spo2_min", "min", "spo2_current"),
    ),
    table="spo2_avg",
    feed_table="spo2_feed",
)

# Blood pressure keeps two independent means and no extremes.
BLOOD_PRESSURE = FeedSpec(
    name="blood_pressure",
    time_col="time",
    measures=("high_value", "low_value"),
    stats=(
        Stat("high_avg", "avg", "high_value"),
        Stat("low_avg", "avg", "low_value"),
    ),
    table="blood_pressure_avg",
    feed_table="blood_pressure_feed",
)

FEEDS: dict[str, FeedSpec] = {f.name: f for f in (TEMPERATURE, HEART_RATE, SPO2, BLOOD_PRESSURE)}


def feed(name: str) -> FeedSpec:
    """Look up a feed by name, with a clear error for unknown names."""
    try:
        return FEEDS[name]
    except KeyError:
        raise ValueError(f"unknown feed {name!r}; expected one of {sorted(FEEDS)}") from None
