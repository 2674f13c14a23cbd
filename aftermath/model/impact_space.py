"""Feature space for comparing incidents: standardised log loss (`x`) and log user count (`y`)."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aftermath.functions.aggregates import stable_mean, stable_variance
from aftermath.operators.profiles import has_impact
from aftermath.schemas import LOSS, USERS


@dataclass(frozen=True)
class AxisScaler:
    """The mean and population standard deviation of ln(1 + amount)."""

    mean: float
    deviation: float

    def standardise(self, column: str) -> Column:
        return (
            (F.log1p(column) - self.mean) / self.deviation
            if self.deviation
            else F.lit(0.0)
        )

    def to_log_scale(self, coordinate: Column) -> Column:
        return coordinate * self.deviation + self.mean


@dataclass(frozen=True)
class ImpactSpace:
    loss: AxisScaler
    users: AxisScaler

    def locate(
        self, df: DataFrame, loss_col: str = LOSS, users_col: str = USERS
    ) -> DataFrame:
        """Add the standardised coordinates `x` and `y`."""
        coordinates = {
            "x": self.loss.standardise(loss_col),
            "y": self.users.standardise(users_col),
        }
        return df.withColumns(coordinates)


def build_impact_points(incidents: DataFrame) -> tuple[DataFrame, ImpactSpace]:
    """Return incidents with a known loss and user count as points, and the space fitted to them."""
    valid_incidents = incidents.filter(has_impact())
    moments = [
        F.zeroifnull(moment)
        for log_amount in (F.log1p(LOSS), F.log1p(USERS))
        for moment in (stable_mean(log_amount), F.sqrt(stable_variance(log_amount)))
    ]
    stats = valid_incidents.agg(*moments).first()
    space = ImpactSpace(AxisScaler(*stats[:2]), AxisScaler(*stats[2:]))
    return space.locate(valid_incidents), space


def squared_distance(x: Column | float, y: Column | float) -> Column:
    """Return the squared Euclidean distance from each row's point to the given point."""
    dx, dy = F.col("x") - x, F.col("y") - y
    return dx * dx + dy * dy
