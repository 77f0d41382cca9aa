"""Measure and correct the class imbalance between on-time and delayed flights."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, when

from blocktime.functions.draws import SEED, uniform

DELAYED_CAP = 100_000


def class_balance(labelled_df: DataFrame, flights_per_row: str = "1") -> DataFrame:
    """Return one row with the class counts, their ratio and dampened class weights sqrt(n / 2k)."""
    return labelled_df.selectExpr(
        f"coalesce(sum({flights_per_row}), 0) AS total_flights",
        f"coalesce(sum({flights_per_row} * (1 - is_delayed)), 0) AS on_time_flights",
        f"coalesce(sum({flights_per_row} * is_delayed), 0) AS delayed_flights",
    ).selectExpr(
        "*",
        "try_divide(on_time_flights, delayed_flights) AS imbalance_ratio",
        "on_time_flights DIV nullif(delayed_flights, 0) AS whole_ratio",
        "sqrt(try_divide(total_flights, 2 * on_time_flights)) AS on_time_weight",
        "sqrt(try_divide(total_flights, 2 * delayed_flights)) AS delayed_weight",
    )


def by_class(on_time: float | None, delayed: float | None) -> Column:
    """Return a column that selects ``on_time`` or ``delayed`` according to the row's label."""
    return when(col("is_delayed") == 1, delayed).otherwise(on_time).cast("double")


class ClassCounts(NamedTuple):
    """The number of flights in each class."""

    on_time: int
    delayed: int

    @classmethod
    def of(cls, labelled_df: DataFrame, flights_per_row: str = "1") -> Self:
        balance = class_balance(labelled_df, flights_per_row).first()
        return cls(balance.on_time_flights, balance.delayed_flights)


@dataclass(frozen=True)
class Undersampling:
    """Sample up to ``cap`` delayed flights and ``on_time_ratio`` on-time flights per delayed one."""

    on_time_ratio: int = 1
    cap: int | None = None
    seed: int = SEED

    def targets(self, counts: ClassCounts) -> ClassCounts:
        """Return the expected class counts after undersampling."""
        delayed_target = (
            counts.delayed if self.cap is None else min(counts.delayed, self.cap)
        )
        return ClassCounts(
            min(counts.on_time, self.on_time_ratio * delayed_target), delayed_target
        )

    def keeps(self, counts: ClassCounts) -> Column:
        """Return the sampling predicate for a table with the given class counts."""
        fractions = [
            target / max(count, 1)
            for target, count in zip(self.targets(counts), counts)
        ]
        return uniform("balance", seed=self.seed) < by_class(*fractions)


ONE_TO_ONE = Undersampling()
CAPPED_ONE_TO_ONE = Undersampling(1, DELAYED_CAP)
CAPPED_ONE_TO_TWO = Undersampling(2, DELAYED_CAP)


def undersample_each(
    labelled_df: DataFrame, strategies: Sequence[Undersampling], counts: ClassCounts
) -> DataFrame:
    """Apply several undersampling strategies in one scan, tagging rows with ``on_time_ratio``."""
    ratios = array(
        *[
            when(strategy.keeps(counts), strategy.on_time_ratio)
            for strategy in strategies
        ]
    )
    return labelled_df.select(explode(ratios).alias("on_time_ratio"), "*").dropna(
        subset=["on_time_ratio"]
    )
