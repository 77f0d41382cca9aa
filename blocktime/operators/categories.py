"""Dictionary encoding for categorical columns.

A dictionary is a DataFrame rather than a list on the driver, so it supports any cardinality.
It is applied with a broadcast join when small, and with a salted shuffle join otherwise.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate
from operator import and_
from typing import Self

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    desc,
    expr,
    lit,
    when,
)

from blocktime.operators.joins import LookupTable, total_bytes
from blocktime.operators.ordering import add_row_numbers_by_group

NAMES = ("airline", "origin", "dest")
NAMES_AND_ROUTE = (*NAMES, "route")

_ENTRY_COLUMNS = ("category", "category_idx")


def unpivot_features(
    df: DataFrame, features: Sequence[str], *id_cols: Column
) -> DataFrame:
    """Unpivot feature columns into one (``feature``, ``category``) row per non-null value."""
    unpivoted_df = df.unpivot(list(id_cols), list(features), "feature", "category")
    return unpivoted_df.filter(col("category").isNotNull())


def _value_by_feature(values: Mapping[str, int]) -> Column:
    when_clauses = " ".join(
        f"WHEN '{feature}' THEN {value}" for feature, value in values.items()
    )
    return expr(f"CASE feature {when_clauses} END")


@dataclass(frozen=True)
class CategoryDictionary:
    """Category-to-index mappings for several columns.

    ``levels`` has the columns feature, category, total_flights and category_idx.
    """

    levels: DataFrame
    sizes: Mapping[str, int]
    bytes_per_feature: Mapping[str, int]

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        features: Sequence[str] = NAMES,
        by_frequency: bool = True,
        flights_per_row: str = "1",
    ) -> Self:
        """Assign zero-based indexes to the non-null values of every feature in a single scan.

        Values are ordered by descending frequency if ``by_frequency`` is set, then by code point.
        """
        counts_df = (
            unpivot_features(df, features, expr(flights_per_row).alias("_flights"))
            .groupBy("feature", "category")
            .agg(F.sum("_flights").alias("total_flights"))
        )
        order_by = [*([desc("total_flights")] if by_frequency else []), "category"]
        entry_bytes = total_bytes(counts_df.drop("feature")).alias("bytes")
        levels_df, size_stats = add_row_numbers_by_group(
            counts_df, ["feature"], order_by, "category_idx", entry_bytes
        )
        zero_based_df = levels_df.withColumn(
            "category_idx", expr("int(category_idx - 1)")
        )
        return cls._measured(zero_based_df, features, size_stats)

    @classmethod
    def from_levels(cls, levels_df: DataFrame, features: Sequence[str]) -> Self:
        """Build a dictionary from stored levels, computing each feature's size statistics."""
        entry_bytes = total_bytes(levels_df.select(*_ENTRY_COLUMNS)).alias("bytes")
        size_stats_df = levels_df.groupBy("feature").agg(
            count("*").alias("size"), entry_bytes
        )
        return cls._measured(levels_df, features, size_stats_df.collect())

    @classmethod
    def _measured(
        cls, levels_df: DataFrame, features: Sequence[str], size_stats: Sequence[Row]
    ) -> Self:
        cardinalities = dict.fromkeys(features, 0)
        byte_sizes = dict.fromkeys(features, 0)
        for row in size_stats:
            cardinalities[row.feature] += row.size
            byte_sizes[row.feature] += row.bytes
        return cls(levels_df, cardinalities, byte_sizes)

    def lookup(self, feature: str) -> LookupTable:
        """Return a lookup table that maps a feature's values to ``<feature>_idx``."""
        entries_df = self.levels.filter(f"feature = '{feature}'").select(
            *_ENTRY_COLUMNS
        )
        lookup_df = entries_df.toDF(feature, f"{feature}_idx")
        return LookupTable(lookup_df, [feature], self.bytes_per_feature[feature])

    def index(self, df: DataFrame) -> DataFrame:
        """Add ``<feature>_idx`` for each feature; it is null for a missing or unknown value."""
        for feature in self.sizes:
            df = self.lookup(feature).attach(df)
        return df

    def all_known(self) -> Column:
        """Return a predicate that is true when ``index`` matched all of a row's feature values."""
        return expr(
            " AND ".join(f"{feature}_idx IS NOT NULL" for feature in self.sizes)
        )

    def block_starts(self, drop_last: bool) -> dict[str, int]:
        """Return each feature's start offset in the concatenated one-hot vector."""
        widths = [max(size - drop_last, 0) for size in self.sizes.values()]
        return dict(zip(self.sizes, accumulate(widths, initial=0)))

    def positions(self, drop_last: bool) -> DataFrame:
        """Return each level's ``position`` in the one-hot vector, null for a dropped last level."""
        index = col("category_idx")
        position = when(
            index < _value_by_feature(self.sizes) - int(drop_last),
            index + _value_by_feature(self.block_starts(drop_last)),
        )
        return self.levels.select(position.alias("position"), "feature", "category")


def mask_after_first_null(df: DataFrame, features: Sequence[str] = NAMES) -> DataFrame:
    """Null out all features after a row's first null one, as if later steps had skipped the row."""
    cumulative_not_null = accumulate(
        [col(feature).isNotNull() for feature in features], and_
    )
    return df.withColumns(
        {
            feature: when(condition, col(feature))
            for feature, condition in zip(features, cumulative_not_null)
        }
    )


def one_hot_encode(df: DataFrame, dictionary: CategoryDictionary) -> DataFrame:
    """Add the one-hot size (``indicator_count``) and active indexes (``slots``), dropping no level."""
    offsets = dictionary.block_starts(drop_last=False)
    slots = array(
        *[col(f"{feature}_idx") + offset for feature, offset in offsets.items()]
    )
    return dictionary.index(df).withColumns(
        {
            "indicator_count": lit(sum(dictionary.sizes.values())),
            "slots": array_compact(slots),
        }
    )


def find_unseen_values(
    timetable_df: DataFrame, history_df: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Return timetable categories absent from historical flights, with their count and first date."""
    scheduled_df = (
        unpivot_features(timetable_df, features, col("fl_date"))
        .groupBy("feature", "category")
        .agg(
            count("*").alias("scheduled_flights"), F.min("fl_date").alias("first_date")
        )
    )
    known_df = unpivot_features(history_df, features).distinct()
    return scheduled_df.join(known_df, ["feature", "category"], "left_anti")
