"""Encode flights as feature vectors."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from enum import StrEnum

from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit

from blocktime.functions.vectors import as_categorical
from blocktime.operators.categories import (
    NAMES,
    NAMES_AND_ROUTE,
    CategoryDictionary,
    mask_after_first_null,
)
from blocktime.session import materialize

# The size of a sparse vector with one entry.
ONE_HOT_BYTES = 96

# Spark ML rejects infinite features, which the lenient cleaning profiles allow. They are replaced
# with this value, preserving the sign, and the modelling jobs report how many flights are affected.
INFINITY_SENTINEL = 1e15


class Encoding(StrEnum):
    """How a categorical column is encoded in the feature vector."""

    # One slot holding the category index, marked as categorical.
    INDEX = "index"
    # One slot per level, with the last level dropped.
    ONE_HOT = "one_hot"


def one_hot_encode(indexed: DataFrame, cardinalities: Mapping[str, int]) -> DataFrame:
    """Add ``<feature>_vec`` for each non-null ``<feature>_idx``, dropping the last level."""
    non_constant = [
        name for name, num_levels in cardinalities.items() if num_levels > 1
    ]
    for name in cardinalities.keys() - non_constant:
        indexed = indexed.withColumn(
            f"{name}_vec", array_to_vector(expr("array_repeat(0D, 0)"))
        )
    if not non_constant:
        return indexed
    with_metadata = indexed.select(
        "*",
        *[
            as_categorical(col(f"{name}_idx"), f"_{name}", cardinalities[name])
            for name in non_constant
        ],
    )
    input_cols = [f"_{name}" for name in non_constant]
    encoder = OneHotEncoder(
        inputCols=input_cols, outputCols=[f"{name}_vec" for name in non_constant]
    )
    return encoder.fit(with_metadata).transform(with_metadata).drop(*input_cols)


def encode_categories(flights: DataFrame) -> tuple[DataFrame, CategoryDictionary]:
    """Fit and add an index and a one-hot vector for airline, origin and destination.

    Each vector is built once per level and joined to the flights along with its index. A flight
    with a null category is dropped, and does not count towards the levels of subsequent columns.
    """
    dictionary = CategoryDictionary.fit(mask_after_first_null(flights, NAMES), NAMES)
    encoded = flights.dropna(subset=list(NAMES))
    for name, num_levels in dictionary.sizes.items():
        index_lookup = dictionary.lookup(name)
        vector_lookup = replace(
            index_lookup,
            entries=one_hot_encode(index_lookup.entries, {name: num_levels}),
            size_in_bytes=index_lookup.size_in_bytes + num_levels * ONE_HOT_BYTES,
        )
        encoded = vector_lookup.attach(encoded)
    encoded_cols = [f"{name}_{suffix}" for suffix in ("idx", "vec") for name in NAMES]
    return encoded.select(*flights.columns, *encoded_cols), dictionary


def _replace_infinity(col_name: str) -> Column:
    sentinel = f"signum({col_name}) * {INFINITY_SENTINEL}"
    return expr(f"IF(abs({col_name}) = double('inf'), {sentinel}, {col_name})")


@dataclass(frozen=True)
class FeatureSet:
    """Feature vector layout: a block for each of the ``categories``, then the ``numbers``."""

    categories: Sequence[str]
    numbers: Sequence[str]
    encoding: Encoding = Encoding.ONE_HOT
    scaled: bool = False

    @property
    def columns(self) -> list[str]:
        return [*self.categories, *self.numbers]

    def has_infinite_number(self) -> Column:
        """Flag rows with an infinite numeric feature, which models get as ``INFINITY_SENTINEL``."""
        return expr(
            " OR ".join(f"abs({name}) <=> double('inf')" for name in self.numbers)
        )

    def fit(self, df: DataFrame, flights_per_row: str = "1") -> "FeatureEncoder":
        """Fit the category levels and, if scaling, the numeric min/max values in one scan."""
        min_max = {}
        if self.scaled:
            group_stats = df.groupBy(*self.categories).agg(
                expr(f"sum({flights_per_row}) AS flights"),
                *[
                    expr(f"array(min({name}), max({name})) AS {name}")
                    for name in self.numbers
                ],
            )
            df = materialize(group_stats)
            flights_per_row = "flights"
            min_max_exprs = [
                f"array(min({name}[0]), max({name}[1])) AS {name}"
                for name in self.numbers
            ]
            min_max = df.selectExpr(*min_max_exprs).first().asDict()
        dictionary = CategoryDictionary.fit(
            df, self.categories, flights_per_row=flights_per_row
        )
        return FeatureEncoder(self, dictionary, min_max)


@dataclass(frozen=True)
class FeatureEncoder:
    """A fitted feature set that can encode both training and unseen data."""

    feature_set: FeatureSet
    dictionary: CategoryDictionary
    extremes: Mapping[str, Sequence[float]]

    @property
    def max_levels(self) -> int:
        return max(self.dictionary.sizes.values())

    @property
    def vector_size(self) -> int:
        block_widths = map(self._block_width, self.dictionary.sizes.values())
        return sum(block_widths) + len(self.feature_set.numbers)

    def transform(self, df: DataFrame) -> DataFrame:
        """Add the Spark ML ``features`` vector and an ``is_known`` flag.

        No rows are dropped, so results need not be joined back. If ``is_known`` is false, the row
        has a category not seen during fitting and its vector is only a placeholder.
        """
        index_cols = [
            as_categorical(
                expr(f"zeroifnull({name}_idx)"), f"{name}_idx", max(num_levels, 1)
            )
            for name, num_levels in self.dictionary.sizes.items()
        ]
        numeric_cols = [f"{name}_value" for name in self.feature_set.numbers]
        indexed = self._with_indexes_and_values(df).select(
            *df.columns,
            self.dictionary.all_known().alias("is_known"),
            *index_cols,
            *[_replace_infinity(name).alias(name) for name in numeric_cols],
        )
        encoded, categorical_cols = self._with_blocks(indexed)
        assembler = VectorAssembler(
            inputCols=[*categorical_cols, *numeric_cols],
            outputCol="features",
            handleInvalid="keep",
        )
        return assembler.transform(encoded).select(*df.columns, "is_known", "features")

    def one_hot_entries(self, df: DataFrame) -> DataFrame:
        """Add the one-hot vector in sparse form: ``vector_size``, ``slots`` and ``slot_values``.

        The non-zero entries are computed directly from the category indexes, which is much cheaper
        than assembling a Spark ML vector. An unseen category sets no slot.
        """
        if self.feature_set.encoding != Encoding.ONE_HOT:
            raise ValueError(
                f"The encoding is {self.feature_set.encoding}, not one_hot."
            )
        cardinalities = self.dictionary.sizes
        numeric_cols = self.feature_set.numbers
        entries = {
            f"{offset} + {name}_idx": f"IF({name}_idx < {cardinalities[name] - 1}, 1D, 0D)"
            for name, offset in self.dictionary.block_starts(drop_last=True).items()
        }
        for slot, name in enumerate(
            numeric_cols, start=self.vector_size - len(numeric_cols)
        ):
            entries[slot] = f"{name}_value"
        slots = ", ".join(
            f"IF({value} = 0, -1, {slot})" for slot, value in entries.items()
        )
        return self._with_indexes_and_values(df).selectExpr(
            *df.columns,
            f"{self.vector_size} AS vector_size",
            f"array_remove(array({slots}), -1) AS slots",
            f"array_remove(array({', '.join(entries.values())}), 0D) AS slot_values",
        )

    def _with_indexes_and_values(self, df: DataFrame) -> DataFrame:
        value_cols = {
            f"{name}_value": self._number(name) for name in self.feature_set.numbers
        }
        return self.dictionary.index(df).withColumns(value_cols)

    def _number(self, name: str) -> Column:
        """Cast a numeric feature to double and apply min-max scaling if enabled.

        One-hot indicators already span 0 to 1, so scaling only numerics keeps the vector sparse.
        """
        value = expr(f"double({name})")
        if not self.feature_set.scaled:
            return value
        min_value, max_value = self.extremes[name]
        return (
            lit(0.5)
            if min_value == max_value
            else (value - min_value) / (max_value - min_value)
        )

    def _block_width(self, num_levels: int) -> int:
        return (
            1 if self.feature_set.encoding == Encoding.INDEX else max(num_levels - 1, 0)
        )

    def _with_blocks(self, indexed: DataFrame) -> tuple[DataFrame, list[str]]:
        if self.feature_set.encoding == Encoding.INDEX:
            return indexed, [f"{name}_idx" for name in self.dictionary.sizes]
        cardinalities = {
            name: num_levels
            for name, num_levels in self.dictionary.sizes.items()
            if num_levels > 1
        }
        return one_hot_encode(indexed, cardinalities), [
            f"{name}_vec" for name in cardinalities
        ]


TREE_FEATURES = FeatureSet(
    NAMES, ("dep_hour", "distance", "crs_elapsed_time"), Encoding.INDEX
)
ONE_HOT = FeatureSet(NAMES, ("dep_hour", "crs_elapsed_time", "distance"))
ONE_HOT_WITH_TIME_BIN = FeatureSet(NAMES, (*ONE_HOT.numbers, "time_bin"))
SEASONAL_FEATURES = FeatureSet(
    NAMES_AND_ROUTE,
    ("time_bin", "crs_elapsed_time", "distance", "month_num", "day_of_week"),
)
SCALED_FEATURES = FeatureSet(NAMES_AND_ROUTE, TREE_FEATURES.numbers, scaled=True)
