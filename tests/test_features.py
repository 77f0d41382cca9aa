import numpy as np
import pytest
from pyspark.ml import Pipeline
from pyspark.ml.feature import (
    MinMaxScaler,
    OneHotEncoder,
    StringIndexer,
    VectorAssembler,
)
from pyspark.ml.linalg import SparseVector

from blocktime.operators import features
from blocktime.operators.categories import NAMES, CategoryDictionary
from blocktime.operators.cleaning import LENIENT, STRICT
from blocktime.plans import encoding
from blocktime.sources.datasets import read_flights, read_timetable
from tests.helpers import (
    assert_matches_sql,
    make_flights_df,
    make_flight_rows,
    write_table,
)


def test_vectors_and_sparse_entries_match_spark_ml_pipeline(spark, awkward_source):
    clean_df = STRICT.clean(read_flights(spark, awkward_source))
    feature_set = features.SCALED_FEATURES
    index_cols, one_hot_cols = (
        [f"{name}_{suffix}" for name in feature_set.categories] for suffix in "ib"
    )
    stages = [
        StringIndexer(inputCols=feature_set.categories, outputCols=index_cols),
        OneHotEncoder(inputCols=index_cols, outputCols=one_hot_cols),
        VectorAssembler(
            inputCols=[*one_hot_cols, *feature_set.numbers], outputCol="unscaled"
        ),
        MinMaxScaler(inputCol="unscaled", outputCol="wanted"),
    ]
    encoder = feature_set.fit(clean_df)
    encoded_df = encoder.one_hot_entries(encoder.transform(clean_df))
    for row in Pipeline(stages=stages).fit(clean_df).transform(encoded_df).collect():
        sparse_vector = SparseVector(row.vector_size, row.slots, row.slot_values)
        assert np.allclose(row.features.toArray(), row.wanted.toArray())
        assert np.allclose(sparse_vector.toArray(), row.wanted.toArray())


def test_single_level_categories_are_dropped_and_constants_scale_to_half(spark):
    clean_df = STRICT.clean(make_flights_df(spark, [{}, {"distance": 2000.0}]))
    rows = (
        features.SCALED_FEATURES.fit(clean_df)
        .transform(clean_df)
        .orderBy("flight_id")
        .collect()
    )
    assert [list(row.features) for row in rows] == [[0.5, 1, 0.5], [0.5, 0, 0.5]]


def test_unseen_and_null_categories_are_flagged(spark):
    encoder = features.TREE_FEATURES.fit(STRICT.clean(make_flights_df(spark, [{}])))
    new_flights_df = make_flights_df(spark, [{}, {"origin": "BBB"}, {"airline": None}])
    encoded_df = encoder.transform(new_flights_df.selectExpr("*", "12 AS dep_hour"))
    assert dict(encoded_df.select("flight_id", "is_known").collect()) == {
        0: True,
        1: False,
        2: False,
    }


def test_infinite_values_are_encoded_as_finite_features(spark):
    clean_df = LENIENT.clean(make_flights_df(spark, [{"distance": np.inf}]))
    row = features.TREE_FEATURES.fit(clean_df).transform(clean_df).first()
    assert row.distance == np.inf and np.isfinite(row.features.toArray()).all()


def test_high_cardinality_one_hot_encoding_drops_only_last_level(spark):
    clean_df = STRICT.clean(
        make_flights_df(spark, [{"origin": f"O{n}"} for n in range(600)])
    )
    encoder = features.ONE_HOT.fit(clean_df)
    vectors = np.array(
        [row.features.toArray() for row in encoder.transform(clean_df).collect()]
    )
    assert vectors.shape[1] == encoder.vector_size == 599 + 3
    assert list(vectors[:, :599].sum(axis=0)) == [1] * 599


def test_tree_vector_metadata_marks_categorical_features_as_nominal(
    spark, small_source
):
    field = encoding.tree_feature_vectors(spark, small_source).schema["features"]
    assert [attr["idx"] for attr in field.metadata["ml_attr"]["attrs"]["nominal"]] == [
        0,
        1,
        2,
    ]


def test_saved_category_levels_encode_new_rows(spark, small_source, out):
    encoding.encode_clean_flights(spark, small_source, out.folder)
    dictionary = CategoryDictionary.from_levels(out.read("category_levels"), NAMES)
    known_df = dictionary.index(read_timetable(spark, small_source)).filter(
        dictionary.all_known()
    )
    indexed_df = known_df.select("schedule_id", "airline_idx", "origin_idx", "dest_idx")
    assert_matches_sql(indexed_df, "encode_upcoming_flights", small_source)


def test_skipped_timetable_rows_are_reported(spark, small_source, out):
    encoded_count = encoding.encode_upcoming_flights(
        spark, small_source, out.folder
    ).count()
    assert (
        out.figures()["skipped_rows"]
        == read_timetable(spark, small_source).count() - encoded_count
        > 0
    )


def test_indicators_are_listed_by_position(spark, tmp_path, out):
    write_table(
        tmp_path, "flights", make_flight_rows([{"origin": "ZZZ"}, {"dest": None}])
    )
    encoding.dummy_columns(spark, str(tmp_path), out.folder)
    assert sorted(out.read("indicators").collect()) == [
        (0, "airline", "Alder Air"),
        (1, "origin", "AAA"),
        (2, "origin", "ZZZ"),
        (3, "dest", "BBB"),
    ]


def test_sparse_entries_require_one_hot_encoding(spark):
    clean_df = STRICT.clean(make_flights_df(spark, [{}]))
    with pytest.raises(ValueError, match="not one_hot"):
        features.TREE_FEATURES.fit(clean_df).one_hot_entries(clean_df)
