"""Queries that fit feature encoders on the usable training rows and apply them to a split."""

from dataclasses import replace

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, inline

from skysift.ml.city_encoders import CityEncoders
from skysift.ml.encoder import (
    LABEL,
    RAW_VECTOR,
    Encoder,
    count_labels,
    fit_categories,
    build_one_hot_encoder,
    nonzero_slots,
    with_numbers,
)
from skysift.ml.features import RAW, SCALED
from skysift.ml.learners import FOREST_BINS
from skysift.operators.frames import create_literal_df
from skysift.operators.profiles import approx_bin_edges
from skysift.plans import sql_terms as sql
from skysift.schema import CONDITION, FEATURES
from skysift.sources.storage import new_shared_path
from skysift.sources.tables import read_table

LOCATION_COLUMNS = ("city", "country")

_TRAINING = sql.usable("training_set")
_TESTING = sql.usable("testing_set")
_FEATURE_LIST = f"[{sql.expand_template('@', FEATURES)}]"


def read_splits(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the training and test sets."""
    return read_table(spark, data_dir, "training_set"), read_table(
        spark, data_dir, "testing_set"
    )


def _encode_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    train_df, test_df = read_splits(spark, data_dir)
    categories = fit_categories(RAW.usable(train_df), LOCATION_COLUMNS)
    indexed_df = with_numbers(test_df, categories)
    return build_one_hot_encoder(categories).fit(indexed_df).transform(indexed_df)


def _one_hot_subquery(rows: str) -> str:
    """Build a subquery that adds ``_index`` and ``_vector`` columns for city and country."""
    cardinality = f"(SELECT count(DISTINCT @) FROM {_TRAINING}) AS @_k"
    index = "coalesce(@_numbers.number, @_k)::INTEGER AS @_index"
    vector = "[(slot = @_index)::DOUBLE FOR slot IN range(@_k + 1)] AS @_vector"
    index_join = f"LEFT JOIN {sql.string_index('@')} AS @_numbers USING (@)"
    return f"""(
        SELECT *, {sql.expand_template(vector, LOCATION_COLUMNS)}
        FROM (SELECT given.*, {sql.expand_template(index, LOCATION_COLUMNS)}
              FROM (SELECT *, {sql.expand_template(cardinality, LOCATION_COLUMNS)} FROM {rows}) AS given
              {sql.expand_template(index_join, LOCATION_COLUMNS, " ")}))"""


def label_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each class's training row count and zero-based label, by descending frequency."""
    counts = count_labels(
        RAW.usable(read_table(spark, data_dir, "training_set")), CONDITION
    )
    labels = [
        {CONDITION: name, "n": counts[name], LABEL: i} for i, name in enumerate(counts)
    ]
    return create_literal_df(
        spark, labels, f"{CONDITION} string, n bigint, {LABEL} int"
    )


LABEL_INDEX_SQL = (
    f"SELECT weather_condition, n, number AS label FROM {sql.string_index(CONDITION)}"
)


def decoded_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each test row's label index and the class name it decodes to."""
    train_df, test_df = read_splits(spark, data_dir)
    encoder = Encoder.fit(train_df, RAW)
    class_name = encoder.class_name(col(LABEL)).alias("class_name")
    return encoder.encode(test_df).select("datetime", "city", LABEL, class_name)


DECODED_LABELS_SQL = f"""
SELECT datetime, city, number AS label, weather_condition AS class_name
FROM {_TESTING} JOIN {sql.string_index(CONDITION)} USING (weather_condition)
"""


def category_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index each test row's city and country; values unseen in training share one extra index."""
    index_cols = (f"{name}_index" for name in LOCATION_COLUMNS)
    return _encode_locations(spark, data_dir).select(
        "datetime", *LOCATION_COLUMNS, *index_cols
    )


CATEGORY_INDEX_SQL = f"""
SELECT datetime, city, country, city_index, country_index FROM {_one_hot_subquery("testing_set")}
"""


def one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode each test row's city and country; the last element marks unseen values."""
    vector_cols = [f"{name}_vector" for name in LOCATION_COLUMNS]
    vectors = (vector_to_array(col(name)).alias(name) for name in vector_cols)
    return _encode_locations(spark, data_dir).select(
        "datetime", *LOCATION_COLUMNS, *vectors
    )


ONE_HOT_SQL = f"""
SELECT datetime, city, country, city_vector, country_vector FROM {_one_hot_subquery("testing_set")}
"""


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble each usable training row's raw vector: one-hot country, then the seven features."""
    train_df = read_table(spark, data_dir, "training_set")
    encoded_df = Encoder.fit(train_df, replace(RAW, categorical=["country"])).encode(
        train_df
    )
    vector = vector_to_array(col(RAW_VECTOR)).alias("features")
    return encoded_df.select("datetime", "city", CONDITION, vector)


ASSEMBLE_FEATURES_SQL = f"""
SELECT datetime, city, weather_condition, country_vector || {_FEATURE_LIST} AS features
FROM {_one_hot_subquery(_TRAINING)}
"""


def standard_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw, centred, scaled and standardized feature values of each usable test row."""
    train_df, test_df = read_splits(spark, data_dir)
    variants = Encoder.fit(train_df, SCALED).scaling_variants()
    return SCALED.usable(test_df).select("datetime", "city", inline(variants))


_UNPIVOT_FEATURES = (
    f"UNPIVOT (value FOR feature IN ({sql.expand_template('@', FEATURES)}))"
)

STANDARD_SCALE_SQL = f"""
SELECT datetime, city, feature, value AS raw_value, value - mean AS centred,
       coalesce(value / scale, 0) AS scaled, coalesce((value - mean) / scale, 0) AS centred_scaled
FROM (SELECT * FROM {_TESTING} {_UNPIVOT_FEATURES})
JOIN (SELECT feature, avg(value) AS mean, nullif({sql.stddev("value")}, 0) AS scale
      FROM {_TRAINING} {_UNPIVOT_FEATURES} GROUP BY feature) USING (feature)
"""


def encode_with_categories(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit and save an encoder including city and country; return non-zero test vector elements."""
    train_df, test_df = read_splits(spark, data_dir)
    encoder = Encoder.fit(train_df, replace(SCALED, categorical=LOCATION_COLUMNS))
    encoder.save(spark, output or new_shared_path(spark, "encoder"))
    nonzero_df = nonzero_slots(encoder.encode(test_df))
    return nonzero_df.select(
        "datetime", "city", LABEL, "slot", "raw_value", "scaled_value"
    )


_VECTOR_ELEMENTS = f"""
    generate_subscripts(city_vector || country_vector || {_FEATURE_LIST}, 1) - 1 AS slot,
    unnest(city_vector || country_vector || {_FEATURE_LIST}) AS value"""

ENCODE_WITH_CATEGORIES_SQL = f"""
SELECT datetime, city, number AS label, slot::INTEGER AS slot, value AS raw_value,
       coalesce(value / scale, 0) AS scaled_value
FROM (SELECT datetime, city, weather_condition, {_VECTOR_ELEMENTS} FROM {_one_hot_subquery(_TESTING)})
JOIN {sql.string_index(CONDITION)} USING (weather_condition)
JOIN (SELECT slot, nullif({sql.stddev("value")}, 0) AS scale
      FROM (SELECT {_VECTOR_ELEMENTS} FROM {_one_hot_subquery(_TRAINING)}) GROUP BY slot) USING (slot)
WHERE value <> 0
"""


def encode_per_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the test labels and scale the test features using an encoder fitted per city."""
    train_df, test_df = read_splits(spark, data_dir)
    encoded_df = CityEncoders.fit(train_df).encode(test_df)
    scaled_cols = (f"scaled_{name}" for name in FEATURES)
    return encoded_df.select("datetime", "city", CONDITION, LABEL, *scaled_cols)


ENCODE_PER_CITY_SQL = f"""
SELECT datetime, city, weather_condition, label, {sql.SCALED_FEATURES}
FROM {_TESTING}
JOIN (SELECT city, {sql.FEATURE_SCALES} FROM {_TRAINING} GROUP BY city) USING (city)
LEFT JOIN (
    SELECT city, weather_condition, (row_number() OVER commonest - 1)::INTEGER AS label
    FROM {_TRAINING} GROUP BY city, weather_condition
    WINDOW commonest AS (PARTITION BY city ORDER BY count(*) DESC, weather_condition)
) USING (city, weather_condition)
"""


def approx_feature_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate equal-frequency bin edges per feature, i.e. random forest split candidates."""
    usable_df = RAW.usable(read_table(spark, data_dir, "training_set"))
    return approx_bin_edges(usable_df, FEATURES, FOREST_BINS)
