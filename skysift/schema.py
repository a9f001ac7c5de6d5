"""Column names and table schemas shared by every job."""

from pyspark.sql.types import (
    BinaryType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

DESCRIPTION = "weather_description"
CONDITION = "weather_condition"
PREDICTED = "predicted_weather_condition"

MEASURES = ("temperature", "humidity", "pressure", "wind_direction", "wind_speed")

# The archive has one wide table per series, with a time column and one column per city.
SERIES = (DESCRIPTION, *MEASURES)

# Numeric model inputs, in feature vector order.
FEATURES = (
    "humidity",
    "pressure",
    "temperature",
    "wind_direction",
    "wind_speed",
    "latitude",
    "longitude",
)


def make_fields(data_type: DataType, *names: str) -> list[StructField]:
    """Create a nullable field of the given type for each name."""
    return [StructField(name, data_type) for name in names]


OBSERVATION_SCHEMA = StructType(
    make_fields(TimestampNTZType(), "datetime")
    + make_fields(StringType(), "city", "country")
    + make_fields(DoubleType(), "latitude", "longitude", *MEASURES)
    + make_fields(StringType(), CONDITION)
)
OBSERVATION_COLUMNS = tuple(OBSERVATION_SCHEMA.names)

CITY_SCHEMA = StructType(
    make_fields(StringType(), "city", "country", "latitude", "longitude")
)

REPORT_TEXT_COLUMNS = ("datetime", "city", *MEASURES, DESCRIPTION)
REPORT_SCHEMA = StructType(
    make_fields(LongType(), "report_id")
    + make_fields(TimestampNTZType(), "received_at")
    + make_fields(StringType(), *REPORT_TEXT_COLUMNS)
)
CLEAN_REPORT_SCHEMA = StructType(
    [REPORT_SCHEMA["report_id"], REPORT_SCHEMA["received_at"], *OBSERVATION_SCHEMA]
)

PREDICTION_SCHEMA = StructType(
    make_fields(StringType(), "model")
    + make_fields(IntegerType(), "fold")
    + make_fields(TimestampNTZType(), "datetime")
    + make_fields(StringType(), "city", CONDITION, PREDICTED)
)

FILE_SCHEMA = StructType(
    make_fields(LongType(), "file_id")
    + make_fields(StringType(), "folder", "file_name")
    + make_fields(BinaryType(), "file_bytes")
)

MODEL_FILE_SCHEMA = StructType(
    make_fields(LongType(), "file_id")
    + make_fields(StringType(), "model", "path")
    + make_fields(BinaryType(), "file_bytes")
)
