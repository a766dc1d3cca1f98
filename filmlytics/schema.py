"""Schemas and column lists of the film data model."""

from __future__ import annotations

from pyspark.sql import types as T

# Text fields of a raw film record, in export order (row_id comes first).
RAW_FILM_FIELDS = [
    "series_title", "released_year", "certificate", "runtime", "genre", "user_rating",
    "overview", "meta_score", "director", "star1", "star2", "star3", "star4",
    "no_of_votes", "gross",
]

RAW_FILM_SCHEMA = T.StructType(
    [T.StructField("row_id", T.LongType())]
    + [T.StructField(name, T.StringType()) for name in RAW_FILM_FIELDS])

# Typed film record after cleaning (``row_id`` becomes ``id`` once stored).
CLEAN_FILM_TYPES = {
    "series_title": "string", "released_year": "int", "certificate": "string",
    "runtime": "double", "genre": "string", "user_rating": "double", "overview": "string",
    "meta_score": "double", "director": "string", "star1": "string", "star2": "string",
    "star3": "string", "star4": "string", "no_of_votes": "bigint", "gross": "double",
}
CLEAN_FILM_FIELDS = list(CLEAN_FILM_TYPES)

_SPARK_TYPES = {"string": T.StringType(), "int": T.IntegerType(), "double": T.DoubleType(),
                "bigint": T.LongType()}

STORED_FILM_SCHEMA = T.StructType(
    [T.StructField("id", T.LongType())]
    + [T.StructField(n, _SPARK_TYPES[t]) for n, t in CLEAN_FILM_TYPES.items()])

PEOPLE_ROLES = ["director", "star1", "star2", "star3", "star4"]

# The six numeric film columns used by the correlation reports, in report order.
NUMERIC_FILM_COLUMNS = ["released_year", "runtime", "user_rating", "meta_score",
                        "no_of_votes", "gross"]

# Keys of a prediction request body, with the film column each one fills.
REQUEST_KEYS = {
    "Series_Title": "series_title", "Released_Year": "released_year",
    "Certificate": "certificate", "Runtime": "runtime", "Genre": "genre",
    "Overview": "overview", "Meta_score": "meta_score", "Director": "director",
    "Star1": "star1", "Star2": "star2", "Star3": "star3", "Star4": "star4",
    "No_of_Votes": "no_of_votes", "Gross": "gross",
}
REQUEST_FIELDS = list(REQUEST_KEYS.values())

RATING_REQUEST_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("sent_at", T.TimestampType()),
    T.StructField("channel", T.StringType()),
    T.StructField("model_name", T.StringType()),
    T.StructField("body", T.StringType()),
])

TRIAL_PARAMS_TYPE = T.StructType([
    T.StructField("n_estimators", T.IntegerType()),
    T.StructField("learning_rate", T.DoubleType()),
    T.StructField("max_depth", T.IntegerType()),
    T.StructField("min_child_weight", T.IntegerType()),
    T.StructField("subsample", T.DoubleType()),
    T.StructField("colsample_bytree", T.DoubleType()),
    T.StructField("reg_lambda", T.DoubleType()),
    T.StructField("reg_alpha", T.DoubleType()),
])

MODEL_NAMES = ["random_forest", "boosted_trees", "tuned_boosting"]
