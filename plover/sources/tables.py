"""Declared schemas of the raw tables, applied on read (never inferred).

Every raw field that arrives as free text (stars, friend lists, categories)
stays a string here; typing and validation happen in the jobs that own the
rules, so a malformed value can be set aside rather than silently nulled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMAS: dict[str, str] = {
    "friend_lists": "user_id bigint, friends string",
    "profiles": (
        "user_id bigint, first_name string, last_name string, address string, city string, "
        "state string, zipcode string, country string, username string, birthday string"
    ),
    "businesses": "business_id string, full_address string, categories string",
    "reviews": "review_id string, user_id string, business_id string, stars string, review_date timestamp",
    "movies": "item_id bigint, title string, genres string",
    "item_vectors": "item_id bigint, features array<double>",
    "ratings": "user_id bigint, item_id bigint, rating double, rated_at timestamp",
    "shift_examples": (
        "row_id bigint, set_name string, split string, features array<double>, class_name string"
    ),
    "lexicon": "word string, score int",
    "sentence_labels": "sentence_id bigint, text string, sentiment_class int",
    "posts": (
        "post_id bigint, created_at timestamp, received_at timestamp, lang string, text string, "
        "author struct<handle:string,followers:bigint,verified:boolean>, reply_to bigint"
    ),
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one raw table from a folder of Parquet tables with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))
