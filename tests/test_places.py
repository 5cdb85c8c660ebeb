"""Place lists from CSV files, and locations that miss them by a slip; all places are made up for the test."""

from __future__ import annotations

import datetime

from sparktally.functions.text import alike_place
from sparktally.plans import place_jobs
from sparktally.sources.feed import POST_FEED_SCHEMA
from sparktally.sources.places import PLACE_LIST_SCHEMA, parse_place_csv
from pyspark.sql import functions as F


def test_csv_places_have_no_header(spark, tmp_path):
    lines = ["location,post", "Oak, AR,note", "Alone", '"Elm, East"," X"', "Ash,", '"bad" quote,x', ""]
    (tmp_path / "places.csv").write_text("\n".join(lines) + "\n")
    keys = place_jobs.place_keys_from_csv(spark, str(tmp_path / "places.csv"))
    assert sorted(row.location for row in keys.collect()) == ["Ash,", "Elm, East, X", "Oak, AR", "location,post"]
    refused = parse_place_csv(spark, str(tmp_path / "places.csv")).where("reason is not null")
    assert sorted((row.line_no, row.reason) for row in refused.collect()) == [(3, "too_few_fields"), (6, "bad_quote")]


def test_alike_places(spark):
    texts = [" Oak ,　AR\n", "OAK,AR", "O ak,AR", "Óak,AR", " , ", None]
    frame = spark.createDataFrame([(text,) for text in texts], "place string")
    got = [row[0] for row in frame.select(alike_place(F.col("place"))).collect()]
    assert got == ["oak,ar", "oak,ar", "o ak,ar", "óak,ar", ",", None]


def test_the_most_used_of_alike_places_is_meant(spark, tmp_path):
    now = datetime.datetime(2026, 1, 1)
    at = ["Oak,AR", "Oak,AR", "Oak, AR", "oak, ar", "Elm", None, "elm,x ", "oak, ar"]
    posts = [(n, now, now, place, None, None) for n, place in enumerate(at)] + [(3, now, now, "oak, ar", None, None)]
    spark.createDataFrame(posts, POST_FEED_SCHEMA).write.parquet(f"{tmp_path}/post_feed.parquet")
    places = [("Oak", " AR", None), ("Oak", "AR", None), ("Elm", "X", None), ("Elm", "x", None), ("Elm", None, None)]
    spark.createDataFrame(places, PLACE_LIST_SCHEMA).write.parquet(f"{tmp_path}/place_list.parquet")
    got = place_jobs.recover_near_miss_posts(spark, str(tmp_path)).collect()
    assert sorted(map(tuple, got)) == [(3, "oak, ar", "Oak,AR"), (6, "elm,x ", "Elm,X"), (7, "oak, ar", "Oak,AR")]
