"""What was known about the people of a film when it was released."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from filmlytics.operators.cleaning import CLEAN_FILMS_SQL, clean_films
from filmlytics.operators.reports import PEOPLE_ROLES


def people_track_record(raw: DataFrame, releases: DataFrame) -> DataFrame:
    """Earlier films of every director and star at the day of each film's release.

    One row per film and person, whatever roles the person has in it: films released on an
    earlier day, their mean rating and the latest of these days. Nothing of the same day or
    later is used, so the figures can serve as features of a model. Films without a release
    date are left out.

    Films are added up by person and day first. The running sums then go over days, of which
    there are few, however many films one name has.
    """
    films = (clean_films(raw).join(releases.select("row_id", "release_date").distinct(), "row_id")
             .where("release_date is not null"))
    people = (films.select("row_id", "release_date", "user_rating",
                           F.explode(F.array_distinct(F.array(*PEOPLE_ROLES))).alias("person"))
              .where("person <> ''"))
    days = people.groupBy("person", "release_date").agg(
        F.count("*").alias("films"), F.count("user_rating").alias("rated"), F.sum("user_rating").alias("ratings"))
    before = Window.partitionBy("person").orderBy("release_date").rowsBetween(Window.unboundedPreceding, -1)
    known = days.select("person", "release_date", F.coalesce(F.sum("films").over(before), F.lit(0)).alias("earlier_films"),
                        F.try_divide(F.sum("ratings").over(before), F.sum("rated").over(before)).alias("mean_earlier_rating"),
                        F.max("release_date").over(before).alias("last_release"))
    return people.join(known, ["person", "release_date"]).select(
        "row_id", "person", "earlier_films", "mean_earlier_rating", "last_release")


PEOPLE_TRACK_RECORD_SQL = f"""WITH f AS (
  SELECT c.*, release_date FROM ({CLEAN_FILMS_SQL}) AS c
  JOIN (SELECT DISTINCT row_id, release_date FROM film_releases) AS r ON c.row_id = r.row_id
  WHERE release_date IS NOT NULL
), p AS (""" + " UNION ".join(
    f"SELECT row_id, release_date, user_rating, {r} AS person FROM f WHERE {r} <> ''" for r in PEOPLE_ROLES) + """)
SELECT a.row_id, a.person, count(b.row_id) AS earlier_films, avg(b.user_rating) AS mean_earlier_rating,
  max(b.release_date) AS last_release
FROM p AS a LEFT JOIN p AS b ON a.person = b.person AND b.release_date < a.release_date
GROUP BY a.row_id, a.person"""
