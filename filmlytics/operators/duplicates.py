"""Films entered more than once, under different ids and titles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmlytics.functions import keyword_tokens
from filmlytics.operators.cleaning import FILMS_CTE
from filmlytics.operators.text import OVERVIEW_KEYWORDS_SQL, overview_keywords
from filmlytics.session import checkpoint_root

# Share of the keywords of two synopses that both must hold, as a fraction.
SHARED, OF = 4, 5
COMMON_WORDS = 100_000
BROADCAST_IDS = 1_000_000


def _linked(links: DataFrame) -> DataFrame:
    """(id, group_id) of all ids in ``links`` (columns ``a`` and ``b``); a group's id is its smallest.

    In each round every id takes the smallest id next to it and passes it on to its neighbours,
    so ways shorten by half or more, until no link changes.
    """
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    while True:
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
        # An id's neighbours, and the id itself, hang on the smallest of them.
        new = (both.join(least, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b"))
               .where("a > b").distinct().checkpoint())
        changed = new.exceptAll(links).union(links.exceptAll(new)).limit(1).count()
        links = new
        if not changed:
            return links.select(F.col("a").alias("id"), F.col("b").alias("group_id")).union(links.select("b", "b").distinct())


def _keyword_sets(films: DataFrame, stop_terms: DataFrame) -> DataFrame:
    """``id``, ``released_year``, ``director`` in lower case, ``words`` and ``digest`` of films that can match others.

    Distinct keywords stand in one order for all films, rare ones first; only the commonest words are told apart by
    their use. ``digest`` is the SHA-256 of all that films must share to be copies.
    """
    films = films.where("released_year is not null and director <> ''")
    common = (films.select(F.explode(keyword_tokens("overview")).alias("word")).groupBy("word").agg(F.count("*").alias("uses"))
              .orderBy(F.desc("uses"), "word").limit(COMMON_WORDS))
    words = (overview_keywords(films, stop_terms).select("id", F.explode(F.array_distinct("keywords")).alias("word"))
             .join(F.broadcast(common), "word", "left").groupBy("id")
             .agg(F.array_sort(F.collect_list(F.struct(F.coalesce("uses", F.lit(0)).alias("uses"), "word"))).alias("words")))
    known = (films.select("id", "released_year", F.lower("director").alias("director"))
             .join(words.select("id", F.col("words.word").alias("words")), "id"))
    whole = F.concat_ws("|", F.col("released_year").cast("string"), F.concat_ws(" ", "words"), "director")
    return known.withColumn("digest", F.unhex(F.sha2(whole, 256)))


def _candidates(known: DataFrame) -> DataFrame:
    """Pairs (``a``, ``b``) of keyword sets that may be alike, by the smallest ids that have them.

    Sets that share four fifths can't differ in more than a fifth of either, so they meet at one of
    their rarest keywords. ``parity`` has a bit that each word flips: no more bits differ than words do,
    which are at most a ninth of both sets together. Few pairs are left to compare in full.
    """
    sets = known.groupBy("digest").agg(F.min("id").alias("first"), F.first(F.struct(
        F.size("words").alias("n"),
        F.expr("aggregate(words, 0L, (bits, word) -> bits ^ shiftleft(1L, cast(pmod(xxhash64(word), 64) as int)))").alias("parity"),
        F.expr(f"transform(slice(words, 1, size(words) - cast(ceil(size(words) * {SHARED} / {OF}) as int) + 1), "
               "word -> xxhash64(released_year, director, word))").alias("places"))).alias("set"))
    met = sets.select("first", "set.n", "set.parity", F.explode("set.places").alias("place"))
    return (met.toDF("a", "n_a", "parity_a", "place").join(met.toDF("b", "n_b", "parity_b", "place"), "place")
            .where(f"a < b and {OF} * least(n_a, n_b) >= {SHARED} * greatest(n_a, n_b) "
                   f"and {OF + SHARED} * bit_count(parity_a ^ parity_b) <= {OF - SHARED} * (n_a + n_b)")
            .select("a", "b").distinct())


def duplicate_films(films: DataFrame, stop_terms: DataFrame) -> DataFrame:
    """Groups of films with one release year, one director and nearly the same synopsis.

    Directors are compared in lower case; of the distinct keywords in either synopsis, four fifths
    must be in both. Films without year, director or keywords match none. Matches carry over.
    One row per film of a group of two or more: its id, the group's smallest id and its size.

    Films with equal keywords become one candidate, so copies are never paired. Keywords are moved
    only for candidates that nearly match.
    """
    checkpoint_root(films.sparkSession)
    known = _keyword_sets(films, stop_terms).checkpoint()
    pairs = _candidates(known).checkpoint()
    asked = pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct().checkpoint()
    held = known.join(F.broadcast(asked) if asked.count() <= BROADCAST_IDS else asked, "id", "left_semi").drop("digest")
    alike = (pairs.join(held.toDF("a", "year_a", "director_a", "words_a"), "a").join(held.toDF("b", "year_b", "director_b", "words_b"), "b")
             .where("year_a = year_b and director_a = director_b")
             .where(f"{OF} * size(array_intersect(words_a, words_b)) >= {SHARED} * size(array_union(words_a, words_b))"))
    groups = _linked(alike.select("a", "b"))
    sets = known.groupBy("digest").agg(F.min("id").alias("first"))
    members = (known.select("id", "digest").join(sets, "digest").join(groups.withColumnRenamed("id", "first"), "first", "left")
               .select("id", F.coalesce("group_id", "first").alias("group_id")))
    sizes = members.groupBy("group_id").agg(F.count("*").alias("films")).where("films > 1")
    return members.join(sizes, "group_id").select("id", "group_id", "films")


DUPLICATE_FILMS_SQL = FILMS_CTE.replace("WITH", "WITH RECURSIVE", 1) + f""", k AS (
  SELECT f.id, released_year AS y, lower(director) AS d, list_distinct(keywords) AS w
  FROM films AS f JOIN ({OVERVIEW_KEYWORDS_SQL}) AS o ON f.id = o.id
  WHERE released_year IS NOT NULL AND director <> '' AND len(keywords) > 0
), m AS (
  SELECT a.id AS a, b.id AS b FROM k AS a JOIN k AS b ON a.y = b.y AND a.d = b.d AND a.id <> b.id
  WHERE 5 * len(list_intersect(a.w, b.w)) >= 4 * len(list_distinct(list_concat(a.w, b.w)))
), r AS (
  SELECT a AS id, a AS other FROM m UNION SELECT r.id, m.b FROM r JOIN m ON r.other = m.a
)
SELECT id, min(other) AS group_id, count(*) AS films FROM r GROUP BY id"""
