"""Synopsis analytics: lengths, keywords, genre profiles and word-cloud weights.

Tokens are extracted with JVM regular expressions into arrays, exploded and
counted with map-side combining; per-genre top-k lists use a ranked window
whose limit Spark applies before the shuffle, so no genre's vocabulary has to
meet in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from filmlytics.functions import keyword_tokens, main_genre, word_count
from filmlytics.operators.cleaning import FILMS_CTE
from filmlytics.operators.reports import _ranked, has_usable_overview
from filmlytics.session import checkpoint_root

MIN_OVERVIEW_LENGTH = 10
HISTOGRAM_BINS = 50


def without_stop_terms(counts: DataFrame, stop_terms: DataFrame, *words: str) -> DataFrame:
    """Rows none of whose ``words`` is a stop term. Words are counted first and stop terms
    dropped afterwards, so the join sees each word once, not once per use."""
    for word in words:
        counts = counts.join(stop_terms.select(F.col("term").alias(word)), word, "left_anti")
    return counts


def overview_lengths(films: DataFrame) -> DataFrame:
    """Character count (code points) and word count of every usable synopsis."""
    return films.where(has_usable_overview(MIN_OVERVIEW_LENGTH)).select(
        "id", F.length("overview").cast("int").alias("chars"),
        word_count("overview").cast("int").alias("words"))


def overview_summary(films: DataFrame) -> DataFrame:
    """Film count, mean characters, mean words, longest and shortest synopsis."""
    return overview_lengths(films).agg(
        F.count(F.lit(1)).alias("films"), F.avg("chars").alias("mean_chars"),
        F.avg("words").alias("mean_words"), F.max("chars").alias("max_chars"),
        F.min("chars").alias("min_chars"))


def overview_length_histogram(films: DataFrame, bins: int = HISTOGRAM_BINS) -> DataFrame:
    """Synopsis lengths in ``bins`` equal-width bins; the longest lands in the last."""
    lengths = overview_lengths(films)
    bounds = lengths.agg(F.min("chars").alias("lo"), F.max("chars").alias("hi")).first()
    lo, hi = bounds["lo"], bounds["hi"]
    if lo is None:
        return lengths.select(F.lit(1).alias("bin"), F.lit(0.0).alias("lower"),
                              F.lit(0.0).alias("upper"), F.lit(0).cast("bigint").alias("films")
                              ).where(F.lit(False))
    if lo == hi:
        return lengths.agg(F.count(F.lit(1)).alias("films")).select(
            F.lit(1).alias("bin"), F.lit(float(lo)).alias("lower"), F.lit(float(hi)).alias("upper"),
            "films")
    width = (hi - lo) / bins
    b = F.least(F.floor((F.col("chars") - F.lit(lo)).cast("double") / F.lit(width)) + 1, F.lit(bins))
    counts = lengths.groupBy(b.cast("int").alias("bin")).agg(F.count(F.lit(1)).alias("films"))
    return counts.select("bin", (F.lit(float(lo)) + (F.col("bin") - 1) * F.lit(width)).alias("lower"),
                         (F.lit(float(lo)) + F.col("bin") * F.lit(width)).alias("upper"), "films")


def overview_keywords(films: DataFrame, stop_terms: DataFrame) -> DataFrame:
    """Keywords of every usable synopsis: lower-case tokens of 3+ characters, stop words removed.

    Words are marked by a join with the stop terms and gathered again by film, in text order.
    Synopses are dealt out by film before they are split, so that their words need not move again.
    A synopsis without keywords has an empty list.
    """
    stops = stop_terms.select(F.col("term").alias("word"), F.lit(True).alias("stop")).distinct()
    words = (films.where(has_usable_overview(MIN_OVERVIEW_LENGTH)).select("id", "overview").repartition("id")
             .select("id", F.posexplode_outer(keyword_tokens("overview")).alias("pos", "word")))
    kept = F.when(F.col("word").isNotNull() & F.col("stop").isNull(), F.struct("pos", "word"))
    return (words.join(stops, "word", "left").groupBy("id")
            .agg(F.array_sort(F.collect_list(kept)).alias("kept")).select("id", F.col("kept.word").alias("keywords")))


def top_overview_keywords(films: DataFrame, stop_terms: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most frequent keywords, counted by occurrence; ties by keyword."""
    counts = (films.where(has_usable_overview(MIN_OVERVIEW_LENGTH))
              .select(F.explode(keyword_tokens("overview")).alias("keyword"))
              .groupBy("keyword").agg(F.count(F.lit(1)).alias("occurrences")))
    top = _ranked(without_stop_terms(counts, stop_terms, "keyword"), [F.desc("occurrences"), F.asc("keyword")], k)
    return top.select(F.col("rank").cast("int"), "keyword", "occurrences")


def _usable_with_genre(films: DataFrame) -> DataFrame:
    return (films.where(has_usable_overview(MIN_OVERVIEW_LENGTH) & F.col("genre").isNotNull())
            .withColumn("main_genre", main_genre("genre")))


def top_main_genres(films: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` most frequent main genres among films with a usable synopsis."""
    counts = _usable_with_genre(films).groupBy("main_genre").agg(F.count(F.lit(1)).alias("films"))
    top = _ranked(counts, [F.desc("films"), F.asc("main_genre")], k)
    return top.select(F.col("rank").cast("int"), "main_genre", "films")


def _in_top_genres(films: DataFrame, k: int) -> DataFrame:
    # At most k genres: a fixed bound, so the genre list is broadcast.
    top = top_main_genres(films, k).select("main_genre")
    return _usable_with_genre(films).join(F.broadcast(top), "main_genre", "left_semi")


def top_per_group(counts: DataFrame, group: str, order: list, k: int) -> DataFrame:
    """The first ``k`` rows of each group by ``order``, numbered ``rank``.

    Spark applies the rank limit inside each map task before the shuffle, so a
    group with a huge number of candidates only ships ``k`` per task.
    """
    w = Window.partitionBy(group).orderBy(*order)
    return counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)


def keywords_by_genre(films: DataFrame, stop_terms: DataFrame, genres: int = 5,
                      k: int = 10) -> DataFrame:
    """The ``k`` most frequent keywords within each of the top ``genres`` main genres."""
    rows = _in_top_genres(films, genres).select(
        "main_genre", F.explode(keyword_tokens("overview")).alias("keyword"))
    counts = rows.groupBy("main_genre", "keyword").agg(F.count(F.lit(1)).alias("occurrences"))
    top = top_per_group(without_stop_terms(counts, stop_terms, "keyword"), "main_genre", [F.desc("occurrences"), F.asc("keyword")], k)
    return top.select("main_genre", F.col("rank").cast("int"), "keyword", "occurrences")


def genre_text_profile(films: DataFrame, genres: int = 5) -> DataFrame:
    """Film count and mean synopsis length within each top main genre."""
    return _in_top_genres(films, genres).groupBy("main_genre").agg(
        F.count(F.lit(1)).alias("films"), F.avg(F.length("overview")).alias("mean_chars"))


# --- word-cloud weights -----------------------------------------------------

# Cloud tokens: a letter or digit followed by letters, digits, underscores or
# apostrophes (two characters or more); a trailing "'s" is dropped.
CLOUD_TOKEN_PATTERN = r"[\p{L}\p{N}_][\p{L}\p{N}_']+"
# Likelihood-ratio score a bigram needs to count as a collocation.
COLLOCATION_THRESHOLD = 30.0


def _log_l(k, n, x):
    """Binomial log-likelihood k*log(x) + (n-k)*log(1-x), with 0*log(0) = 0."""
    a = F.when(k > 0, k * F.log(F.greatest(x, F.lit(1e-300)))).otherwise(0.0)
    b = F.when(n - k > 0, (n - k) * F.log(F.greatest(1 - x, F.lit(1e-300)))).otherwise(0.0)
    return a + b


def _collocation_score(c12, c1, c2, n):
    """Dunning's log-likelihood ratio that two words co-occur more than by chance."""
    p = c2 / n
    p1 = c12 / c1
    p2 = (c2 - c12) / (n - c1)
    return 2.0 * (_log_l(c12, c1, p1) + _log_l(c2 - c12, n - c1, p2)
                  - _log_l(c12, c1, p) - _log_l(c2 - c12, n - c1, p))


def genre_term_weights(films: DataFrame, stop_terms: DataFrame, genres: int = 5,
                       max_terms: int = 75, threshold: float = COLLOCATION_THRESHOLD) -> DataFrame:
    """Word-cloud data per top main genre: terms and collocated bigrams with weights.

    Within each genre: tokens of two or more characters, lower-cased, without
    stop words or pure numbers; a plural ``xs`` is counted as ``x`` when ``x``
    also occurs in the genre. Adjacent token pairs of one synopsis whose
    likelihood-ratio score reaches ``threshold`` are added as bigram terms.
    The ``max_terms`` most frequent terms are kept; weight = count / top count.
    """
    checkpoint_root(films.sparkSession)
    raw = F.regexp_extract_all(F.lower("overview"), F.lit(CLOUD_TOKEN_PATTERN), 0)
    cleaned = F.transform(raw, lambda t: F.regexp_replace(t, "'s$", ""))
    # Removed words leave a gap, so that the words around them do not become a pair.
    kept = F.transform(cleaned, lambda t: F.when((F.length(t) >= 2) & ~t.rlike("^[0-9]+$"), t))
    docs = _in_top_genres(films, genres).select("main_genre", kept.alias("toks"))

    # One tokenisation: each synopsis yields its words, and its neighbouring words as pairs,
    # counted per genre in one aggregate. The counts are far smaller than the text and feed
    # several steps below, so they are checkpointed once, without those that hold a stop term.
    words = F.transform("toks", lambda t, i: F.struct(
        t.alias("term"), F.lit(None).cast("string").alias("next")))
    pairs = F.transform("toks", lambda t, i: F.struct(t.alias("term"), F.get("toks", i + 1).alias("next")))
    pairs = F.filter(pairs, lambda p: p["next"].isNotNull())
    counts = (docs.select("main_genre", F.inline(F.concat(words, pairs))).where("term is not null")
              .groupBy("main_genre", "term", "next").agg(F.count(F.lit(1)).alias("c")))
    counts = (without_stop_terms(counts, stop_terms, "term", "next")
              .withColumn("bi", F.col("next").isNotNull()).checkpoint(eager=True))

    unigrams = counts.where(~F.col("bi")).select("main_genre", "term", "c")
    totals = unigrams.groupBy("main_genre").agg(F.sum("c").alias("n_tokens"))

    # Fold plurals onto singulars that occur in the same genre.
    singular = F.regexp_replace("term", "s$", "")
    plural_map = (unigrams.where(F.col("term").endswith("s") & (F.length("term") > 2))
                  .select("main_genre", F.col("term").alias("plural"), singular.alias("term"))
                  .join(unigrams.select("main_genre", "term"), ["main_genre", "term"], "left_semi"))
    folded = (unigrams.join(plural_map.withColumnRenamed("term", "folded_to")
                            .withColumnRenamed("plural", "term"), ["main_genre", "term"], "left")
              .select("main_genre", F.coalesce("folded_to", "term").alias("term"), "c")
              .groupBy("main_genre", "term").agg(F.sum("c").alias("occurrences")))

    bigrams = (counts.where(F.col("bi"))
               .select("main_genre", F.col("term").alias("w1"), F.col("next").alias("w2"), F.col("c").alias("c12")))
    u1 = unigrams.select("main_genre", F.col("term").alias("w1"), F.col("c").alias("c1"))
    u2 = unigrams.select("main_genre", F.col("term").alias("w2"), F.col("c").alias("c2"))
    scored = (bigrams.join(u1, ["main_genre", "w1"]).join(u2, ["main_genre", "w2"])
              .join(F.broadcast(totals), "main_genre")
              .withColumn("score", _collocation_score(
                  F.col("c12").cast("double"), F.col("c1").cast("double"),
                  F.col("c2").cast("double"), F.col("n_tokens").cast("double")))
              .where((F.col("c12") > 1) & (F.col("score") >= threshold))
              .select("main_genre", F.concat_ws(" ", "w1", "w2").alias("term"),
                      F.col("c12").alias("occurrences"), F.lit(True).alias("is_bigram")))

    terms = folded.withColumn("is_bigram", F.lit(False)).unionByName(scored)
    top = top_per_group(terms, "main_genre", [F.desc("occurrences"), F.asc("term")], max_terms)
    lead = Window.partitionBy("main_genre")
    return top.select("main_genre", F.col("rank").cast("int"), "term", "is_bigram", "occurrences",
                      (F.col("occurrences") / F.max("occurrences").over(lead)).alias("weight"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) over ``film_records`` and ``stop_terms``.
# ---------------------------------------------------------------------------

_WORD_RUN = r"[^\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+"

_LENGTHS_CTE = FILMS_CTE + f""", l AS (
  SELECT id, genre, overview, CAST(length(overview) AS INTEGER) AS chars,
    CAST(len(regexp_extract_all(overview, '{_WORD_RUN}')) AS INTEGER) AS words
  FROM films WHERE overview IS NOT NULL AND length(overview) > 10
)
"""

OVERVIEW_LENGTHS_SQL = _LENGTHS_CTE + "SELECT id, chars, words FROM l"

OVERVIEW_SUMMARY_SQL = _LENGTHS_CTE + """SELECT count(*) AS films, avg(chars) AS mean_chars,
  avg(words) AS mean_words, max(chars) AS max_chars, min(chars) AS min_chars FROM l"""

OVERVIEW_LENGTH_HISTOGRAM_SQL = _LENGTHS_CTE + """, b AS (
  SELECT min(chars) AS lo, max(chars) AS hi, CAST(max(chars) - min(chars) AS DOUBLE) / 50 AS width FROM l
), h AS (
  SELECT CASE WHEN b.hi = b.lo THEN 1
              ELSE CAST(least(floor(CAST(l.chars - b.lo AS DOUBLE) / b.width) + 1, 50) AS INTEGER) END AS bin,
         b.lo, b.hi, b.width
  FROM l, b
)
SELECT bin,
  CASE WHEN hi = lo THEN CAST(lo AS DOUBLE) ELSE lo + (bin - 1) * width END AS lower,
  CASE WHEN hi = lo THEN CAST(hi AS DOUBLE) ELSE lo + bin * width END AS upper,
  count(*) AS films
FROM h GROUP BY bin, lo, hi, width"""

_KEYWORDS_CTE = _LENGTHS_CTE + """, k AS (
  SELECT id, genre, list_filter(regexp_extract_all(lower(overview), '[\\p{L}\\p{N}_]+'),
    lambda t: length(t) >= 3 AND NOT list_contains(s.stops, t)) AS keywords
  FROM l, (SELECT coalesce(list(term), []) AS stops FROM stop_terms) AS s
)
"""

OVERVIEW_KEYWORDS_SQL = _KEYWORDS_CTE + "SELECT id, keywords FROM k"

TOP_OVERVIEW_KEYWORDS_SQL = _KEYWORDS_CTE + """, c AS (
  SELECT keyword, count(*) AS occurrences FROM (SELECT unnest(keywords) AS keyword FROM k) GROUP BY keyword
)
SELECT CAST(row_number() OVER (ORDER BY occurrences DESC, keyword) AS INTEGER) AS rank,
  keyword, occurrences FROM c ORDER BY rank LIMIT 20"""

_TOP_GENRES_CTE = """, g AS (
  SELECT main_genre, count(*) AS films FROM (
    SELECT split_part(genre, ',', 1) AS main_genre FROM l WHERE genre IS NOT NULL)
  GROUP BY main_genre
), tg AS (
  SELECT CAST(row_number() OVER (ORDER BY films DESC, main_genre) AS INTEGER) AS rank, main_genre, films
  FROM g ORDER BY rank LIMIT 5
)
"""

TOP_MAIN_GENRES_SQL = _LENGTHS_CTE + _TOP_GENRES_CTE + "SELECT rank, main_genre, films FROM tg"

KEYWORDS_BY_GENRE_SQL = _KEYWORDS_CTE + _TOP_GENRES_CTE + """, c AS (
  SELECT main_genre, keyword, count(*) AS occurrences FROM (
    SELECT split_part(genre, ',', 1) AS main_genre, unnest(keywords) AS keyword
    FROM k WHERE genre IS NOT NULL)
  WHERE main_genre IN (SELECT main_genre FROM tg)
  GROUP BY main_genre, keyword
), r AS (
  SELECT main_genre, CAST(row_number() OVER (PARTITION BY main_genre
    ORDER BY occurrences DESC, keyword) AS INTEGER) AS rank, keyword, occurrences FROM c
)
SELECT main_genre, rank, keyword, occurrences FROM r WHERE rank <= 10"""

GENRE_TEXT_PROFILE_SQL = _LENGTHS_CTE + _TOP_GENRES_CTE + """SELECT main_genre, count(*) AS films,
  avg(chars) AS mean_chars
FROM (SELECT split_part(genre, ',', 1) AS main_genre, chars FROM l WHERE genre IS NOT NULL)
WHERE main_genre IN (SELECT main_genre FROM tg)
GROUP BY main_genre"""
