"""Catalogue reports: coverage, correlations, recommendations and revenue.

Every report reads the stored film table (``id`` plus the 15 typed fields) and
returns a small DataFrame. Aggregates combine map-side before any shuffle;
medians and quartiles go through :func:`exact_quantiles`, which stays bounded
per task even when one genre, band or director holds a large share of rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from filmlytics.functions import main_genre, parse_decimal, parse_grouped_decimal
from filmlytics.operators.cleaning import CLEAN_FILMS_SQL, FILMS_CTE
from filmlytics.operators.quantiles import approx_quantiles, exact_quantiles
from filmlytics.schema import NUMERIC_FILM_COLUMNS, PEOPLE_ROLES

LOW_BAND_MAX = 50_000_000
MEDIUM_BAND_MAX = 200_000_000
# Rating bands, closed on the right: (0, 6.5], (6.5, 7.5], (7.5, 8.5], (8.5, 10].
RATING_BAND_EDGES = [0.0, 6.5, 7.5, 8.5, 10.0]


def _ranked(df: DataFrame, order: list, k: int | None) -> DataFrame:
    """Top ``k`` rows by ``order`` (TakeOrderedAndProject), numbered ``rank`` 1..n."""
    top = df.orderBy(*order)
    if k is not None:
        top = top.limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))


def has_usable_overview(min_length: int = 10):
    return F.col("overview").isNotNull() & (F.length("overview") > min_length)


def coverage_counts(films: DataFrame) -> DataFrame:
    """All films, films with revenue and films with a synopsis longer than 10 characters."""
    return films.agg(F.count(F.lit(1)).alias("films"),
                     F.count("gross").alias("with_gross"),
                     F.count_if(has_usable_overview()).alias("with_overview"))


# --- correlations -----------------------------------------------------------

def _pearson(x: str, y: str):
    """Pearson r over rows where both are non-NULL; NULL if undefined."""
    return F.try_divide(F.regr_sxy(y, x), F.sqrt(F.regr_sxx(y, x) * F.regr_syy(y, x)))


def _self_correlation(x: str):
    return F.when(F.regr_sxx(x, x) > 0, F.lit(1.0))


def correlation_matrix(films: DataFrame, columns: list[str] = NUMERIC_FILM_COLUMNS) -> DataFrame:
    """All ordered pairs (x, y) with Pearson r, missing values dropped pair by pair.

    One pass computes every pair's co-moments; the matrix is symmetric, so only
    the upper triangle is aggregated and mirrored.
    """
    aggs = []
    for i, a in enumerate(columns):
        aggs.append(_self_correlation(a).alias(f"r_{i}_{i}"))
        for j in range(i + 1, len(columns)):
            aggs.append(_pearson(a, columns[j]).alias(f"r_{i}_{j}"))
    moments = films.select(*[F.col(c).cast("double") for c in columns]).agg(*aggs)
    cells = [F.struct(F.lit(a).alias("column_x"), F.lit(b).alias("column_y"),
                      F.col(f"r_{min(i, j)}_{max(i, j)}").alias("r"))
             for i, a in enumerate(columns) for j, b in enumerate(columns)]
    return moments.select(F.explode(F.array(*cells)).alias("c")).select("c.*")


def _column_order(name: str, columns: list[str]):
    return F.array_position(F.array(*[F.lit(c) for c in columns]), F.col(name))


def top_correlated_pairs(films: DataFrame, k: int = 10,
                         columns: list[str] = NUMERIC_FILM_COLUMNS) -> DataFrame:
    """The ``k`` upper-triangle pairs with the largest |r|; ties by column order."""
    m = correlation_matrix(films, columns)
    pairs = (m.withColumn("_ia", _column_order("column_x", columns))
             .withColumn("_ib", _column_order("column_y", columns))
             .where((F.col("_ia") < F.col("_ib")) & F.col("r").isNotNull())
             .select(F.col("column_x").alias("column_a"), F.col("column_y").alias("column_b"),
                     F.abs("r").alias("abs_r"), "_ia", "_ib"))
    top = _ranked(pairs, [F.desc("abs_r"), "_ia", "_ib"], k)
    return top.select(F.col("rank").cast("int"), "column_a", "column_b", "abs_r")


def gross_correlations(films: DataFrame, target: str = "gross",
                       columns: list[str] = NUMERIC_FILM_COLUMNS) -> DataFrame:
    """Signed r of each other numeric column with revenue, strongest first."""
    others = [c for c in columns if c != target]
    rows = films.where(F.col(target).isNotNull()).select(
        *[F.col(c).cast("double") for c in others + [target]])
    moments = rows.agg(*[_pearson(c, target).alias(c) for c in others])
    cells = [F.struct(F.lit(c).alias("column_name"), F.col(c).alias("r"),
                      F.lit(i).alias("_i")) for i, c in enumerate(others)]
    long = (moments.select(F.explode(F.array(*cells)).alias("c")).select("c.*")
            .where(F.col("r").isNotNull()))
    ranked = long.withColumn("rank", F.row_number().over(Window.orderBy(F.desc(F.abs("r")), "_i")))
    return ranked.select(F.col("rank").cast("int"), "column_name", "r")


# --- recommendations --------------------------------------------------------

def vote_cut(films: DataFrame, min_rating: float = 8.0, q: float = 0.7,
             approximate: bool = False) -> float | None:
    """The ``q`` quantile of votes among films rated at least ``min_rating``."""
    h = films.where(F.col("user_rating") >= min_rating)
    if approximate:
        stats = approx_quantiles(h, [], "no_of_votes", {"cut": q})
    else:
        stats = exact_quantiles(h, [], "no_of_votes", {"cut": q})
    row = stats.first()
    return None if row is None else row["cut"]


def popular_titles(films: DataFrame, min_rating: float = 8.0, q: float = 0.7,
                   approximate: bool = False) -> DataFrame:
    """Films rated at least 8 whose votes reach the 70th percentile of those films.

    The cut is one scalar computed first; the filter then reaches the Parquet
    scan as a pushed predicate.
    """
    cut = vote_cut(films, min_rating, q, approximate)
    h = films.where(F.col("user_rating") >= min_rating)
    if cut is None:
        h = h.where(F.lit(False))
    else:
        h = h.where(F.col("no_of_votes") >= F.lit(cut))
    return h.select("id", "series_title", "user_rating", "no_of_votes", "genre", "released_year")


def top_recommendations(films: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` popular titles with the best rating, then most votes, then lowest id."""
    return best_of(popular_titles(films), k)


def best_of(popular: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best of given popular titles."""
    top = _ranked(popular,
                  [F.desc("user_rating"), F.desc("no_of_votes"), F.asc("id")], k)
    return top.select(F.col("rank").cast("int"), "series_title", "user_rating", "no_of_votes",
                      "genre", "released_year")


def popular_genres(films: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most frequent whole genre strings among popular titles."""
    return genres_of(popular_titles(films), k)


def genres_of(popular: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most frequent genre strings of given popular titles."""
    counts = (popular.where(F.col("genre").isNotNull())
              .groupBy("genre").agg(F.count(F.lit(1)).alias("films")))
    top = _ranked(counts, [F.desc("films"), F.asc("genre")], k)
    return top.select(F.col("rank").cast("int"), "genre", "films")


# --- revenue ----------------------------------------------------------------

def revenue_band(gross="gross"):
    g = F.col(gross) if isinstance(gross, str) else gross
    return (F.when((g > 0) & (g <= LOW_BAND_MAX), "low")
            .when((g > LOW_BAND_MAX) & (g <= MEDIUM_BAND_MAX), "medium")
            .when(g > MEDIUM_BAND_MAX, "high"))


def revenue_bands(films: DataFrame) -> DataFrame:
    """Each film with revenue labelled low (0, 50M], medium (50M, 200M] or high."""
    return films.where(F.col("gross").isNotNull()).select(
        "id", "gross", revenue_band().alias("revenue_band"))


def rating_band(rating="user_rating"):
    r = F.col(rating) if isinstance(rating, str) else rating
    e = RATING_BAND_EDGES
    expr = None
    for band in range(1, len(e)):
        cond = (r > e[band - 1]) & (r <= e[band])
        expr = F.when(cond, band) if expr is None else expr.when(cond, band)
    return expr


def _banded_gross(films: DataFrame) -> DataFrame:
    return (films.where(F.col("gross").isNotNull())
            .select(rating_band().alias("rating_band"), "gross")
            .where(F.col("rating_band").isNotNull()))


def revenue_by_rating_band(films: DataFrame) -> DataFrame:
    """Count, mean, median and sample deviation of gross per rating band."""
    rows = _banded_gross(films)
    stats = rows.groupBy("rating_band").agg(F.count(F.lit(1)).alias("films"),
                                            F.avg("gross").alias("mean_gross"),
                                            F.stddev_samp("gross").alias("stddev_gross"))
    med = exact_quantiles(rows, ["rating_band"], "gross", {"median_gross": 0.5},
                          few_groups=True).drop("n")
    return stats.join(med, "rating_band").select(
        F.col("rating_band").cast("int"), "films", "mean_gross", "median_gross", "stddev_gross")


def _box_stats(rows: DataFrame, quartiles: DataFrame) -> DataFrame:
    fences = quartiles.select(
        "rating_band", "films", "q1", "median", "q3",
        (F.col("q1") - 1.5 * (F.col("q3") - F.col("q1"))).alias("_lo"),
        (F.col("q3") + 1.5 * (F.col("q3") - F.col("q1"))).alias("_hi"))
    # At most four bands: a fixed bound, so the fence table is broadcast.
    joined = rows.join(F.broadcast(fences), "rating_band")
    g = F.col("gross")
    return (joined.groupBy("rating_band", "films", "q1", "median", "q3")
            .agg(F.min(F.when(g >= F.col("_lo"), g)).alias("lower_whisker"),
                 F.max(F.when(g <= F.col("_hi"), g)).alias("upper_whisker"),
                 F.count_if((g < F.col("_lo")) | (g > F.col("_hi"))).alias("outliers"))
            .select(F.col("rating_band").cast("int"), "films", "q1", "median", "q3",
                    "lower_whisker", "upper_whisker", "outliers"))


def gross_box_stats(films: DataFrame, approximate: bool = False) -> DataFrame:
    """Quartiles, 1.5 x IQR whiskers and outlier counts of gross per rating band."""
    rows = _banded_gross(films)
    probs = {"q1": 0.25, "median": 0.5, "q3": 0.75}
    if approximate:
        q = approx_quantiles(rows, ["rating_band"], "gross", probs)
    else:
        q = exact_quantiles(rows, ["rating_band"], "gross", probs, few_groups=True)
    return _box_stats(rows, q.withColumnRenamed("n", "films"))


def _medians_of(rows: DataFrame, keys: list[str], approximate: bool, few_groups: bool) -> DataFrame:
    if approximate:
        return approx_quantiles(rows, keys, "gross", {"median_gross": 0.5}).drop("n")
    return exact_quantiles(rows, keys, "gross", {"median_gross": 0.5},
                           few_groups=few_groups).drop("n")


def revenue_by_genre(films: DataFrame, k: int = 10, min_films: int = 5,
                     approximate: bool = False) -> DataFrame:
    """Per main genre: take the ``k`` highest mean gross first, then keep ``min_films``+.

    Medians are computed only for the ``k`` selected genres.
    """
    rows = (films.where(F.col("gross").isNotNull() & F.col("genre").isNotNull())
            .select(main_genre("genre").alias("main_genre"), "gross"))
    stats = rows.groupBy("main_genre").agg(F.count(F.lit(1)).alias("films"),
                                           F.avg("gross").alias("mean_gross"))
    top = stats.orderBy(F.desc("mean_gross"), "main_genre").limit(k).where(F.col("films") >= min_films)
    chosen = rows.join(F.broadcast(top.select("main_genre")), "main_genre", "left_semi")
    med = _medians_of(chosen, ["main_genre"], approximate, few_groups=True)
    return top.join(med, "main_genre").select("main_genre", "films", "mean_gross", "median_gross")


def revenue_by_decade(films: DataFrame, approximate: bool = False) -> DataFrame:
    """Count, mean and median gross per release decade."""
    rows = (films.where(F.col("gross").isNotNull() & F.col("released_year").isNotNull())
            .select((F.floor(F.col("released_year") / 10) * 10).cast("int").alias("decade"), "gross"))
    stats = rows.groupBy("decade").agg(F.count(F.lit(1)).alias("films"),
                                       F.avg("gross").alias("mean_gross"))
    med = _medians_of(rows, ["decade"], approximate, few_groups=False)
    return stats.join(med, "decade").select("decade", "films", "mean_gross", "median_gross")


def revenue_by_director(films: DataFrame, k: int = 10, min_films: int = 5) -> DataFrame:
    """Directors with ``min_films``+ films with revenue, top ``k`` by mean gross."""
    rows = films.where(F.col("gross").isNotNull() & F.col("director").isNotNull()) \
        .select("director", "gross")
    stats = (rows.groupBy("director").agg(F.count(F.lit(1)).alias("films"),
                                          F.sum("gross").alias("total_gross"),
                                          F.avg("gross").alias("mean_gross"))
             .where(F.col("films") >= min_films))
    top = _ranked(stats, [F.desc("mean_gross"), F.asc("director")], k)
    chosen = rows.join(F.broadcast(top.select("director")), "director", "left_semi")
    med = _medians_of(chosen, ["director"], False, few_groups=True)
    return top.join(med, "director").select(F.col("rank").cast("int"), "director", "films",
                                            "total_gross", "mean_gross", "median_gross")


def frequent_collaborators(films: DataFrame, min_films: int = 5) -> DataFrame:
    """Pairs of people with ``min_films``+ films in common, with the rating and revenue of those.

    Roles are pooled, so a film has at most five people and ten pairs.
    """
    people = F.array_sort(F.array_distinct(F.filter(F.array(*PEOPLE_ROLES), lambda p: p.isNotNull() & (p != ""))))
    pairs = F.flatten(F.transform("people", lambda a, i: F.transform(
        F.slice("people", i + 2, F.size("people")), lambda b: F.struct(a.alias("person_a"), b.alias("person_b")))))
    return (films.select("user_rating", "gross", people.alias("people"))
            .select("user_rating", "gross", F.inline(pairs)).groupBy("person_a", "person_b")
            .agg(F.count(F.lit(1)).alias("films"), F.avg("user_rating").alias("mean_rating"),
                 F.sum("gross").alias("total_gross"))
            .where(F.col("films") >= min_films))


def release_calendar(raw_films: DataFrame, releases: DataFrame) -> DataFrame:
    """Rating and revenue of films by month (1-12) and by weekday (1 is Monday) of release.

    ``releases`` comes from another feed; films without a release date are left out.
    """
    films = raw_films.select("row_id", parse_decimal("user_rating").alias("user_rating"),
                             parse_grouped_decimal("gross").alias("gross")).dropDuplicates(["row_id"])
    dates = releases.where(F.col("release_date").isNotNull()).dropDuplicates(["row_id"])
    periods = F.array(F.struct(F.lit("month").alias("period"), F.month("release_date").alias("value")),
                      F.struct(F.lit("weekday").alias("period"), (F.weekday("release_date") + 1).alias("value")))
    rows = films.join(dates, "row_id").select("user_rating", "gross", F.inline(periods))
    stats = rows.groupBy("period", "value").agg(
        F.count(F.lit(1)).alias("films"), F.avg("user_rating").alias("mean_rating"),
        F.count("gross").alias("with_gross"), F.avg("gross").alias("mean_gross"))
    medians = exact_quantiles(rows, ["period", "value"], "gross", {"median_gross": 0.5}, few_groups=True).drop("n")
    return stats.join(medians, ["period", "value"], "left")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) over the raw ``film_records`` view.
# ---------------------------------------------------------------------------

COVERAGE_COUNTS_SQL = FILMS_CTE + """SELECT count(*) AS films, count(gross) AS with_gross,
  count(*) FILTER (WHERE overview IS NOT NULL AND length(overview) > 10) AS with_overview
FROM films"""

_COLS = NUMERIC_FILM_COLUMNS


def _pair_sql(x: str, y: str) -> str:
    if x == y:
        return f"CASE WHEN regr_sxx({x}, {x}) > 0 THEN 1.0 END"
    return (f"regr_sxy({y}, {x}) / nullif(sqrt(regr_sxx({y}, {x}) * regr_syy({y}, {x})), 0)")


CORRELATION_MATRIX_SQL = FILMS_CTE + "\nUNION ALL\n".join(
    f"SELECT '{x}' AS column_x, '{y}' AS column_y, CAST({_pair_sql(x, y)} AS DOUBLE) AS r FROM films"
    for x in _COLS for y in _COLS)

TOP_CORRELATED_PAIRS_SQL = FILMS_CTE + ", m AS (" + "\nUNION ALL\n".join(
    f"SELECT '{x}' AS column_a, '{y}' AS column_b, {i} AS ia, {j} AS ib, "
    f"CAST({_pair_sql(x, y)} AS DOUBLE) AS r FROM films"
    for i, x in enumerate(_COLS) for j, y in enumerate(_COLS) if i < j) + """)
SELECT CAST(row_number() OVER (ORDER BY abs(r) DESC, ia, ib) AS INTEGER) AS rank,
  column_a, column_b, abs(r) AS abs_r
FROM m WHERE r IS NOT NULL
ORDER BY rank LIMIT 10"""

GROSS_CORRELATIONS_SQL = FILMS_CTE + ", g AS (SELECT * FROM films WHERE gross IS NOT NULL), m AS (" + \
    "\nUNION ALL\n".join(
        f"SELECT '{c}' AS column_name, {i} AS i, CAST({_pair_sql(c, 'gross')} AS DOUBLE) AS r FROM g"
        for i, c in enumerate(_COLS[:-1])) + """)
SELECT CAST(row_number() OVER (ORDER BY abs(r) DESC, i) AS INTEGER) AS rank, column_name, r
FROM m WHERE r IS NOT NULL"""

POPULAR_TITLES_SQL = FILMS_CTE + """, h AS (SELECT * FROM films WHERE user_rating >= 8.0)
SELECT id, series_title, user_rating, no_of_votes, genre, released_year
FROM h
WHERE no_of_votes >= (SELECT quantile_cont(no_of_votes, 0.7) FROM h)"""

TOP_RECOMMENDATIONS_SQL = FILMS_CTE + """, h AS (SELECT * FROM films WHERE user_rating >= 8.0),
p AS (SELECT * FROM h WHERE no_of_votes >= (SELECT quantile_cont(no_of_votes, 0.7) FROM h))
SELECT CAST(row_number() OVER (ORDER BY user_rating DESC, no_of_votes DESC, id) AS INTEGER) AS rank,
  series_title, user_rating, no_of_votes, genre, released_year
FROM p ORDER BY rank LIMIT 10"""

POPULAR_GENRES_SQL = FILMS_CTE + """, h AS (SELECT * FROM films WHERE user_rating >= 8.0),
p AS (SELECT * FROM h WHERE no_of_votes >= (SELECT quantile_cont(no_of_votes, 0.7) FROM h)),
c AS (SELECT genre, count(*) AS films FROM p WHERE genre IS NOT NULL GROUP BY genre)
SELECT CAST(row_number() OVER (ORDER BY films DESC, genre) AS INTEGER) AS rank, genre, films
FROM c ORDER BY rank LIMIT 10"""

REVENUE_BANDS_SQL = FILMS_CTE + f"""SELECT id, gross,
  CASE WHEN gross > 0 AND gross <= {LOW_BAND_MAX} THEN 'low'
       WHEN gross > {LOW_BAND_MAX} AND gross <= {MEDIUM_BAND_MAX} THEN 'medium'
       WHEN gross > {MEDIUM_BAND_MAX} THEN 'high' END AS revenue_band
FROM films WHERE gross IS NOT NULL"""

_BAND_SQL = """CASE WHEN user_rating > 0 AND user_rating <= 6.5 THEN 1
       WHEN user_rating > 6.5 AND user_rating <= 7.5 THEN 2
       WHEN user_rating > 7.5 AND user_rating <= 8.5 THEN 3
       WHEN user_rating > 8.5 AND user_rating <= 10 THEN 4 END"""

_BANDED_CTE = FILMS_CTE + f""", b AS (
  SELECT {_BAND_SQL} AS rating_band, gross FROM films WHERE gross IS NOT NULL
), r AS (SELECT * FROM b WHERE rating_band IS NOT NULL)
"""

REVENUE_BY_RATING_BAND_SQL = _BANDED_CTE + """SELECT CAST(rating_band AS INTEGER) AS rating_band,
  count(*) AS films, avg(gross) AS mean_gross, median(gross) AS median_gross,
  stddev_samp(gross) AS stddev_gross
FROM r GROUP BY rating_band"""

GROSS_BOX_STATS_SQL = _BANDED_CTE + """, q AS (
  SELECT rating_band, count(*) AS films, quantile_cont(gross, 0.25) AS q1,
    quantile_cont(gross, 0.5) AS median, quantile_cont(gross, 0.75) AS q3
  FROM r GROUP BY rating_band
)
SELECT CAST(q.rating_band AS INTEGER) AS rating_band, films, q1, median, q3,
  min(gross) FILTER (WHERE gross >= q1 - 1.5 * (q3 - q1)) AS lower_whisker,
  max(gross) FILTER (WHERE gross <= q3 + 1.5 * (q3 - q1)) AS upper_whisker,
  count(*) FILTER (WHERE gross < q1 - 1.5 * (q3 - q1) OR gross > q3 + 1.5 * (q3 - q1)) AS outliers
FROM q JOIN r ON q.rating_band = r.rating_band
GROUP BY q.rating_band, films, q1, median, q3"""

REVENUE_BY_GENRE_SQL = FILMS_CTE + """, g AS (
  SELECT split_part(genre, ',', 1) AS main_genre, gross FROM films
  WHERE gross IS NOT NULL AND genre IS NOT NULL
), s AS (
  SELECT main_genre, count(*) AS films, avg(gross) AS mean_gross, median(gross) AS median_gross
  FROM g GROUP BY main_genre ORDER BY mean_gross DESC, main_genre LIMIT 10
)
SELECT main_genre, films, mean_gross, median_gross FROM s WHERE films >= 5"""

REVENUE_BY_DECADE_SQL = FILMS_CTE + """SELECT CAST(floor(released_year / 10) * 10 AS INTEGER) AS decade,
  count(*) AS films, avg(gross) AS mean_gross, median(gross) AS median_gross
FROM films WHERE gross IS NOT NULL AND released_year IS NOT NULL
GROUP BY 1"""

REVENUE_BY_DIRECTOR_SQL = FILMS_CTE + """, s AS (
  SELECT director, count(*) AS films, sum(gross) AS total_gross, avg(gross) AS mean_gross,
    median(gross) AS median_gross
  FROM films WHERE gross IS NOT NULL AND director IS NOT NULL
  GROUP BY director HAVING count(*) >= 5
)
SELECT CAST(row_number() OVER (ORDER BY mean_gross DESC, director) AS INTEGER) AS rank,
  director, films, total_gross, mean_gross, median_gross
FROM s ORDER BY rank LIMIT 10"""

FREQUENT_COLLABORATORS_SQL = FILMS_CTE + ", p AS (" + " UNION ".join(
    f"SELECT id, user_rating, gross, {r} AS person FROM films WHERE {r} <> ''" for r in PEOPLE_ROLES) + """)
SELECT a.person AS person_a, b.person AS person_b, count(*) AS films, avg(a.user_rating) AS mean_rating,
  sum(a.gross) AS total_gross
FROM p AS a JOIN p AS b ON a.id = b.id AND a.person < b.person
GROUP BY a.person, b.person HAVING count(*) >= 5"""

RELEASE_CALENDAR_SQL = f"""WITH f AS (
  SELECT release_date, user_rating, gross FROM ({CLEAN_FILMS_SQL}) AS c
  JOIN (SELECT DISTINCT * FROM film_releases) AS r ON c.row_id = r.row_id WHERE release_date IS NOT NULL
), p AS (
  SELECT 'month' AS period, CAST(month(release_date) AS INTEGER) AS value, * FROM f UNION ALL
  SELECT 'weekday', CAST(isodow(release_date) AS INTEGER), * FROM f
)
SELECT period, value, count(*) AS films, avg(user_rating) AS mean_rating, count(gross) AS with_gross,
  avg(gross) AS mean_gross, median(gross) AS median_gross
FROM p GROUP BY period, value"""
