"""Model features of a film and the fitted state they depend on.

``FeatureState`` is what a rating model must carry to score new films the
way it saw its training films: column medians, the vote threshold, the
reference year, the genre vocabulary and the per-role name counts. Scalars are
kept in JSON; the vocabulary and the name counts grow with the catalogue and
stay DataFrames, stored as Parquet beside the model.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field, fields

from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filmlytics.functions import main_genre
from filmlytics.operators.cleaning import number_rows
from filmlytics.operators.quantiles import aimed, exact_quantiles
from filmlytics.schema import PEOPLE_ROLES
from filmlytics.session import fresh_folder
from filmlytics.sources.store import read_stored, replace_table

AS_OF_YEAR = 2025
RECENT_MAX_AGE = 5
CLASSIC_MIN_AGE = 30
LONG_MOVIE_MINUTES = 120
SHORT_MOVIE_MINUTES = 90
HIGH_VOTES_QUANTILE = 0.75
# Columns whose missing values take the median.
MEDIAN_COLUMNS = ["released_year", "meta_score", "runtime"]

FEATURES_BEFORE_GENRES = [
    "released_year", "runtime", "meta_score", "no_of_votes", "gross", "movie_age", "is_recent",
    "is_classic", "log_votes", "high_votes", "log_gross", "has_gross", "has_meta_score",
    "runtime_filled", "is_long_movie", "is_short_movie",
]
FEATURES_AFTER_GENRES = ["director_freq", "star1_freq", "star2_freq", "star3_freq", "star4_freq",
                         "decade"]


@dataclass
class FeatureState:
    training_films: int
    year_median: float | None
    meta_score_median: float | None
    runtime_median: float | None
    votes_p75: float | None
    as_of_year: int
    genre_strings: int
    genres: DataFrame | None = field(default=None, repr=False)
    people: DataFrame | None = field(default=None, repr=False)

    # -- fitting ---------------------------------------------------------------

    @classmethod
    def fit(cls, rows: DataFrame, as_of_year: int = AS_OF_YEAR, approximate: bool = False) -> "FeatureState":
        """Fit medians, vote threshold, vocabulary and name counts on ``rows``.

        ``rows`` holds parsed film fields (``training_rows`` or a subset). Vocabulary and
        name counts are stored as tables, so their sizes are known when they are joined.
        """
        spark = rows.sparkSession
        # Four passes read these columns.
        rows = rows.select(*MEDIAN_COLUMNS, "no_of_votes", "genre", *PEOPLE_ROLES).persist()

        def kept(table: DataFrame, name: str) -> DataFrame:
            path = fresh_folder(spark, "feature_state", name)
            replace_table(table, path)
            return read_stored(spark, path)

        try:
            stats = feature_quantiles(rows, approximate)
            genres = kept(genre_vocabulary(rows).select("genre", "slot"), "genres")
            people = kept(people_counts(rows), "people")
            return cls(training_films=rows.count(), year_median=stats.get("released_year"),
                       meta_score_median=stats.get("meta_score"), runtime_median=stats.get("runtime"),
                       votes_p75=stats.get("no_of_votes"), as_of_year=as_of_year, genre_strings=genres.count(),
                       genres=genres, people=people)
        finally:
            rows.unpersist()

    # -- applying --------------------------------------------------------------

    def feature_names(self, positions: list[int]) -> dict[int, str]:
        """Names of some places of the input vector."""
        first, after = len(FEATURES_BEFORE_GENRES), len(FEATURES_BEFORE_GENRES) + self.genre_strings
        slots = [p - first for p in positions if first <= p < after]
        names = {first + r["slot"]: f"genre_{r['genre']}"
                 for r in (self.genres.where(F.col("slot").isin(slots)).collect() if slots else [])}
        return names | {p: FEATURES_BEFORE_GENRES[p] if p < first else FEATURES_AFTER_GENRES[p - after]
                        for p in positions if not first <= p < after}

    def transform(self, films: DataFrame, key: str, keep: list[str] | None = None) -> DataFrame:
        """Feature columns of parsed films (one output row per input row).

        Missing year, critic score and runtime take the fitted medians; name
        counts come from the fitted tables (unseen or NULL names count 0); the
        genre slot is NULL for a genre outside the vocabulary.
        """
        def lit_or_null(v):
            return F.lit(v).cast("double")

        year = F.coalesce(F.col("released_year").cast("double"), lit_or_null(self.year_median))
        meta = F.coalesce(F.col("meta_score"), lit_or_null(self.meta_score_median))
        runtime = F.coalesce(F.col("runtime"), lit_or_null(self.runtime_median))
        votes = F.col("no_of_votes")
        age = F.lit(float(self.as_of_year)) - year
        gross = F.coalesce(F.col("gross"), F.lit(0.0))

        def flag(c):
            return F.coalesce(c.cast("int"), F.lit(0))

        high = (F.lit(0) if self.votes_p75 is None
                else flag(votes.cast("double") > F.lit(float(self.votes_p75))))
        base = films.select(
            key, *(keep or []), year.alias("released_year"), age.alias("movie_age"),
            flag(age <= RECENT_MAX_AGE).alias("is_recent"), flag(age >= CLASSIC_MIN_AGE).alias("is_classic"),
            votes.alias("no_of_votes"),
            F.log1p(F.coalesce(votes, F.lit(0)).cast("double")).alias("log_votes"),
            high.alias("high_votes"), gross.alias("gross"), F.log1p(gross).alias("log_gross"),
            F.col("gross").isNotNull().cast("int").alias("has_gross"),
            meta.alias("meta_score"), F.col("meta_score").isNotNull().cast("int").alias("has_meta_score"),
            runtime.alias("runtime"), runtime.alias("runtime_filled"),
            flag(runtime > LONG_MOVIE_MINUTES).alias("is_long_movie"),
            flag(runtime < SHORT_MOVIE_MINUTES).alias("is_short_movie"),
            main_genre("genre").alias("main_genre"), F.col("genre"),
            F.floor(year / 10).cast("int").alias("_decade"),
            *[F.col(r) for r in PEOPLE_ROLES])
        out = (base.withColumn("decade", (F.col("_decade") * 10).cast("int")).drop("_decade")
               .join(self.genres.withColumnRenamed("slot", "genre_slot"), "genre", "left"))
        for role in PEOPLE_ROLES:
            counts = (self.people.where(F.col("role") == role)
                      .select(F.col("name").alias(role), F.col("films").alias(f"{role}_freq")))
            out = out.join(counts, role, "left").withColumn(
                f"{role}_freq", F.coalesce(F.col(f"{role}_freq"), F.lit(0)).cast("bigint"))
        return out.drop(*PEOPLE_ROLES)

    def assemble(self, features: DataFrame, output: str = "features") -> DataFrame:
        """Adds the model input vector in ``feature_names`` order.

        The genre indicators are a sparse one-hot block; a genre outside the
        vocabulary sets none of them. NULL numeric values enter as 0.
        """
        k = self.genre_strings
        spark = features.sparkSession
        # Fitting the encoder on indices 0..k gives k + 1 categories; dropping
        # the last one leaves k indicator slots and maps unseen genres to zeros.
        encoder = OneHotEncoder(inputCols=["_slot"], outputCols=["_genre_vec"], dropLast=True) \
            .fit(spark.range(k + 1).select(F.col("id").cast("double").alias("_slot")))
        filled = features.withColumn("_slot", F.coalesce(F.col("genre_slot"), F.lit(k)).cast("double"))
        for c in FEATURES_BEFORE_GENRES + FEATURES_AFTER_GENRES:
            filled = filled.withColumn(f"_f_{c}", F.coalesce(F.col(c).cast("double"), F.lit(0.0)))
        encoded = encoder.transform(filled)
        inputs = ([f"_f_{c}" for c in FEATURES_BEFORE_GENRES] + ["_genre_vec"]
                  + [f"_f_{c}" for c in FEATURES_AFTER_GENRES])
        assembled = VectorAssembler(inputCols=inputs, outputCol=output).transform(encoded)
        return assembled.drop("_slot", "_genre_vec", *[f"_f_{c}" for c in
                                                      FEATURES_BEFORE_GENRES + FEATURES_AFTER_GENRES])

    # -- persistence -----------------------------------------------------------

    def save(self, spark: SparkSession, path: str) -> None:
        scalars = {f.name: getattr(self, f.name) for f in fields(self) if f.name not in ("genres", "people")}
        spark.createDataFrame([(json.dumps(scalars),)], "state string") \
            .coalesce(1).write.mode("overwrite").text(f"{path}/state")
        self.genres.write.mode("overwrite").parquet(f"{path}/genres")
        self.people.write.mode("overwrite").parquet(f"{path}/people")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "FeatureState":
        text = spark.read.text(f"{path}/state").first()
        if text is None:
            raise FileNotFoundError(f"no feature state under {path}")
        scalars = json.loads(text[0])
        return cls(genres=spark.read.parquet(f"{path}/genres"), people=spark.read.parquet(f"{path}/people"), **scalars)

    def statistics_row(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame(
            [(self.training_films, self.year_median, self.meta_score_median, self.runtime_median,
              self.votes_p75, self.as_of_year, self.genre_strings)],
            "training_films bigint, year_median double, meta_score_median double, "
            "runtime_median double, votes_p75 double, as_of_year int, genre_strings bigint")


def feature_quantiles(rows: DataFrame, approximate: bool = False) -> dict[str, float | None]:
    """Medians of year, critic score and runtime and the 75th percentile of votes.

    Exact figures come from one pass over an unpivoted (column, value) frame, estimates from
    one pass that counts the values and one that sketches them.
    """
    wanted = dict.fromkeys(MEDIAN_COLUMNS, 0.5) | {"no_of_votes": HIGH_VOTES_QUANTILE}
    if approximate:
        sizes = rows.agg(*[F.count(c).alias(c) for c in wanted]).first()
        return rows.agg(*[F.percentile_approx(F.col(c).cast("double"), aimed(q, sizes[c]), 10000).alias(c)
                          for c, q in wanted.items()]).first().asDict()
    cells = F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("double").alias("value"))
                      for c in wanted])
    long = rows.select(F.explode(cells).alias("c")).select("c.*")
    probs = {"p50": 0.5, "p75": HIGH_VOTES_QUANTILE}
    q = exact_quantiles(long, ["column"], "value", probs, few_groups=True)
    got = {r["column"]: r for r in q.collect()}
    return {c: (got[c]["p75" if p == HIGH_VOTES_QUANTILE else "p50"] if c in got else None)
            for c, p in wanted.items()}


def genre_counts(rows: DataFrame) -> DataFrame:
    """(genre, films) per whole genre string."""
    return rows.where(F.col("genre").isNotNull()).groupBy("genre").agg(
        F.count(F.lit(1)).alias("films"))


def genre_vocabulary(rows: DataFrame) -> DataFrame:
    """(genre, slot, films): slots number the genre strings in code-point order."""
    numbered = number_rows(genre_counts(rows), "genre", "slot", drop_order=False)
    return numbered.select("genre", (F.col("slot") - 1).cast("int").alias("slot"), "films")


def people_counts(rows: DataFrame) -> DataFrame:
    """(role, name, films): training rows per name, separately for each role."""
    cells = F.array(*[F.struct(F.lit(r).alias("role"), F.col(r).alias("name")) for r in PEOPLE_ROLES])
    long = rows.select(F.explode(cells).alias("c")).select("c.*").where(F.col("name").isNotNull())
    return long.groupBy("role", "name").agg(F.count(F.lit(1)).alias("films"))



FEATURE_TABLE_COLUMNS = [
    "row_id", "user_rating", "released_year", "movie_age", "is_recent", "is_classic", "no_of_votes",
    "log_votes", "high_votes", "gross", "log_gross", "has_gross", "meta_score", "has_meta_score",
    "runtime", "runtime_filled", "is_long_movie", "is_short_movie", "main_genre", "genre", "decade",
    "director_freq", "star1_freq", "star2_freq", "star3_freq", "star4_freq",
]


def feature_table(state: FeatureState, rows: DataFrame) -> DataFrame:
    """Model features of every training film, by name (genre as text)."""
    return state.transform(rows, "row_id", keep=["user_rating"]).select(*FEATURE_TABLE_COLUMNS)


def sparse_matrix(state: FeatureState, rows: DataFrame) -> DataFrame:
    """(row_id, position, feature, value, label): the model input as long rows.

    Each film has a row for every plain feature and one for its own genre; the indicators of
    all other genres are zero and left out. Positions are those of the input vector.
    """
    feats = state.transform(rows, "row_id", keep=["user_rating"])
    first = len(FEATURES_BEFORE_GENRES)
    places = list(range(first)) + [first + state.genre_strings + i for i in range(len(FEATURES_AFTER_GENRES))]
    cells = [F.struct(F.lit(i).alias("position"), F.lit(c).alias("feature"),
                      F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias("value"))
             for i, c in zip(places, FEATURES_BEFORE_GENRES + FEATURES_AFTER_GENRES)]
    cells.append(F.struct((F.col("genre_slot") + first).alias("position"),
                          F.concat(F.lit("genre_"), "genre").alias("feature"), F.lit(1.0).alias("value")))
    return feats.select("row_id", F.inline(F.array(*cells)), F.col("user_rating").alias("label")) \
        .where(F.col("position").isNotNull())


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) for the feature state, over ``film_records``.
# ---------------------------------------------------------------------------

def _training_cte() -> str:
    from filmlytics.operators.cleaning import TRAINING_ROWS_SQL
    return f"WITH t AS ({TRAINING_ROWS_SQL})\n"


FEATURE_STATISTICS_SQL = _training_cte() + f"""SELECT count(*) AS training_films,
  median(released_year) AS year_median, median(meta_score) AS meta_score_median,
  median(runtime) AS runtime_median, quantile_cont(no_of_votes, 0.75) AS votes_p75,
  {AS_OF_YEAR} AS as_of_year, count(DISTINCT genre) AS genre_strings
FROM t"""

GENRE_VOCABULARY_SQL = _training_cte() + """SELECT genre,
  CAST(row_number() OVER (ORDER BY genre) - 1 AS INTEGER) AS slot, count(*) AS films
FROM t WHERE genre IS NOT NULL GROUP BY genre"""

PEOPLE_FREQUENCY_SQL = _training_cte() + "\nUNION ALL\n".join(
    f"SELECT '{r}' AS role, {r} AS name, count(*) AS films FROM t WHERE {r} IS NOT NULL GROUP BY {r}"
    for r in PEOPLE_ROLES)


def _features_select(source: str, key: str, stats: str, keep: str = "") -> str:
    """DuckDB SELECT of the feature columns of parsed rows in ``source``."""
    freq = ",\n  ".join(
        f"coalesce((SELECT count(*) FROM t WHERE t.{r} = f.{r}), 0) AS {r}_freq" for r in PEOPLE_ROLES)
    return f"""SELECT {key}, {keep}
  coalesce(CAST(released_year AS DOUBLE), s.year_median) AS released_year,
  {AS_OF_YEAR} - coalesce(CAST(released_year AS DOUBLE), s.year_median) AS movie_age,
  CAST(coalesce({AS_OF_YEAR} - coalesce(CAST(released_year AS DOUBLE), s.year_median) <= {RECENT_MAX_AGE}, false) AS INTEGER) AS is_recent,
  CAST(coalesce({AS_OF_YEAR} - coalesce(CAST(released_year AS DOUBLE), s.year_median) >= {CLASSIC_MIN_AGE}, false) AS INTEGER) AS is_classic,
  no_of_votes,
  ln(1 + CAST(coalesce(no_of_votes, 0) AS DOUBLE)) AS log_votes,
  CAST(coalesce(no_of_votes > s.votes_p75, false) AS INTEGER) AS high_votes,
  coalesce(gross, 0.0) AS gross, ln(1 + coalesce(gross, 0.0)) AS log_gross,
  CAST(gross IS NOT NULL AS INTEGER) AS has_gross,
  coalesce(meta_score, s.meta_median) AS meta_score,
  CAST(meta_score IS NOT NULL AS INTEGER) AS has_meta_score,
  coalesce(runtime, s.runtime_median) AS runtime, coalesce(runtime, s.runtime_median) AS runtime_filled,
  CAST(coalesce(coalesce(runtime, s.runtime_median) > {LONG_MOVIE_MINUTES}, false) AS INTEGER) AS is_long_movie,
  CAST(coalesce(coalesce(runtime, s.runtime_median) < {SHORT_MOVIE_MINUTES}, false) AS INTEGER) AS is_short_movie,
  split_part(genre, ',', 1) AS main_genre, genre,
  (SELECT CAST(v.slot AS INTEGER) FROM v WHERE v.genre = f.genre) AS genre_slot,
  CAST(floor(coalesce(CAST(released_year AS DOUBLE), s.year_median) / 10) * 10 AS INTEGER) AS decade,
  {freq}
FROM {source} AS f, {stats} AS s"""


_STATS_CTE = """, s AS (SELECT median(released_year) AS year_median, median(meta_score) AS meta_median,
  median(runtime) AS runtime_median, quantile_cont(no_of_votes, 0.75) AS votes_p75 FROM t),
v AS (SELECT genre, row_number() OVER (ORDER BY genre) - 1 AS slot FROM (SELECT DISTINCT genre FROM t
  WHERE genre IS NOT NULL))
"""

FILM_FEATURE_TABLE_SQL = _training_cte() + _STATS_CTE + "SELECT " + ", ".join(FEATURE_TABLE_COLUMNS) + \
    " FROM (" + _features_select("t", "row_id", "s", "user_rating,") + ")"


def _matrix_cells_sql() -> str:
    before = [f"SELECT row_id, user_rating AS label, {i} AS position, '{c}' AS feature, "
              f"CAST(coalesce({c}, 0) AS DOUBLE) AS value FROM f" for i, c in enumerate(FEATURES_BEFORE_GENRES)]
    genres = [f"SELECT f.row_id, f.user_rating, CAST({len(FEATURES_BEFORE_GENRES)} + v.slot AS INTEGER), "
              "'genre_' || v.genre, 1.0 FROM f JOIN v ON f.genre_slot = v.slot"]
    after = [f"SELECT row_id, user_rating, {len(FEATURES_BEFORE_GENRES)} + (SELECT count(*) FROM v) + {i}, "
             f"'{c}', CAST(coalesce({c}, 0) AS DOUBLE) FROM f" for i, c in enumerate(FEATURES_AFTER_GENRES)]
    return "\nUNION ALL\n".join(before + genres + after)


SPARSE_MATRIX_SQL = _training_cte() + _STATS_CTE + ", f AS (" + \
    _features_select("t", "row_id", "s", "user_rating,") + "), c AS (" + _matrix_cells_sql() + \
    ")\nSELECT row_id, CAST(position AS INTEGER) AS position, feature, value, label FROM c"

REQUEST_FEATURE_COLUMNS = [
    "request_id", "released_year", "movie_age", "is_recent", "is_classic", "no_of_votes", "log_votes",
    "high_votes", "gross", "log_gross", "has_gross", "meta_score", "has_meta_score", "runtime",
    "runtime_filled", "is_long_movie", "is_short_movie", "main_genre", "genre_slot", "decade",
    "director_freq", "star1_freq", "star2_freq", "star3_freq", "star4_freq",
]


def _request_features_sql() -> str:
    from filmlytics.operators.cleaning import parsed_films_sql
    from filmlytics.operators.requests import PARSE_RATING_REQUESTS_SQL
    parsed = parsed_films_sql(
        "(SELECT *, NULL AS row_id, NULL AS user_rating FROM (" + PARSE_RATING_REQUESTS_SQL
        + ") WHERE NOT corrupt) AS p").replace("SELECT row_id,", "SELECT request_id, row_id,", 1)
    return (_training_cte() + _STATS_CTE + f", q AS ({parsed})\nSELECT "
            + ", ".join(REQUEST_FEATURE_COLUMNS) + " FROM ("
            + _features_select("q", "request_id", "s") + ")")


REQUEST_FEATURES_SQL = _request_features_sql()


def request_features(state: FeatureState, parsed_requests: DataFrame) -> DataFrame:
    """Features of parsed, non-corrupt requests from the fitted training state only."""
    return state.transform(parsed_requests, "request_id").select(*REQUEST_FEATURE_COLUMNS)


def align_features(df: DataFrame, columns: list[str], keep: list[str] | None = None) -> DataFrame:
    """Exactly ``columns`` in order: absent ones added as 0.0, unknown ones dropped."""
    present = set(df.columns)
    return df.select(*(keep or []), *[
        (F.col(c).cast("double") if c in present else F.lit(0.0)).alias(c) for c in columns])
