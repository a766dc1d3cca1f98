"""Named queries over a data folder: each takes ``(spark, folder)`` and returns a DataFrame.

``folder`` holds one Parquet dataset per input table (``film_records``,
``rating_requests``, ``model_outputs``, ``tuning_trials``, ``stop_terms``).
Reports read the stored film table, which the load job writes once per
source version into the session's shared checkpoint folder.
"""

from __future__ import annotations

import threading
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filmlytics.ml import features, scoring, training, tuning
from filmlytics.operators import (cleaning, duplicates, evaluation, factors, monitoring, people, reports, requests, splits,
                                  text, trials)
from filmlytics.plans import jobs
from filmlytics.session import apply_defaults, dataset_folder
from filmlytics.sources.store import path_fingerprint, publish_once
from filmlytics.sources.tables import read_film_records, read_table, table_path
from filmlytics.streaming import requests as streams

_locks: dict[str, threading.Lock] = {}
_locks_guard = threading.Lock()


def _lock_for(path: str) -> threading.Lock:
    """One lock per stored table, so jobs running side by side build it once."""
    with _locks_guard:
        return _locks.setdefault(path, threading.Lock())


def film_table(spark: SparkSession, folder: str) -> DataFrame:
    """The stored film table for ``folder``, running the load job when the export changed."""
    apply_defaults(spark)
    source = table_path(folder, "film_records")
    key = (source, path_fingerprint(spark, source))
    target = dataset_folder(spark, folder, "films", "v%d_%d_%d" % key[1])
    with _lock_for(target):
        publish_once(spark, lambda: cleaning.stored_films(read_film_records(spark, folder)), target)
    return spark.read.parquet(target)


def stop_terms(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "stop_terms")


# --- loading and cleaning ---------------------------------------------------

def clean_films(spark: SparkSession, folder: str) -> DataFrame:
    """Typed film records with re-delivered copies collapsed."""
    apply_defaults(spark)
    return cleaning.clean_films(read_film_records(spark, folder))


def ingest_films(spark: SparkSession, folder: str) -> DataFrame:
    """Run the load job into a fresh stored table and return it as read back."""
    apply_defaults(spark)
    target = dataset_folder(spark, folder, "ingest_films")
    return jobs.ingest_films(spark, read_film_records(spark, folder), target)


def training_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Complete, labelled, de-duplicated films for model fitting."""
    apply_defaults(spark)
    return cleaning.training_rows(read_film_records(spark, folder))


# --- reports ----------------------------------------------------------------

def film_coverage_counts(spark, folder):
    return reports.coverage_counts(film_table(spark, folder))


def numeric_correlation_matrix(spark, folder):
    return reports.correlation_matrix(film_table(spark, folder))


def top_correlated_pairs(spark, folder):
    return reports.top_correlated_pairs(film_table(spark, folder))


def gross_correlations(spark, folder):
    return reports.gross_correlations(film_table(spark, folder))


def popular_titles(spark, folder):
    return reports.popular_titles(film_table(spark, folder))


def approx_popular_titles(spark, folder):
    return reports.popular_titles(film_table(spark, folder), approximate=True)


def top_recommendations(spark, folder):
    return reports.top_recommendations(film_table(spark, folder))


def popular_genres(spark, folder):
    return reports.popular_genres(film_table(spark, folder))


def revenue_bands(spark, folder):
    return reports.revenue_bands(film_table(spark, folder))


def revenue_by_rating_band(spark, folder):
    return reports.revenue_by_rating_band(film_table(spark, folder))


def gross_box_stats(spark, folder):
    return reports.gross_box_stats(film_table(spark, folder))


def approx_gross_box_stats(spark, folder):
    return reports.gross_box_stats(film_table(spark, folder), approximate=True)


def revenue_by_genre(spark, folder):
    return reports.revenue_by_genre(film_table(spark, folder))


def approx_revenue_by_genre(spark, folder):
    return reports.revenue_by_genre(film_table(spark, folder), approximate=True)


def revenue_by_decade(spark, folder):
    return reports.revenue_by_decade(film_table(spark, folder))


def approx_revenue_by_decade(spark, folder):
    return reports.revenue_by_decade(film_table(spark, folder), approximate=True)


def revenue_by_director(spark, folder):
    return reports.revenue_by_director(film_table(spark, folder))


def frequent_collaborators(spark, folder):
    return reports.frequent_collaborators(film_table(spark, folder))


def release_calendar_report(spark, folder):
    apply_defaults(spark)
    return reports.release_calendar(read_film_records(spark, folder), read_table(spark, folder, "film_releases"))


def people_track_record(spark, folder):
    apply_defaults(spark)
    return people.people_track_record(read_film_records(spark, folder), read_table(spark, folder, "film_releases"))


def gross_factors(spark, folder):
    return factors.gross_factors(film_table(spark, folder))


def duplicate_films(spark, folder):
    return duplicates.duplicate_films(film_table(spark, folder), stop_terms(spark, folder))


# --- monitoring -------------------------------------------------------------

def export_quality_report(spark, folder):
    """Audit the raw export before it is loaded."""
    apply_defaults(spark)
    return monitoring.export_quality(read_film_records(spark, folder))


def input_drift_report(spark, folder):
    """Compare each day's requests with the films that the models learn from."""
    return monitoring.input_drift(rating_requests(spark, folder), _training(spark, folder))


def score_drift_report(spark, folder):
    """Compare each day's served ratings with the hold-out predictions."""
    apply_defaults(spark)
    return monitoring.score_drift(read_table(spark, folder, "served_scores"),
                                  read_table(spark, folder, "model_outputs"))


# --- synopsis analytics -----------------------------------------------------

def overview_lengths(spark, folder):
    return text.overview_lengths(film_table(spark, folder))


def overview_summary(spark, folder):
    return text.overview_summary(film_table(spark, folder))


def overview_length_histogram(spark, folder):
    return text.overview_length_histogram(film_table(spark, folder))


def overview_keywords(spark, folder):
    return text.overview_keywords(film_table(spark, folder), stop_terms(spark, folder))


def top_overview_keywords(spark, folder):
    return text.top_overview_keywords(film_table(spark, folder), stop_terms(spark, folder))


def top_main_genres(spark, folder):
    return text.top_main_genres(film_table(spark, folder))


def keywords_by_genre(spark, folder):
    return text.keywords_by_genre(film_table(spark, folder), stop_terms(spark, folder))


def genre_text_profile(spark, folder):
    return text.genre_text_profile(film_table(spark, folder))


def genre_term_weights(spark, folder):
    return text.genre_term_weights(film_table(spark, folder), stop_terms(spark, folder))


# --- prediction requests ----------------------------------------------------

def rating_requests(spark: SparkSession, folder: str) -> DataFrame:
    apply_defaults(spark)
    return read_table(spark, folder, "rating_requests")


def parse_rating_requests(spark, folder):
    return requests.parse_rating_requests(rating_requests(spark, folder))


def validate_rating_requests(spark, folder):
    return requests.validate_rating_requests(rating_requests(spark, folder))


def quarantine_bad_requests(spark, folder):
    """Write the quarantine table and the scorable requests; return the quarantine."""
    scorable_path = dataset_folder(spark, folder, "requests", "scorable")
    quarantine_path = dataset_folder(spark, folder, "requests", "quarantine")
    return jobs.quarantine_requests(spark, rating_requests(spark, folder),
                                    scorable_path, quarantine_path)


# --- recorded predictions and search histories ------------------------------

def regression_metrics(spark, folder):
    apply_defaults(spark)
    return evaluation.regression_metrics(read_table(spark, folder, "model_outputs"),
                                         read_film_records(spark, folder))


def prediction_errors(spark, folder):
    apply_defaults(spark)
    return evaluation.prediction_errors(read_table(spark, folder, "model_outputs"),
                                        read_film_records(spark, folder))


def verdict_bands(spark, folder):
    apply_defaults(spark)
    return evaluation.verdict_bands(read_table(spark, folder, "model_outputs"))


def median_prune_trials(spark, folder):
    apply_defaults(spark)
    return trials.median_prune(read_table(spark, folder, "tuning_trials"))


def best_trials(spark, folder):
    apply_defaults(spark)
    return trials.best_trials(read_table(spark, folder, "tuning_trials"))


def phase_two_bounds(spark, folder):
    apply_defaults(spark)
    return trials.phase_two_bounds(read_table(spark, folder, "tuning_trials"))


# --- model features -----------------------------------------------------------

def _training(spark, folder):
    """The training films of ``folder``'s current export, stored once per export version.

    Feature, split and model queries all start from the same training rows; they
    are derived from the raw export once and read back from Parquet afterwards.
    """
    apply_defaults(spark)
    source = table_path(folder, "film_records")
    key = (source, path_fingerprint(spark, source))
    target = dataset_folder(spark, folder, "training_rows", "v%d_%d_%d" % key[1])
    with _lock_for(target):
        publish_once(spark, lambda: cleaning.training_rows(read_film_records(spark, folder)), target)
    return spark.read.parquet(target)


def feature_statistics(spark, folder):
    state = features.FeatureState.fit(_training(spark, folder))
    return state.statistics_row(spark)


def approx_feature_statistics(spark, folder):
    state = features.FeatureState.fit(_training(spark, folder), approximate=True)
    return state.statistics_row(spark)


def genre_vocabulary(spark, folder):
    return features.genre_vocabulary(_training(spark, folder))


def people_frequency(spark, folder):
    return features.people_counts(_training(spark, folder))


def film_feature_table(spark, folder):
    rows = _training(spark, folder)
    return features.feature_table(features.FeatureState.fit(rows), rows)


def sparse_training_matrix(spark, folder):
    rows = _training(spark, folder)
    return features.sparse_matrix(features.FeatureState.fit(rows), rows)


def holdout_split(spark, folder):
    return splits.holdout_split(_training(spark, folder))


def kfold_assign(spark, folder):
    rows = _training(spark, folder)
    fitting = splits.holdout_split(rows).where(~F.col("in_test"))
    return splits.kfold_assign(fitting)


def request_features(spark, folder):
    state = features.FeatureState.fit(_training(spark, folder))
    parsed = requests.parse_rating_requests(rating_requests(spark, folder)).where(~F.col("corrupt"))
    return features.request_features(state, cleaning.parse_request_fields(parsed, ["request_id"]))


# --- rating models --------------------------------------------------------------

def model_path(spark: SparkSession, folder: str, name: str) -> str:
    """Where the model ``name`` trained on ``folder``'s current export is stored."""
    source = table_path(folder, "film_records")
    version = "v%d_%d_%d" % path_fingerprint(spark, source)
    return dataset_folder(spark, folder, "models", version, name)


def train_random_forest(spark, folder):
    """Fit and save the forest; return its hold-out predictions."""
    return training.training_job(spark, _training(spark, folder), "random_forest",
                                 model_path(spark, folder, "random_forest"))


def train_boosted_trees(spark, folder):
    """Fit and save the boosted model; return its hold-out predictions."""
    return training.training_job(spark, _training(spark, folder), "boosted_trees",
                                 model_path(spark, folder, "boosted_trees"))


def _fold_setup(spark, folder):
    rows = _training(spark, folder)
    split, fitting, _ = training.split_sides(rows)
    folds = splits.kfold_assign(fitting)
    state = features.FeatureState.fit(fitting)
    return rows, tuning.fold_matrix(state, fitting, folds)


def _fold_store(spark, folder):
    """Finished folds of all searches over the current export."""
    return tuning.FoldStore(spark, model_path(spark, folder, "folds"))


@contextmanager
def _matrix(spark, folder):
    rows, matrix = _fold_setup(spark, folder)
    try:
        yield rows, matrix
    finally:
        matrix.unpersist()


def _cross_validated(spark, folder, params):
    with _matrix(spark, folder) as (_, matrix):
        rows = tuning.cross_validate(matrix, params, store=_fold_store(spark, folder))
    return spark.createDataFrame(rows, "fold int, rmse double, running_mean double")


def cross_validate_params(spark, folder):
    """Five-fold cross-validation of the boosted model's default parameters."""
    return _cross_validated(spark, folder, None)


def cross_validate_small_boosting(spark, folder):
    """Five-fold cross-validation of a boosted model with ten trees of depth three."""
    return _cross_validated(spark, folder, {"n_estimators": 10, "max_depth": 3, "learning_rate": 0.3})


def broad_param_search(spark, folder):
    """Phase one of tuning over the broad space."""
    with _matrix(spark, folder) as (_, matrix):
        return tuning.trials_frame(spark, tuning.search(matrix, tuning.phase_one_space(), tuning.PHASE_ONE_TRIALS,
                                                        store=_fold_store(spark, folder)))


# Trials of the searches with few trees: two rounds, so that the second one can be pruned.
SMALL_TRIALS, SMALL_TRIALS_AFTER = 10, 5


def small_param_search(spark, folder):
    """Phase one of tuning over a space of few and shallow trees, with median pruning."""
    with _matrix(spark, folder) as (_, matrix):
        return tuning.trials_frame(spark, tuning.search(matrix, tuning.small_space(), SMALL_TRIALS, store=_fold_store(spark, folder)))


def tune_small_boosting(spark, folder):
    """Both phases of tuning with few and shallow trees; the model is saved apart from the others."""
    with _matrix(spark, folder) as (rows, matrix):
        return tuning.two_phase_tune(spark, matrix, rows, model_path(spark, folder, "small_boosting"), SMALL_TRIALS,
                                     SMALL_TRIALS_AFTER, space=tuning.small_space(), box=tuning.small_box,
                                     store=_fold_store(spark, folder))


def tune_boosted_trees(spark, folder):
    """Two-phase search, refit of the chosen parameters on all training films, save."""
    with _matrix(spark, folder) as (rows, matrix):
        return tuning.two_phase_tune(spark, matrix, rows, model_path(spark, folder, "tuned_boosting"),
                                     store=_fold_store(spark, folder))


def saved_models(spark, folder, names=tuple(training.MODEL_NAMES)) -> dict[str, str]:
    """Paths of saved models, running a training job for any that is missing."""
    paths = {name: model_path(spark, folder, name) for name in names}
    jobs_for = {"random_forest": train_random_forest, "boosted_trees": train_boosted_trees,
                "tuned_boosting": tune_boosted_trees}
    missing = [name for name, path in paths.items() if not training.model_exists(spark, path)]
    if missing:
        _training(spark, folder)
        from concurrent.futures import ThreadPoolExecutor
        # Independent trainings share the cluster: run them side by side.
        with ThreadPoolExecutor(max_workers=len(missing)) as pool:
            for job in [pool.submit(lambda n=n: jobs_for[n](spark, folder).count()) for n in missing]:
                job.result()
    return paths


def evaluate_models(spark, folder):
    paths = saved_models(spark, folder)
    return training.evaluate_saved_models(spark, _training(spark, folder), paths)


def feature_importance(spark, folder):
    return training.top_importances(spark, saved_models(spark, folder))


def forest_metrics(spark, folder):
    """Hold-out errors of the saved forest alone."""
    return training.evaluate_saved_models(spark, _training(spark, folder), saved_models(spark, folder, ["random_forest"]))


def forest_importance(spark, folder):
    """The most important features of the saved forest alone."""
    return training.top_importances(spark, saved_models(spark, folder, ["random_forest"]))


def save_load_model(spark, folder):
    """Save the forest to a fresh folder, reload it and compare hold-out predictions."""
    from filmlytics.ml.models import RatingModel
    from filmlytics.session import fresh_folder
    paths = saved_models(spark, folder, ["random_forest"])
    model = RatingModel.load(spark, paths["random_forest"])
    _, _, holdout = training.split_sides(_training(spark, folder))
    return training.save_load_check(spark, model, holdout, fresh_folder(spark, "save_load"))


def _loaded_models(spark, folder):
    from filmlytics.ml.models import RatingModel
    return {name: RatingModel.load(spark, path) for name, path in saved_models(spark, folder).items()}


def score_rating_requests(spark, folder):
    """Score every request with the model it names; quarantine the others."""
    return jobs.score_requests_job(
        spark, rating_requests(spark, folder), _loaded_models(spark, folder),
        dataset_folder(spark, folder, "scoring", "scores"),
        dataset_folder(spark, folder, "scoring", "quarantine"))


def forest_request_scores(spark, folder):
    """Score every valid request with the saved forest, whichever model it names; quarantine the others."""
    from filmlytics.ml.models import RatingModel
    model = RatingModel.load(spark, saved_models(spark, folder, ["random_forest"])["random_forest"])
    asked = rating_requests(spark, folder).withColumn("model_name", F.lit("random_forest"))
    return jobs.score_requests_job(spark, asked, {"random_forest": model}, dataset_folder(spark, folder, "forest_scoring", "scores"),
                                   dataset_folder(spark, folder, "forest_scoring", "quarantine"))


def rate_unrated_films(spark, folder):
    """Predict the rating of every film that has none with the saved forest."""
    from filmlytics.ml.models import RatingModel
    model = RatingModel.load(spark, saved_models(spark, folder, ["random_forest"])["random_forest"])
    return scoring.rate_films(clean_films(spark, folder).where("user_rating is null"), model)


def compare_models(spark, folder):
    """Hold-out errors of the saved forest and the saved boosted model, side by side."""
    return training.evaluate_saved_models(spark, _training(spark, folder),
                                          saved_models(spark, folder, ["random_forest", "boosted_trees"]))


def explain_predictions(spark, folder):
    """What each feature contributes to the saved boosted model's prediction of every hold-out film."""
    from filmlytics.ml import explain
    from filmlytics.ml.models import RatingModel
    path = saved_models(spark, folder, ["boosted_trees"])["boosted_trees"]
    model = RatingModel.load(spark, path)
    _, _, holdout = training.split_sides(_training(spark, folder))
    return explain.explain_films(holdout, model, explain.load_trees(spark, path, model))


def request_prediction_mix(spark, folder):
    return scoring.prediction_mix(score_rating_requests(spark, folder))


# --- streaming jobs -------------------------------------------------------------

def _stream_paths(spark, folder, job):
    """Output and progress of a stream over the requests' current files."""
    version = "v%d_%d_%d" % path_fingerprint(spark, table_path(folder, "rating_requests"))
    base = dataset_folder(spark, folder, "streams", version, job)
    return base + "/sink", base + "/checkpoint"


def stream_dedupe_requests(spark, folder):
    """Land each arriving request once."""
    apply_defaults(spark)
    sink, checkpoint = _stream_paths(spark, folder, "landing")
    stream = streams.read_request_stream(spark, table_path(folder, "rating_requests"))
    streams.run_to_end(streams.land_requests(stream, sink, checkpoint))
    return spark.read.parquet(sink)


def _monitor(spark, folder, job, start, read):
    """Land what has arrived, bring a monitor up to date and return its table."""
    stream_dedupe_requests(spark, folder)
    landed, _ = _stream_paths(spark, folder, "landing")
    sink, checkpoint = _stream_paths(spark, folder, job)
    streams.run_to_end(start(streams.read_request_stream(spark, landed), sink, checkpoint))
    return read(spark, sink, ended=True)


def stream_request_counts(spark, folder):
    """Requests, corrupt bodies and late senders per hour of arrival and channel."""
    return _monitor(spark, folder, "arrival_hours", streams.request_counts_stream, streams.request_counts)


def stream_requests_by_sent_hour(spark, folder):
    """Requests and their mean delay per hour in which clients sent them, and model."""
    return _monitor(spark, folder, "sent_hours", streams.requests_by_sent_hour_stream, streams.requests_by_sent_hour)


def stream_score_requests(spark, folder):
    apply_defaults(spark)
    base = _stream_paths(spark, folder, "scoring")[0]
    models = _loaded_models(spark, folder)
    stream = streams.read_request_stream(spark, table_path(folder, "rating_requests"))
    streams.run_to_end(streams.score_stream(stream, models, base + "/scores", base + "/quarantine",
                                            base + "/checkpoint"))
    return streams.read_batches(spark, base + "/scores", ", ".join(
        ["request_id bigint", "model_name string", "status string", "prediction double",
         "verdict string", "delta double"]))


# --- whole jobs -------------------------------------------------------------------

def eda_report(spark, folder):
    """Reload the stored film table and write every catalogue report; one row per report."""
    from filmlytics.session import fresh_folder
    return jobs.eda_report(spark, film_table(spark, folder), stop_terms(spark, folder),
                           fresh_folder(spark, "eda_report"))


def refresh_models(spark, folder):
    """Retrain forest, boosting and the tuned model concurrently, evaluate, publish.

    Models go to a new version folder; once all three are evaluated, the
    version is published as the current one. Returns the evaluation with paths.
    """
    from concurrent.futures import ThreadPoolExecutor

    from filmlytics.session import fresh_folder
    rows = _training(spark, folder)
    version = fresh_folder(spark, "model_versions")
    paths = {name: f"{version}/{name}" for name in training.MODEL_NAMES}

    def tuned():
        _, matrix = _fold_setup(spark, folder)
        try:
            return tuning.two_phase_tune(spark, matrix, rows, paths["tuned_boosting"])
        finally:
            matrix.unpersist()

    with ThreadPoolExecutor(max_workers=3) as pool:
        running = [pool.submit(lambda: training.training_job(
                       spark, rows, "random_forest", paths["random_forest"]).count()),
                   pool.submit(lambda: training.training_job(
                       spark, rows, "boosted_trees", paths["boosted_trees"]).count()),
                   pool.submit(tuned)]
        for job in running:
            job.result()
    evaluation_table = training.evaluate_saved_models(spark, rows, paths)
    current = dataset_folder(spark, folder, "models", "current")
    spark.createDataFrame([(version,)], "version string").coalesce(1).write.mode("overwrite").text(current)
    path_col = F.create_map(*[x for n, p in paths.items() for x in (F.lit(n), F.lit(p))])
    return evaluation_table.withColumn("path", path_col[F.col("model_name")])
