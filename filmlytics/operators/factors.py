"""Which factors drive revenue when the others are held equal."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FACTORS = ["released_year", "runtime", "user_rating", "meta_score", "no_of_votes"]


def gross_factors(films: DataFrame) -> DataFrame:
    """Weights of five columns in a least-squares fit of revenue, all scaled to mean 0 and deviation 1.

    Films with a null in any of the six columns are left out. One row per column, with the films
    used, its weight and the weight's standard error. Both are null if a column is constant or the
    weights are not unique, the error also if no more than six films are used.

    One pass over the films gives their correlations, which are all that the fit needs.
    """
    columns = [*FACTORS, "gross"]
    used = films.select(*[F.col(c).cast("double").alias(c) for c in columns]).dropna()
    pairs = [(i, j) for i in range(6) for j in range(i)]
    found = used.agg(F.count("*").alias("n"), *[(F.min(c) < F.max(c)).alias(c) for c in columns],
                     *[F.covar_pop(columns[i], columns[j]).alias(f"r{i}{j}") for i, j in pairs],
                     *[F.stddev_pop(c).alias(f"s{i}") for i, c in enumerate(columns)]).first()
    n, weights, errors = found["n"], [None] * 5, [None] * 5
    if all(found[c] for c in columns):
        r = np.eye(6)
        for i, j in pairs:
            r[i, j] = r[j, i] = found[f"r{i}{j}"] / found[f"s{i}"] / found[f"s{j}"]
        if np.linalg.eigvalsh(r[:5, :5])[0] > 1e-10:
            inverse = np.linalg.inv(r[:5, :5])
            weights = inverse @ r[:5, 5]
            if n > 6:
                unexplained = max(0.0, 1 - float(r[:5, 5] @ weights))
                errors = np.sqrt(unexplained / (n - 6) * np.diag(inverse)).tolist()
            weights = weights.tolist()
    return films.sparkSession.createDataFrame(list(zip(FACTORS, [n] * 5, weights, errors)),
                                              "column_name string, films bigint, coefficient double, std_error double")
