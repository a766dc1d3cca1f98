"""Text quality by a sparse ensemble of rules.

A small random forest is grown over statistics of labelled texts. Each path from a root to a
node becomes a rule, a conjunction of limits on statistics. A logistic regression with an L1
penalty (lasso) weighs the rules and drops most of them; what is left is compiled into one
Spark column, so that scoring a corpus needs neither Python nor the models.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from filmlytics.llm.common import read_documents, stored
from filmlytics.llm.language_id import held_out
from filmlytics.llm.samples import labelled_texts
from filmlytics.sources.tables import read_table

# Labelled texts that are learned from, at most.
LEARNED_TEXTS = 20_000
TREES, DEPTH, PENALTY = 20, 4, 0.001
# Texts with a lower score count as bad.
LEAST_SCORE = 0.3

_LIMIT = re.compile(r"^( *)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)$")


def _share(count: Column, of: Column) -> Column:
    return F.coalesce(count / F.nullif(of, F.lit(0)), F.lit(0.0)).cast("double")


def _among(text: Column, characters: str) -> Column:
    return F.length(text) - F.length(F.translate(text, characters, ""))


def statistics(text: str) -> Column:
    """A struct of statistics of one text; a null text counts as empty."""
    def of(x: Column) -> Column:
        size, words, lines = F.length(x["text"]), F.size(x["words"]), F.size(x["lines"])
        return F.struct(
            F.log1p(words).alias("words"),
            _share(size, words).alias("characters_per_word"),
            _share(F.size(F.array_distinct(x["words"])), F.sqrt(words.cast("double"))).alias("different_words"),
            _share(F.size(F.array_distinct(x["words"])), words).alias("different_word_share"),
            _share(lines - F.size(F.array_distinct(x["lines"])), lines).alias("repeated_lines"),
            _share(_among(x["text"], "#*$%&|<>@^~{}[]\\=+_"), size).alias("symbols"),
            _share(_among(x["text"], "ABCDEFGHIJKLMNOPQRSTUVWXYZ"), size).alias("capitals"),
            _share(_among(x["text"], "0123456789"), size).alias("digits"),
            _share(_among(x["text"], "!?"), words).alias("shouts"),
            _share(_among(x["text"], ".,;:"), words).alias("stops"))

    given = F.coalesce(F.col(text), F.lit(""))
    parts = F.struct(given.alias("text"), F.filter(F.split(given, "\\s+"), lambda w: w != "").alias("words"),
                     F.filter(F.split(given, "\n"), lambda w: w != "").alias("lines"))
    return F.transform(F.array(parts), of)[0]


@dataclass(frozen=True)
class Rule:
    """Limits that all hold: (statistic, whether it is over the limit, limit)."""

    limits: tuple[tuple[str, bool, float], ...]

    def holds(self, statistic: Callable[[str], Column]) -> Column:
        return reduce(lambda a, b: a & b, [statistic(n) > limit if over else statistic(n) <= limit
                                           for n, over, limit in self.limits])


@dataclass(frozen=True)
class RuleEnsemble:
    """Weighted rules; the score is the chance that a text is good."""

    intercept: float
    rules: tuple[tuple[Rule, float], ...]

    def score(self, text: str) -> Column:
        """The score of a text column (0 to 1), from statistics that are computed once."""
        def of(x: Column) -> Column:
            weights = [F.when(r.holds(lambda n: x[n]), w).otherwise(0.0) for r, w in self.rules]
            return 1 / (1 + F.exp(-reduce(lambda a, b: a + b, weights, F.lit(self.intercept))))
        return F.transform(F.array(statistics(text)), of)[0]


def _rules(forest, names: list[str]) -> list[Rule]:
    """The distinct paths of all trees, from their printed form."""
    found: dict[Rule, None] = {}
    for tree in forest.trees:
        path: list[tuple[int, tuple[str, bool, float]]] = []
        for line in tree.toDebugString.splitlines():
            if m := _LIMIT.match(line):
                depth = len(m[1])
                path = [p for p in path if p[0] < depth] + [(depth, (names[int(m[2])], m[3] == ">", float(m[4])))]
                found[Rule(tuple(limit for _, limit in path))] = None
    return list(found)


def learn_quality(labelled: DataFrame) -> RuleEnsemble:
    """Learn from ``text`` and ``quality`` (1 good, 0 bad; null rows are left out).

    If all labels are the same, or there are none, every text gets that label's chance
    (with one good and one bad text added), and no rules.
    """
    rows = labelled.where("quality is not null").select(statistics("text").alias("s"), F.col("quality").cast("double").alias("label"),
                                                        F.xxhash64("text").alias("_order"))
    # Copies of a text count once, so that they can't fill the sample.
    rows = stored(rows.dropDuplicates(["_order", "label"]).orderBy("_order", "label").limit(LEARNED_TEXTS).drop("_order"), "labelled_statistics")
    n, good = rows.agg(F.count("*"), F.coalesce(F.sum("label"), F.lit(0.0))).first()
    if good in (0, n):
        from math import log
        return RuleEnsemble(log((good + 1) / (n - good + 1)), ())
    names = rows.schema["s"].dataType.names
    # One partition: the sample is bounded, and a fit then does not depend on the cluster.
    rows = rows.coalesce(1).sortWithinPartitions("label", "s").cache()
    data = rows.select("label", array_to_vector(F.array(*[F.col("s")[n] for n in names])).alias("features"))
    forest = RandomForestClassifier(numTrees=TREES, maxDepth=DEPTH, seed=1, minInstancesPerNode=5).fit(data)
    rules = _rules(forest, names)
    holds = F.array(*[r.holds(lambda n: F.col("s")[n]).cast("double") for r in rules])
    fitted = LogisticRegression(elasticNetParam=1.0, regParam=PENALTY, standardization=False, maxIter=60).fit(
        rows.select("label", array_to_vector(holds).alias("features")))
    rows.unpersist()
    return RuleEnsemble(float(fitted.intercept), tuple((r, float(w)) for r, w in zip(rules, fitted.coefficients) if w))


def with_quality(docs: DataFrame, ensemble: RuleEnsemble) -> DataFrame:
    """``docs`` (with ``text``) and ``score`` (0 to 1), which replaces a column of that name.
    A null text is scored as an empty one."""
    return docs.withColumn("score", ensemble.score("text"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of all documents of a folder, learned from the labels of four fifths of them."""
    docs = read_documents(spark, folder, "doc_id", "text").withColumn("held_out", held_out("doc_id", 5, 0))
    ensemble = learn_quality(labelled_texts(docs.where("not held_out"), read_table(spark, folder, "labels"), "quality", LEARNED_TEXTS))
    return with_quality(docs, ensemble).select(
        "doc_id", "held_out", "score", (F.col("score") >= LEAST_SCORE).cast("int").alias("predicted"))
