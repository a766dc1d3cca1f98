"""Quality rules per document and per host, in Spark's own functions only.

Each text is measured and judged by fixed rules. The rates at which a host's documents
break the rules are then shrunk towards the rate of all hosts, with a beta prior fitted to
the hosts themselves, so that a host with few documents is not judged by chance. All
documents of a host that breaks rules nearly always are rejected with it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from filmlytics.llm.common import read_documents, stored

FEWEST_WORDS = 50
MOST_REPEATED = 50  # percent of words in repeated three-word windows
# A host fails if its shrunk rate of failures is this high.
HOST_LIMIT = 0.8

_SPACE = " \t\n\x0b\x0c\r"
_SYMBOLS = "#*$%&|<>"


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """Compute ``value`` once and use it as often as needed, also inside other functions."""
    return F.transform(F.array(value), use)[0]


def _words(text: Column) -> Column:
    """Runs without white space from U+0009 to U+000D or U+0020."""
    return F.filter(F.split(text, "[\\x20\\x09-\\x0D]+"), lambda w: w != "")


def _n_repeated(words: Column) -> Column:
    """How many words lie in a three-word window that the text holds more than once."""
    def count(w: Column) -> Column:
        windows = F.transform(F.sequence(F.lit(0), F.size(w) - 3), lambda i: F.struct(
            F.xxhash64(F.get(w, i), F.get(w, i + 1), F.get(w, i + 2)).alias("h"), i.alias("i")))
        repeated = _let(F.sort_array(windows), lambda s: F.filter(s, lambda x, k: (
            F.get(s, k - 1)["h"].eqNullSafe(x["h"])) | (F.get(s, k + 1)["h"].eqNullSafe(x["h"]))))
        places = F.sort_array(F.transform(repeated, lambda x: x["i"]))
        # Each window adds three words, less those that the window before it has added.
        return F.aggregate(places, F.struct(F.lit(0).alias("n"), F.lit(-3).alias("at")), lambda s, i: F.struct(
            (s["n"] + F.least(F.lit(3), i - s["at"])).alias("n"), i.alias("at")), lambda s: s["n"])
    return _let(words, lambda w: F.when(F.size(w) > 3, count(w)).otherwise(0))


def _n_repeated_lines(text: Column) -> Column:
    lines = F.filter(F.split(text, "\n"), lambda x: F.translate(x, _SPACE, "") != "")
    return _let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x)))


def measures(text: str) -> dict[str, Column]:
    """Counts over one text column; a null text counts as empty."""
    given = F.coalesce(F.col(text), F.lit(""))
    return {
        "n_words": F.size(_words(given)),
        "word_chars": F.length(F.translate(given, _SPACE, "")),
        "n_symbols": F.length(given) - F.length(F.translate(given, _SYMBOLS, "")),
        "n_dup_lines": _n_repeated_lines(given),
        "n_repeat_words": _n_repeated(_words(given)),
    }


def host_verdicts(judged: DataFrame, host: str = "source") -> DataFrame:
    """One row per host: documents, failures, shrunk failure rate and verdict.

    The prior's mean and weight come from the mean and the variance of the hosts' own rates
    (by moments). Without spread between hosts every host gets the common rate.
    """
    hosts = judged.groupBy(host).agg(F.count("*").alias("n_docs"), F.sum(F.col("base_failed").cast("long")).alias("n_failed"))
    rate = F.col("n_failed") / F.col("n_docs")
    prior = hosts.agg((F.sum("n_failed") / F.sum("n_docs")).alias("mean"), F.var_pop(rate).alias("spread"),
                      F.avg(1 / F.col("n_docs")).alias("noise"))
    # Spread beyond what chance gives hosts of these sizes.
    common = F.col("mean") * (1 - F.col("mean"))
    true_spread = F.greatest(F.col("spread") - common * F.col("noise"), F.lit(1e-6))
    prior = prior.select("mean", F.greatest(common / true_spread - 1, F.lit(1.0)).alias("weight"))
    return (hosts.join(F.broadcast(prior))  # one row
            .withColumn("failure_rate", (F.col("n_failed") + F.col("mean") * F.col("weight")) / (F.col("n_docs") + F.col("weight")))
            .select(host, "n_docs", "n_failed", "failure_rate", (F.col("failure_rate") >= HOST_LIMIT).alias("host_failed")))


def judge_documents(docs: DataFrame, host: str = "source") -> DataFrame:
    """Measures and verdicts for each row of ``docs`` (``doc_id``, ``text`` and the host).

    Returns ``doc_id``, the measures, ``base_failed`` (fewer than ``FEWEST_WORDS`` words, or
    over ``MOST_REPEATED`` percent of them in repeated windows), ``host_failure_rate`` and
    ``kept``. A null text counts as empty and fails; documents without a host are one host of
    their own. Rows are judged one by one, so repeated rows get the same verdict; an empty
    table gives an empty one.
    """
    found = {n: c.cast("long") for n, c in measures("text").items()}
    judged = docs.select("doc_id", F.col(host).alias("host"), *[c.alias(n) for n, c in found.items()])
    judged = stored(judged.withColumn("base_failed", (F.col("n_words") < FEWEST_WORDS)
                                      | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))), "measures")
    hosts = host_verdicts(judged, "host").select(F.col("host").alias("_host"), "failure_rate", "host_failed")
    return judged.join(hosts, F.col("host").eqNullSafe(F.col("_host"))).select(
        "doc_id", *found, "base_failed", F.col("failure_rate").alias("host_failure_rate"),
        (~F.col("base_failed") & ~F.col("host_failed")).alias("kept"))


def document_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Rule verdicts for every document of a folder."""
    return judge_documents(read_documents(spark, folder, "doc_id", "text", "source"))
