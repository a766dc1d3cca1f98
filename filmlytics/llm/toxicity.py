"""Toxic texts, also where their words are disguised.

Insults are often written so that word lists miss them: ``1d10t``, ``i d i o t``, ``idiooot``. The
disguise is seen as a noisy channel. Each suspicious token opens into a lattice: a digit or sign
may stand for letters or for itself, a repeated letter for one or two, a mark between single
letters for a space or for nothing. A character model, counted over all texts of the corpus, and
the cost of each change choose the likeliest way through (Viterbi).

The restored text is scored by how its words begin. Beginnings that labelled toxic texts hold
far more often than others are weighed by a logistic regression.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from filmlytics.llm.common import read_documents, stored, word_spans
from filmlytics.llm.language_id import held_out
from filmlytics.llm.samples import labelled_texts
from filmlytics.llm.tokens import text_bytes
from filmlytics.sources.tables import read_table

# Labelled texts that are learned from, at most.
LEARNED_TEXTS = 10_000
# How far a word's beginning must point to toxic texts: log-likelihood ratio against chance.
LEAST_EVIDENCE = 8.0
PENALTY = 0.00001
# Texts with this score or a higher one count as toxic.
LEAST_SCORE = 0.7

# What a digit or sign may stand for.
STANDS_FOR = {"0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g",
              "@": "a", "$": "s", "!": "i", "+": "t", "|": "il"}
# Costs of reading a sign as a letter or a digit as itself, a mark between single letters as a
# space, and a long repetition as one or two letters.
_SIGN, _DIGIT, _SPACE, _REPEAT = 1.0, 2.0, 2.0, 0.5

_LETTER = r"[^\W\d_]"
_SIGNS = re.escape("".join(STANDS_FOR))
_WIDE = rf"[\w{_SIGNS}]"
_SPACED = rf"(?<!\w)(?:{_LETTER}|[{_SIGNS}])(?:[ ._*-](?:{_LETTER}|[{_SIGNS}])){{3,}}(?!\w)"
_HINT = rf"[{_SIGNS}]{_LETTER}|({_LETTER})\%d\%d|{_LETTER}\${{1,2}}(?![\w$])"
_SUSPICIOUS = re.compile(f"{_HINT % (1, 1)}|{_SPACED}")
_TOKENS = re.compile(rf"{_SPACED}|(?<!{_WIDE})(?={_WIDE}*?(?:{_HINT % (1, 1)})){_WIDE}+")

# Classes of bytes that the character model tells apart: no letter, a to z, digits, bytes of others.
_CLASSES = 96
_BYTE = np.arange(256)
_CLASS = np.select([(_BYTE | 32 >= 97) & (_BYTE | 32 <= 122) & (_BYTE < 128), (_BYTE >= 48) & (_BYTE <= 57), _BYTE == 0xC3, _BYTE >= 0xC0,
                    _BYTE >= 0x80], [(_BYTE | 32) - 96, 27, 92, 93, 28 + (_BYTE & 63)], 0).astype(np.int32)
_LETTERS = (_CLASS > 0) & (_CLASS != 27)
_SIGN_BYTE, _MARK_BYTE = (np.isin(_BYTE, list(x.encode())) for x in ("".join(STANDS_FOR), " ._*-"))
# Beginnings of words that are looked at, in bytes.
_SHORTEST, _LONGEST = 3, 7


@lru_cache(maxsize=100_000)
def _classes(text: str) -> tuple[int, ...]:
    return tuple(_CLASS[np.frombuffer(text.encode(), np.uint8)].tolist())


def _lattice(token: str) -> Iterator[list[tuple[str, float]]]:
    """For each place of a token, what may be meant there and at what cost."""
    spaced, i = re.fullmatch(_SPACED, token) is not None, 0
    while i < len(token):
        c, run = token[i], 1
        while not spaced and i + run < len(token) and token[i + run] == c:
            run += 1
        if not c.isalpha():
            run = 1
            own = [("", 0.0), (" ", _SPACE)] if spaced and i % 2 else [(c, _DIGIT)] if c.isdigit() else [(" ", 0.0)]
            yield own + [(x, _SIGN) for x in STANDS_FOR.get(c, "") if not spaced or i % 2 == 0]
        else:
            yield [(c * run, 0.0)] if run < 3 else [(c, _REPEAT), (c * 2, _REPEAT)]
        i += run


@dataclass(frozen=True)
class CharacterModel:
    """Costs (negative log chances) of a byte's class after the two before it."""

    costs: np.ndarray

    @staticmethod
    def of(counts: np.ndarray) -> CharacterModel:
        """From counts of three classes in a row; rare contexts lean on shorter ones."""
        chance = (counts.sum(axis=(0, 1)) + 1) / (counts.sum() + _CLASSES)
        for n in (counts.sum(axis=0), counts):
            chance = (n + 4 * chance) / (n.sum(axis=-1, keepdims=True) + 4)
        return CharacterModel(-np.log(chance).astype(np.float32))

    @cached_property
    def _rows(self) -> dict[tuple[int, int], list[float]]:
        return {}

    def restore(self, token: str) -> str:
        """The likeliest plain writing of a token in lower case."""
        # For each pair of last classes: cost so far and what was written, newest first.
        states: dict[tuple[int, int], tuple[float, tuple | None]] = {(0, 0): (0.0, None)}
        for ways in [*_lattice(token), [(" ", 0.0)]]:
            found: dict[tuple[int, int], tuple[float, tuple | None]] = {}
            for state, (cost, written) in states.items():
                for text, price in ways:
                    at, total = state, cost + price
                    for c in _classes(text):
                        if at not in self._rows:
                            self._rows[at] = self.costs[at].tolist()
                        total += self._rows[at][c]
                        at = (at[1], c)
                    if at not in found or total < found[at][0]:
                        found[at] = total, (written, text)
            states = found
        way, parts = min(states.values(), key=lambda s: s[0])[1], []
        while way:
            way, text = way
            parts.append(text)
        return "".join(reversed(parts[1:]))


class Restorer:
    """Restores whole texts; each suspicious token is decoded once."""

    def __init__(self, model: CharacterModel):
        self._token = lru_cache(maxsize=200_000)(model.restore)

    def __call__(self, text: str) -> str:
        """A text in lower case with suspicious tokens restored; their other signs become spaces."""
        return _TOKENS.sub(lambda m: self._token(m[0]), text) if _SUSPICIOUS.search(text) else text

    def all(self, texts: pa.Array) -> pa.Array:
        """Texts in lower case, restored; null becomes empty."""
        texts = pc.utf8_lower(texts.fill_null(""))
        data, borders = text_bytes(texts)
        # First bytes of characters tell which texts can hold such tokens at all.
        begins = (data & 0xC0) != 0x80
        data, borders = data[begins], np.concatenate([[0], np.cumsum(begins)])[borders]
        letter, sign = _LETTERS[data], _SIGN_BYTE[data]
        same, single, hint = np.zeros(len(data), bool), letter | sign, np.zeros(len(data), bool)
        same[1:] = data[1:] == data[:-1]
        after = single.copy()
        after[1:] &= _MARK_BYTE[data[:-1]]
        hint[1:] = letter[1:] & (sign[:-1] | same[1:] & same[:-1]) | (data[1:] == 36) & letter[:-1]
        hint[6:] |= after[6:] & after[4:-2] & after[2:-4] & single[:-6]
        held = np.diff(np.concatenate([[0], np.cumsum(hint)])[borders]) > 0
        found = pa.array([self(t) for t in texts.filter(pa.array(held)).to_pylist()], pa.string())
        return pc.replace_with_mask(texts, pa.array(held), found)


def _count_classes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(_CLASSES**3, np.int64)
    for batch in batches:
        data, borders = text_bytes(batch.column(0))
        # Two spaces around each text, so that nothing reaches across.
        classes = np.insert(_CLASS[data], np.repeat(borders, 2), 0)
        counts += np.bincount((classes[:-2] * _CLASSES + classes[1:-1]) * _CLASSES + classes[2:], minlength=_CLASSES**3)
    cells = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(cells, pa.int32()), pa.array(counts[cells])], ["cell", "n"])


def learn_characters(texts: DataFrame) -> CharacterModel:
    """Count the characters of all texts (``text``)."""
    rows = stored(texts.select("text").mapInArrow(_count_classes, "cell int, n long").groupBy("cell").agg(F.sum("n").alias("n")),
                  "characters").toArrow()  # at most _CLASSES ** 3 rows
    counts = np.zeros(_CLASSES**3)
    counts[rows.column("cell").to_numpy()] = rows.column("n").to_numpy()
    return CharacterModel.of(counts.reshape(_CLASSES, _CLASSES, _CLASSES))


def beginnings(texts: pa.Array, starts: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Text and number of each distinct beginning of a word in it, whole short words too, and
    again under another number if it occurs more than once. The number holds the letters
    themselves. With ``starts``, only words that begin with three bytes it marks are looked at."""
    data, borders = text_bytes(texts)
    first, last, before = word_spans(data, borders, _LETTERS)
    owner, size = np.repeat(np.arange(len(texts)), np.diff(before)), last - first
    three = lambda at: data[at].astype(np.int64) | data[at + 1].astype(np.int64) << 8 | data[at + 2].astype(np.int64) << 16
    keep = size >= _SHORTEST
    first, size, owner = first[keep], size[keep], owner[keep]
    letters = three(first)
    if starts is not None:
        keep = starts[letters]
        first, size, owner, letters = first[keep], size[keep], owner[keep], letters[keep]
    found, texts_of = [], []
    for k in range(_SHORTEST, _LONGEST + 1):
        if k > _SHORTEST:
            keep = size >= k
            first, size, owner, letters = first[keep], size[keep], owner[keep], letters[keep]
            letters = letters | data[first + k - 1].astype(np.int64) << 8 * (k - 1)
        whole = size == k
        found += [letters | k << 56, letters[whole] | (k + 8) << 56]
        texts_of += [owner, owner[whole]]
    found, texts_of = np.concatenate(found), np.concatenate(texts_of)
    order = np.lexsort((found, texts_of))
    found, texts_of = found[order], texts_of[order]
    new = np.ones(len(order), bool)
    new[1:] = (found[1:] != found[:-1]) | (texts_of[1:] != texts_of[:-1])
    again = np.flatnonzero(new)[np.diff(np.flatnonzero(new), append=len(new)) > 1]
    return np.concatenate([texts_of[new], texts_of[again]]), np.concatenate([found[new], found[again] | 1 << 60])


@dataclass(frozen=True)
class ToxicityModel:
    characters: CharacterModel
    intercept: float
    known: np.ndarray  # beginnings of words, in ascending order
    weights: np.ndarray

    @cached_property
    def _restore(self) -> Restorer:
        return Restorer(self.characters)

    @cached_property
    def _starts(self) -> np.ndarray:
        starts = np.zeros(1 << 24, bool)
        starts[self.known & 0xFFFFFF] = True
        return starts

    def score(self, texts: pa.Array) -> np.ndarray:
        """The chance that each text is toxic."""
        sums = np.full(len(texts), self.intercept)
        if len(self.known):
            text, found = beginnings(self._restore.all(texts), self._starts)
            place = np.minimum(np.searchsorted(self.known, found), len(self.known) - 1)
            ours = self.known[place] == found
            sums += np.bincount(text[ours], self.weights[place[ours]], len(texts))
        return 1 / (1 + np.exp(-np.clip(sums, -500, 500)))


def _described(characters):
    def function(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        restore = Restorer(characters.value)
        for batch in batches:
            text, found = beginnings(restore.all(batch.column(0)))
            order = np.argsort(text, kind="stable")
            borders = pa.array(np.searchsorted(text[order], np.arange(batch.num_rows + 1)), pa.int32())
            yield pa.RecordBatch.from_arrays([batch.column(1), pa.ListArray.from_arrays(borders, pa.array(found[order]))],
                                             ["label", "found"])
    return function


def _evidence(toxic: str, others: str, share: float):
    """How far toxic texts among those with a beginning exceed their share (log-likelihood ratio)."""
    a, b = F.col(toxic), F.col(others)
    part = lambda n, of: F.when(n > 0, n * F.log(n / ((a + b) * of))).otherwise(0.0)
    return F.when(a > share * (a + b), part(a, share) + part(b, 1 - share)).otherwise(0.0)


def learn_toxicity(characters: CharacterModel, labelled: DataFrame) -> ToxicityModel:
    """Learn from ``text`` and ``toxic`` (1 or 0; null rows are left out), a bounded sample.

    If all labels are the same, or there are none, every text gets that label's chance (with one
    toxic and one other text added).
    """
    spark = labelled.sparkSession
    rows = labelled.where("toxic is not null").select("text", F.col("toxic").cast("double").alias("label"))
    rows = stored(rows.mapInArrow(_described(spark.sparkContext.broadcast(characters)), "label double, found array<long>"), "labelled_words")
    n, toxic = rows.agg(F.count("*"), F.coalesce(F.sum("label"), F.lit(0.0))).first()
    counts = rows.select("label", F.explode("found").alias("word")).groupBy("word").agg(
        F.sum("label").alias("toxic"), F.sum(1 - F.col("label")).alias("others"))
    known = sorted(r.word for r in counts.where(_evidence("toxic", "others", toxic / n) >= LEAST_EVIDENCE).select("word").collect()) \
        if 0 < toxic < n else []
    if not known:
        return ToxicityModel(characters, math.log((toxic + 1) / (n - toxic + 1)), np.zeros(0, np.int64), np.zeros(0))
    vectors = CountVectorizerModel.from_vocabulary([str(k) for k in known], "words", "features")
    words = rows.select("label", F.array_intersect("found", F.lit(known)).cast("array<string>").alias("words"))
    # One partition: the sample is bounded, and a fit then does not depend on the cluster.
    data = vectors.transform(words.repartition(1).sortWithinPartitions("label", "words")).select("label", "features")
    fitted = LogisticRegression(regParam=PENALTY, standardization=False, maxIter=100).fit(data)
    return ToxicityModel(characters, float(fitted.intercept), np.array(known, np.int64), fitted.coefficients.toArray())


def with_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` (with ``text``) and ``score`` (0 to 1), which replaces a column of that name.

    Each row is scored by its own whole text, so repeated rows get the same score. A null text
    is scored as an empty one; an empty table gives an empty one.
    """
    docs = docs.drop("score")
    place, known = docs.columns.index("text"), docs.sparkSession.sparkContext.broadcast(model)

    def function(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(known.value.score(batch.column(place)))],
                                             [*batch.schema.names, "score"])
    return docs.mapInArrow(function, T.StructType([*docs.schema.fields, T.StructField("score", T.DoubleType())]))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of all documents of a folder, learned from the labels of two thirds of them."""
    docs = read_documents(spark, folder, "doc_id", "text").withColumn("held_out", held_out("doc_id", 3, 1))
    sample = labelled_texts(docs.where("not held_out"), read_table(spark, folder, "labels"), "toxic", LEARNED_TEXTS)
    model = learn_toxicity(learn_characters(docs), sample)
    found = stored(with_toxicity(docs, model).drop("text"), "toxicity")
    return found.select("doc_id", "held_out", "score", (F.col("score") >= LEAST_SCORE).cast("int").alias("predicted"))
