"""Groups of films with nearly the same synopsis, on rows made up for the test."""

from __future__ import annotations

from filmlytics.operators import duplicates
from filmlytics.operators.duplicates import duplicate_films


def test_matches_carry_over_and_need_year_director_and_keywords(spark):
    words = [f"word{i}" for i in range(60)]
    # Each synopsis shares 36 of 44 keywords with the next one, and less with those after it.
    chain = [(i, 1990, "Ana Ruiz" if i % 2 else "ANA RUIZ", " ".join(words[4 * i - 4:4 * i + 36])) for i in range(1, 6)]
    others = [(6, 1991, "Ana Ruiz", chain[0][3]), (7, None, "Ana Ruiz", chain[0][3]), (8, 1990, "", chain[0][3]),
              (9, 1990, "Ana Ruiz", "a an it to of is on at"), (10, 1990, "Ana Ruiz", "a an it to of is on at"),
              (11, 1990, "Bo Lind", "seven sailors cross some frozen sea"), (12, 1990, "Bo Lind", "Sea frozen some cross sailors SEVEN"),
              (13, 1990, "Bo Lind", "seven sailors cross another warmer lake")]
    films = spark.createDataFrame(chain + others, "id long, released_year int, director string, overview string")
    stops = spark.createDataFrame([("the",)], "term string")
    got = {tuple(r) for r in duplicate_films(films, stops).collect()}
    assert got == {(i, 1, 5) for i in range(1, 6)} | {(11, 11, 2), (12, 11, 2)}
    assert duplicate_films(films.limit(0), stops).count() == 0


def test_films_that_share_a_rare_word_are_not_all_compared(spark):
    rows = [(i, 1990, "Ana Ruiz", "albatross " + " ".join(f"word{i}x{k}" for k in range(20))) for i in range(60)]
    near = [(100 + i, 1990, "Ana Ruiz", rows[0][3] + f" end{i}") for i in range(3)]
    films = spark.createDataFrame(rows + near, "id long, released_year int, director string, overview string")
    known = duplicates._keyword_sets(films, spark.createDataFrame([("the",)], "term string"))
    ids = {0, 100, 101, 102}
    assert {tuple(r) for r in duplicates._candidates(known).collect()} == {(a, b) for a in ids for b in ids if a < b}
