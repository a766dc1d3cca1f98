"""Edit distances against the plain table, and planted test items."""

from __future__ import annotations

import random

from filmlytics.llm.decontamination import ItemSearch, benchmark_leaks, distance_within, find_contaminated, without_contaminated


def plain_distance(pattern, text):
    row = [0] * (len(text) + 1)
    for i, p in enumerate(pattern, 1):
        before, row[0] = row[0], i
        for j, t in enumerate(text, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (p != t))
    return min(row)


def test_bit_parallel_distance():
    rnd = random.Random(3)
    for _ in range(400):
        a, b = ("".join(rnd.choice("abé") for _ in range(rnd.randint(n, 80))) for n in (1, 0))
        want = plain_distance(a, b)
        assert distance_within(a, b, len(a)) == want and (want == 0 or distance_within(a, b, want - 1) is None)


def test_edited_items_are_found_and_others_are_not():
    # Items made up for the test; up to 5 % of their characters are changed, added or lost.
    rnd = random.Random(4)
    text = lambda n: "".join(rnd.choice("abcdefgh") for _ in range(n))
    items = tuple((i, text(rnd.randint(60, 300))) for i in range(40))
    search = ItemSearch(items)
    for i, item in items:
        letters = list(item)
        for _ in range(int(len(letters) * 0.05)):
            k = rnd.randrange(1, len(letters) - 1)
            letters[k] = rnd.choice(["", "x", letters[k] + "y"])
        assert i in search.find(text(500) + "".join(letters).upper() + text(500))
        assert not search.find(text(3000))


def test_short_items_count_between_word_borders():
    # Items of 1 to 24 characters, made up for the test.
    for size in range(1, 25):
        item = "xq zw vk jx qz kv wx zq jk"[:size].strip()
        search = ItemSearch(((1, item.upper()),))
        assert search.find(f"so, {item}.") == search.find(item) == search.find(f"a{item}b {item}") == {1: 0}
        assert search.find(f"a{item}") == search.find(f"{item}b") == search.find("so it is") == {}


def test_the_closest_place_counts():
    item = "a sentence that was made up as an item of this very test, long enough for edits"
    near = item.replace("sentence", "sentance")
    search = ItemSearch(((1, item),))
    assert search.find(near) == {1: 1} and search.find(f"{near} and {item}") == {1: 0}
    assert search.find("filler " * 400_000 + item) == {1: 0}


def test_leaks_of_a_folder(spark, small):
    norm = lambda t: " ".join((t or "").lower().split())
    items = [(r.item_id, norm(r.text)) for r in spark.read.parquet(f"{small}/benchmark.parquet").collect()]
    docs = [(r.doc_id, norm(r.text)) for r in spark.read.parquet(f"{small}/documents.parquet").collect()]
    want = {(d, i) for d, t in docs for i, x in items if x in t}
    assert want and want == {(r.doc_id, r.item_id) for r in benchmark_leaks(spark, small).collect()}


def test_odd_tables(spark):
    item = "This sentence was made up as an item of a test set."
    docs = spark.createDataFrame([(1, f"x {item} y", 7), (1, f"x {item} y", 7), (None, item, 7), (2, None, 8), (3, "clean", 9)],
                                 "doc_id long, text string, item_id int")
    items = spark.createDataFrame([(5, item), (5, item), (6, None), (None, "short")], "item_id int, text string")
    found = [tuple(r) for r in find_contaminated(docs, items).collect()]
    assert sorted(found, key=str) == [(1, 5, 0), (1, 5, 0), (None, 5, 0)]
    assert {r.item_id for r in without_contaminated(docs, items).collect()} == {8, 9}
    assert without_contaminated(docs, items.limit(0)).count() == 5 and find_contaminated(docs.limit(0), items).count() == 0
