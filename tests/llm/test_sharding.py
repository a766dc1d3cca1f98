"""Shards: equal sizes, key order, gapless slots."""

from __future__ import annotations

import random
import zlib

import pytest

from filmlytics.llm.sharding import SHARDS, document_shards, into_shards


def check(rows, shards, largest):
    """rows: (shard, slot, key, size)."""
    rows = sorted(rows)
    keys = [r[2] for r in rows]
    assert keys == sorted(keys)
    total, sizes = sum(r[3] for r in rows), [0] * shards
    for shard in range(shards):
        ours = [r for r in rows if r[0] == shard]
        assert [r[1] for r in ours] == list(range(len(ours)))
        sizes[shard] = sum(r[3] for r in ours)
    assert sum(sizes) == total and max(abs(s - total / shards) for s in sizes) <= largest + 0.01 * total / shards


def test_documents_of_a_folder(spark, small):
    texts = {r.doc_id: (r.text or "").encode() for r in spark.read.parquet(f"{small}/documents.parquet").collect()}
    got = document_shards(spark, small).collect()
    assert {r.doc_id: (r.size, r.text_crc32) for r in got} == {d: (len(t) + 8, zlib.crc32(t)) for d, t in texts.items()}
    check([(r.shard, r.slot, r.doc_id, r.size) for r in got], SHARDS, max(map(len, texts.values())))


def test_uneven_keys(spark):
    rnd = random.Random(1)
    rows = [(7 if i % 3 == 0 else rnd.randint(-10**18, 10**18), rnd.randint(0, 50), "x") for i in range(3000)]
    got = into_shards(spark.createDataFrame(rows, "key long, size long, slot string"), 5, "key").collect()
    check([(r.shard, r.slot, r.key, r["size"]) for r in got], 5, 50)


@pytest.mark.parametrize("keys", [range(2000), [i**5 for i in range(1000)] * 2, [-(2**63), 2**63 - 1] * 1000])
def test_borders_equal_those_of_a_running_sum(spark, keys):
    rnd = random.Random(2)
    rows = [(k, rnd.randint(1, 99)) for k in keys]
    got = into_shards(spark.createDataFrame(rows, "doc_id long, size long").repartition(3), 7, piece_rows=300).collect()
    ordered, total, before = sorted(got, key=lambda r: (r.shard, r.slot)), sum(s for _, s in rows), 0
    assert sorted((r.doc_id, r["size"]) for r in got) == sorted(rows)
    check([(r.shard, r.slot, r.doc_id, r["size"]) for r in got], 7, 99)
    for row, after in zip(ordered, ordered[1:]):
        before += row["size"]
        for border in range(row.shard + 1, after.shard + 1):
            assert abs(before - border * total / 7) <= max(50, 0.002 * total / 7)


def test_columns_of_any_name_stay(spark):
    rows = spark.createDataFrame([(1, 5, 7, 8, 9), (2, 5, 7, 8, 9)], "doc_id int, size int, _key int, `_row` int, `a.b` int")
    assert sorted(into_shards(rows, 2).collect()) == [(1, 5, 7, 8, 9, 0, 0), (2, 5, 7, 8, 9, 1, 0)]


def test_odd_tables(spark):
    rows = spark.createDataFrame([(None, 5), (1, None), (1, 4), (None, None)], "doc_id long, size long")
    got = into_shards(rows, 3).collect()
    assert len(got) == 4 and {r.shard for r in got} <= {0, 1, 2}
    assert into_shards(rows.limit(0), 3).count() == 0
