"""Token ids, record files and packed sequences against the tokenizers library itself."""

from __future__ import annotations

import random
import struct
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from filmlytics.llm import packing, records
from filmlytics.llm.tokens import TextEncoder, vocabulary_path
from filmlytics.session import fresh_folder

MARKS = ["a", "b", " ", "  ", "'", "'s", "s", "\n", ".", ",", "!", "É", "é", "ж", "Σ", "İ", "ß", "1", "²", "\x1c", "\xa0",
         "​", "é", "<|endoftext|>", "中", "😀", "\t", "_", "-", "#", "don't", "\r", "ﬁ", "\x00", "Ⅷ", "×", "　"]


def encoded(name, text, end=0):
    library = Tokenizer.from_file(vocabulary_path(name))
    return [e.ids + [end] for e in library.encode_batch([t or "" for t in text], add_special_tokens=False)]


@pytest.mark.parametrize("name", [records.VOCABULARY, packing.VOCABULARY])
def test_ids_equal_the_library_s(name):
    rnd = random.Random(4)
    texts = [None, ""] + ["".join(rnd.choice(MARKS) for _ in range(rnd.randint(0, 30))) for _ in range(3000)]
    coder = TextEncoder(vocabulary_path(name))
    for part in (texts[:1500], texts[1500:], [None], []):
        ids, borders = coder.encode(pa.array(part, pa.string()))
        assert [ids[a:b].tolist() + [0] for a, b in zip(borders, borders[1:])] == encoded(name, part)


def crc(ids):
    return zlib.crc32(struct.pack(f"<{len(ids)}I", *ids))


def test_record_files_round_trip(spark, small):
    rows = sorted((r.doc_id, r.text) for r in spark.read.parquet(f"{small}/documents.parquet").collect())
    want, start = {}, 0
    for (doc, _), ids in zip(rows, encoded(records.VOCABULARY, [t for _, t in rows])):
        want[doc] = (start, len(ids), crc(ids))
        start += len(ids)
    assert {r.doc_id: tuple(r)[1:] for r in records.token_file_digest(spark, small).collect()} == want


def test_shuffled_reads_and_odd_rows(spark):
    docs = spark.createDataFrame([(3, "b", 1), (None, "c", 1), (1, None, 1), (3, "b", 1)], "doc_id long, text string, ids int")
    folder = fresh_folder(spark, "test-records")
    files = records.write_records(docs, folder)
    plain, mixed = (records.read_records(files, folder, seed).collect() for seed in (None, 5))
    assert sorted(plain, key=str) == sorted(mixed, key=str)
    assert [r.doc_id for r in sorted(plain, key=lambda r: (r.part, r.record))] == [1, 3, 3, None]
    folder = fresh_folder(spark, "test-records")
    assert records.read_records(records.write_records(docs.limit(0), folder), folder).count() == 0


def test_damaged_records_are_found():
    record = bytearray(records.frame(b"made up"))
    assert records.unframe(bytes(record)) == b"made up"
    for i in range(len(record)):
        bad = record.copy()
        bad[i] ^= 4
        with pytest.raises(ValueError):
            records.unframe(bytes(bad))


def test_packed_documents(spark, small):
    rows = [(r.doc_id, r.text) for r in spark.read.parquet(f"{small}/documents.parquet").collect()]
    want = {}
    for (doc, _), ids in zip(rows, encoded(packing.VOCABULARY, [t for _, t in rows])):
        for i in range(0, len(ids), packing.CAPACITY):
            want[doc, i // packing.CAPACITY] = (i, len(ids[i:i + packing.CAPACITY]), crc(ids[i:i + packing.CAPACITY]))
    got = packing.packed_documents(spark, small).collect()
    assert {(r.doc_id, r.piece): (r.start, r.length, r.ids_crc32) for r in got} == want
    end = {}
    for r in sorted(got, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == end.get(r.sequence_id, 0)
        end[r.sequence_id] = r.offset + r.length
    counts = np.bincount([v[1] for v in want.values()], minlength=packing.CAPACITY + 1)
    assert max(end.values()) <= packing.CAPACITY
    assert len(end) <= 1.002 * packing.fewest_sequences(counts, packing.CAPACITY) + 1


def test_sequences_hold_whole_documents(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, None), (None, "c"), (2, None)], "doc_id long, text string")
    rows = packing.packed_sequences(docs).collect()
    assert len(rows) == 1 and rows[0].n_tokens == 7 == len(rows[0].ids) // 4
    assert packing.packed_sequences(docs.limit(0)).count() == 0


def test_plans_are_as_good_as_trying_all():
    def fewest(items, capacity, bins=()):
        if not items:
            return len(bins)
        options = {b for b in bins if b >= items[0]}
        best = len(bins) + len(items)
        for b in options:
            rest = list(bins)
            rest.remove(b)
            best = min(best, fewest(items[1:], capacity, (*rest, b - items[0])))
        return min(best, fewest(items[1:], capacity, (*bins, capacity - items[0])))

    rnd = random.Random(3)
    for _ in range(60):
        items = sorted((rnd.randint(1, 20) for _ in range(rnd.randint(1, 8))), reverse=True)
        plan = packing.plan_sequences(np.bincount(items, minlength=21), 20)
        assert sorted((x for f, n in plan for x in f * n), reverse=True) == items
        assert all(sum(f) <= 20 for f, _ in plan)
        assert sum(n for _, n in plan) == fewest(items, 20)
