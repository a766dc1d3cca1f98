"""Removal of byte strings that already occur in an earlier document.

Of a string of ``LENGTH`` bytes that starts in several documents, only the document with
the smallest id keeps its bytes. Which strings are equal is found as suffix arrays are
built by bucket-pointer refinement (``refined_buckets``): positions first lie in buckets of
equal ``FIRST`` bytes; each bucket is then sorted by the bucket numbers of a later offset,
and the new, finer numbers serve the next refinement, until ``LENGTH`` bytes are told apart.

A corpus has too many positions to sort them all, so they are dealt out first:

1. Neighbouring positions whose strings share their smallest gram of ``GRAM`` bytes form a
   stretch. Only stretches whose gram occurs in several documents can hold repeats.
2. Each group of documents refines the positions in these stretches and settles what its own
   documents repeat, so a passage that a third of all documents share goes on once per
   group, not once per document.
3. The bytes of what is left are brought together by gram, and refined in the same way.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from filmlytics.llm.common import (BLOCK, BYTE_SYMBOLS, Fingerprints, beside, covered, doc_ids, document_groups,
                                   group_of, located, numbered, read_documents, running_minimum, stored, stretches,
                                   whole, with_rest, without_rest)
from filmlytics.llm.tokens import text_bytes

LENGTH, GRAM = 50, 25
# Bytes that the first buckets are told apart by.
FIRST = 8
# Stretches that a task holds before it hands them on.
_HELD = 1_000_000

# Records travel packed: one row holds all records of a task and bucket. Open ones are still to
# be compared in the bucket of their gram; the others are on their way back to their texts.
_PACKED = "_group int, open boolean, gram binary, text binary, doc binary, row binary, start binary, count binary"
_PACKED_ARROW = pa.schema([("_group", pa.int32()), ("open", pa.bool_())]
                          + [(c, pa.binary()) for c in ("gram", "text", "doc", "row", "start", "count")])


def _small(values: np.ndarray) -> bytes:
    """Integers in as few bytes each as the largest needs, after one byte with that number."""
    kind = np.min_scalar_type(int(values.max())) if len(values) and values.min() >= 0 else np.dtype(np.int64)
    return bytes([kind.itemsize + 8 * (kind.kind == "i")]) + values.astype(kind).tobytes()


def _wide(data: bytes) -> np.ndarray:
    kind = {1: np.uint8, 2: np.uint16, 4: np.uint32, 8: np.uint64, 16: np.int64}[data[0]]
    return np.frombuffer(data, kind, offset=1).astype(np.int64)


def _packed(group: np.ndarray, row: np.ndarray, start: np.ndarray, count: np.ndarray, doc: np.ndarray | None = None,
            gram: np.ndarray | None = None, texts: list[bytes] | None = None) -> pa.RecordBatch:
    """One row for each group, from records in any order. Those that go back to their texts
    need no ``doc``, ``gram`` and ``texts``."""
    order = np.lexsort((row, group) if doc is None else (row, doc, group))
    group = group[order]
    cuts = np.flatnonzero(np.diff(group, prepend=-1))
    spans = list(zip(cuts.tolist(), [*cuts[1:].tolist(), len(group)]))

    def parts(values: np.ndarray | None, pack: Callable) -> list[bytes | None]:
        return [None] * len(spans) if values is None else [pack(values[order[a:b]]) for a, b in spans]

    rows = {"_group": group[cuts], "open": [doc is not None] * len(spans), "gram": parts(gram, np.ndarray.tobytes),
            "text": [None if texts is None else b"".join([texts[i] for i in order[a:b].tolist()]) for a, b in spans],
            "doc": parts(doc, lambda v: _small(np.diff(v, prepend=0))),
            "row": parts(row, _small), "start": parts(start, _small), "count": parts(count, _small)}
    return pa.RecordBatch.from_pydict({f.name: pa.array(rows[f.name], f.type) for f in _PACKED_ARROW}, _PACKED_ARROW)


def _unpacked(table: pa.Table) -> tuple[np.ndarray, ...]:
    """row, start and count of all records of a table."""
    parts = [[_wide(d) for d in table.column(c).to_pylist()] for c in ("row", "start", "count")]
    return tuple(np.concatenate(p) if p else np.zeros(0, np.int64) for p in parts)


def _opened(table: pa.Table) -> tuple[list[pa.RecordBatch], pa.Table, np.ndarray]:
    """Records that only pass through a bucket, those to compare in it, and the documents of these."""
    is_open = np.array(table.column("open").to_pylist(), bool)
    passed = table.filter(pa.array(~is_open)).select(_PACKED_ARROW.names).combine_chunks().to_batches()
    table = table.filter(pa.array(is_open))
    docs = [np.cumsum(_wide(d)) for d in table.column("doc").to_pylist()]
    return passed, table, np.concatenate(docs) if docs else np.zeros(0, np.int64)


def refined_buckets(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Bucket numbers of the strings of ``LENGTH`` bytes that start at the places ``at``: equal
    strings, and only these, share a number, and numbers are in the order of the strings.

    A bucket's number is the place of its first member in sorted order, so a bucket can be
    split without touching the numbers of others.
    """
    if not len(at):
        return at
    last = len(data) - FIRST + 1
    reach = np.flatnonzero(covered(at, at + LENGTH - FIRST + 1, last))
    index = np.zeros(last, np.int64)
    index[reach] = np.arange(len(reach))
    keys = np.ndarray(last, ">u8", np.ascontiguousarray(data), strides=(1,))[reach].astype(np.uint64)
    order = np.argsort(keys)
    first = np.flatnonzero(np.diff(keys[order], prepend=~keys[order[:1]]))
    size = np.diff(first, append=len(order))
    bucket, known = np.empty(len(reach), np.int64), FIRST
    bucket[order] = np.repeat(first, size)
    while known < LENGTH:
        order = order[np.repeat(size > 1, size)]
        if not len(order):
            break
        # ``known`` bytes are told apart. The numbers of a later offset tell apart ``step`` more.
        step = min(known, LENGTH - known)
        keys = bucket[order] << 32 | bucket[index[np.minimum(reach[order] + step, last - 1)]]
        turn = np.argsort(keys)
        order, keys = order[turn], keys[turn]
        old = keys >> 32
        first = np.flatnonzero(np.diff(keys, prepend=-1))
        size = np.diff(first, append=len(order))
        whole_bucket = np.flatnonzero(np.diff(old, prepend=-1))
        begin = np.repeat(whole_bucket, np.diff(whole_bucket, append=len(order)))
        bucket[order] = old + np.repeat(first, size) - begin
        known += step
    return bucket[index[at]]


def _said_before(bucket: np.ndarray, doc: np.ndarray) -> np.ndarray:
    """Which strings also start in an earlier document, by the buckets of the strings."""
    earliest = np.full(bucket.max(initial=0) + 1, np.iinfo(np.int64).max)
    np.minimum.at(earliest, bucket, doc)
    return doc > earliest[bucket]


def _runs(at: np.ndarray, *alike: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First index and length of runs of neighbouring places that agree in ``alike``."""
    new = np.ones(len(at), bool)
    new[1:] = np.diff(at) != 1
    for values in alike:
        new[1:] |= values[1:] != values[:-1]
    first = np.flatnonzero(new)
    return first, np.diff(first, append=len(at))


def _shared(gram: np.ndarray, doc: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which records have a gram that several documents hold, and which are of the earliest of these."""
    order = np.argsort(gram, kind="stable")
    first = np.flatnonzero(np.diff(gram[order], prepend=~gram[order[:1]]))
    size = np.diff(first, append=len(gram))
    low, high = np.empty(len(gram), np.int64), np.empty(len(gram), np.int64)
    low[order] = np.repeat(np.minimum.reduceat(doc[order], first), size)
    high[order] = np.repeat(np.maximum.reduceat(doc[order], first), size)
    return high > low, doc == low


def _hand_on(gram, doc, row, start, count, buckets: int, groups: int) -> Iterator[pa.RecordBatch]:
    """What a task hands on: stretches that may repeat another one of the task go back to their
    texts; of each gram, those of the earliest document go to its bucket."""
    if not len(gram):
        return
    shared, ours = _shared(gram, doc)
    if shared.any():
        yield _packed(row[shared] % groups, row[shared], start[shared], count[shared])
    bucket = (gram[ours] % np.uint64(buckets)).astype(np.int64)
    yield _packed(bucket, row[ours], start[ours], count[ours], doc[ours], gram[ours])


def _blocks(data: np.ndarray, borders: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
    """Bytes in blocks that overlap by one string, the text each byte is of, and where the
    block starts; so a text of any length takes bounded memory."""
    for at in range(0, max(1, len(data) - LENGTH + 1), BLOCK):
        part = data[at:at + BLOCK + LENGTH - 1]
        low, high = np.searchsorted(borders, at, side="right") - 1, np.searchsorted(borders, at + len(part))
        owner = np.repeat(np.arange(low, high), np.diff(np.clip(borders[low:high + 1], at, at + len(part))))
        yield part, owner, at


def _find_stretches(buckets: int, groups: int):
    def function(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            ids, rows = doc_ids(batch.column(0)), batch.column(2).to_numpy()
            data, borders = text_bytes(batch.column(1))
            for part, owner, at in _blocks(data, borders):
                gram, start, count = stretches(Fingerprints(BYTE_SYMBOLS[part]), owner, LENGTH, GRAM)
                text = owner[start]
                held.append((gram, ids[text], rows[text], start + at - borders[text], count))
                size += len(gram)
            if size > _HELD:
                yield from _hand_on(*map(np.concatenate, zip(*held)), buckets, groups)
                held, size = [], 0
        if held:
            yield from _hand_on(*map(np.concatenate, zip(*held)), buckets, groups)
    return function


def _ask_for_shared(groups: int):
    """One bucket: ask for the stretches whose gram several documents hold."""
    def function(table: pa.Table) -> pa.Table:
        passed, table, doc = _opened(table)
        if len(doc):
            row, start, count = _unpacked(table)
            ask, _ = _shared(np.concatenate([np.frombuffer(d, np.uint64) for d in table.column("gram").to_pylist()]), doc)
            passed.append(_packed(row[ask] % groups, row[ask], start[ask], count[ask]))
        return pa.Table.from_batches(passed, _PACKED_ARROW)
    return function


def _find_strings(buckets: int, groups: int):
    """One group of documents: what they repeat of each other goes back to their texts, the bytes
    of all else that was asked for go to the bucket of their gram."""
    def function(docs: pa.Table, notes: pa.Table) -> pa.Table:
        row, start, count = _unpacked(notes)
        ids, rows = doc_ids(docs.column("doc_id")), docs.column("_row").to_numpy()
        data, borders = text_bytes(whole(docs.column("text")))
        first = borders[located(docs.column("_row"), row)] + start
        wanted = covered(first, first + count, len(data))
        again, left = [], []
        for part, owner, at in _blocks(data, borders):
            place = np.flatnonzero(wanted[at:at + min(BLOCK, max(0, len(part) - LENGTH + 1))])
            if not len(place):
                continue
            gram = running_minimum(Fingerprints(BYTE_SYMBOLS[part]).grams(GRAM), LENGTH - GRAM + 1)[place]
            text = owner[place]
            said = _said_before(refined_buckets(part, place), ids[text])
            for records, these, marks in ((again, said, np.zeros_like(gram)), (left, ~said, gram)):
                p, t, g = place[these], text[these], marks[these]
                run, n = _runs(p, t, g)
                records.append((p[run] + at, t[run], g[run], n))
        out = []
        if again:
            place, text, _, n = map(np.concatenate, zip(*again))
            out.append(_packed(rows[text] % groups, rows[text], place - borders[text], n))
            place, text, gram, n = map(np.concatenate, zip(*left))
            raw = memoryview(np.ascontiguousarray(data))
            pieces = [raw[a:b] for a, b in zip(place.tolist(), (place + n + LENGTH - 1).tolist())]
            # A byte of the gram's number keeps strings of different grams apart within the bucket.
            out.append(_packed((gram % np.uint64(buckets)).astype(np.int64), rows[text], place - borders[text], n, ids[text],
                               (gram // np.uint64(buckets)).astype(np.uint8), pieces))
        return pa.Table.from_batches(out, _PACKED_ARROW)
    return function


def _places(first: np.ndarray, count: np.ndarray) -> np.ndarray:
    """The places of runs that start at ``first`` and have ``count`` places each."""
    return np.arange(count.sum()) + np.repeat(first - np.cumsum(count) + count, count)


def _refine(groups: int):
    """One bucket: strings that an earlier document has go back to their texts. Records with equal
    bytes share the work of refinement. Grams are taken together up to about a block of bytes,
    which bounds memory."""
    def function(table: pa.Table) -> pa.Table:
        out, table, doc = _opened(table)
        if not len(doc):
            return pa.Table.from_batches(out, _PACKED_ARROW)
        row, start, count = _unpacked(table)
        gram, data = (np.frombuffer(b"".join(table.column(c).to_pylist()), np.uint8) for c in ("gram", "text"))
        size = count + LENGTH - 1
        ends = np.concatenate([[0], np.cumsum(size)])
        same = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(size), [None, pa.py_buffer(ends), pa.py_buffer(data)])
        text = same.dictionary_encode().indices.to_numpy().astype(np.int64)
        example = np.empty(text.max() + 1, np.int64)
        example[text] = np.arange(len(text))
        portion = (np.cumsum(np.bincount(gram[example], size[example], 256)).astype(np.int64) // BLOCK)[gram]
        head = np.empty(len(example), np.int64)
        for k in np.unique(portion):
            texts, some = np.flatnonzero(portion[example] == k), np.flatnonzero(portion == k)
            of = example[texts]
            part = data[_places(ends[of], size[of])]
            bucket = refined_buckets(part, _places(np.cumsum(size[of]) - size[of], count[of]))
            head[texts] = np.cumsum(count[of]) - count[of]
            run, within = np.repeat(some, count[some]), _places(np.zeros(len(some), np.int64), count[some])
            said = _said_before(bucket[head[text[run]] + within], doc[run])
            run, within = run[said], within[said]
            at, n = _runs(within, run)
            out.append(_packed(row[run[at]] % groups, row[run[at]], start[run[at]] + within[at], n))
        return pa.Table.from_batches(out, _PACKED_ARROW)
    return function


def _gone(docs: pa.Table, notes: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The bytes of all texts, where each text starts, and which bytes go."""
    row, start, count = _unpacked(notes)
    data, borders = text_bytes(whole(docs.column("text")))
    first = borders[located(docs.column("_row"), row)] + start
    return data, borders, covered(first, first + count + LENGTH - 1, len(data))


def _cut(columns: list[str], schema: pa.Schema):
    def function(docs: pa.Table, notes: pa.Table) -> pa.Table:
        data, borders, gone = _gone(docs, notes)
        before = np.concatenate([[0], np.cumsum(gone)])
        begins = gone.copy()
        begins[1:] &= ~gone[:-1]
        edges = borders[:-1][np.diff(borders) > 0]
        begins[edges] = gone[edges]
        runs = np.concatenate([[0], np.cumsum(begins)])
        kept, left = data[~gone].tobytes(), borders - before[borders]
        new = {"n_bytes": np.diff(borders), "n_removed": np.diff(before[borders]), "n_spans": np.diff(runs[borders]),
               "kept": [kept[a:b] for a, b in zip(left[:-1].tolist(), left[1:].tolist())]}
        return pa.table([docs.column(c) if c not in new else pa.array(new[c], schema.field(c).type) for c in columns],
                        names=columns).cast(schema)
    return function


def _cut_texts(columns: list[str], schema: pa.Schema):
    """The texts without what goes; so goes a character of which a part does."""
    def function(docs: pa.Table, notes: pa.Table) -> pa.Table:
        data, borders, gone = _gone(docs, notes)
        left = borders - np.concatenate([[0], np.cumsum(gone)])[borders]
        changed, kept = np.diff(left) < np.diff(borders), data[~gone].tobytes()
        cut = [kept[a:b].decode(errors="ignore") for a, b in zip(left[:-1][changed].tolist(), left[1:][changed].tolist())]
        text = pc.replace_with_mask(whole(docs.column("text")), pa.array(changed), pa.array(cut, docs.schema.field("text").type))
        return pa.table([text if c == "text" else docs.column(c) for c in columns], names=columns).cast(schema)
    return function


def _without_repeats(docs: DataFrame, cut: Callable, schema: T.StructType) -> DataFrame:
    """Find what earlier documents hold and let ``cut`` make rows of ``schema`` from it."""
    from pyspark.sql.pandas.types import to_arrow_schema

    rows = numbered(docs)
    groups = buckets = document_groups(rows)
    notes = rows.select("doc_id", "text", "_row").mapInArrow(_find_stretches(buckets, groups), _PACKED)
    notes = stored(notes.groupBy("open", "_group").applyInArrow(_ask_for_shared(groups), _PACKED), "stretches")
    dealt = rows.withColumn("_group", group_of("_row", groups))
    strings = beside(dealt.select("_group", "_row", "doc_id", "text"), notes, _find_strings(buckets, groups), _PACKED, groups)
    repeats = stored(strings.groupBy("open", "_group").applyInArrow(_refine(groups), _PACKED), "strings")
    return beside(dealt, repeats, cut(schema.names, to_arrow_schema(schema)), schema, groups)


def remove_repeated_strings(docs: DataFrame) -> DataFrame:
    """Cut from each text the bytes of strings that start in a document with a smaller id.

    ``docs`` has ``doc_id`` and ``text``. Returns its columns with ``n_bytes`` (of the whole
    text), ``n_removed``, ``n_spans`` (runs removed) and ``kept`` (the other bytes; a cut may
    fall inside a character); columns of ``docs`` with these names are replaced. Strings are
    judged on the texts as given. A null or short text stays as it is and counts as empty if
    null. A null id counts as the largest. Rows that share an id do not count as earlier
    than each other; an empty table gives an empty one.
    """
    added = T.StructType([T.StructField(c, T.LongType()) for c in ("n_bytes", "n_removed", "n_spans")]
                         + [T.StructField("kept", T.BinaryType())])
    return _without_repeats(docs, _cut, T.StructType([f for f in docs.schema.fields if f.name not in added.names] + added.fields))


def cut_repeated_strings(docs: DataFrame) -> DataFrame:
    """``docs`` with the same cuts made in ``text``; all other columns stay as they are."""
    rows = with_rest(docs)
    return without_rest(_without_repeats(rows, _cut_texts, rows.schema), docs.columns)


def repeated_string_digest(spark: SparkSession, folder: str) -> DataFrame:
    """Per document of a folder: how many bytes earlier documents hold already, and the
    SHA-256 of the rest."""
    cut = remove_repeated_strings(read_documents(spark, folder, "doc_id", "text"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
