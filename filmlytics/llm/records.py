"""Token ids in files of length-delimited binary records, with an offset index.

A record is

    length of the payload   8 bytes, unsigned, little-endian like all numbers
    masked CRC-32 of these  4 bytes
    payload                 document id (8 bytes, signed), then the token ids (2 bytes each
                            if the vocabulary fits, else 4)
    masked CRC-32 of it     4 bytes

A file ``part-NNNNN.records`` holds documents in ascending order of their ids, as do the files
by name. Beside it, ``part-NNNNN.index`` has the byte offset of each record and the end of the
last (8 bytes each), so that readers can take records in any order. Tasks write through Arrow's
file systems: local and mounted folders, HDFS, S3 and others.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from filmlytics.llm.common import read_documents, stored
from filmlytics.llm.tokens import encoder, id_width, vocabulary_path, with_end
from filmlytics.session import fresh_folder

VOCABULARY = "byte_bpe_50k.json"
END_ID = 0
_NO_ID = np.iinfo(np.int64).max  # stands for a null document id
_READ = 4 << 20  # bytes of records a reader holds

_FILES = "part int, width int, n_records long, n_ids long"


def _masked(data: bytes) -> int:
    """A checksum that may itself be checked again: CRC-32, rotated and shifted."""
    crc = zlib.crc32(data)
    return ((crc >> 15 | crc << 17) + 0xA282EAD8) & 0xFFFFFFFF


def frame(payload: bytes) -> bytes:
    length = struct.pack("<Q", len(payload))
    return b"".join((length, struct.pack("<I", _masked(length)), payload, struct.pack("<I", _masked(payload))))


def unframe(data: bytes) -> bytes:
    """The payload of one record; raises an error if any byte has changed."""
    length, check = struct.unpack_from("<QI", data)
    if check != _masked(data[:8]) or length != len(data) - 16:
        raise ValueError("record length is damaged")
    if struct.unpack_from("<I", data, len(data) - 4)[0] != _masked(data[12:-4]):
        raise ValueError("record payload is damaged")
    return data[12:-4]


def _name(folder: str, part: int, kind: str) -> str:
    return f"{folder}/part-{part:05d}.{kind}"


def _write(folder: str, vocabulary: str, width: int):
    def function(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, (files, root) = TaskContext.get().partitionId(), fs.FileSystem.from_uri(folder)
        files.create_dir(root)
        # A lost task's successor writes the same bytes; files appear under their names whole.
        ending, offsets, n_ids = uuid.uuid4().hex, [0], 0
        with files.open_output_stream(_name(root, part, ending)) as out:
            for batch in batches:
                ids, borders = with_end(*encoder(vocabulary).encode(batch.column(1)), END_ID)
                data, borders = ids.astype(f"<u{width}").tobytes(), borders * width
                for doc, a, b in zip(batch.column(0).to_pylist(), borders[:-1].tolist(), borders[1:].tolist()):
                    record = frame(struct.pack("<q", _NO_ID if doc is None else doc) + data[a:b])
                    out.write(record)
                    offsets.append(offsets[-1] + len(record))
                n_ids += len(ids)
        with files.open_output_stream(_name(root, part, ending + "-index")) as out:
            out.write(np.array(offsets, "<u8").tobytes())
        files.move(_name(root, part, ending + "-index"), _name(root, part, "index"))
        files.move(_name(root, part, ending), _name(root, part, "records"))
        yield pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), pa.array([width], pa.int32()),
                                          pa.array([len(offsets) - 1]), pa.array([n_ids])],
                                         ["part", "width", "n_records", "n_ids"])
    return function


def write_records(docs: DataFrame, folder: str, vocabulary: str | None = None) -> DataFrame:
    """Tokenize ``docs`` (``doc_id``, ``text``) into record files in a new ``folder``.

    Each document ends with ``END_ID``. A null text is an empty one; null ids come last;
    repeated rows are written as often as they occur; other columns are ignored. Returns one
    row per file: ``part``, ``width`` (bytes per id), ``n_records``, ``n_ids``.
    """
    path = vocabulary or vocabulary_path(VOCABULARY)
    width = id_width(path)
    key = F.coalesce(F.col("doc_id").cast("long"), F.lit(int(_NO_ID)))
    ordered = (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
               .repartitionByRange(max(1, docs.rdd.getNumPartitions()), key).sortWithinPartitions(key))
    return stored(ordered.mapInArrow(_write(folder, path, width), _FILES), "record_files")


def _read(folder: str, seed: int | None):
    def function(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = fs.FileSystem.from_uri(folder)
        for part, width in ((r["part"], r["width"]) for b in batches for r in b.to_pylist()):
            with files.open_input_stream(_name(root, part, "index")) as index:
                offsets = np.frombuffer(index.read(), "<u8").astype(np.int64)
            # Blocks of neighbouring records, in file order or shuffled.
            cuts = np.unique(np.append(np.flatnonzero(np.diff(offsets[:-1] // _READ, prepend=-1)), len(offsets) - 1))
            blocks = list(zip(cuts[:-1].tolist(), cuts[1:].tolist()))
            chance = np.random.default_rng(None if seed is None else [seed, part])
            if seed is not None:
                chance.shuffle(blocks)
            with files.open_input_file(_name(root, part, "records")) as records:
                for low, high in blocks:
                    records.seek(int(offsets[low]))
                    data = records.read(int(offsets[high] - offsets[low]))
                    at = offsets[low:high + 1] - offsets[low]
                    order = chance.permutation(high - low) if seed is not None else np.arange(high - low)
                    found = [unframe(data[at[i]:at[i + 1]]) for i in order]
                    ids = [np.frombuffer(p, f"<u{width}", offset=8).astype("<u4").tobytes() for p in found]
                    docs = [struct.unpack_from("<q", p)[0] for p in found]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([part] * len(ids), pa.int32()), pa.array(order + low, pa.int64()),
                         pa.array([None if d == _NO_ID else d for d in docs], pa.int64()), pa.array(ids, pa.binary())],
                        ["part", "record", "doc_id", "ids"])
    return function


def read_records(files: DataFrame, folder: str, seed: int | None = None) -> DataFrame:
    """Read and check all records of the ``files`` that ``write_records`` returned.

    Returns ``part``, ``record`` (its number in the file), ``doc_id`` and ``ids`` (little-endian
    unsigned 32-bit). With a ``seed``, records come shuffled, by way of the offset index.
    """
    return (files.repartition(max(1, files.count()), "part").select("part", "width")
            .mapInArrow(_read(folder, seed), "part int, record long, doc_id long, ids binary"))


def token_file_digest(spark: SparkSession, folder: str) -> DataFrame:
    """Write a folder's documents as records, read them back, and return where each document
    lies in the stream of all ids, with a checksum of its own."""
    target = fresh_folder(spark, "corpus", "records")
    files = write_records(read_documents(spark, folder, "doc_id", "text"), target)
    docs = stored(read_records(files, target).select(
        "part", "record", "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32")), "record_digests")
    in_file = Window.partitionBy("part").orderBy("record").rowsBetween(Window.unboundedPreceding, -1)
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row per file
    starts = files.select("part", F.coalesce(F.sum("n_ids").over(before), F.lit(0)).alias("_before"))
    return docs.join(starts, "part").select(
        "doc_id", (F.col("_before") + F.coalesce(F.sum("n_tokens").over(in_file), F.lit(0))).alias("start"),
        "n_tokens", "ids_crc32")
