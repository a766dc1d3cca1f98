"""Token ids of whole texts with the tokenizers library, many texts at a time.

Byte-pair encoders first cut a text into short pieces and encode each piece by
itself. Most pieces of a corpus are words that occur again and again, so the texts
are cut at borders that no piece reaches across, each distinct word goes to the
library once, and the ids are put together again with array operations.
"""

from __future__ import annotations

import os
from functools import lru_cache

import numpy as np
import pyarrow as pa

# Words that one worker process keeps with their ids; beyond it, it starts afresh.
MAX_KNOWN = 1_000_000

_BYTE = np.arange(256)
_ASCII_LETTER = ((_BYTE | 32) >= ord("a")) & ((_BYTE | 32) <= ord("z")) & (_BYTE < 128)
_GRAPH = (_BYTE > 32) & (_BYTE < 127)
# Second bytes of the letters from U+00C0 to U+00FF, whose first byte is 0xC3.
_LATIN_TAIL = (_BYTE >= 0x80) & (_BYTE < 0xC0) & (_BYTE != 0x97) & (_BYTE != 0xB7)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column end to end, and the len + 1 borders; null is empty."""
    texts = texts.fill_null("").cast(pa.large_string()) if texts.null_count else texts.cast(pa.large_string())
    borders = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[borders[0]:borders[-1]]
    return data, borders - borders[0]


def _borders(data: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """Positions where no encoder piece reaches across: text ends, a space or a stop after
    a letter, a space after other visible characters, a letter after a line break."""
    letter = _ASCII_LETTER[data]
    letter[1:] |= (data[:-1] == 0xC3) & _LATIN_TAIL[data[1:]]
    visible = letter | _GRAPH[data]
    cut = np.zeros(len(data) + 1, bool)
    cut[1:-1] = (data[1:] == 32) & visible[:-1] | ((data[1:] == 44) | (data[1:] == 46)) & letter[:-1]
    cut[2:-1] |= visible[:-2] & (data[1:-1] == 10) & _ASCII_LETTER[data[2:]]
    cut[texts] = True
    return np.flatnonzero(cut)


class TextEncoder:
    """Encodes texts exactly as the library's ``encode`` does without special tokens."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self._library = Tokenizer.from_file(path)
        vocabulary = self._library.get_vocab()
        self.size = max(vocabulary.values()) + 1
        self._width = np.zeros(self.size, np.int64)
        for token, number in vocabulary.items():
            self._width[number] = len(token.removesuffix("</w>"))
        self._keeps_space = len(self._library.encode(" a", add_special_tokens=False).tokens[0]) == 2
        self._forget()

    def _forget(self) -> None:
        self._known: dict[bytes, int] = {}
        self._ids, self._ends = [np.zeros(0, np.uint32)], [np.zeros(1, np.int64)]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids end to end (unsigned 32-bit), and the len + 1 borders of the texts."""
        data, borders = text_bytes(texts)
        if not len(data):
            return np.zeros(0, np.uint32), np.zeros(len(borders), np.int64)
        cuts = _borders(data, borders)
        pieces = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(cuts) - 1,
                                                  [None, pa.py_buffer(cuts), pa.py_buffer(data)]).dictionary_encode()
        distinct = pieces.dictionary.to_pylist()
        if len(self._known) + len(distinct) > MAX_KNOWN:
            self._forget()
        self._learn([p for p in distinct if p not in self._known])
        self._ids, self._ends = [np.concatenate(self._ids)], [np.concatenate(self._ends)]
        ids, ends = self._ids[0], self._ends[0]
        word = np.fromiter(map(self._known.__getitem__, distinct), np.int64, len(distinct))[pieces.indices.to_numpy()]
        lengths = ends[word + 1] - ends[word]
        after = np.concatenate([[0], np.cumsum(lengths)])
        return (ids[np.repeat(ends[word] - after[:-1], lengths) + np.arange(after[-1])],
                after[np.searchsorted(cuts, borders)])

    def _learn(self, new: list[bytes]) -> None:
        """Encode new pieces: those that start with their only space as one joined text,
        cut again where their bytes end, all others one by one."""
        if not new:
            return
        lengths = np.fromiter(map(len, new), np.int64, len(new))
        data, starts = np.frombuffer(b"".join(new), np.uint8), np.cumsum(lengths) - lengths
        plain = _GRAPH[data]
        plain[1:] |= (data[:-1] == 0xC3) & (data[1:] >= 0x80)
        plain[:-1] |= data[:-1] == 0xC3
        plain[starts] = data[starts] == 32
        joined = (np.add.reduceat(~plain, starts) == 0) & (lengths > 1)
        words = [p for p, j in zip(new, joined.tolist()) if j]
        others = [p for p, j in zip(new, joined.tolist()) if not j]
        start = self._ends[-1][-1]
        if words:
            ids = np.array(self._library.encode_batch_fast([b"".join(words).decode()],
                                                           add_special_tokens=False)[0].ids, np.uint32)
            ends = np.cumsum(lengths[joined] - (not self._keeps_space))
            self._ids.append(ids)
            self._ends.append(start + np.searchsorted(np.cumsum(self._width[ids]), ends) + 1)
            start = self._ends[-1][-1]
        if others:
            found = [e.ids for e in self._library.encode_batch_fast([p.decode() for p in others], add_special_tokens=False)]
            self._ids.append(np.array([i for f in found for i in f], np.uint32))
            self._ends.append(start + np.cumsum([len(f) for f in found]))
        self._known.update(zip(words + others, range(len(self._known), len(self._known) + len(new))))


@lru_cache(maxsize=2)
def encoder(path: str) -> TextEncoder:
    """One encoder per worker process and vocabulary file."""
    return TextEncoder(path)


def id_width(path: str) -> int:
    """In how many bytes the ids of a vocabulary fit, 2 or 4."""
    return 2 if encoder(path).size <= 1 << 16 else 4


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """A vocabulary file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def with_end(ids: np.ndarray, borders: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """The same texts, each with ``end_id`` after its last id."""
    return np.insert(ids, borders[1:], end_id), borders + np.arange(len(borders))
