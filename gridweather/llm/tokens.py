"""Token ids of whole texts, with each distinct word of a batch encoded once."""

from __future__ import annotations

import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 28, 29, 30, 31, 32]] = True
#: First bytes of white space beyond ASCII; no cut is made before one.
_WIDE = np.isin(np.arange(256), [0xC2, 0xE1, 0xE2, 0xE3])
#: Stands between words that are encoded together. Not a word of any text; if one has it, its words go one by one.
_BETWEEN = "\0\x01between words\x01\0"


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column set one after another, and where each text starts and the last ends; null is empty."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    at = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    raw = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return raw[at[0] : at[-1]], at - at[0]


def distinct_words(raw: np.ndarray, texts: np.ndarray, cut: np.ndarray) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Words that start at texts and where ``cut`` is set: the distinct ones, the number of each word, and each text's first word."""
    cut = cut.copy()
    cut[texts[:-1][texts[:-1] < len(raw)]] = True
    start = np.flatnonzero(cut)
    edges = np.append(start, len(raw)).astype(np.int64)
    words = pa.LargeStringArray.from_buffers(len(start), pa.py_buffer(edges), pa.py_buffer(np.ascontiguousarray(raw))).dictionary_encode()
    return words.dictionary.to_pylist(), words.indices.to_numpy(), np.searchsorted(start, texts)


def spread(ids: np.ndarray, at: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """ids[at[w] : at[w + 1]] of each w in ``word``, set one after another, and where each begins and the last ends."""
    size = np.diff(at)[word]
    end = np.concatenate([[0], np.cumsum(size)])
    return ids[np.repeat(at[word] - end[:-1], size) + np.arange(end[-1])], end


_LETTER = np.isin(np.arange(256), [*range(65, 91), *range(97, 123)])
#: Words whose ids a worker remembers; when there are more, those of the latest texts stay. They take about 50 MB.
REMEMBERED = 250_000


class _Encoder:
    """A tokenizer, and the ids of words that it has met, kept for as long as the worker lives."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks already use the cores
        from tokenizers import Tokenizer

        self.own = Tokenizer.from_file(path)
        special = "".join(token.content for token in self.own.get_added_tokens_decoder().values())
        #: ASCII marks that no letter joins: not the apostrophe of a contraction, and none of a special token.
        self.mark = np.array([33 <= b < 127 and not chr(b).isalnum() and chr(b) not in "'" + special for b in range(256)])
        self.own.add_special_tokens([_BETWEEN])
        self.between = self.own.token_to_id(_BETWEEN)
        self.known: dict[str, bytes] = {}

    def cuts(self, raw: np.ndarray) -> np.ndarray:
        """True where a word certainly begins: at a space or line feed between two other characters, and between letters and marks."""
        cut = np.zeros(len(raw), bool)
        before = ~_SPACE[raw[:-2]] & (raw[:-2] < 128)
        before[1:] |= raw[:-3] == 0xC3  # a Latin letter of two bytes
        cut[1:-1] = (raw[1:-1] == 32) & before & ~_SPACE[raw[2:]] & ~_WIDE[raw[2:]]
        letter, mark = _LETTER[raw], self.mark[raw]
        cut[1:] |= (letter[1:] & mark[:-1]) | (mark[1:] & letter[:-1])
        plain = letter | mark
        line = (raw[1:-1] == 10) & plain[:-2] & plain[2:]
        cut[1:-1] |= line
        cut[2:] |= line
        return cut

    def encode(self, words: list[str]) -> list[bytes]:
        """The ids of each of the distinct ``words`` as unsigned 32-bit numbers."""
        new = [w for w in words if w not in self.known]
        if len(self.known) + len(new) > REMEMBERED:
            self.known = {w: self.known[w] for w in words if w in self.known}  # words that come again tend to go on doing so
        for k in range(0, len(new), 1000):  # what encoding returns takes much memory, so a part at a time
            group = new[k : k + 1000]
            got = np.array(self.own.encode_batch_fast([_BETWEEN.join(group)], add_special_tokens=False)[0].ids, np.uint32)
            ends = np.flatnonzero(got == self.between)
            if len(ends) == len(group) - 1:
                ids, ends = got.tobytes(), [*(4 * ends).tolist(), 4 * len(got)]
                self.known.update(zip(group, (ids[a:b] for a, b in zip([0, *(e + 4 for e in ends)], ends, strict=False)), strict=True))
            else:
                self.known.update((w, np.array(self.own.encode(w, add_special_tokens=False).ids, np.uint32).tobytes()) for w in group)
        return [self.known[w] for w in words]


@lru_cache(maxsize=2)
def _encoder(path: str) -> _Encoder:
    return _Encoder(path)


def encode_texts(column: pa.Array, path: str) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all texts of a column one after another, and where each text's ids begin and the last end.

    The same ids as those of ``Tokenizer.encode`` without special tokens, for a
    byte-level vocabulary that splits at white space and between letters and marks.
    """
    encoder = _encoder(path)
    raw, texts = text_bytes(column)
    if not len(raw):
        return np.zeros(0, np.uint32), np.zeros(len(texts), np.int64)
    words, word, first = distinct_words(raw, texts, encoder.cuts(raw))
    found = encoder.encode(words)
    at = np.cumsum([0, *(len(ids) // 4 for ids in found)])
    flat, end = spread(np.frombuffer(b"".join(found), np.uint32), at, word)
    return flat, end[first]
