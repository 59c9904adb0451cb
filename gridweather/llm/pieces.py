"""SentencePiece ids of whole texts and back, for byte-pair models with byte fallback.

Texts are cut into words that begin with the space mark. The distinct words of a
batch are sorted, which is the order in which a depth-first walk meets them in a
trie, and a forward pass runs over each that no earlier batch had: for every prefix it keeps the last piece
of that prefix's best segmentation. Words that share a prefix share the pass up
to there.

A unigram model would add up scores along the way. In a byte-pair model, whose
scores only order the merges, a piece may follow another exactly if merging the
two side by side leaves them as they are; one last piece passes for every prefix.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridweather.llm.batches import slices
from gridweather.llm.tokens import distinct_words, spread, text_bytes

SPACE = "▁"
#: Words, and pairs of pieces, that a worker remembers.
REMEMBERED = 400_000


class PieceModel:
    """Pieces of a model file, the order of their merges, and the ids that stand for bytes."""

    def __init__(self, path: str):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        numbers = range(model.get_piece_size())
        self.pieces = [model.id_to_piece(i) for i in numbers]
        self.bytes = {int(self.pieces[i][3:5], 16): i for i in numbers if model.is_byte(i)}
        self.values = {i: bytes([b]) for b, i in self.bytes.items()}
        self.ids = {self.pieces[i]: i for i in numbers if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))}
        self.score = {piece: model.get_score(i) for piece, i in self.ids.items()}
        self.endings = {piece[k:] for piece in self.ids for k in range(len(piece))}
        joined = {c for piece in self.ids if len(piece) > 1 for c in piece}
        #: ASCII characters, such as the line feed, that no piece joins to others.
        self.alone = np.array([b < 128 and b != 32 and chr(b) not in joined for b in range(256)])
        self.follows: dict[tuple[str, str], bool] = {}
        self.known: dict[str, bytes] = {}

    def merge(self, text: str) -> list[str]:
        """Pieces of a short text by merging neighbours, the best score first and of equals the leftmost."""
        parts = list(text)
        while len(parts) > 1:
            best, at = max((self.score.get(a + b, -np.inf), -k) for k, (a, b) in enumerate(zip(parts[:-1], parts[1:], strict=True)))
            if best == -np.inf:
                break
            parts[-at : -at + 2] = [parts[-at] + parts[-at + 1]]
        return parts

    def may_follow(self, before: str, piece: str) -> bool:
        known = self.follows.get((before, piece))
        if known is None:
            if len(self.follows) >= REMEMBERED:
                self.follows.clear()
            known = self.follows[before, piece] = self.merge(before + piece) == [before, piece]
        return known

    def segment(self, words: list[str]) -> Iterator[list[str]]:
        """Pieces of each word; ``words`` are sorted and distinct."""
        last: list[str] = [""]  # of each prefix of the word before, the last piece
        ids, endings, may_follow = self.ids, self.endings, self.may_follow
        before = ""
        for word in words:
            shared = 0
            for a, b in zip(before, word, strict=False):
                if a != b:
                    break
                shared += 1
            del last[shared + 1 :]
            for end in range(shared + 1, len(word) + 1):
                start = end - 1
                while start and word[start - 1 : end] in endings:
                    start -= 1
                for start in range(start, end):
                    piece = word[start:end]
                    if (piece in ids or start == end - 1) and (not start or may_follow(last[start], piece)):
                        last.append(piece)
                        break
            found, end = [], len(word)
            while end:
                found.append(last[end])
                end -= len(last[end])
            yield found[::-1]
            before = word

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts of a column one after another, and where each text's ids begin and the last end."""
        texts = pc.replace_substring(pc.fill_null(column.cast(pa.large_string()), ""), SPACE, " ")  # the model takes the mark for a space
        marked = pc.if_else(pc.equal(texts, ""), texts, pc.binary_join_element_wise(pa.scalar(" ", pa.large_string()), texts, pa.scalar("", pa.large_string())))
        raw, at = text_bytes(marked)
        space, alone = raw == 32, self.alone[raw]
        cut = space | alone
        cut[1:] = (cut[1:] & ~(space[1:] & space[:-1])) | alone[:-1]
        words, word, first = distinct_words(raw, at, cut)
        found = self.ids_of(words)
        flat, at = np.frombuffer(b"".join(found), np.int32), np.cumsum([0, *(len(x) // 4 for x in found)])
        out, end = spread(flat, at, word)
        return out, end[first]

    def ids_of(self, words: list[str]) -> list[bytes]:
        """The ids of each of the distinct ``words`` as 32-bit numbers; only words that the worker doesn't remember are segmented."""
        new = [w for w in words if w not in self.known]
        if len(self.known) + len(new) > REMEMBERED:
            self.known = {w: self.known[w] for w in words if w in self.known}  # words that come again tend to go on doing so
        marked = sorted((w.replace(" ", SPACE), w) for w in new)
        for (_, word), found in zip(marked, self.segment([m for m, _ in marked]), strict=True):
            ids = [i for p in found for i in ([self.ids[p]] if p in self.ids else [self.bytes[b] for b in p.encode()])]
            self.known[word] = np.array(ids, np.int32).tobytes()
        return [self.known[w] for w in words]

    def decode(self, ids: np.ndarray) -> str:
        """The text that ids stand for, without the space in front; control ids are empty."""
        return b"".join([self._value(i) for i in ids.tolist()]).decode("utf-8", "replace").removeprefix(" ")

    def _value(self, i: int) -> bytes:
        if i not in self.values:
            self.values[i] = self.pieces[i].replace(SPACE, " ").encode() if self.pieces[i] in self.ids else b""
        return self.values[i]


@lru_cache(maxsize=2)
def _model(path: str) -> PieceModel:
    return PieceModel(path)


def encode_pieces(docs: DataFrame, model: str) -> DataFrame:
    """(doc_id, ids) for each row of ``docs`` (doc_id, text); a null or empty text has no ids.

    ``model`` is the path of a SentencePiece model file that every executor has.
    """

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 8_000_000):
            ids, at = _model(model).encode(batch.column("text"))
            yield pa.record_batch([batch.column("doc_id"), pa.ListArray.from_arrays(pa.array(at, pa.int32()), pa.array(ids))], ["doc_id", "ids"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(encode, f"doc_id {kind}, ids array<int>")


def decode_pieces(encoded: DataFrame, model: str) -> DataFrame:
    """(doc_id, n_ids, ids, text) for each row of ``encoded`` (doc_id, ids); null ids are no text."""

    def decode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            rows = batch.column("ids")
            texts = [_model(model).decode(row.values.to_numpy()) if row.is_valid else None for row in rows]
            yield pa.record_batch([batch.column("doc_id"), pc.list_value_length(rows).cast(pa.int64()), rows, pa.array(texts, pa.string())], ["doc_id", "n_ids", "ids", "text"])

    kind = encoded.schema["doc_id"].dataType.simpleString()
    return encoded.select("doc_id", "ids").mapInArrow(decode, f"doc_id {kind}, n_ids long, ids array<int>, text string")
