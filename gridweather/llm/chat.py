"""Conversations as one text each, with token ids and a mask of what a model learns to say.

A turn is ``<|role|>`` role ``<|text|>`` text ``<|end|>``. The three marks are
tokens of their own, so no token holds both a mark and text. In texts and roles,
``<|`` gets a backslash in between, and ``<\\|`` one more, so nothing that a user
writes can end a turn, and every text can be read back.

A conversation is rendered as a whole and encoded once, with the place of every
token; two binary searches per turn find the tokens of what the assistant says.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridweather.llm.batches import slices

ROLE, TEXT, END = "<|role|>", "<|text|>", "<|end|>"
_TURN = re.compile(r"<\|role\|>(.*?)<\|text\|>(.*?)<\|end\|>", re.S)


def escape(text: str) -> str:
    return re.sub(r"<(\\*)\|", r"<\1\\|", text)


def unescape(text: str) -> str:
    return re.sub(r"<(\\*)\\\|", r"<\1|", text)


@lru_cache(maxsize=2)
def _tokenizer(path: str):
    from tokenizers import Tokenizer

    own = Tokenizer.from_file(path)
    own.add_special_tokens([ROLE, TEXT, END])
    return own


def render(turns: list[dict], learn: str) -> tuple[str, list[tuple[int, int]]]:
    """The conversation's text and, in order, where the texts of role ``learn`` start and end in it."""
    parts, spans, at = [], [], 0
    for turn in turns:
        head, text = f"{ROLE}{escape(turn['role'] or '')}{TEXT}", escape(turn["text"] or "")
        if turn["role"] == learn:
            spans.append((at + len(head), at + len(head) + len(text)))
        parts += [head, text, END]
        at += len(head) + len(text) + len(END)
    return "".join(parts), spans


def loss_mask(offsets: list[tuple[int, int]], spans: list[tuple[int, int]]) -> np.ndarray:
    """True for tokens that lie in one of ``spans``; both are sorted."""
    mask = np.zeros(len(offsets), bool)
    if offsets and spans:
        start, end = np.array(offsets).T
        begin, stop = np.array(spans).T
        for a, b in zip(np.searchsorted(end, begin, "right"), np.searchsorted(start, stop, "left"), strict=True):
            mask[a:b] = True
    return mask


def format_conversations(turns: DataFrame, tokenizer: str, learn: str = "assistant") -> DataFrame:
    """(conv_id, formatted, ids, mask) for each conversation in ``turns`` (conv_id, turn, role, text).

    Turns go by turn, then role and text; null comes first, and repeated rows
    stay. A null role or text is an empty one. Each row with a null conv_id is a
    conversation of its own. mask is true for the tokens of texts by ``learn``.
    A conversation is held whole by one task, as it is in a training sequence.
    """

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = _tokenizer(tokenizer)
        for batch in slices(batches):
            texts, spans = zip(*(render(t, learn) for t in batch.column("turns").to_pylist()), strict=True)
            found = [own.encode(t, add_special_tokens=False) for t in texts]
            masks = [loss_mask(e.offsets, s) for e, s in zip(found, spans, strict=True)]
            columns = [batch.column("conv_id"), pa.array(texts, pa.string()), pa.array([e.ids for e in found], pa.list_(pa.int32())), pa.array(masks, pa.list_(pa.bool_()))]
            yield pa.record_batch(columns, ["conv_id", "formatted", "ids", "mask"])

    kind = turns.schema["conv_id"].dataType.simpleString()
    alone = F.when(F.col("conv_id").isNull(), F.monotonically_increasing_id())
    whole = turns.select("conv_id", alone.alias("alone"), F.struct("turn", "role", "text").alias("t")).groupBy("conv_id", "alone").agg(F.sort_array(F.collect_list("t")).alias("turns"))
    return whole.select("conv_id", "turns").mapInArrow(encode, f"conv_id {kind}, formatted string, ids array<int>, mask array<boolean>")


def read_conversations(formatted: DataFrame, tokenizer: str) -> DataFrame:
    """(conv_id, formatted, turns, learned): the turns in the text, and the texts under the mask, decoded from ids."""

    def decode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = _tokenizer(tokenizer)
        for batch in slices(batches):
            turns = [[{"role": unescape(r), "text": unescape(t)} for r, t in _TURN.findall(x)] for x in batch.column("formatted").to_pylist()]
            learned = []
            for ids, mask in zip(batch.column("ids").to_pylist(), batch.column("mask").to_pylist(), strict=True):
                edge = np.flatnonzero(np.diff(np.array(mask, np.int8), prepend=0, append=0)).tolist()
                learned.append([unescape(own.decode(ids[a:b], skip_special_tokens=False)) for a, b in zip(edge[::2], edge[1::2], strict=True)])
            columns = [batch.column("conv_id"), batch.column("formatted"), pa.array(turns, pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))), pa.array(learned, pa.list_(pa.string()))]
            yield pa.record_batch(columns, ["conv_id", "formatted", "turns", "learned"])

    kind = formatted.schema["conv_id"].dataType.simpleString()
    return formatted.select("conv_id", "formatted", "ids", "mask").mapInArrow(decode, f"conv_id {kind}, formatted string, turns array<struct<role:string,text:string>>, learned array<string>")


def conversation_digests(turns: DataFrame, tokenizer: str) -> DataFrame:
    """Format ``turns`` and read the result back: one row for each conversation, to compare with its source.

    turns_sha256 is over role, line feed, text, line feed of each turn;
    loss_sha256 and loss_chars are over all text under the mask.
    """
    back = read_conversations(format_conversations(turns, tokenizer), tokenizer)
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    learned = F.array_join("learned", "")
    return back.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(said, 256).alias("turns_sha256"),
        F.length(learned).cast("long").alias("loss_chars"),
        F.sha2(learned, 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
