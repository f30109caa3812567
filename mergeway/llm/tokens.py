"""Byte-level BPE over whole batches of texts, with each distinct word encoded once.

The vocabulary's pattern never lets a token reach from a visible character into the white
space after it, so a text may be cut at such places and its pieces encoded alone. Most
pieces recur; their ids are kept.
"""

from __future__ import annotations

import base64
import json
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken

from mergeway.llm.textscan import SPACE, blocks, range_hashes

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Pieces whose ids a worker keeps; beyond that it starts afresh.
KEPT = 250_000


def _positions(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The positions ``start, start + 1, ...`` of each range, one range after the other."""
    upto = np.cumsum(sizes)
    return np.repeat(starts - upto + sizes, sizes) + np.arange(upto[-1] if len(upto) else 0)


class BatchTokenizer:
    """Ids of the tokenizer ``<folder>/<name>.json``, whose ranks lie in ``<name>.tiktoken`` beside it."""

    def __init__(self, folder: str, name: str = "byte_bpe_50k"):
        with open(os.path.join(folder, f"{name}.tiktoken"), "rb") as f:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}
        with open(os.path.join(folder, f"{name}.json"), encoding="utf-8") as f:
            special = {t["content"]: t["id"] for t in json.load(f)["added_tokens"] if t["special"]}
        self.encoding = tiktoken.Encoding(name, pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=special)
        self.bytes_of = np.zeros(self.encoding.n_vocab, np.int64)
        for token, rank in ranks.items():
            self.bytes_of[rank] = len(token)
        self.marks = [m.encode() for m in special]
        self._forget()

    def _forget(self) -> None:
        """Known pieces: sorted hashes, and where the ids of each begin in ``pool`` and how many they are."""
        self.hashes = np.zeros(0, np.uint64)
        self.begin = self.size = np.zeros(0, np.int64)
        self.pool = np.zeros(0, np.uint32)
        self.slots = np.zeros(1 << 22, np.int32)

    def _ids(self, text: bytes) -> np.ndarray:
        if any(m in text for m in self.marks):
            return np.array(self.encoding.encode(text.decode(), allowed_special="all"), np.uint32)
        return np.array(self.encoding.encode_ordinary(text.decode()), np.uint32)

    def _learn(self, hashes: np.ndarray, data: np.ndarray, starts: np.ndarray, ends: np.ndarray, plain: np.ndarray) -> None:
        """Encodes new pieces. Plain ones, each from white space to the end of a word, are encoded as one text."""
        order = np.argsort(~plain, kind="stable")
        hashes, starts, ends, n = hashes[order], starts[order], ends[order], int(plain.sum())
        text = data[_positions(starts[:n], (ends - starts)[:n])].tobytes()
        if any(m in text for m in self.marks):
            n, text = 0, b""
        ids = self._ids(text)
        stops = np.searchsorted(np.cumsum(self.bytes_of[ids]), np.cumsum((ends - starts)[:n]), "right")
        sizes = np.diff(stops, prepend=0)
        alone = [self._ids(data[a:b].tobytes()) for a, b in zip(starts[n:].tolist(), ends[n:].tolist(), strict=True)]
        self._keep(hashes, np.concatenate((sizes, np.array([len(x) for x in alone], np.int64))), [ids, *alone])

    def _keep(self, hashes: np.ndarray, sizes: np.ndarray, ids: list[np.ndarray]) -> None:
        begin = len(self.pool) + np.cumsum(sizes) - sizes
        self.pool = np.concatenate((self.pool, *ids))
        hashes = np.concatenate((self.hashes, hashes))
        order = np.argsort(hashes, kind="stable")
        self.hashes = hashes[order]
        self.begin = np.concatenate((self.begin, begin))[order]
        self.size = np.concatenate((self.size, sizes))[order]
        self.slots[self.hashes >> np.uint64(42)] = np.arange(len(self.hashes))

    def _find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where known pieces lie. A table by leading bits finds most, a binary search the others."""
        if not len(self.hashes):
            return np.zeros(len(hashes), np.int64), np.zeros(len(hashes), bool)
        at = self.slots[hashes >> np.uint64(42)]
        other = np.flatnonzero(self.hashes[at] != hashes)
        at[other] = np.minimum(np.searchsorted(self.hashes, hashes[other]), len(self.hashes) - 1)
        return at, self.hashes[at] == hashes

    def _pieces(self, data: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where pieces that can be encoded alone begin, and for each whether it runs from white space to the end of a word."""
        # After ASCII, or a two-byte character that can't be white space, it is certain that a word has ended.
        ended = np.zeros(len(data) + 1, bool)
        ended[1:] = (data > 0x20) & (data < 0x7F)
        ended[2:] |= (data[:-1] >= 0xC3) & (data[:-1] < 0xE0)
        space = SPACE[data]
        cut = ended[:-1] & space
        cut[rows[:-1][np.diff(rows) > 0]] = True
        starts = np.flatnonzero(cut)
        return starts, space[starts] & ended[np.append(starts[1:], len(data))[: len(starts)]]

    def encode(self, data: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All ids of a block of texts, and where each row's ids begin (one more entry ends the last)."""
        starts, plain = self._pieces(data, rows)
        if not len(starts):
            return np.zeros(0, np.uint32), np.zeros(len(rows), np.int64)
        ends = np.append(starts[1:], len(data))
        hashes = range_hashes(data, starts, ends)
        if len(self.hashes) > KEPT:
            self._forget()
        at, known = self._find(hashes)
        if not known.all():
            new, first = np.unique(hashes[~known], return_index=True)
            first = np.flatnonzero(~known)[first]
            self._learn(new, data, starts[first], ends[first], plain[first])
            at, _ = self._find(hashes)
        sizes = self.size[at]
        upto = np.concatenate(([0], np.cumsum(sizes)))
        return self.pool[_positions(self.begin[at], sizes)], upto[np.searchsorted(starts, rows)]

    def rows(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """The ids of each text; null counts as empty."""
        for _, data, rows in blocks(texts):
            ids, at = self.encode(data, rows)
            yield from (ids[a:b] for a, b in zip(at[:-1].tolist(), at[1:].tolist(), strict=True))
