"""SentencePiece ids of whole texts, for vocabularies of merges.

The agenda holds every pair of neighbouring symbols that together are a piece of the vocabulary. The pair
with the highest score joins first, of equal ones the leftmost; each joined symbol puts its new pairs on the
agenda. No piece reaches from another character into a blank, so a text is cut before each run of blanks.
Each distinct part is worked out once and checked against the sentencepiece library, which gets all new
parts of a batch in one call.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType
from sentencepiece import SentencePieceProcessor

from mergeway.llm.tokens import BatchTokenizer

#: How a vocabulary writes a blank.
BLANK = "▁"


class PieceTokenizer(BatchTokenizer):
    """Ids by the merges of a SentencePiece ``model_file`` that doesn't normalise texts.

    Raises ``ValueError`` for other kinds of models.
    """

    def __init__(self, model_file: str):
        self.library = library = SentencePieceProcessor(model_file=model_file)
        every = range(library.get_piece_size())
        plain = [i for i in every if not (library.is_control(i) or library.is_unknown(i) or library.is_byte(i))]
        self.id_of = {library.id_to_piece(i): i for i in plain}
        if any(BLANK in piece.lstrip(BLANK) for piece in self.id_of):
            raise ValueError(f"{model_file} has pieces that reach over a blank")
        self.order = {piece: -library.get_score(i) for piece, i in self.id_of.items()}
        self.bytes_from = library.piece_to_id("<0x00>")
        self._forget()

    def merged(self, part: str) -> list[int]:
        """The ids of one part. A character without a piece gives one id for each of its bytes."""
        order, symbols = self.order, list(part)
        before, after = list(range(-1, len(symbols) - 1)), list(range(1, len(symbols) + 1))
        pairs = map(str.__add__, symbols, symbols[1:])
        agenda = [(order[pair], i, pair) for i, pair in enumerate(pairs) if pair in order]
        heapify(agenda)
        while agenda:
            _, left, pair = heappop(agenda)
            right = after[left]
            # One of the two may have joined another symbol since.
            if not symbols[left] or right == len(symbols) or symbols[left] + symbols[right] != pair:
                continue
            symbols[left], symbols[right] = pair, ""
            after[left] = following = after[right]
            if following < len(symbols):
                before[following] = left
                if (joined := pair + symbols[following]) in order:
                    heappush(agenda, (order[joined], left, joined))
            if (previous := before[left]) >= 0 and (joined := symbols[previous] + pair) in order:
                heappush(agenda, (order[joined], previous, joined))
        ids = []
        for symbol in filter(None, symbols):
            known = self.id_of.get(symbol)
            ids += [self.bytes_from + b for b in symbol.encode()] if known is None else [known]
        return ids

    def _pieces(self, data: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        cut = data == 0x20
        cut[1:] &= ~cut[:-1].copy()
        cut[rows[:-1][np.diff(rows) > 0]] = True
        starts = np.flatnonzero(cut)
        return starts, np.ones(len(starts), bool)

    def _learn(self, hashes: np.ndarray, data: np.ndarray, starts: np.ndarray, ends: np.ndarray, plain: np.ndarray) -> None:
        parts = [data[a:b].tobytes().decode() for a, b in zip(starts.tolist(), ends.tolist(), strict=True)]
        ids = [self.merged(part.replace(" ", BLANK)) for part in parts]
        # The library puts a blank before each text that isn't empty.
        theirs = self.library.encode([part[1:] for part in parts], num_threads=1)
        for part, own, other in zip(parts, ids, theirs, strict=True):
            if len(part) > 1 and own != other:
                raise ValueError(f"the library splits {part[:100]!r} in another way; only merges without normalisation are supported")
        self._keep(hashes, np.array([len(i) for i in ids], np.int64), [np.array([x for i in ids for x in i], np.uint32)])

    def rows(self, texts: pa.Array) -> Iterator[np.ndarray]:
        texts = pc.replace_substring(pc.fill_null(texts.cast(pa.large_string()), ""), BLANK, " ")
        begun = pc.binary_join_element_wise(pa.scalar(" ", pa.large_string()), texts, pa.scalar("", pa.large_string()))
        yield from super().rows(pc.if_else(pc.equal(texts, ""), texts, begun))


@lru_cache(maxsize=1)
def _tokenizer(model_file: str) -> PieceTokenizer:
    """A worker's tokenizer, which keeps the parts it knows from task to task."""
    return PieceTokenizer(model_file)


def _slices(batches: Iterator[pa.RecordBatch], size: int = 1024) -> Iterator[pa.RecordBatch]:
    """A few rows at a time: ids take far more memory as Python objects than in Arrow."""
    yield from (batch.slice(first, size) for batch in batches for first in range(0, batch.num_rows, size))


def _decoded(library: SentencePieceProcessor, ids: list[list[int] | None]) -> pa.Array:
    texts = iter(library.decode([row for row in ids if row is not None], num_threads=1))
    return pa.array([None if row is None else next(texts) for row in ids], pa.string())


def encode_texts(docs: DataFrame, model_file: str, end: bool = True, decode: bool = False) -> DataFrame:
    """``docs`` with ``ids``, the pieces of the whole ``text``, and after them the end id if ``end``.

    With ``decode`` the same pass adds ``decoded``, as ``decode_texts`` does. Null and empty texts have no pieces.
    Rows that repeat are encoded each. Columns of these names are replaced. Every executor reads ``model_file``.
    """
    added = [StructField("ids", ArrayType(IntegerType())), StructField("decoded", StringType())][: 1 + decode]
    rest = docs.drop(*[field.name for field in added])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(model_file)
        stop = np.array([tokenizer.library.eos_id()] if end else [], np.int32)
        for batch in _slices(batches):
            ids = [np.concatenate((row.astype(np.int32), stop)) for row in tokenizer.rows(batch.column("text"))]
            found = [pa.ListArray.from_arrays(np.cumsum([0, *map(len, ids)], dtype=np.int32), np.concatenate([stop[:0], *ids]))]
            if decode:
                found.append(_decoded(tokenizer.library, [row.tolist() for row in ids]))
            yield pa.RecordBatch.from_arrays([*batch.columns, *found], names=[*batch.schema.names, *[field.name for field in added]])

    return rest.mapInArrow(run, StructType([*rest.schema, *added]))


def decode_texts(encoded: DataFrame, model_file: str) -> DataFrame:
    """``encoded`` with ``decoded``, the text that the library makes of ``ids``; null ids give null.

    A column ``decoded`` is replaced.
    """
    rest = encoded.drop("decoded")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        library = SentencePieceProcessor(model_file=model_file)
        for batch in _slices(batches):
            decoded = _decoded(library, batch.column("ids").to_pylist())
            yield pa.RecordBatch.from_arrays([*batch.columns, decoded], names=[*batch.schema.names, "decoded"])

    return rest.mapInArrow(run, StructType([*rest.schema, StructField("decoded", StringType())]))
