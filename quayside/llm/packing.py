"""Harmonic bin packing of tokenized documents into training sequences (Lee and Lee, 1985).

Size class j covers lengths in (capacity / (j + 1), capacity / j], and a sequence of class j is
closed once it holds j pieces. This requires no sorting by length and no search for free space, so
each task tokenizes and packs its own partition, with one open sequence per class and no shuffle.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import cached_property
from itertools import count, pairwise
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    lit,
    rpad,
    sort_array,
    spark_partition_id,
    struct,
    when,
)
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from quayside.llm.frames import text_bytes
from quayside.llm.words import ArrowLRUCache, sizes_to_offsets, split_words
from quayside.llm.workers import prepare_workers

MAX_SEQUENCE_LENGTH = 2048
TOKEN_DTYPE = np.dtype("<u4")
_NUMERIC_COLUMNS = ("start", "length", "doc_tokens", "sequence_id", "offset")
_SEQUENCES_PER_TASK = 1 << 33
_WORDS_PER_CALL = 256


class Piece(NamedTuple):
    """A contiguous slice of a document's tokens, beginning at ``start``."""

    doc_id: object
    doc_tokens: int
    start: int
    ids: np.ndarray

    def cut(self, length: int) -> tuple[Piece, Piece]:
        """Split after ``length`` tokens, copying the head so it does not keep its batch in memory."""
        doc_id, doc_tokens, start, ids = self
        return (
            Piece(doc_id, doc_tokens, start, ids[:length].copy()),
            Piece(doc_id, doc_tokens, start + length, ids[length:]),
        )


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    eos_id: int,
    capacity: int = MAX_SEQUENCE_LENGTH,
    classes: int = 32,
) -> DataFrame:
    """Tokenize each text with a byte-level BPE tokenizer, append ``eos_id`` and pack the tokens.

    Returns one row per piece: ``doc_id``, its ``start`` in the document, its ``length``, the
    document's ``doc_tokens``, the ``sequence_id``, its ``offset`` in that sequence, and
    ``token_ids`` as little-endian unsigned 32-bit integers. Other input columns are dropped. Every
    token belongs to exactly one piece. Except for the last one in each task, a sequence leaves at
    most 1 / ``classes`` of its capacity unused; fewer classes mean fewer splits and more padding.
    Sequence ids are unique but not consecutive, and depend on the input partitioning.

    A null or empty text is encoded as just ``eos_id``. A long text spans as many sequences as it
    needs. Rows with a null or duplicate id are packed normally, and empty input produces no rows.
    No tie-breaking is needed, since equal lengths share a size class.
    """
    if capacity < 1 or classes < 2:
        raise ValueError(
            "Packing needs a capacity of at least 1 and at least 2 classes."
        )
    sc = prepare_workers(docs.sparkSession)
    encoder = sc.broadcast(
        CachingEncoder(Path(tokenizer_path).read_text(encoding="utf-8"))
    )
    eos = np.array([eos_id], TOKEN_DTYPE)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = HarmonicPacker(capacity, classes)
        sequence_ids = None
        for batch in batches:
            sequence_ids = sequence_ids or count(
                batch["task"][0].as_py() * _SEQUENCES_PER_TASK
            )
            id_type = batch["doc_id"].type
            encoded = encoder.value.encode(batch["text"].to_pylist())
            for doc_id, ids in zip(batch["doc_id"].to_pylist(), encoded):
                packer.add(Piece(doc_id, len(ids) + 1, 0, np.concatenate([ids, eos])))
            yield _to_record_batch(packer.take_closed(), sequence_ids, id_type)
        if sequence_ids:
            packer.close_all()
            yield _to_record_batch(packer.take_closed(), sequence_ids, id_type)

    texts_df = docs.select("doc_id", text_bytes().alias("text"))
    fields = ", ".join(f"{name} long" for name in _NUMERIC_COLUMNS)
    schema = f"doc_id {texts_df.dtypes[0][1]}, {fields}, token_ids binary"
    # Sort within partitions so that packing is deterministic across task retries.
    sorted_df = texts_df.sortWithinPartitions("doc_id", "text")
    return sorted_df.withColumn("task", spark_partition_id()).mapInArrow(
        pack_partition, schema
    )


def assemble_sequences(
    pieces_df: DataFrame, pad_id: int, capacity: int = MAX_SEQUENCE_LENGTH
) -> DataFrame:
    """Return one row per ``sequence_id`` with its ``token_ids``, ``n_tokens`` and piece ``offsets``.

    A sequence is padded to ``capacity`` unless its length is a power of two, which a trainer can
    batch without padding.
    """
    sorted_pieces = sort_array(collect_list(struct("offset", "token_ids")))
    sequences_df = pieces_df.groupBy("sequence_id").agg(
        sorted_pieces.alias("pieces"), F.sum("length").alias("n_tokens")
    )
    n_tokens = col("n_tokens")
    ids = array_join(col("pieces.token_ids").cast("array<string>"), "").cast("binary")
    padded = rpad(
        ids,
        capacity * TOKEN_DTYPE.itemsize,
        lit(np.array(pad_id, TOKEN_DTYPE).tobytes()),
    )
    token_ids = when(n_tokens.bitwiseAND(n_tokens - 1) == 0, ids).otherwise(padded)
    offsets = col("pieces.offset").alias("offsets")
    return sequences_df.select(
        "sequence_id", token_ids.alias("token_ids"), n_tokens, offsets
    )


class HarmonicPacker:
    """Online bin packer that tracks the open sequences of one Spark task."""

    def __init__(self, capacity: int, classes: int):
        self._capacity = capacity
        self._classes = classes
        self._open: dict[int, list[Piece]] = defaultdict(list)
        self._mixed: list[Piece] = []
        self._room = capacity
        self._closed: list[list[Piece]] = []

    def add(self, remaining: Piece) -> None:
        """Pack a document, splitting it to fill a smaller slot if it would need too much padding."""
        capacity = self._capacity
        while length := min(len(remaining.ids), capacity):
            size_class = capacity // length
            if size_class >= self._classes:
                self._lay_end_to_end(remaining)
                return
            if (capacity - size_class * length) * self._classes > capacity:
                size_class += 1
            piece, remaining = remaining.cut(max(capacity // size_class, 1))
            self._place(piece)

    def close_all(self) -> None:
        """Flush open sequences by concatenating their pieces, leaving at most one partly filled."""
        for pieces in self._open.values():
            for piece in pieces:
                self._lay_end_to_end(piece)
        self._open.clear()
        if self._mixed:
            self._close_mixed()

    def take_closed(self) -> list[list[Piece]]:
        """Return the sequences closed since the last call."""
        closed, self._closed = self._closed, []
        return closed

    def _place(self, piece: Piece) -> None:
        size_class = self._capacity // len(piece.ids)
        self._open[size_class].append(piece)
        if len(self._open[size_class]) == size_class:
            self._closed.append(self._open.pop(size_class))

    def _lay_end_to_end(self, remaining: Piece) -> None:
        while len(remaining.ids):
            piece, remaining = remaining.cut(self._room)
            self._mixed.append(piece)
            self._room -= len(piece.ids)
            if not self._room:
                self._close_mixed()

    def _close_mixed(self) -> None:
        self._closed.append(self._mixed)
        self._mixed, self._room = [], self._capacity


class CachingEncoder:
    """Tokenizer wrapper that caches token ids per word and matches the library's output."""

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        pre_tokenizer = self._tokenizer.pre_tokenizer
        is_byte_level = isinstance(pre_tokenizer, ByteLevel) and pre_tokenizer.use_regex
        if (
            self._tokenizer.normalizer
            or not is_byte_level
            or pre_tokenizer.add_prefix_space
        ):
            raise ValueError(
                "Packing needs a byte-level tokenizer that keeps the text as it is."
            )
        self._word_ids = ArrowLRUCache(pa.large_list(pa.uint32()))

    def encode(self, texts: list[bytes]) -> list[np.ndarray]:
        """Return the token ids of each text."""
        words = split_words(texts)
        ids_per_word = self._word_ids.get(words.distinct, self._encode_words).take(
            words.index
        )
        flat_ids = ids_per_word.values.to_numpy()
        offsets = ids_per_word.offsets.to_numpy()[words.bounds]
        return [flat_ids[start:end] for start, end in pairwise(offsets.tolist())]

    @cached_property
    def _token_bytes(self) -> np.ndarray:
        vocabulary = self._tokenizer.get_vocab()
        sizes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        sizes[list(vocabulary.values())] = [len(token) for token in vocabulary]
        for token_id, added_token in self._tokenizer.get_added_tokens_decoder().items():
            sizes[token_id] = len(added_token.content.encode())
        return sizes

    def _encode_words(self, words: list[bytes]) -> pa.Array:
        # Batch words into one tokenizer call only where pre-tokenization would split them again.
        batches: list[list[str]] = []
        for word in words:
            can_append = (
                batches and word[:1].isspace() and not batches[-1][-1][-1].isspace()
            )
            if not can_append or len(batches[-1]) == _WORDS_PER_CALL:
                batches.append([])
            batches[-1].append(word.decode())
        encode, flat_ids = self._tokenizer.encode, []
        for batch in batches:
            flat_ids += encode("".join(batch), add_special_tokens=False).ids
        ids = np.array(flat_ids, TOKEN_DTYPE)
        word_starts = sizes_to_offsets([len(word) for word in words])
        offsets = np.searchsorted(sizes_to_offsets(self._token_bytes[ids]), word_starts)
        return pa.LargeListArray.from_arrays(offsets, ids)


def _to_record_batch(
    sequences: list[list[Piece]], sequence_ids: Iterator[int], id_type: pa.DataType
) -> pa.RecordBatch:
    rows = []
    for pieces, sequence_id in zip(sequences, sequence_ids):
        offset = 0
        for doc_id, doc_tokens, start, ids in pieces:
            rows.append(
                (
                    doc_id,
                    start,
                    len(ids),
                    doc_tokens,
                    sequence_id,
                    offset,
                    ids.tobytes(),
                )
            )
            offset += len(ids)
    fields = [("doc_id", id_type), *((name, pa.int64()) for name in _NUMERIC_COLUMNS)]
    row_type = pa.struct([*fields, ("token_ids", pa.binary())])
    return pa.RecordBatch.from_struct_array(pa.array(rows, row_type))
