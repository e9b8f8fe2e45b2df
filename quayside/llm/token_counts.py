"""Byte-pair encoding (BPE) token counting using a heap and a linked list.

A word starts as one symbol per character. The lowest-ranked adjacent pair is merged until no
mergeable pair remains, and each merge reduces the count by one. Token ids are never looked up or
emitted.
"""

from __future__ import annotations

import json
import re
from collections.abc import Mapping
from heapq import heapify, heappop, heappush
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, struct
from tokenizers import Tokenizer

from quayside.llm.frames import text_bytes, with_struct_fields
from quayside.llm.words import ArrowLRUCache, sizes_to_offsets, split_words
from quayside.llm.workers import prepare_workers

_UNSUPPORTED_MODEL_OPTIONS = (
    "dropout",
    "continuing_subword_prefix",
    "byte_fallback",
    "ignore_merges",
)
_UNSUPPORTED_SPECIAL_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip", "normalized")


def count_tokens(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add an ``n_tokens`` column with each text's token count under a byte-level BPE tokenizer.

    No BOS or EOS token is added, and a special token appearing in the text counts as one token.
    Rows are processed independently without a shuffle, so duplicate rows get the same count and
    empty input gives empty output. Null or empty text has 0 tokens. Long texts are not truncated,
    and a word of n characters takes O(n log n). On ties, the leftmost pair merges first.
    """
    sc = prepare_workers(docs.sparkSession)
    counter = sc.broadcast(
        TokenCounter(Path(tokenizer_path).read_text(encoding="utf-8"))
    )

    @arrow_udf("long")
    def count_tokens_udf(texts: pa.Array) -> pa.Array:
        return pa.array(counter.value.count(texts.to_pylist()))

    return with_struct_fields(
        docs, struct(count_tokens_udf(text_bytes()).alias("n_tokens"))
    )


def count_merges(symbols: list[str], ranks: Mapping[tuple[str, str], int]) -> int:
    """Return the number of BPE merges applied to one word."""
    heap = [
        (ranks[pair], i) for i, pair in enumerate(pairwise(symbols)) if pair in ranks
    ]
    heapify(heap)
    # The empty symbol never merges. It is the sentinel for both ends and marks deleted nodes.
    symbols = [*symbols, ""]
    next_index = list(range(1, len(symbols) + 1))
    prev_index = list(range(-1, len(symbols)))
    get_rank, n_merges = ranks.get, 0
    while heap:
        rank, left = heappop(heap)
        right = next_index[left]
        if get_rank((symbols[left], symbols[right])) != rank:
            continue
        n_merges += 1
        merged = symbols[left] = symbols[left] + symbols[right]
        symbols[right] = ""
        prev_node = prev_index[left]
        next_node = next_index[right]
        next_index[left], prev_index[next_node] = next_node, left
        if (rank := get_rank((symbols[prev_node], merged))) is not None:
            heappush(heap, (rank, prev_node))
        if (rank := get_rank((merged, symbols[next_node]))) is not None:
            heappush(heap, (rank, left))
    return n_merges


class TokenCounter:
    """Counts tokens on a worker, using ``tokenizers`` only to normalise and pre-tokenize words."""

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        model = spec["model"]
        added_tokens = spec["added_tokens"]
        if (
            model["type"] != "BPE"
            or "ByteLevel" not in json.dumps(spec["pre_tokenizer"])
            or any(model.get(option) for option in _UNSUPPORTED_MODEL_OPTIONS)
            or any(
                token[option]
                for token in added_tokens
                for option in _UNSUPPORTED_SPECIAL_TOKEN_OPTIONS
            )
        ):
            raise ValueError("Only plain byte-level BPE tokenizers can be counted.")
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        self._ranks = {tuple(pair): rank for rank, pair in enumerate(pairs)}
        self._word_end = model.get("end_of_word_suffix") or ""
        special_strings = sorted(
            (token["content"] for token in added_tokens), key=len, reverse=True
        )
        self._special = re.compile("|".join(map(re.escape, special_strings)) or "(?!)")
        splitter_spec = {
            **spec,
            "added_tokens": [],
            "model": {**model, "vocab": {}, "merges": []},
        }
        self._splitter = Tokenizer.from_str(json.dumps(splitter_spec))
        self._word_counts = ArrowLRUCache(pa.int64())
        self._unit_counts = ArrowLRUCache(pa.int64())

    def count(self, texts: list[bytes]) -> np.ndarray:
        """Return the number of tokens in each text."""
        words = split_words(texts)
        counts = self._word_counts.get(words.distinct, self._count_words).to_numpy()
        return np.diff(sizes_to_offsets(counts[words.index])[words.bounds])

    def _count_words(self, words: list[bytes]) -> pa.Array:
        normalizer = self._splitter.normalizer
        pre_tokenize = self._splitter.pre_tokenizer.pre_tokenize_str
        normalize = normalizer.normalize_str if normalizer else str
        pretokens, bounds, special_counts = [], [0], []
        for word in words:
            parts = self._special.split(word.decode())
            pretokens += [
                pretoken
                for part in parts
                for pretoken, _ in pre_tokenize(normalize(part))
            ]
            bounds.append(len(pretokens))
            special_counts.append(len(parts) - 1)
        encoded = pa.array(pretokens, pa.large_binary()).dictionary_encode()
        counts = self._unit_counts.get(encoded.dictionary, self._count_units).take(
            encoded.indices
        )
        return pa.array(
            np.diff(sizes_to_offsets(counts.to_numpy())[bounds]) + special_counts,
            pa.int64(),
        )

    def _count_units(self, pretokens: list[bytes]) -> pa.Array:
        counts = (
            len(pretoken)
            - count_merges([*pretoken[:-1], pretoken[-1] + self._word_end], self._ranks)
            for pretoken in map(bytes.decode, pretokens)
        )
        return pa.array(counts, pa.int64())
