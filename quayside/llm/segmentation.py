"""N-best SentencePiece encoding and decoding.

A segmentation's score is the sum of its pieces' log probabilities. Unigram models provide these
directly. BPE models only rank their pieces, so probabilities are derived from the ranks using
Zipf's law; the best segmentation is valid for the model but may differ from greedy BPE output.
"""

from __future__ import annotations

import base64
from itertools import islice, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    get,
    make_valid_utf8,
    struct,
    substr,
    transform,
)
from sentencepiece import SentencePieceProcessor

from quayside.llm.frames import sanitized_text, with_struct_fields
from quayside.llm.piece_lattice import Lattice, Vocabulary
from quayside.llm.spans import nested_literal, let
from quayside.llm.words import sizes_to_offsets, split_words
from quayside.llm.workers import prepare_workers

# SentencePiece's space marker, decoded <unk> text, and <unk> penalty relative to the lowest score.
_SPACE = "▁"
_UNKNOWN_TEXT = " ⁇ "
_UNKNOWN_PENALTY = 10.0
_SCORE_UNIT = 2.0**-20


def encode_nbest(docs: DataFrame, model_path: str, n: int = 4) -> DataFrame:
    """Add a ``segmentations`` column with the ``ids`` and ``score`` of each text's ``n`` best.

    Returns up to ``n`` segmentations per text, best first. Tie order depends only on the text.
    Out-of-vocabulary characters fall back to byte pieces, or to the unknown piece if the model has
    no byte fallback. Null or empty text yields one segmentation with no ids and score 0. Long
    texts are not truncated. Rows are processed independently without a shuffle, so duplicate rows
    get the same result and empty input gives empty output.
    """
    if n < 1:
        raise ValueError("n must be at least 1.")
    sc = prepare_workers(docs.sparkSession)
    segmenter = sc.broadcast(Segmenter(_load_model(model_path)))

    @arrow_udf("array<struct<ids: array<int>, score: double>>")
    def segment_udf(texts: pa.Array) -> pa.Array:
        return segmenter.value.segment(texts.to_pylist(), n)

    return with_struct_fields(
        docs, struct(segment_udf(sanitized_text()).alias("segmentations"))
    )


def decode(ids: Column, model_path: str) -> Column:
    """Decode an array of piece ids to the model's normalised text.

    A null array returns null. Control pieces, null ids and out-of-range ids are skipped, and byte
    pieces that form invalid UTF-8 decode to replacement characters.
    """
    model = _load_model(model_path)
    pieces_b64 = [
        base64.b64encode(_decode_piece(model, i)).decode() for i in range(len(model))
    ]
    lookup = nested_literal(pieces_b64, "array<binary>").cast("array<string>")
    text = make_valid_utf8(array_join(transform(ids, lambda i: get(lookup, i)), ""))
    if not model.normalize("a").startswith(_SPACE):
        return text
    return let(text, lambda col: substr(col, col.startswith(" ").cast("int") + 1))


class Segmenter:
    """Segments batches of texts on a worker, using SentencePiece only for normalisation."""

    def __init__(self, model: SentencePieceProcessor):
        self._model = model
        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_unused,
            model.is_byte,
        )
        regular_ids = [
            i
            for i in range(len(model))
            if not any(check(i) for check in special_checks)
        ]
        piece_to_id = {
            model.id_to_piece(i).replace(_SPACE, " "): i for i in regular_ids
        }
        if any(" " in piece.lstrip(" ") for piece in piece_to_id):
            raise ValueError(
                "Models whose pieces span several words are not supported."
            )
        scores = np.array([model.get_score(i) for i in range(len(model))])
        if np.array_equal(scores, scores.round()):
            weights = 1 / np.arange(1, len(regular_ids) + 1)
            scores[regular_ids] = np.log(weights / weights.sum())
        scores[model.unk_id()] = scores[regular_ids].min() - _UNKNOWN_PENALTY
        quantized_scores = np.round(scores / _SCORE_UNIT).astype(np.int64)
        self._vocabulary = Vocabulary(
            piece_to_id, quantized_scores.tolist(), model.unk_id()
        )
        byte_pieces = [f"<0x{byte:02X}>" for byte in range(256)]
        self._byte_ids = np.array(
            [model.piece_to_id(piece) for piece in byte_pieces], np.int32
        )

    def segment(self, texts: list[str], n: int) -> pa.Array:
        """Return the n-best segmentations of each text.

        Pieces never cross word boundaries, so a text's lattice is the concatenation of its word
        lattices. The n best paths can differ from the best path only in the n - 1 words with the
        smallest score margins.
        """
        normalized = [
            self._model.normalize(text).replace(_SPACE, " ").encode() for text in texts
        ]
        words = split_words(normalized, b" ")
        lattice = Lattice(
            self._vocabulary, [word.decode() for word in words.distinct.to_pylist()]
        )
        paths = pa.LargeListArray.from_arrays(*lattice.best_paths()).take(words.index)
        best_ids = paths.values.to_numpy()
        offsets = paths.offsets.to_numpy()
        margins = lattice.margins[words.index]
        cum_scores = sizes_to_offsets(lattice.scores[words.index])

        nbest_paths, scores, counts = [], [], []
        for first, end in pairwise(words.bounds.tolist()):
            candidate_words = first + np.sort(
                np.argsort(margins[first:end], kind="stable")[: n - 1]
            )
            bounds = offsets[
                [first, *np.add.outer(candidate_words, (0, 1)).ravel(), end]
            ].tolist()
            fixed_parts = [
                best_ids[start:stop] for start, stop in zip(bounds[::2], bounds[1::2])
            ]
            ranked = list(islice(lattice.ranked_paths(words.index[candidate_words]), n))
            for loss, variable_parts in ranked:
                parts = [
                    part for pair in zip(fixed_parts, variable_parts) for part in pair
                ]
                nbest_paths.append(
                    np.concatenate([*parts, fixed_parts[-1]], dtype=np.int32)
                )
                scores.append(
                    (cum_scores[end] - cum_scores[first] - loss) * _SCORE_UNIT
                )
            counts.append(len(ranked))
        structs = pa.StructArray.from_arrays(
            [self._as_ids(nbest_paths), pa.array(scores)], ["ids", "score"]
        )
        return pa.ListArray.from_arrays(
            sizes_to_offsets(counts).astype(np.int32), structs
        )

    def _as_ids(self, paths: list[np.ndarray]) -> pa.Array:
        """Convert paths to id lists, mapping out-of-vocabulary characters to byte pieces or <unk>."""
        ids = np.concatenate(paths)
        offsets = sizes_to_offsets([len(path) for path in paths])
        oov_positions = np.flatnonzero(ids < 0)
        if self._byte_ids[0] == self._model.unk_id():
            ids[oov_positions] = self._model.unk_id()
        else:
            oov_chars = (
                (~ids[oov_positions]).astype("<i4").tobytes().decode("utf-32-le")
            )
            oov_bytes = np.frombuffer(oov_chars.encode(), np.uint8)
            is_lead_byte = oov_bytes & 0xC0 != 0x80
            ids[oov_positions] = self._byte_ids[oov_bytes[is_lead_byte]]
            insert_after = oov_positions[np.cumsum(is_lead_byte)[~is_lead_byte] - 1]
            ids = np.insert(
                ids, insert_after + 1, self._byte_ids[oov_bytes[~is_lead_byte]]
            )
            offsets += np.searchsorted(insert_after, offsets)
        return pa.ListArray.from_arrays(offsets.astype(np.int32), ids)


def _load_model(model_path: str) -> SentencePieceProcessor:
    return SentencePieceProcessor(model_proto=Path(model_path).read_bytes())


def _decode_piece(model: SentencePieceProcessor, piece_id: int) -> bytes:
    piece = model.id_to_piece(piece_id)
    if model.is_byte(piece_id):
        return bytes([int(piece[1:-1], 16)])
    if model.is_unknown(piece_id):
        return _UNKNOWN_TEXT.encode()
    return b"" if model.is_control(piece_id) else piece.replace(_SPACE, " ").encode()
