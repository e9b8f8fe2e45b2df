import struct
from itertools import islice

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, transform
from sentencepiece import SentencePieceProcessor

from quayside.llm import queries
from quayside.llm.piece_lattice import Lattice, Vocabulary
from quayside.llm.segmentation import Segmenter, decode, encode_nbest
from quayside.llm.workers import get_tokenizer_path
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    column,
    make_corpus_df,
    write_corpus,
    generate_prose,
    collect_sorted_records,
    load_sample_texts,
)

# Synthetic unigram vocabulary, mapping each piece to its log probability.
PIECE_SCORES = {
    "▁": -2.5,
    "a": -3.25,
    "b": -3.0,
    "c": -4.5,
    "▁a": -3.125,
    "ab": -4.0,
    "bc": -5.75,
}
PIECE_SCORES |= {
    "abc": -6.5,
    "▁ab": -7.0,
    "ca": -5.0,
    "aa": -6.5,
    "▁▁": -4.25,
    "▁c": -6.125,
}


def build_unigram_model():
    """Build a whitespace-preserving SentencePiece model from the synthetic vocabulary."""

    def encode_field(field_number, content):
        return bytes([field_number << 3 | 2, len(content)]) + content

    def encode_piece(text, score, piece_type):
        return encode_field(
            1,
            encode_field(1, text.encode())
            + struct.pack("<BfBB", 0x15, score, 0x18, piece_type),
        )

    pieces = [
        encode_piece("<unk>", 0, 2),
        *(encode_piece(text, score, 1) for text, score in PIECE_SCORES.items()),
    ]
    return SentencePieceProcessor(
        model_proto=b"".join(pieces) + encode_field(3, b"\x20\x00")
    )


def all_segmentation_scores(text):
    if not text:
        return [0]
    prefixes = [piece for piece in PIECE_SCORES if text.startswith(piece)]
    return [
        PIECE_SCORES[piece] + suffix_score
        for piece in prefixes
        for suffix_score in all_segmentation_scores(text[len(piece) :])
    ]


@settings(deadline=None, max_examples=200)
@given(
    st.lists(st.text("abc ", max_size=14), min_size=1, max_size=4), st.integers(1, 12)
)
def test_nbest_segmentations_match_brute_force(texts, n):
    model = build_unigram_model()
    for text, segmentations in zip(
        texts, Segmenter(model).segment(texts, n).to_pylist(), strict=True
    ):
        expected = sorted(all_segmentation_scores(model.normalize(text)), reverse=True)[
            :n
        ]
        piece_sequences = [
            tuple(map(model.id_to_piece, seg["ids"])) for seg in segmentations
        ]
        assert [seg["score"] for seg in segmentations] == expected
        assert [
            sum(map(PIECE_SCORES.get, pieces)) for pieces in piece_sequences
        ] == expected
        assert len(set(piece_sequences)) == len(piece_sequences)
        assert {"".join(pieces) for pieces in piece_sequences} == {
            model.normalize(text)
        }


def test_unigram_scores_match_sentencepiece():
    model = build_unigram_model()
    text = "abcab  cabca aabc abcabcaa " * 3
    expected = [
        sum(map(PIECE_SCORES.get, pieces))
        for pieces in model.nbest_encode_as_pieces(text, 50)
    ]
    assert [
        seg["score"] for seg in Segmenter(model).segment([text], 50)[0].as_py()
    ] == expected


def test_unknown_character_maps_to_unk_without_byte_fallback():
    model = build_unigram_model()
    assert Segmenter(model).segment(["a?b"], 1)[0].as_py()[0]["ids"] == model.encode(
        "a?b"
    )


def test_search_terminates_with_many_tied_paths():
    lattice = Lattice(Vocabulary({"a": 1, "aa": 2}, [-99, -1, -2], 0), ["a" * 3000])
    assert [loss for loss, _ in islice(lattice.ranked_paths([0]), 5)] == [0] * 5


def test_every_segmentation_round_trips(spark, data_dir):
    model_path = get_tokenizer_path(queries.PIECE_MODEL)
    model = SentencePieceProcessor(model_file=model_path)
    texts = [
        *EDGE_CASE_TEXTS,
        *load_sample_texts(data_dir),
        generate_prose(1, 40_000),
        "ab" * 5000,
    ]
    encoded_df = encode_nbest(make_corpus_df(spark, texts), model_path, n=3)
    decoded_col = transform("segmentations", lambda seg: decode(seg["ids"], model_path))
    for text, row in zip(
        texts,
        collect_sorted_records(encoded_df.withColumn("decoded", decoded_col)),
        strict=True,
    ):
        segmentations = row["segmentations"]
        assert {
            *row["decoded"],
            *(model.decode(seg["ids"]) for seg in segmentations),
        } == {text or ""}
        assert segmentations == sorted(segmentations, key=lambda seg: -seg["score"])
        assert len({tuple(seg["ids"]) for seg in segmentations}) == len(segmentations)
        assert len(segmentations) == 3 or len(text or "") < 12


def test_decode_handles_external_null_and_invalid_ids(spark):
    model_path = get_tokenizer_path(queries.PIECE_MODEL)
    ids = SentencePieceProcessor(model_file=model_path).encode(
        " naïve\n🙂 ꙮ", add_bos=True, add_eos=True
    )
    rows = [(0, ids), (1, None), (2, []), (3, [None, -1, 10**6, 3 + 0xFF])]
    df = spark.createDataFrame(rows, "doc_id long, ids array<int>")
    decoded = column(df.withColumn("text", decode(col("ids"), model_path)), "text")
    assert decoded == [" naïve\n🙂 ꙮ", None, "", "�"]


def test_segmentation_report_ranks_segmentations_per_document(spark, tmp_path):
    rows = queries.segmentation_report(
        spark, write_corpus(tmp_path, [None, generate_prose(1, 50)])
    ).collect()
    assert sorted((row.doc_id, row.rank) for row in rows) == [
        (0, 1),
        *((1, n) for n in (1, 2, 3, 4)),
    ]
    assert all(row.round_trip for row in rows)
