"""Report queries that run each corpus operator on a full table and select summary columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    array_max,
    array_min,
    col,
    concat,
    concat_ws,
    crc32,
    inline,
    length,
    lit,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from quayside.llm.frames import text_bytes, sanitized_text
from quayside.llm.hamming_search import find_nearest_codes, binarize_vector
from quayside.llm.licenses import scan_licenses
from quayside.llm.packing import MAX_SEQUENCE_LENGTH, pack_documents
from quayside.llm.pii import CORE_RECOGNIZERS, detect_pii
from quayside.llm.quality import is_unusable, passes_quality_filter, score_quality
from quayside.llm.segmentation import decode, encode_nbest
from quayside.llm.suffix_dedup import remove_repeated_passages
from quayside.llm.token_counts import count_tokens
from quayside.llm.workers import get_tokenizer_path
from quayside.runtime import configure
from quayside.sources.files import escape_glob_path

PACKING_TOKENIZER = "byte_bpe_50k.json"
END_OF_DOCUMENT = 1
COUNTING_TOKENIZER = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"
# The license report counts every match of these signatures, including suppressed matches.
TRACKED_SIGNATURES = ("under the mit license", "apache license version 2", "cc by nc")
QUERY_SAMPLE_INTERVAL = 20


def read_table(spark: SparkSession, sf_dir: str, name: str = "documents") -> DataFrame:
    """Read the Parquet table ``name`` from ``sf_dir``."""
    return configure(spark).read.parquet(escape_glob_path(f"{sf_dir}/{name}.parquet"))


def license_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each document's licenses and the count and positions of tracked signature matches."""
    tracked = F.filter(
        "detections", lambda detection: detection["signature"].isin(*TRACKED_SIGNATURES)
    )
    return scan_licenses(read_table(spark, sf_dir)).select(
        "doc_id",
        "n_words",
        size(tracked).cast("long").alias("n_base"),
        array_min(tracked["start"]).cast("long").alias("first_word"),
        array_max(tracked["start"]).cast("long").alias("last_word"),
        _format_labels(tracked["label"]).alias("base_labels"),
        _format_labels(concat(tracked["label"], "licenses")).alias("labels"),
        col("license_score").alias("score"),
    )


def repeated_passage_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each document's byte count in duplicate 200-byte passages and a hash of the rest."""
    n_removed = aggregate(
        "removed", lit(0), lambda acc, span: acc + span["end"] - span["start"]
    )
    return remove_repeated_passages(read_table(spark, sf_dir)).select(
        "doc_id",
        length(text_bytes()).cast("long").alias("n_bytes"),
        n_removed.cast("long").alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def pii_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each document's PII spans, with counts and a span hash for the core entity types."""
    core_kinds = [recognizer.kind for recognizer in CORE_RECOGNIZERS]
    pii_df = detect_pii(read_table(spark, sf_dir))
    return pii_df.select("doc_id", *_span_columns("pii", core_kinds))


def packing_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each piece's position in its 2048-token sequence and the checksum of its token ids."""
    return pack_training_documents(read_table(spark, sf_dir)).drop("token_ids")


def pack_training_documents(docs: DataFrame) -> DataFrame:
    """Pack documents with the training tokenizer and add the CRC-32 of each piece's token ids."""
    return pack_documents(
        docs, get_tokenizer_path(PACKING_TOKENIZER), END_OF_DOCUMENT
    ).select(
        "doc_id",
        "start",
        "length",
        crc32("token_ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "token_ids",
    )


def segmentation_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each document's top four segmentations, one per row, with a round-trip decode check."""
    model_path = get_tokenizer_path(PIECE_MODEL)

    def summarize(segmentation: Column, index: Column) -> Column:
        return struct(
            (index + 1).alias("rank"),
            segmentation["score"].alias("score"),
            size(segmentation["ids"]).cast("long").alias("n_tokens"),
            xxhash64(segmentation["ids"]).alias("ids_hash"),
            (decode(segmentation["ids"], model_path) == sanitized_text()).alias(
                "round_trip"
            ),
        )

    encoded_df = encode_nbest(read_table(spark, sf_dir), model_path, n=4)
    return encoded_df.select("doc_id", inline(transform("segmentations", summarize)))


def token_count_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each document's byte and token counts, and whether it exceeds the sequence length."""
    return count_tokens(
        read_table(spark, sf_dir), get_tokenizer_path(COUNTING_TOKENIZER)
    ).select(
        "doc_id",
        length(text_bytes()).cast("long").alias("n_bytes"),
        "n_tokens",
        (col("n_tokens") > MAX_SEQUENCE_LENGTH).alias("over_limit"),
    )


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the 10 nearest neighbors by sign-bit Hamming distance for each id divisible by 20."""
    codes_df = read_table(spark, sf_dir, "embeddings").select(
        col("vec_id").alias("id"), binarize_vector(col("embedding")).alias("code")
    )
    return find_nearest_codes(
        codes_df,
        codes_df.filter(col("id") % QUERY_SAMPLE_INTERVAL == 0),
        10,
        skip_own_id=True,
    )


def quality_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each document's main quality signals, filter result, probability and rule votes."""
    return score_quality(read_table(spark, sf_dir)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        is_unusable().alias("base_failed"),
        passes_quality_filter().alias("kept"),
        "p_good",
        array_join("votes", ",").alias("votes"),
    )


def _format_labels(labels: Column) -> Column:
    return array_join(sort_array(array_distinct(labels)), ",")


def _span_columns(spans_col: str, kinds: list[str]) -> list[Column]:
    def filter_by_kind(*selected_kinds: str) -> Column:
        return F.filter(spans_col, lambda span: span["kind"].isin(*selected_kinds))

    def format_spans(spans: Column) -> Column:
        span_strings = transform(
            spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
        )
        return array_join(span_strings, ",")

    return [
        *(size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}") for kind in kinds),
        sha2(format_spans(filter_by_kind(*kinds)), 256).alias("base_sha256"),
        format_spans(col(spans_col)).alias("spans"),
    ]
