"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a Spark session, the previous stage's output, and the input table directory.
All but the last preserve the input columns and recompute ``n_chars`` when the text is modified.
Nulls and extra columns with any name are passed through, and empty input produces empty output.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, size, struct, when

from quayside.llm.frames import releasing_shuffles
from quayside.llm.jaccard_join import drop_near_duplicates
from quayside.llm.pii import detect_pii
from quayside.llm.quality import passes_quality_filter, score_quality
from quayside.llm.queries import read_table, pack_training_documents
from quayside.llm.suffix_dedup import remove_repeated_passages
from quayside.runtime import configure, write_aside


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out low-quality, null and empty texts. Duplicates are all kept or all dropped."""
    return _apply_operator(
        spark, docs, lambda df: score_quality(df).filter(passes_quality_filter())
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact duplicates, near-duplicates and repeated rows, keeping the lowest ID per group.

    Null and empty texts are never treated as duplicates and are retained.
    """
    configure(spark)
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove all repeated 200-byte passages and drop documents that become blank as a result.

    Null and empty texts pass through unchanged.
    """

    def remove_passages(df: DataFrame) -> DataFrame:
        deduped_df = remove_repeated_passages(df)
        filtered_df = deduped_df.filter(
            (size("removed") == 0) | col("kept_text").rlike(r"\S")
        )
        return filtered_df.withColumn(
            "edited", when(size("removed") > 0, col("kept_text"))
        )

    return _apply_operator(spark, docs, remove_passages)


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders such as ``[EMAIL]``, preserving all rows and null texts."""

    def redact(df: DataFrame) -> DataFrame:
        redacted_text = when(size("pii") > 0, col("redacted"))
        return detect_pii(df).withColumn("edited", redacted_text)

    return _apply_operator(spark, docs, redact)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack documents into 2048-token sequences: one row per segment, with its IDs.

    A null or empty text produces only the end-of-document token.
    """
    configure(spark)
    return pack_training_documents(docs)


STAGES = [
    ("quality_rules", keep_good_documents),
    ("jaccard_join", keep_one_of_each_group),
    ("suffix_dedup", cut_repeated_passages),
    ("pii", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each output as Parquet."""
    docs = read_table(spark, sf_dir)
    with releasing_shuffles(spark):
        for _, stage in STAGES:
            docs = write_aside(stage(spark, docs, sf_dir))
    return docs


def _apply_operator(
    spark: SparkSession, docs: DataFrame, operator: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Return the rows retained by ``operator``, replacing ``text`` with ``edited`` where set.

    Input columns are wrapped in a struct so that the operator's output cannot overwrite them.
    """
    configure(spark)
    result_df = operator(
        docs.select("doc_id", "text", struct("*").dropFields("text").alias("row"))
    )
    columns = {name: col("row")[name] for name in docs.columns} | {"text": col("text")}
    if "edited" in result_df.columns:
        columns["text"] = coalesce("edited", "text")
        if "n_chars" in columns:
            columns["n_chars"] = coalesce(length("edited"), columns["n_chars"])
    return result_df.select(*(column.alias(name) for name, column in columns.items()))
