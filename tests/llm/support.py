"""Small test corpora. All texts, names, numbers and credentials here are synthetic."""

from __future__ import annotations

import random
from collections.abc import Sequence

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

# Synthetic edge cases: null, empty and whitespace-only text, control characters, combining marks,
# Unicode spaces and wide characters.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\n\r\x0b\x0c ",
    "x",
    "it's  ÉTÉ,\n\n\tthey'LL   say 12.50€ \x00\x1c!\x1d ",
    "é ́x ΟΔΟΣ İstanbul ﬁn Kelvin",
    "a  b \n\nc  　d\u0085 e \n",
    "日本語のテキスト 🙂🙂 \U0010fffd ¿qué?  ",
    "before<|endoftext|>after  <|endoftext|> <|startoftext|><|ENDOFTEXT|>",
]


def generate_prose(seed: int, num_words: int) -> str:
    """Generate sentences that mix random pseudo-words with English stop words."""
    rng = random.Random(seed)
    syllables = "ba ren tol mi qua sen dor ve lu ping the or al es".split()
    words = []
    for position in range(1, num_words + 1):
        pseudo_word = "".join(rng.choices(syllables, k=rng.randint(1, 4)))
        word = (
            rng.choice("the of and to in is".split())
            if rng.random() < 0.3
            else pseudo_word
        )
        words.append(
            word + ("." if position % 11 == 0 or position == num_words else "")
        )
    return " ".join(words)


def generate_random_text(seed: int, fragments: Sequence[str], count: int) -> str:
    """Concatenate ``count`` fragments sampled with replacement."""
    return "".join(random.Random(seed).choices(fragments, k=count))


def make_corpus_table(
    texts: Sequence[str | None], ids: Sequence[int | None] | None = None
) -> pa.Table:
    ids = range(len(texts)) if ids is None else ids
    return pa.table(
        {
            "doc_id": pa.array(ids, pa.int64()),
            "text": pa.array(texts, pa.string()),
            "lang": pa.nulls(len(texts), pa.string()),
            "n_chars": pa.array(
                [None if t is None else len(t) for t in texts], pa.int64()
            ),
        }
    )


def make_corpus_df(
    spark: SparkSession,
    texts: Sequence[str | None],
    ids: Sequence[int | None] | None = None,
) -> DataFrame:
    """Build a corpus DataFrame with three partitions. IDs start at 0 unless ``ids`` is given."""
    return spark.createDataFrame(make_corpus_table(texts, ids)).repartition(3)


def write_corpus(
    path, texts: Sequence[str | None], ids: Sequence[int | None] | None = None
) -> str:
    pq.write_table(make_corpus_table(texts, ids), path / "documents.parquet")
    return str(path)


def load_sample_texts(data_dir, scale: str = "sf0.001") -> list[str]:
    table = pq.read_table(data_dir / scale / "documents.parquet").sort_by("doc_id")
    return table["text"].to_pylist()


def collect_sorted_records(df: DataFrame) -> list[dict]:
    """Collect rows as dicts sorted by ``doc_id``, nulls last."""
    records = [row.asDict(recursive=True) for row in df.collect()]
    return sorted(records, key=lambda row: (row["doc_id"] is None, row["doc_id"] or 0))


def column(df: DataFrame, name: str) -> list:
    return [row[name] for row in collect_sorted_records(df.select(*{"doc_id", name}))]
