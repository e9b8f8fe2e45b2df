"""Document quality scoring with weak supervision.

Heuristic labeling rules vote for or against a document, or abstain. No ground-truth labels are
needed: expectation-maximisation (EM) estimates each rule's reliability from how the rules agree
across the corpus (Dawid and Skene, 1979). Each document is scored by its posterior probability of
being good, so one unreliable rule does not reject it, as it would if every rule had to pass.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase, digits, punctuation
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    arrow_udf,
    col,
    exp,
    expr,
    lit,
    when,
)

from quayside.llm.frames import text_bytes, with_struct_fields
from quayside.llm.words import ASCII_SPACES, window_hashes
from quayside.llm.workers import prepare_workers

WINDOW_WORDS = 5
# The most frequent function words of English, German, French and Spanish.
FUNCTION_WORDS = frozenset(
    b"the of and to a in is that it for was on with as be by this are from or have "
    b"der die das und den von zu mit ist nicht ein eine auf sich dem im "
    b"le la les de des et un une du en que est dans pour qui pas "
    b"el los las y una por con para se no es del su".split()
)
# Votes are encoded as a bitmask, so at most 2 ** MAX_RULES patterns are collected to the driver.
MAX_RULES = 18


class QualitySignals(NamedTuple):
    """Text statistics used by the labeling rules. Words are split on ASCII whitespace."""

    n_words: int
    n_distinct_words: int
    n_function_words: int
    n_lettered_words: int
    n_repeat_words: int
    n_lines: int
    n_dup_lines: int
    n_sentences: int
    word_chars: int
    n_symbols: int
    n_letters: int
    n_capitals: int
    n_exclamations: int


# The bytes counted by each of the last five signals. A non-ASCII character counts as one letter.
_UTF8_LEAD_BYTES = bytes(range(0xC0, 0x100))
_COUNTED_BYTES = (
    bytes(range(0x80)).translate(None, ASCII_SPACES) + _UTF8_LEAD_BYTES,
    b"#*$%&|<>",
    (ascii_lowercase + ascii_uppercase).encode() + _UTF8_LEAD_BYTES,
    ascii_uppercase.encode(),
    b"!",
)
_BYTE_CLASSES = np.array(
    [[byte in members for byte in range(256)] for members in _COUNTED_BYTES]
)
_NOT_LETTERS = (digits + punctuation).encode()


class LabelingRule(NamedTuple):
    """A rule that votes a document good or bad when a SQL condition on its signals is true."""

    name: str
    says_good: bool
    condition: str


RULES = (
    LabelingRule("too_short", False, "n_words < 10"),
    LabelingRule("repeated_passages", False, "n_repeat_words > 0.2 * n_words"),
    LabelingRule("repeated_lines", False, "n_dup_lines > 0.3 * n_lines"),
    LabelingRule(
        "poor_vocabulary",
        False,
        "n_distinct_words < least(0.3 * n_words, 4 * sqrt(n_words))",
    ),
    LabelingRule("many_symbols", False, "n_symbols > 0.1 * n_words"),
    LabelingRule("few_letters", False, "n_letters < 0.75 * word_chars"),
    LabelingRule("words_without_letters", False, "n_lettered_words < 0.8 * n_words"),
    LabelingRule("shouting", False, "n_capitals > 0.4 * n_letters"),
    LabelingRule("exclaiming", False, "n_exclamations > 0.3 * n_words"),
    LabelingRule(
        "odd_word_length",
        False,
        "word_chars NOT BETWEEN 2.5 * n_words AND 12 * n_words",
    ),
    LabelingRule(
        "no_function_words",
        False,
        "n_words >= 30 AND n_function_words < 0.04 * n_words",
    ),
    LabelingRule("function_words", True, "n_function_words > 0.1 * n_words"),
    LabelingRule(
        "sentences", True, "n_words BETWEEN 2 * n_sentences + 1 AND 50 * n_sentences"
    ),
    LabelingRule("plain_prose", True, "n_letters - n_capitals > 0.88 * word_chars"),
)

# Priors: most documents are good, and a rule votes more often when its label is correct.
_PRIOR_GOOD = 0.8
_PRIOR_RATES = {True: (0.8, 0.3), False: (0.02, 0.3)}
# The prior's pseudo-count is a fixed number of documents plus a fraction of the corpus. The fraction
# stops EM from splitting a corpus with no bad documents on an irrelevant feature, whatever its size.
_PRIOR_DOCUMENTS, _PRIOR_SHARE = 20, 0.01
_MAX_ITERATIONS, _TOLERANCE = 500, 1e-9


@dataclass(frozen=True)
class LabelModel:
    """The fraction of good documents, and each rule's vote rate on good and on bad documents."""

    rules: Sequence[LabelingRule]
    good_share: float
    rates_if_good: np.ndarray
    rates_if_bad: np.ndarray

    def accuracies(self) -> dict[str, float]:
        """Return each rule's estimated probability of being correct when it votes."""
        p_good_and_vote = self.good_share * self.rates_if_good
        p_good_given_vote = p_good_and_vote / (
            p_good_and_vote + (1 - self.good_share) * self.rates_if_bad
        )
        return {
            rule.name: float(probability if rule.says_good else 1 - probability)
            for rule, probability in zip(self.rules, p_good_given_vote)
        }

    def log_odds(self) -> tuple[float, np.ndarray]:
        """Return the log odds of being good when all rules abstain, and the weight each vote adds."""
        abstain_log_ratios = np.log1p(-self.rates_if_good) - np.log1p(
            -self.rates_if_bad
        )
        vote_log_ratios = np.log(self.rates_if_good / self.rates_if_bad)
        prior = np.log(self.good_share / (1 - self.good_share))
        return (
            float(prior + abstain_log_ratios.sum()),
            vote_log_ratios - abstain_log_ratios,
        )


def score_quality(docs: DataFrame, model: LabelModel | None = None) -> DataFrame:
    """Add the :class:`QualitySignals`, ``votes`` (names of the rules that voted) and ``p_good``.

    If no ``model`` is given, one is first fitted to ``docs``, which costs an extra scan. No text is
    shuffled. A null or empty text has all signals set to 0 and is flagged as too short. Texts are
    not truncated. Duplicate texts get the same probability and each counts in the fit. Empty input
    produces no rows.
    """
    model = model or fit_label_model(docs)
    bias, weights = model.log_odds()
    log_odds = sum(
        (_rule_vote(rule) * float(w) for rule, w in zip(model.rules, weights)),
        lit(bias),
    )
    rule_names = array(*(when(expr(rule.condition), rule.name) for rule in model.rules))
    return with_signals(docs).withColumns(
        {"votes": array_compact(rule_names), "p_good": 1 / (1 + exp(-log_odds))}
    )


def fit_label_model(
    docs: DataFrame, rules: Sequence[LabelingRule] = RULES
) -> LabelModel:
    """Estimate each rule's reliability from all documents.

    The model cannot distinguish documents with the same votes, so Spark counts the documents per
    vote pattern and EM runs over those counts on the driver.
    """
    if not 0 < len(rules) <= MAX_RULES:
        raise ValueError(f"A label model takes 1 to {MAX_RULES} rules.")
    pattern = sum(_rule_vote(rule) * (1 << bit) for bit, rule in enumerate(rules))
    pattern_counts = (
        with_signals(docs).groupBy(pattern.alias("pattern")).count().collect()
    )
    patterns, counts = np.array(sorted(pattern_counts), np.int64).reshape(-1, 2).T
    return expectation_maximisation(
        rules, (patterns[:, None] >> np.arange(len(rules))) & 1, counts
    )


def expectation_maximisation(
    rules: Sequence[LabelingRule], votes: np.ndarray, counts: np.ndarray
) -> LabelModel:
    """Fit a model to distinct rows of ``votes`` (1 = vote, 0 = abstain), weighted by ``counts``."""
    prior_rates_good, prior_rates_bad = np.array(
        [_PRIOR_RATES[rule.says_good] for rule in rules]
    ).T
    pseudo_count = _PRIOR_DOCUMENTS + _PRIOR_SHARE * counts.sum()
    model = LabelModel(rules, _PRIOR_GOOD, prior_rates_good, prior_rates_bad)
    p_good = np.full(len(counts), np.inf)
    for _ in range(_MAX_ITERATIONS):
        bias, weights = model.log_odds()
        prev_p_good = p_good
        p_good = 1 / (1 + np.exp(-bias - votes @ weights))
        if np.allclose(p_good, prev_p_good, rtol=0, atol=_TOLERANCE):
            break
        good_counts = counts * p_good
        bad_counts = counts * (1 - p_good)
        model = LabelModel(
            rules,
            (good_counts.sum() + pseudo_count * _PRIOR_GOOD)
            / (counts.sum() + pseudo_count),
            (good_counts @ votes + pseudo_count * prior_rates_good)
            / (good_counts.sum() + pseudo_count),
            (bad_counts @ votes + pseudo_count * prior_rates_bad)
            / (bad_counts.sum() + pseudo_count),
        )
    return model


def is_unusable() -> Column:
    """Check whether a scored document has under 10 words or over 20% in repeated passages."""
    return expr("n_words < 10 OR 100 * n_repeat_words > 20 * n_words")


def passes_quality_filter(min_probability: float = 0.5) -> Column:
    """Check whether a scored document is usable and has ``p_good >= min_probability``."""
    return ~is_unusable() & (col("p_good") >= min_probability)


def with_signals(docs: DataFrame) -> DataFrame:
    """Add a column for each field of :class:`QualitySignals`."""
    prepare_workers(docs.sparkSession)

    @arrow_udf(", ".join(f"{name} long" for name in QualitySignals._fields))
    def signals_udf(texts: pa.Array) -> pa.Array:
        row_type = pa.struct([(name, pa.int64()) for name in QualitySignals._fields])
        return pa.array([compute_signals(text) for text in texts.to_pylist()], row_type)

    return with_struct_fields(docs, signals_udf(text_bytes()))


def compute_signals(text: bytes) -> QualitySignals:
    """Compute the quality signals for one UTF-8 text."""
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    histogram = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    return QualitySignals(
        len(words),
        len(set(words)),
        sum(map(FUNCTION_WORDS.__contains__, words)),
        len(text.translate(None, _NOT_LETTERS).split()),
        _count_repeat_words(words),
        len(lines),
        len(lines) - len(set(lines)),
        text.count(b". ") + text.count(b".\n") + text.endswith(b"."),
        *(_BYTE_CLASSES @ histogram).tolist(),
    )


def _count_repeat_words(words: list[bytes]) -> int:
    """Count the words covered by an n-gram that occurs more than once in the text."""
    hashes = window_hashes(words, WINDOW_WORDS)
    sorted_hashes = np.sort(hashes)
    duplicate_hashes = sorted_hashes[1:][sorted_hashes[1:] == sorted_hashes[:-1]]
    if not len(duplicate_hashes):
        return 0
    starts = np.flatnonzero(np.isin(hashes, duplicate_hashes))
    return WINDOW_WORDS + int(np.minimum(np.diff(starts), WINDOW_WORDS).sum())


def _rule_vote(rule: LabelingRule) -> Column:
    return when(expr(rule.condition), 1).otherwise(0)
