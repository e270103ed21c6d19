"""Filter documents by two fixed rules and by a decision list learned from labelled examples."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oncoloom.llm import arrays
from oncoloom.llm.decision_lists import Rule, first_matching_rule, learn_rules
from oncoloom.llm.distribution import sample_labelled_texts, with_struct_fields
from oncoloom.llm.texts import Texts, Words, map_texts

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
# Characters that are common in markup and spam and rare in prose.
SYMBOLS = "#*$%&|<>"

_SYMBOL, _CAPITAL, _OTHER_LETTER, _DIGIT, _REST, _CONTINUATION = range(6)
_COUNT_COLUMNS = (
    "n_words word_chars n_symbols n_dup_lines n_repeat_words "
    "n_lines n_distinct_words n_letters n_capitals n_digits"
).split()
# Ratio features available to the learned rules, as (numerator, denominator) count columns.
_RATIOS = {
    "symbols_per_word": ("n_symbols", "n_words"),
    "capital_share": ("n_capitals", "n_letters"),
    "repeat_word_share": ("n_repeat_words", "n_words"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
    "letter_share": ("n_letters", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "distinct_word_share": ("n_distinct_words", "n_words"),
    "chars_per_word": ("word_chars", "n_words"),
    "words_per_line": ("n_words", "n_lines"),
}


def _classify_character(character: str) -> int:
    if character.isalpha():
        return _CAPITAL if character.isupper() else _OTHER_LETTER
    return _SYMBOL if character in SYMBOLS else _DIGIT if character.isdigit() else _REST


def _word_ids_per_text(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return word ids, unique per (text, word) pair, and a mask of each id's first occurrence."""
    ids = arrays.pair_ids(words.rows, words.spelled.distinct()[1])
    return ids, arrays.run_start_mask(np.maximum.accumulate(ids))


def _compute_text_counts(texts: Texts) -> pa.StructArray:
    words = texts.words()
    lines = texts.runs(texts.data != ord("\n"))
    word_ids, is_new_word = _word_ids_per_text(words)
    trigram_ids = arrays.window_ids(word_ids, 3)
    repeat_starts = np.flatnonzero(np.bincount(trigram_ids)[trigram_ids] > 1)
    in_repeated_trigram = np.zeros(len(word_ids), bool)
    in_repeated_trigram[repeat_starts[:, None] + np.arange(3)] = True

    has_word = words.starts.searchsorted(lines.starts) < words.starts.searchsorted(
        lines.ends
    )
    _, is_new_line = _word_ids_per_text(lines)

    char_classes = texts.classes(_classify_character)
    char_classes[texts.data & 0xC0 == 0x80] = _CONTINUATION
    n_symbols, n_capitals, n_other_letters, n_digits = (
        arrays.segment_sums(char_classes == char_class, texts.offsets)
        for char_class in (_SYMBOL, _CAPITAL, _OTHER_LETTER, _DIGIT)
    )
    return arrays.build_struct_array(
        n_words=words.counts,
        word_chars=np.diff(words.spelled.characters_before(words.offsets)),
        n_symbols=n_symbols,
        n_dup_lines=arrays.segment_sums(has_word & ~is_new_line, lines.offsets),
        n_repeat_words=arrays.segment_sums(in_repeated_trigram, words.offsets),
        n_lines=arrays.segment_sums(has_word, lines.offsets),
        n_distinct_words=arrays.segment_sums(is_new_word, words.offsets),
        n_letters=n_capitals + n_other_letters,
        n_capitals=n_capitals,
        n_digits=n_digits,
    )


def _feature_columns() -> dict[str, Column]:
    ratios = {
        name: F.col(numerator) / F.greatest(denominator, F.lit(1))
        for name, (numerator, denominator) in _RATIOS.items()
    }
    return ratios | {"n_words": F.col("n_words")}


def with_text_statistics(docs: DataFrame) -> DataFrame:
    """Add the count columns used by the rules, and a ``base_failed`` flag for the fixed rules.

    Words are split on ASCII whitespace, and blank lines are ignored. ``word_chars`` counts the
    characters in words, ``n_dup_lines`` the duplicates of earlier lines, and ``n_repeat_words`` the
    words in trigrams that occur more than once in the text. A document fails if it has fewer than
    ``MIN_WORDS`` words or more than ``MAX_REPEAT_PERCENT`` percent of them are repeated.
    """
    counts = map_texts(
        _compute_text_counts,
        ", ".join(f"{name} long" for name in _COUNT_COLUMNS),
        F.make_valid_utf8("text"),
    )
    n_words = F.col("n_words")
    failed = (n_words < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    )
    return with_struct_fields(docs, counts).withColumn("base_failed", failed)


def fit_quality_rules(
    docs: DataFrame, labels: DataFrame, max_per_class: int = 20_000
) -> list[Rule]:
    """Learn rules that reject low-quality documents (``quality`` is 0 in ``labels``).

    Statistics for at most ``max_per_class`` documents per label are collected to the driver,
    excluding those that already fail the fixed rules. Null labels are ignored. Returns no rules
    unless both classes are present.
    """
    examples_df = with_text_statistics(
        sample_labelled_texts(docs, labels, "quality", max_per_class)
    )
    features = [column.alias(name) for name, column in _feature_columns().items()]
    table = (
        examples_df.where("NOT base_failed")
        .select("doc_id", "label", *features)
        .toArrow()
    )
    table = table.to_pandas().sort_values(["doc_id", "label"])
    return learn_rules(
        table.drop(columns=["doc_id", "label"]), table["label"].to_numpy() == 0
    )


def apply_quality_rules(docs: DataFrame, rules: list[Rule]) -> DataFrame:
    """Add text statistics, ``rejected_by`` (the first matching rule, or null) and ``kept``.

    A document is kept if it passes the fixed rules and matches no learned rule. Null or empty texts
    have all-zero counts and fail. Ids are not used and texts are never truncated. Other columns
    pass through unless an output column has the same name. Empty input produces empty output.
    """
    flagged_df = with_text_statistics(docs).withColumn(
        "rejected_by", first_matching_rule(rules, _feature_columns())
    )
    return flagged_df.withColumn(
        "kept", ~F.col("base_failed") & F.col("rejected_by").isNull()
    )
