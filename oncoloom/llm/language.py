"""Span-level language identification.

A word's script determines its candidate languages, which are scored by a naive Bayes model over
byte n-grams. Viterbi decoding then labels the words to maximize the total score minus a penalty
for each language switch.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oncoloom.llm import arrays
from oncoloom.llm.distribution import (
    sample_per_class,
    broadcast_model,
    with_struct_fields,
)
from oncoloom.llm.scripts import N_SCRIPT_NUMBERS, split_words_by_script
from oncoloom.llm.texts import Texts, map_texts
from oncoloom.llm.viterbi import decode_spans

UNDETERMINED = "und"

_FEATURE_BITS = 18
_N_FEATURES = 1 << _FEATURE_BITS
_GRAM_BYTES = (3, 5)
_BYTE_MASKS = np.array([(1 << 8 * size) - 1 for size in range(9)], np.uint64)
# A language is a candidate for a script if at least this fraction of its words use that script.
_MIN_SCRIPT_SHARE = 0.01
# Overlapping n-grams are correlated, so damp their scores and cap each word's contribution.
_DAMPING, _MAX_WORD_EVIDENCE = 0.25, 6.0
_EXCLUDED_SCORE = -1000.0
_SPAN_TYPE = "struct<start: long, end: long, lang: string>"
_RESULT_SCHEMA = (
    f"lang_pred string, score double, identified double, spans array<{_SPAN_TYPE}>"
)


def _extract_features(words: Texts) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield hashed feature indices and per-word offsets for each feature type."""
    shift = 64 - _FEATURE_BITS
    yield (words.hashes() >> shift).astype(np.int64), np.arange(len(words) + 1)
    ngrams = arrays.sliding_uint64(np.insert(words.data, words.offsets, ord(" ")))[:-2]
    offsets = words.offsets + np.arange(len(words) + 1)
    remaining_bytes = np.repeat(offsets[1:] + 1, words.lengths + 1) - np.arange(
        offsets[-1]
    )
    for size in _GRAM_BYTES:
        hashes = arrays.mix64(ngrams & _BYTE_MASKS[np.minimum(remaining_bytes, size)])
        yield (hashes >> shift).astype(np.int64), offsets


def _count_features(texts: Texts) -> np.ndarray:
    """Return feature counts over each text's distinct words, followed by script counts."""
    words, scripts = split_words_by_script(texts.lower())
    vocab, word_ids = words.spelled.distinct()
    doc_freqs = np.bincount(arrays.count_pairs(words.rows, word_ids)[1])
    counts = sum(
        np.bincount(features, np.repeat(doc_freqs, np.diff(offsets)), _N_FEATURES)
        for features, offsets in _extract_features(vocab)
    )
    return np.concatenate(
        [counts, np.bincount(scripts, minlength=N_SCRIPT_NUMBERS)], dtype=float
    )


@dataclass(frozen=True)
class LanguageModel:
    """Log probabilities by feature and language, and the candidate languages for each script.

    If no language uses a script, ``known`` is false for it and every language is a candidate.
    """

    languages: tuple[str, ...]
    log_probabilities: np.ndarray
    candidates: np.ndarray
    known: np.ndarray

    @staticmethod
    def from_counts(languages: list[str], counts: np.ndarray) -> "LanguageModel":
        """Build a model from feature and script counts.

        Smoothing towards the mean of all languages avoids penalizing low-resource languages.
        """
        feature_freqs, script_freqs = (
            block / np.maximum(block.sum(axis=0), 1)
            for block in np.split(counts, [_N_FEATURES])
        )
        smoothed = feature_freqs + 0.01 * (
            feature_freqs.mean(axis=1, keepdims=True) + 1 / _N_FEATURES
        )
        candidates = script_freqs >= _MIN_SCRIPT_SHARE
        is_known = candidates.any(axis=1)
        candidates[~is_known] = True
        log_probabilities = np.log(smoothed, dtype=np.float32)
        return LanguageModel(tuple(languages), log_probabilities, candidates, is_known)

    def _word_scores(
        self, words: Texts, scripts: np.ndarray, rows: np.ndarray
    ) -> np.ndarray:
        vocab, word_ids = words.distinct()
        vocab_scripts = np.zeros(len(vocab), np.uint8)
        vocab_scripts[word_ids] = scripts
        is_candidate = self.candidates[vocab_scripts]
        scores = _DAMPING * sum(
            arrays.segment_sums(
                self.log_probabilities.take(features, axis=0), offsets, np.float32
            )
            for features, offsets in _extract_features(vocab)
        )
        max_scores = scores.max(
            axis=1, keepdims=True, where=is_candidate, initial=-np.inf
        )
        scores = np.where(
            is_candidate,
            np.maximum(scores - max_scores, -_MAX_WORD_EVIDENCE),
            _EXCLUDED_SCORE,
        )
        scores[~self.known[vocab_scripts]] = 0
        scores = scores.take(word_ids, axis=0)
        # Consecutive repeats of a word add no evidence.
        repeats = np.flatnonzero(~arrays.run_start_mask(word_ids, rows))
        scores[repeats] = np.where(is_candidate[word_ids[repeats]], 0, _EXCLUDED_SCORE)
        return scores

    def label(self, texts: Texts, switch_penalty: float) -> pa.StructArray:
        """Return each text's predicted language, score, identified fraction and language spans."""
        texts = texts.lower()
        words, scripts = split_words_by_script(texts)
        rows = words.rows
        scores = self._word_scores(words.spelled, scripts, rows)
        bounds, labels = decode_spans(scores, words.offsets, switch_penalty)

        span_scores = arrays.segment_sums(scores, bounds, np.float64)
        odds = np.exp(span_scores - span_scores.max(axis=1, keepdims=True))
        confidence = odds[np.arange(len(labels)), labels] / odds.sum(axis=1)
        word_lengths = np.diff(words.spelled.character_positions(words.spelled.offsets))
        span_rows = rows[bounds[:-1]]
        n_letters = arrays.segment_sums(word_lengths, words.offsets)
        n_known_letters = arrays.segment_sums(
            word_lengths * self.known[scripts], bounds
        )
        lang_shares = np.zeros((len(texts), len(self.languages)))
        np.add.at(
            lang_shares,
            (span_rows, labels),
            confidence * n_known_letters / n_letters[span_rows],
        )
        unknown_share = (
            n_letters - np.bincount(span_rows, n_known_letters, len(texts))
        ) / n_letters.clip(1)

        lang_codes = pa.array([*self.languages, UNDETERMINED])
        byte_offsets = np.stack(
            [
                texts.offsets[span_rows],
                words.starts[bounds[:-1]],
                words.ends[bounds[1:] - 1],
            ]
        )
        text_starts, starts, ends = texts.character_positions(byte_offsets)
        spans = arrays.build_struct_array(
            start=starts - text_starts,
            end=ends - text_starts,
            lang=lang_codes.take(labels),
        )
        return arrays.build_struct_array(
            lang_pred=lang_codes.take(
                np.where(n_letters > 0, lang_shares.argmax(axis=1), len(self.languages))
            ),
            score=np.minimum(
                lang_shares.max(axis=1) + unknown_share / len(self.languages), 1.0
            ),
            identified=np.minimum(lang_shares.sum(axis=1), 1.0),
            spans=arrays.build_list_array(span_rows, len(texts), spans),
        )


def fit_language_model(docs: DataFrame, max_per_language: int = 4000) -> LanguageModel:
    """Fit a model on the ``text`` of up to ``max_per_language`` documents per non-null ``lang``.

    Features are counted on the executors, and only the totals are collected. The model takes about
    1 MB per language. If there are no labelled documents, its only language is ``und``.
    """

    def count_partition_features(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = defaultdict(float)
        for batch in batches:
            for lang in batch["lang"].unique().to_pylist():
                for _, texts in Texts.of(
                    batch["text"].filter(pc.equal(batch["lang"], lang))
                ).chunks():
                    totals[lang] += _count_features(texts)
        for lang, counts in totals.items():
            feature_ids = np.flatnonzero(counts)
            yield pa.record_batch(
                {
                    "lang": pa.repeat(lang, len(feature_ids)),
                    "feature": feature_ids,
                    "n": counts[feature_ids],
                }
            )

    labelled = docs.select("doc_id", "lang", F.make_valid_utf8("text").alias("text"))
    examples = sample_per_class(labelled, "lang", max_per_language)
    partial_counts = examples.mapInArrow(
        count_partition_features, "lang string, feature long, n double"
    )
    totals = (
        partial_counts.groupBy("lang", "feature").agg(F.sum("n").alias("n")).toArrow()
    )
    languages = sorted(totals["lang"].unique().to_pylist()) or [UNDETERMINED]
    lang_indices = pc.index_in(totals["lang"], pa.array(languages)).to_numpy()
    counts = np.zeros((_N_FEATURES + N_SCRIPT_NUMBERS, len(languages)))
    counts[totals["feature"].to_numpy(), lang_indices] = totals["n"].to_numpy()
    return LanguageModel.from_counts(languages, counts)


def identify_languages(
    docs: DataFrame, model: LanguageModel, switch_penalty: float = 10.0
) -> DataFrame:
    """Add ``spans``, ``lang_pred``, ``score`` and ``identified`` columns based only on ``text``.

    ``spans`` lists the single-language spans as zero-based, end-exclusive character offsets.
    ``score`` is the fraction of letters in spans of ``lang_pred``, weighted by span confidence.
    ``lang_pred`` is the highest-scoring language, with ties broken alphabetically. ``identified``
    sums that fraction over all languages, so it is high for a multilingual text whose spans all
    have high confidence. Letters in an unknown script do not count as identified, and are split
    evenly among the languages when computing ``score``.

    A text that is null or has no letters is labelled ``und``, with both fractions 0 and no spans.
    Ids are not read, and texts are never truncated. Existing columns are preserved unless they
    share a name with an output column. Empty input produces empty output.
    """
    model_broadcast = broadcast_model(docs.sparkSession, model)
    predictions = map_texts(
        lambda texts: model_broadcast.value.label(texts, switch_penalty),
        _RESULT_SCHEMA,
        F.make_valid_utf8("text"),
        chunk_bytes=(6 << 20) // max(len(model.languages), 4),
    )
    return with_struct_fields(docs, predictions)
