"""Apply a byte-level BPE tokenizer once per distinct pre-token rather than once per occurrence.

Byte-level BPE first splits text into pre-tokens (a word, number or run of punctuation with its
leading space) and never merges across them. This module vectorizes pre-tokenization and delegates
only the merges to the ``tokenizers`` library. The token IDs match the library's output.
"""

import json
import os
import re
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from oncoloom.llm import arrays
from oncoloom.llm.texts import Texts

DEFAULT_VOCABULARY = "byte_bpe_50k.json"

_LETTER, _NUMBER, _OTHER, _SPACE = range(4)
# English contraction suffixes that form their own pre-token, including the apostrophe.
_CONTRACTIONS = (b"'s", b"'t", b"'re", b"'ve", b"'m", b"'ll", b"'d")
# UTF-8 never uses this byte, so no merge includes it and it can separate pre-tokens.
_SEPARATOR = 0xFF
_PRE_TOKENS_PER_CALL = 24
_BYTES_PER_CALL = 1 << 17
_MEMORY_BYTES = 6 << 20


def _byte_symbols() -> np.ndarray:
    """Build the byte-to-Unicode table: visible bytes map to themselves, the rest to 256 and up."""
    codes = np.arange(256)
    is_visible = np.array([chr(code).isprintable() and code != 0x20 for code in codes])
    return np.where(is_visible, codes, 255 + np.cumsum(~is_visible)).astype("<u2")


def _is_supported(config: dict) -> bool:
    pre_tokenizer = config["pre_tokenizer"] or {}
    return (
        config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not config["model"].get("ignore_merges")
        and all(
            re.fullmatch("[!-~]+", token["content"])
            and not (token["lstrip"] or token["rstrip"] or token["single_word"])
            for token in config["added_tokens"]
        )
    )


class BytePairTokenizer:
    """Byte-level BPE tokenizer for ``Texts``. Broadcast it so each worker builds it only once."""

    def __init__(self, definition: str) -> None:
        config = json.loads(definition)
        if not _is_supported(config):
            raise ValueError("Only plain byte-level BPE tokenizers are supported")
        self._definition = definition
        self._merger = Tokenizer.from_str(definition)
        self._splitter, self._merger.pre_tokenizer = self._merger.pre_tokenizer, None
        self._merger.no_padding()
        self._merger.no_truncation()
        special_tokens = sorted(
            (token["content"] for token in config["added_tokens"]), key=len
        )
        self._specials = re.compile(
            "|".join(map(re.escape, special_tokens[::-1])).encode() or b"(?!)"
        )
        self._symbols = _byte_symbols()
        self._separator_id = self._merger.token_to_id(chr(self._symbols[_SEPARATOR]))
        self._remembered = (
            pa.array([], pa.binary()),
            np.zeros(0, np.uint32),
            np.zeros(0, np.int64),
        )

    def __reduce__(self) -> tuple:
        return type(self), (self._definition,)

    @classmethod
    def load(cls, path: str | None = None) -> "BytePairTokenizer":
        """Load a tokenizer JSON file, defaulting to ``DEFAULT_VOCABULARY`` in ``$TOKENIZER_DIR``."""
        file = (
            Path(path)
            if path
            else Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
        )
        return cls(file.read_text(encoding="utf-8"))

    def _classify(self, character: str) -> int:
        """Classify a character via ``tokenizers``, whose Unicode tables may differ from Python's."""
        for char_class, example in ((_LETTER, "a"), (_NUMBER, "1"), (_OTHER, "!")):
            if len(self._splitter.pre_tokenize_str(example + character)) == 1:
                return char_class
        return _SPACE

    def pre_tokens(self, texts: Texts) -> tuple[Texts, np.ndarray]:
        """Return all pre-tokens in order and per-text offsets. A special token is one pre-token."""
        data = texts.data
        classes = texts.classes(self._classify)
        bounds = zip(texts.offsets, texts.offsets[1:])
        spans = [
            match.span()
            for span in bounds
            for match in self._specials.finditer(data, *span)
        ]
        special_spans = np.array(spans, np.int64)
        is_boundary = np.zeros(len(data) + 3, bool)
        is_boundary[texts.offsets] = is_boundary[special_spans.ravel()] = True
        is_start = is_boundary.copy()
        is_start[: len(data)] |= arrays.run_start_mask(classes)

        # Split off the last whitespace character before a word; attach it to the word if a space.
        is_whitespace = classes == _SPACE
        last_whitespace = np.flatnonzero(
            is_whitespace[:-1] & ~is_whitespace[1:] & ~is_boundary[1 : len(data)]
        )
        is_start[last_whitespace[data[last_whitespace] == 0x20] + 1] = False
        for _ in range(2):
            last_whitespace -= data[last_whitespace] & 0xC0 == 0x80
        is_start[last_whitespace] = True

        apostrophes = np.flatnonzero(data == ord("'"))
        apostrophes = apostrophes[is_start[apostrophes]]
        for contraction in _CONTRACTIONS:
            matches = apostrophes
            for step in range(1, len(contraction)):
                matches = matches[~is_boundary[matches + step]]
                matches = matches[data[matches + step] == contraction[step]]
            is_start[matches + 1], is_start[matches + len(contraction)] = False, True

        for start, end in special_spans:
            is_start[start + 1 : end] = False
        starts = np.flatnonzero(is_start)
        return Texts(data, starts), np.searchsorted(starts, texts.offsets)

    def pieces(self, pre_tokens: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Encode pre-tokens, returning the flattened token IDs and the count per pre-token."""
        id_arrays = [np.zeros(0, np.uint32)]
        for _, chunk in pre_tokens.chunks(_BYTES_PER_CALL):
            delimited = np.insert(chunk.data, chunk.offsets[1:], _SEPARATOR)
            symbols = self._symbols[delimited].tobytes().decode("utf-16-le")
            starts = (chunk.offsets[:-1] + np.arange(len(chunk)))[
                ::_PRE_TOKENS_PER_CALL
            ].tolist()
            inputs = [
                symbols[start:end] for start, end in zip(starts, [*starts[1:], None])
            ]
            encodings = self._merger.encode_batch_fast(inputs, add_special_tokens=False)
            id_arrays += [np.array(encoding.ids, np.uint32) for encoding in encodings]
        ids = np.concatenate(id_arrays)
        is_separator = ids == self._separator_id
        return ids[~is_separator], np.diff(np.flatnonzero(is_separator), prepend=-1) - 1

    def encode(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Encode texts, returning the flattened token IDs and per-text offsets.

        The first few megabytes of distinct pre-tokens are cached for later calls.
        """
        pre_tokens, offsets = self.pre_tokens(texts)
        distinct, inverse = pre_tokens.distinct()
        cached, ids, counts = self._remembered
        merged = pa.concat_arrays([cached, distinct.binaries()]).dictionary_encode()
        new_ids, new_counts = self.pieces(Texts.of(merged.dictionary[len(cached) :]))
        ids = np.concatenate([ids, new_ids])
        counts = np.concatenate([counts, new_counts])
        if merged.dictionary.total_values_length <= _MEMORY_BYTES:
            self._remembered = merged.dictionary, ids, counts
        indices = merged.indices.to_numpy()[len(cached) :]
        starts = arrays.lengths_to_offsets(counts)[indices][inverse]
        lengths = counts[indices][inverse]
        return (
            ids[arrays.concat_ranges(starts, lengths)],
            arrays.lengths_to_offsets(lengths)[offsets],
        )
