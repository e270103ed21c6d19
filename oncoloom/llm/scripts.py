"""Detect Unicode scripts and split text into single-script words."""

import unicodedata

import numpy as np

from oncoloom.llm import arrays
from oncoloom.llm.texts import Texts, Words

# Inclusive code point ranges of each script's Unicode blocks.
SCRIPT_RANGES = {
    "latin": [(0x0041, 0x02AF), (0x1E00, 0x1EFF), (0xFF21, 0xFF5A)],
    "greek": [(0x0370, 0x03FF), (0x1F00, 0x1FFF)],
    "cyrillic": [(0x0400, 0x052F)],
    "armenian": [(0x0530, 0x058F)],
    "hebrew": [(0x0590, 0x05FF)],
    "arabic": [(0x0600, 0x06FF), (0x0750, 0x077F), (0xFB50, 0xFDFF), (0xFE70, 0xFEFF)],
    "devanagari": [(0x0900, 0x097F)],
    "bengali": [(0x0980, 0x09FF)],
    "gurmukhi": [(0x0A00, 0x0A7F)],
    "gujarati": [(0x0A80, 0x0AFF)],
    "tamil": [(0x0B80, 0x0BFF)],
    "telugu": [(0x0C00, 0x0C7F)],
    "kannada": [(0x0C80, 0x0CFF)],
    "malayalam": [(0x0D00, 0x0D7F)],
    "thai": [(0x0E00, 0x0E7F)],
    "georgian": [(0x10A0, 0x10FF)],
    "hangul": [(0x1100, 0x11FF), (0xAC00, 0xD7AF)],
    "ethiopic": [(0x1200, 0x137F)],
    "kana": [(0x3040, 0x30FF)],
    "han": [(0x3400, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x323AF)],
    "other": [(0x0000, 0x10FFFF)],
}
# Scripts are numbered from 1 in the order above; 0 is reserved for non-letters.
N_SCRIPT_NUMBERS = len(SCRIPT_RANGES) + 1

_MARK = 255


def _get_script_number(character: str) -> int:
    if not character.isalpha():
        return _MARK if unicodedata.category(character).startswith("M") else 0
    return next(
        number
        for number, blocks in enumerate(SCRIPT_RANGES.values(), 1)
        if any(first <= ord(character) <= last for first, last in blocks)
    )


def split_words_by_script(texts: Texts) -> tuple[Words, np.ndarray]:
    """Return runs of same-script letters, including combining marks, and their script numbers."""
    scripts = texts.classes(_get_script_number)
    text_starts = texts.offsets[:-1][texts.lengths > 0]
    scripts[text_starts[scripts[text_starts] == _MARK]] = 0
    mark_indices = np.flatnonzero(scripts == _MARK)
    run_offsets = arrays.run_offsets(
        arrays.run_start_mask(mark_indices - np.arange(len(mark_indices)))
    )
    scripts[mark_indices] = np.repeat(
        scripts[mark_indices[run_offsets[:-1]] - 1], np.diff(run_offsets)
    )
    words = texts.runs(scripts)
    return words, scripts[words.starts]
