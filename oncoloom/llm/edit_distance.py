"""Minimum edit distance from a pattern to any substring, by Myers' bit-parallel algorithm (1999).

Each column of the dynamic programming (DP) matrix is encoded as two bit vectors that mark its
positive and negative vertical deltas. Each text character advances the column in a few machine
word operations.
"""

from collections import defaultdict
from typing import TypeVar

import numpy as np

WORD_BITS = 64

Bits = TypeVar("Bits", int, np.ndarray)


def _advance_column(
    match_mask: Bits, v_pos: Bits, v_neg: Bits
) -> tuple[Bits, Bits, Bits, Bits]:
    """Return the next DP column's vertical (+1, -1) and horizontal (+1, -1) delta vectors."""
    diag_zero = (((match_mask & v_pos) + v_pos) ^ v_pos) | match_mask | v_neg
    h_pos = v_neg | ~(diag_zero | v_pos)
    h_neg = v_pos & diag_zero
    return h_neg << 1 | ~(diag_zero | h_pos << 1), h_pos << 1 & diag_zero, h_pos, h_neg


def character_masks(pattern: str) -> dict[str, int]:
    """Map each character to a bitmask of its positions in the pattern."""
    masks = defaultdict(int)
    for position, character in enumerate(pattern):
        masks[character] |= 1 << position
    return masks


def infix_distance(pattern: str, text: str) -> int:
    """Return the infix edit distance for a non-empty pattern of any length."""
    masks = character_masks(pattern)
    last_bit = 1 << len(pattern) - 1
    all_bits = 2 * last_bit - 1
    v_pos, v_neg = all_bits, 0
    min_distance = distance = len(pattern)
    for character in text:
        v_pos, v_neg, h_pos, h_neg = _advance_column(
            masks[character], v_pos & all_bits, v_neg & all_bits
        )
        distance += bool(h_pos & last_bit) - bool(h_neg & last_bit)
        min_distance = min(min_distance, distance)
    return min_distance


def infix_distances(masks: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the infix edit distances for a batch of (pattern, text) pairs.

    Patterns are limited to ``WORD_BITS`` characters. ``masks[j, i]`` is the bitmask of positions
    in pattern ``i`` that match character ``j`` of its text.
    """
    last_bit = np.uint64(1) << (lengths - 1).astype(np.uint64)
    v_neg = np.zeros(len(lengths), np.uint64)
    v_pos, distances = ~v_neg, lengths.astype(np.int8)
    min_distances = distances.copy()
    for match_mask in masks:
        v_pos, v_neg, h_pos, h_neg = _advance_column(match_mask, v_pos, v_neg)
        distances += h_pos & last_bit != 0
        distances -= h_neg & last_bit != 0
        np.minimum(min_distances, distances, out=min_distances)
    return min_distances
