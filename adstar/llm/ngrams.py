"""Hashed character n-grams of a text, computed on whole arrays."""

from __future__ import annotations

import numpy as np

FACTOR = np.uint32(0x01000193)
MIXER = np.uint32(0x9E3779B1)


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype="<u4")


def hashed_ngrams(points: np.ndarray, lengths: tuple[int, ...]) -> list[np.ndarray]:
    """A 32-bit hash of every run of each length, in order of ``lengths``."""
    out, rolling = [], points
    for length in range(1, max(lengths) + 1):
        if length > 1:
            rolling = rolling[:-1] * FACTOR + points[length - 1:]
        if length in lengths:
            mixed = (rolling + np.uint32(length)) * MIXER
            out.append(mixed ^ (mixed >> np.uint32(15)))
        if len(rolling) < 2:
            break
    return out
