"""Log-gamma function and its first two derivatives for positive numpy arrays.

The argument is moved up by eight with the recurrence of each function, where a
few terms of its asymptotic series are exact to double precision.
"""

from __future__ import annotations

import math

import numpy as np

SHIFT = np.arange(8.0)


def _steps(x: np.ndarray) -> np.ndarray:
    return np.asarray(x, dtype=float)[..., None] + SHIFT


def lgamma(x: np.ndarray) -> np.ndarray:
    y = np.asarray(x, dtype=float) + 8
    series = 1 / (12 * y) - 1 / (360 * y**3) + 1 / (1260 * y**5) - 1 / (1680 * y**7)
    return (y - 0.5) * np.log(y) - y + 0.5 * math.log(2 * math.pi) + series - np.log(_steps(x)).sum(axis=-1)


def digamma(x: np.ndarray) -> np.ndarray:
    y = np.asarray(x, dtype=float) + 8
    series = 1 / (12 * y**2) - 1 / (120 * y**4) + 1 / (252 * y**6) - 1 / (240 * y**8)
    return np.log(y) - 1 / (2 * y) - series - (1 / _steps(x)).sum(axis=-1)


def trigamma(x: np.ndarray) -> np.ndarray:
    y = np.asarray(x, dtype=float) + 8
    series = 1 / (6 * y**3) - 1 / (30 * y**5) + 1 / (42 * y**7) - 1 / (30 * y**9)
    return 1 / y + 1 / (2 * y**2) + series + (1 / _steps(x) ** 2).sum(axis=-1)
