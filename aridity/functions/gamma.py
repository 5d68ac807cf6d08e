"""Gamma distributions: maximum-likelihood fits and how unusual a value is under one."""

from __future__ import annotations

import math
from collections.abc import Sequence
from statistics import NormalDist

# From this shape on, the sums for the tails get long, and the large-shape expansion is exact to nine digits.
LARGE_SHAPE = 10_000.0
NORMAL = NormalDist()


def _log_less_digamma(k: float) -> float:
    """ln(k) minus the digamma function of k, without cancellation for large k."""
    total, y = 0.0, k
    while y < 10:
        total += 1 / y
        y += 1
    square = y * y
    return total + math.log(k / y) + 1 / (2 * y) + (1 / 12 - (1 / 120 - 1 / (252 * square)) / square) / square


def _excess(d: float) -> float:
    """d - ln(1 + d): how far a value is from the mean, as the gamma likelihood sees it."""
    return d - math.log1p(d)


def fit_gamma(values: Sequence[float]) -> tuple[float, float]:
    """(shape, mean) of the gamma distribution likeliest to give ``values``, all above zero and not all equal."""
    mean = math.fsum(values) / len(values)
    spread = math.fsum(_excess((v - mean) / mean) for v in values) / len(values)
    # The likeliest shape k has ln(k) - digamma(k) = spread.  The left side times k only moves between 1 and
    # 1/2, so each step comes at least five times closer.
    shape = 0.75 / spread
    for _ in range(25):
        shape = shape * _log_less_digamma(shape) / spread
    return shape, mean


def gamma_tails(shape: float, mean: float, value: float) -> tuple[float, float]:
    """The probabilities of less and of more than ``value``, each exact where it is small."""
    if value <= 0:
        return 0.0, 1.0
    if shape >= LARGE_SHAPE:
        d = (value - mean) / mean
        eta = math.copysign(math.sqrt(2 * _excess(d)), d)
        rest = (-1 / 3 + eta / 12 - 2 * eta * eta / 135) * math.exp(-shape * eta * eta / 2) / math.sqrt(2 * math.pi * shape)
        scaled = eta * math.sqrt(shape / 2)
        return math.erfc(-scaled) / 2 - rest, math.erfc(scaled) / 2 + rest
    x = value * shape / mean
    front = math.exp(shape * math.log(x) - x - math.lgamma(shape))
    if x < shape + 1:  # power series of the lower tail
        term = total = 1 / shape
        n = shape
        while term > total * 1e-16:
            n += 1
            term *= x / n
            total += term
        return front * total, 1 - front * total
    # continued fraction of the upper tail, by Lentz's method
    b = x + 1 - shape
    c, d = math.inf, 1 / b
    total, i = d, 0
    while True:
        i += 1
        a = -i * (i - shape)
        b += 2
        d = 1 / (a * d + b)
        c = b + a / c
        total *= c * d
        if abs(c * d - 1) < 1e-15:
            return 1 - front * total, front * total


def standard_scores(values: Sequence[float | None]) -> list[float | None]:
    """The standard-normal score of each value within its own sample.

    Zeros have a probability of their own, their share of the sample; the others follow the gamma distribution
    fitted to them.  Missing values have no score, nor has any value of a sample that holds an infinite one or
    fewer than two different values above zero.  A value below zero has none either.
    """
    known = [v for v in values if v is not None]
    wet = [v for v in known if v > 0]
    if not wet or min(wet) == max(wet) or math.isinf(max(wet)):
        return [None] * len(values)
    shape, mean = fit_gamma(wet)
    dry = sum(v == 0 for v in known) / len(known)

    def score(value: float | None) -> float | None:
        if value is None or value < 0:
            return None
        less, more = gamma_tails(shape, mean, value)
        less, more = dry + (1 - dry) * less, (1 - dry) * more
        if not (less > 0 and more > 0):
            return None
        return NORMAL.inv_cdf(less) if less < more else -NORMAL.inv_cdf(more)

    return [score(v) for v in values]
