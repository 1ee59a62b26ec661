"""Student's t distribution as column expressions, for t-tests and confidence intervals over any number of groups."""

from __future__ import annotations

import math
from functools import cache
from statistics import NormalDist

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

# Averaging Craig's (1991) form of the normal tail over the chi-square scale gives, for any d > 0,
#   P(|T| > t) = 1/pi * integral over all u of (1 + t^2 (1 + e^(2u)) / d)^(-d/2) / cosh(u).
# The integrand is smooth and decays exponentially, so fixed-step quadrature reaches double precision.
_INTEGRATION_STEP = 0.125
_INTEGRATION_STEPS_PER_SIDE = 320

_TABULATED_DEGREES = 300


def two_sided_p_value(t: Column, dof: Column) -> Column:
    """Return ``P(|T| >= |t|)``. The degrees of freedom may be fractional and arbitrarily large."""

    def add_term(acc: Column, step: Column) -> Column:
        u = step * _INTEGRATION_STEP
        return acc + F.exp(
            -dof / 2 * F.log1p(t * t * (1 + F.exp(2 * u)) / dof)
        ) / F.cosh(u)

    steps = F.sequence(
        F.lit(-_INTEGRATION_STEPS_PER_SIDE), F.lit(_INTEGRATION_STEPS_PER_SIDE)
    )
    integral = F.aggregate(steps, F.lit(0.0), add_term) * (_INTEGRATION_STEP / math.pi)
    return F.when(t.isNotNull() & dof.isNotNull(), F.least(integral, F.lit(1.0)))


@cache
def _critical_values(confidence: float) -> list[float]:
    """Compute critical values for 1, 2, ... degrees of freedom using Newton's method on the integral above."""
    dof = np.arange(1.0, _TABULATED_DEGREES + 1)[:, None]
    u = (
        np.arange(-_INTEGRATION_STEPS_PER_SIDE, _INTEGRATION_STEPS_PER_SIDE + 1)
        * _INTEGRATION_STEP
    )
    weights = _INTEGRATION_STEP / math.pi / np.cosh(u)
    scale = (1 + np.exp(2 * u)) / dof
    t = np.full_like(dof, NormalDist().inv_cdf(0.5 + confidence / 2))
    for _ in range(100):
        scaled_t_squared = t * t * scale
        tail = np.exp(-dof / 2 * np.log1p(scaled_t_squared))
        density = (tail * dof * t * scale / (1 + scaled_t_squared)) @ weights
        correction = ((tail @ weights - (1 - confidence)) / density)[:, None]
        t += correction
        if np.all(np.abs(correction) <= 1e-12 * t):
            break
    return t.ravel().tolist()


def critical_value(dof: Column, confidence: float) -> Column:
    """Return ``t`` such that ``P(|T| <= t) = confidence`` for integer degrees of freedom, or null if ``dof < 1``.

    Small ``dof`` values use a lookup table. Larger ones use the expansion in 1/d from Abramowitz and Stegun, 26.7.5.
    """
    z = NormalDist().inv_cdf(0.5 + confidence / 2)
    terms = (
        (z**3 + z) / 4,
        (5 * z**5 + 16 * z**3 + 3 * z) / 96,
        (3 * z**7 + 19 * z**5 + 17 * z**3 - 15 * z) / 384,
        (79 * z**9 + 776 * z**7 + 1482 * z**5 - 1920 * z**3 - 945 * z) / 92160,
    )
    expansion = sum(
        (term / F.pow(dof, power) for power, term in enumerate(terms, 1)), F.lit(z)
    )
    lookup_table = F.from_json(
        F.lit(str(_critical_values(confidence))), "array<double>"
    )
    return F.when(dof > _TABULATED_DEGREES, expansion).otherwise(
        F.get(lookup_table, dof.cast("int") - 1)
    )
