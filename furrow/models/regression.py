"""Least-squares regression from moments. Solves one normal equation per feature, regardless of row count."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from furrow.models.moments import Moments

LABEL = "yield"

# Eigenvalues of the correlation matrix below this fraction of the largest are treated as numerical noise.
RANK_TOLERANCE = 1e-11


@dataclass(frozen=True, eq=False)
class LinearFit:
    """A linear fit with slopes in the original feature units. If not `unique`, it is the minimum-norm solution."""

    features: tuple[str, ...]
    slopes: np.ndarray
    intercept: float
    unique: bool

    def mean_squared_error(self, moments: Moments) -> float:
        """Return the MSE on the data summarised by `moments`, which need not be the training data."""
        selected = moments.select([*self.features, LABEL])
        weights = np.append(-self.slopes, 1.0)
        bias = weights @ selected.mean - self.intercept
        return float(
            max(weights @ selected.scatter @ weights, 0.0) / selected.count + bias**2
        )

    def rmse(self, moments: Moments) -> float:
        return self.mean_squared_error(moments) ** 0.5

    def r2(self, moments: Moments) -> float | None:
        label_moments = moments.select([LABEL])
        if not label_moments.varies[0]:
            return None
        return float(
            1
            - self.mean_squared_error(moments)
            * label_moments.count
            / label_moments.scatter[0, 0]
        )


def fit_least_squares(
    moments: Moments, features: Sequence[str], penalty: float = 0.0
) -> LinearFit:
    """Regress yield on the features with an intercept. Constant features get a slope of 0.

    Minimises the mean squared error plus a ridge term: `penalty` times the sum of squared standardised coefficients.
    """
    selected = moments.select([*features, LABEL])
    if not np.isfinite(selected.scatter).all():
        raise ValueError(
            "The training rows hold values so large that their squares overflow."
        )
    nonconstant = np.flatnonzero(selected.varies[:-1])
    std = selected.std[nonconstant]
    gram = selected.scatter[np.ix_(nonconstant, nonconstant)] / np.outer(
        std, std
    ) + penalty * selected.count * np.eye(len(nonconstant))
    coefficients, _, rank, _ = np.linalg.lstsq(
        gram, selected.scatter[nonconstant, -1] / std, rcond=RANK_TOLERANCE
    )
    slopes = np.zeros(len(features))
    slopes[nonconstant] = coefficients / std
    return LinearFit(
        tuple(features),
        slopes,
        float(selected.mean[-1] - slopes @ selected.mean[:-1]),
        bool(rank == len(nonconstant)),
    )
