"""Matrix-free solver for the largest eigenpairs of a positive semi-definite matrix.

Implements the block Jacobi-Davidson method (Sleijpen and van der Vorst, 1996). The Rayleigh-Ritz step extracts the best
approximations from a search subspace. For each, a few MINRES iterations (Paige and Saunders, 1975) solve the correction
equation in the orthogonal complement of the Ritz vectors, and the corrections expand the subspace. Pairs whose residual
has reached machine precision are locked and deflated.

Each matrix product costs one pass over the data regardless of the number of vectors, so all pairs are batched into it.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

MatVec = Callable[[np.ndarray], np.ndarray]

_EPSILON = np.finfo(float).eps
# Convergence threshold for residual norms, relative to the largest eigenvalue.
_TOLERANCE = 8 * _EPSILON
# Extra pairs refined alongside the requested ones, so that a nearby eigenvalue does not slow the last pair's convergence.
_GUARD_PAIRS = 4
_MOST_BLOCKS, _RESTART_BLOCKS = 8, 4
_MINRES_STEPS = 4
_MAX_EXPANSIONS = 1_000


def _safe_divide(dividend: np.ndarray, divisor: np.ndarray) -> np.ndarray:
    return dividend / np.where(divisor > 0, divisor, np.inf)


def _project_out(vectors: np.ndarray, basis: np.ndarray) -> np.ndarray:
    return vectors - basis @ (basis.T @ vectors)


def _orthonormalise(vectors: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """Orthonormalise ``vectors`` against ``basis``, dropping dependent directions. A second pass corrects rounding error."""
    for _ in range(2):
        unit_vectors = _safe_divide(vectors, np.linalg.norm(vectors, axis=0))
        left_vectors, singular_values, _ = np.linalg.svd(
            _project_out(unit_vectors, basis), full_matrices=False
        )
        vectors = left_vectors[:, singular_values > 1e-8]
    return vectors


def minres(
    matvec: MatVec, rhs: np.ndarray, steps: int, tolerance: float = 0.0
) -> np.ndarray:
    """Solve a symmetric system for each column of ``rhs``, stopping once all relative residuals are within ``tolerance``.

    Runs at most ``steps`` iterations. ``matvec`` applies each column's matrix to that column.
    """
    beta = residuals = rhs_norms = np.linalg.norm(rhs, axis=0)
    lanczos = _safe_divide(rhs, rhs_norms)
    solution = prev_lanczos = direction = prev_direction = np.zeros_like(rhs)
    cosine = 1.0
    prev_cosine = 1.0
    sine = 0.0
    prev_sine = 0.0
    for _ in range(steps):
        if (abs(residuals) <= tolerance * rhs_norms).all():
            break
        product = matvec(lanczos) - beta * prev_lanczos
        alpha = (lanczos * product).sum(axis=0)
        product -= alpha * lanczos
        next_beta = np.linalg.norm(product, axis=0)

        # Apply the two previous Givens rotations and a new one to triangularise the new column of the tridiagonal matrix.
        epsilon = prev_sine * beta
        delta = sine * alpha + prev_cosine * cosine * beta
        gamma_bar = cosine * alpha - prev_cosine * sine * beta
        gamma = np.hypot(gamma_bar, next_beta)
        prev_cosine = cosine
        prev_sine = sine
        cosine = _safe_divide(gamma_bar, gamma)
        sine = _safe_divide(next_beta, gamma)
        prev_direction, direction = direction, _safe_divide(
            lanczos - epsilon * prev_direction - delta * direction, gamma
        )
        solution = solution + cosine * residuals * direction
        residuals = -sine * residuals
        prev_lanczos = lanczos
        lanczos = _safe_divide(product, next_beta)
        beta = next_beta
    return solution


def _solve_correction_equation(
    matvec: MatVec, residuals: np.ndarray, ritz_values: np.ndarray, basis: np.ndarray
) -> np.ndarray:
    """Approximately solve ``P (A - shift) P t = -residual``, where ``P`` projects out the ``basis`` vectors.

    Each shift is the Ritz value plus its residual norm, which biases a poor approximation towards larger eigenvalues.
    """
    shifts = ritz_values + np.linalg.norm(residuals, axis=0)

    def shifted_matvec(vectors: np.ndarray) -> np.ndarray:
        vectors = _project_out(vectors, basis)
        return _project_out(matvec(vectors) - shifts * vectors, basis)

    return minres(shifted_matvec, -residuals, _MINRES_STEPS, tolerance=0.01)


def largest_eigenpairs(
    matvec: MatVec, dimension: int, num_pairs: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return up to ``num_pairs`` eigenvalues in descending order and their unit eigenvectors as columns.

    ``matvec`` applies the matrix, which has ``dimension`` rows, to a block of column vectors. Results are accurate to
    double precision, and numerically zero eigenvalues are omitted. For repeated eigenvalues, an arbitrary orthonormal
    set of eigenvectors is returned.
    """
    num_pairs = min(num_pairs, dimension)
    block_size = min(dimension, num_pairs + _GUARD_PAIRS)
    locked_vectors = np.zeros((dimension, 0))
    locked_values = np.zeros(0)
    basis = _orthonormalise(
        np.random.default_rng(0).standard_normal((dimension, block_size)),
        locked_vectors,
    )
    products = matvec(basis)
    for _ in range(_MAX_EXPANSIONS):
        projected_matrix = basis.T @ products
        ritz_values, rotation = np.linalg.eigh(
            -(projected_matrix + projected_matrix.T) / 2
        )
        ritz_values = -ritz_values
        basis = basis @ rotation
        products = products @ rotation
        residuals = _project_out(
            products - basis * ritz_values, np.hstack([locked_vectors, basis])
        )
        max_eigenvalue = locked_values.max(initial=ritz_values[0])
        converged = np.linalg.norm(residuals, axis=0) <= _TOLERANCE * max_eigenvalue

        num_to_lock = min(np.cumprod(converged).sum(), num_pairs - len(locked_values))
        active = np.flatnonzero(~converged[: block_size - len(locked_values)])
        locked_vectors = np.hstack([locked_vectors, basis[:, :num_to_lock]])
        locked_values = np.append(locked_values, ritz_values[:num_to_lock])
        if len(locked_values) == num_pairs:
            order = np.argsort(-locked_values)
            order = order[locked_values[order] > dimension * _EPSILON * max_eigenvalue]
            return locked_values[order], locked_vectors[:, order]

        retained = slice(
            num_to_lock,
            (
                num_to_lock + _RESTART_BLOCKS * block_size
                if len(ritz_values) >= _MOST_BLOCKS * block_size
                else None
            ),
        )
        full_basis = np.hstack([locked_vectors, basis[:, retained]])
        corrections = _solve_correction_equation(
            matvec,
            residuals[:, active],
            ritz_values[active],
            full_basis[:, :block_size],
        )
        new_vectors = _orthonormalise(corrections, full_basis)
        if not new_vectors.size:
            new_vectors = _orthonormalise(residuals[:, active], full_basis)
        basis = np.hstack([basis[:, retained], new_vectors])
        products = np.hstack([products[:, retained], matvec(new_vectors)])
    raise ArithmeticError(
        f"The eigenvectors did not converge in {_MAX_EXPANSIONS} expansions."
    )
