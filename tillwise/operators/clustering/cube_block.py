"""Task-local fast multipole kernels for summing distances between non-adjacent cubes.

Distance is smooth between such cubes, so each can be approximated on a grid of Chebyshev nodes. A
cube's multipole expansion (its ``load``) distributes its points' weights over the nodes. Its
``field`` holds each node's distance sum to far-field points and can be interpolated anywhere
inside the cube.

The grid is accurate to about 11 digits for a single distance, regardless of the two points'
positions, and to about 13 digits for sums over many points.
"""

from collections.abc import Iterator
from itertools import product

import numpy as np
from numpy.polynomial.chebyshev import chebpts1, chebvander

from tillwise.functions import blocks

_CHEBYSHEV_ORDER = 16
_CHEBYSHEV_NODES = chebpts1(_CHEBYSHEV_ORDER)
_INVERSE_VANDERMONDE = np.linalg.inv(chebvander(_CHEBYSHEV_NODES, _CHEBYSHEV_ORDER - 1))

# A distance r is the integral of (1 - exp(-s^2 r^2)) / (s^2 sqrt(pi)) over s > 0. The midpoint rule
# in u, with s = 0.3 sinh(u), is accurate to rounding error for r from 1 to 7 cube side lengths.
_QUADRATURE_POINTS = 0.16 * (np.arange(256) + 0.5)
_GAUSSIAN_RATES = (0.3 * np.sinh(_QUADRATURE_POINTS)) ** 2
_GAUSSIAN_WEIGHTS = (
    0.16 * 0.3 * np.cosh(_QUADRATURE_POINTS) / (_GAUSSIAN_RATES * np.sqrt(np.pi))
)
# At or above this rate, exp(-s^2 r^2) is smaller than the rounding error.
_MAX_GAUSSIAN_RATE = 32


def compute_multipole(offsets: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Compute the multipole expansion of weighted points at cube-relative ``offsets`` in [0, 1]."""
    multipole = np.zeros(_CHEBYSHEV_ORDER ** offsets.shape[1])
    for rows, (*leading_bases, last_basis) in _iter_interpolation_weights(offsets):
        tensor_product = weights[rows, None].astype(float)
        for basis in leading_bases:
            tensor_product = (tensor_product[:, :, None] * basis[:, None, :]).reshape(
                len(last_basis), -1
            )
        multipole += (tensor_product.T @ last_basis).ravel()
    return multipole


def evaluate_field(offsets: np.ndarray, field: np.ndarray) -> np.ndarray:
    """Interpolate a cube's field at the given offsets."""
    totals = np.empty(len(offsets))
    for rows, (first_basis, *remaining_bases) in _iter_interpolation_weights(offsets):
        values = first_basis @ field.reshape(_CHEBYSHEV_ORDER, -1)
        for basis in remaining_bases:
            values = basis[:, None, :] @ values.reshape(
                len(first_basis), _CHEBYSHEV_ORDER, -1
            )
        totals[rows] = values.ravel()
    return totals


def compute_child_fields(
    corners: np.ndarray, multipoles: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the field and total weight of the non-adjacent sources for each child of a cube.

    Source cubes have the same side length as the children, which is the unit of length. Their
    ``corners`` are relative to the first child's corner.
    """
    dimensions = corners.shape[1]
    axis_coords, grid_indices = zip(
        *(np.unique(axis, return_inverse=True) for axis in corners.T)
    )
    stacked = np.zeros([*map(len, axis_coords), *[_CHEBYSHEV_ORDER] * dimensions])
    stacked[grid_indices] = multipoles.reshape(-1, *[_CHEBYSHEV_ORDER] * dimensions)
    axis_order = np.arange(2 * dimensions).reshape(2, -1).T.ravel()
    grid = np.ascontiguousarray(stacked.transpose(axis_order))
    gaussian_sums = sum(
        coefficient * _sum_far_field_gaussians(grid, axis_coords, rate)
        for coefficient, rate in zip(
            _GAUSSIAN_WEIGHTS, _GAUSSIAN_RATES[_GAUSSIAN_RATES < _MAX_GAUSSIAN_RATE]
        )
    )
    gaussian_sums = gaussian_sums.reshape([2, _CHEBYSHEV_ORDER] * dimensions).transpose(
        np.argsort(axis_order)
    )
    children = np.array(list(product((0, 1), repeat=dimensions)))
    far_weights = (np.abs(corners - children[:, None]).max(axis=2) > 1) @ weights
    return (
        _GAUSSIAN_WEIGHTS.sum() * far_weights[:, None]
        - gaussian_sums.reshape(len(children), -1),
        far_weights,
    )


def _sum_far_field_gaussians(
    grid: np.ndarray, axis_coords: tuple[np.ndarray, ...], rate: float
) -> np.ndarray:
    """Sum multipole * exp(-rate * r^2) at the children's nodes, using the kernel's separability.

    A source is in the far field if it is more than one cube away along any axis.
    """
    near_field, far_field = grid, None
    for axis, coords in enumerate(axis_coords):
        cube_deltas = np.subtract.outer(
            np.arange(2).repeat(_CHEBYSHEV_ORDER), coords.repeat(_CHEBYSHEV_ORDER)
        )
        node_deltas = (
            cube_deltas
            + np.subtract.outer(
                np.tile(_CHEBYSHEV_NODES, 2), np.tile(_CHEBYSHEV_NODES, len(coords))
            )
            / 2
        )
        # Zero out negligible values, which would only slow down the matrix products.
        kernel = np.where(
            rate * node_deltas**2 < 2 * _MAX_GAUSSIAN_RATE,
            np.exp(-rate * node_deltas**2),
            0,
        )
        is_far = np.abs(cube_deltas) > 1
        next_far_field = _multiply_along_axis(axis, kernel * is_far, near_field)
        if far_field is not None:
            next_far_field += _multiply_along_axis(axis, kernel, far_field)
        near_field = _multiply_along_axis(axis, kernel * ~is_far, near_field)
        far_field = next_far_field
    return far_field


def _multiply_along_axis(
    axis: int, matrix: np.ndarray, values: np.ndarray
) -> np.ndarray:
    """Multiply by ``matrix`` along ``axis``. All preceding axes must have size ``len(matrix)``."""
    stacked = values.reshape(len(matrix) ** axis, matrix.shape[1], -1)
    return matrix @ stacked if stacked.shape[2] > 1 else stacked[:, :, 0] @ matrix.T


def _iter_interpolation_weights(
    offsets: np.ndarray,
) -> Iterator[tuple[slice, list[np.ndarray]]]:
    """Yield the row slice and per-axis Chebyshev interpolation weights for each batch of points."""
    for rows in blocks.row_slices(len(offsets), _CHEBYSHEV_ORDER * offsets.shape[1]):
        yield rows, [
            chebvander(2 * axis - 1, _CHEBYSHEV_ORDER - 1) @ _INVERSE_VANDERMONDE
            for axis in offsets[rows].T
        ]
