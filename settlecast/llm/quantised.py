"""Int8 quantisation of unit vectors and candidate pair generation for cosine similarity.

A unit vector ``u`` equals ``scale * codes`` plus a residual with norm ``error``. By Cauchy-Schwarz,
the cosine similarity of two vectors differs from the dot product of their quantised forms by at
most ``error + error' + error * error'``. A pair that is still below the threshold after adding this
bound can therefore be pruned safely.

High-dimensional vectors are first compared on a *prefix* of their codes: again by Cauchy-Schwarz,
the suffixes contribute at most the product of their norms to the dot product.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

MAX_CODE = 127

# Covers rounding error in the bound itself, which is partly computed in single precision.
TOLERANCE = 1e-6

# Dot products are computed in panels (matrix tiles) of this size so they fit in cache.
PANEL_ROWS = 256
PANEL_COLUMNS = 1024

# Fraction of dimensions in the prefix. On smaller vectors the filter costs more than it saves.
PREFIX_FRACTION = 1 / 4
MIN_DIMS_FOR_PREFIX = 256


class Panel(NamedTuple):
    """A tile of left ``rows`` and right ``columns``; ``possible`` is its candidate pair mask."""

    rows: np.ndarray
    columns: np.ndarray
    possible: np.ndarray


class Quantised(NamedTuple):
    """The int8 codes, scale factor and residual norm of each vector."""

    codes: np.ndarray
    scale: np.ndarray
    error: np.ndarray

    @classmethod
    def of(cls, vectors: np.ndarray) -> "Quantised":
        """Normalise and quantise vectors, which must be finite and non-zero."""
        normalised = rescale_vectors(vectors)
        normalised /= np.linalg.norm(normalised, axis=1, keepdims=True)
        scale = np.abs(normalised).max(axis=1, keepdims=True) / MAX_CODE
        codes = np.rint(normalised / scale)
        error = np.linalg.norm(normalised - scale * codes, axis=1)
        return cls(codes.astype(np.int8), scale[:, 0], error)

    def possible_pairs(self, n_left: int, threshold: float) -> Iterator[Panel]:
        """Yield panels of candidate pairs that may reach ``threshold``, emitting each pair once.

        The first ``n_left`` vectors are compared with the rest, or with each other if none remain.
        """
        n_vectors, n_dims = self.codes.shape
        # Integer dot products are exact in floating point as long as the sums fit the mantissa.
        codes = self.codes.astype(
            np.float32 if n_dims * MAX_CODE**2 < 2**24 else np.float64
        )
        max_error = self.error.max()
        scale = self.scale.astype(codes.dtype)
        cutoff = threshold - TOLERANCE - self.error - max_error - self.error * max_error
        scaled_cutoff = cutoff / self.scale
        prefixes = self._heads() if n_dims >= MIN_DIMS_FOR_PREFIX else None
        # Prefix dot products are inexact, so allow for rounding error in each term.
        prefix_cutoff = (
            cutoff - (PREFIX_FRACTION * n_dims + 4) * 2.0**-23 * (1 + max_error) ** 2
        )
        for row_start in range(0, n_left, PANEL_ROWS):
            row_block = np.arange(row_start, min(row_start + PANEL_ROWS, n_left))
            use_prefix = prefixes is not None
            for col_start in range(
                row_start if n_left == n_vectors else n_left, n_vectors, PANEL_COLUMNS
            ):
                rows = row_block
                col_slice = slice(col_start, col_start + PANEL_COLUMNS)
                if use_prefix:
                    rows = rows[
                        (prefixes[rows] @ prefixes[col_slice].T).max(axis=1)
                        >= prefix_cutoff[rows]
                    ]
                    use_prefix = len(rows) < (1 - PREFIX_FRACTION) * len(row_block)
                products = codes[rows] @ codes[col_slice].T
                has_candidate = (products * scale[col_slice]).max(
                    axis=1
                ) >= scaled_cutoff[rows]
                if has_candidate.any():
                    columns = np.arange(col_start, col_start + products.shape[1])
                    yield self._panel(
                        rows[has_candidate], columns, products[has_candidate], threshold
                    )

    def _heads(self) -> np.ndarray:
        """Return each quantised vector's prefix with the norm of its suffix appended."""
        prefix, suffix = np.hsplit(
            self.codes, [int(PREFIX_FRACTION * self.codes.shape[1])]
        )
        suffix_norm = np.sqrt(np.einsum("ij,ij->i", suffix, suffix, dtype=np.int64))
        return (
            np.column_stack([prefix, suffix_norm]) * self.scale[:, np.newaxis]
        ).astype(np.float32)

    def _panel(
        self,
        rows: np.ndarray,
        columns: np.ndarray,
        products: np.ndarray,
        threshold: float,
    ) -> Panel:
        estimates = products * np.outer(self.scale[rows], self.scale[columns])
        error_bound = np.outer(1 + self.error[rows], 1 + self.error[columns]) - 1
        mask = (estimates + error_bound >= threshold - TOLERANCE) & (
            rows[:, np.newaxis] < columns
        )
        used_rows = mask.any(axis=1)
        used_columns = mask.any(axis=0)
        return Panel(
            rows[used_rows], columns[used_columns], mask[used_rows][:, used_columns]
        )


def rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Cast to float64 and scale each vector by a power of two so its squares stay in range."""
    _, exponents = np.frexp(np.abs(vectors).max(axis=1, keepdims=True))
    return np.ldexp(vectors.astype(np.float64), -exponents)
