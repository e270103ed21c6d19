"""Extract mutational signatures by non-negative matrix factorization of substitution counts.

Uses alternating non-negative least squares. In each iteration, every task fits exposures for its
own runs and returns partial sums, which are used to update the signatures. Several random
initializations share each pass over the data, as a single one can converge to a poor local optimum.
"""

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oncoloom.operators.profiles import SUBSTITUTION_CLASSES
from oncoloom.schema import RUN_KEY
from oncoloom.workspace import materialize

_N_CLASSES = len(SUBSTITUTION_CLASSES)
_N_STARTS = 8
# Training stops when an iteration reduces the relative error by less than either tolerance.
_MIN_RELATIVE_GAIN = 0.01
_MIN_ABSOLUTE_GAIN = 1e-6


def nonnegative_least_squares(gram: np.ndarray, products: np.ndarray) -> np.ndarray:
    """For each row ``p`` of ``products``, find the ``w >= 0`` that minimizes ``w gram w - 2 p w``.

    There are few unknowns, so every subset of non-zero weights is tried, vectorized over the rows.
    """
    best_weights = np.zeros_like(products)
    best_gain = np.zeros(len(products))
    for support_size in range(1, len(gram) + 1):
        for support in map(list, combinations(range(len(gram)), support_size)):
            weights = np.zeros_like(products)
            weights[:, support] = products[:, support] @ np.linalg.pinv(
                gram[np.ix_(support, support)]
            )
            gain = (weights * products).sum(axis=1)
            improved = (weights >= 0).all(axis=1) & (gain > best_gain)
            best_weights[improved], best_gain[improved] = (
                weights[improved],
                gain[improved],
            )
    return best_weights


def _fit_exposures(counts: np.ndarray, signatures: np.ndarray) -> np.ndarray:
    return nonnegative_least_squares(signatures @ signatures.T, counts @ signatures.T)


def _as_matrix(counts: pa.ListArray) -> np.ndarray:
    return counts.flatten().to_numpy().reshape(-1, _N_CLASSES)


def _compute_moments(runs: DataFrame, signature_sets: np.ndarray) -> np.ndarray:
    """Compute the Gram matrix of ``[exposures, counts]`` over all runs for each signature set."""

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = _as_matrix(batch.column("counts"))
            matrices = [
                np.hstack([_fit_exposures(counts, signatures), counts])
                for signatures in signature_sets
            ]
            sums = np.ravel([matrix.T @ matrix for matrix in matrices])
            yield pa.record_batch({"cell": np.arange(len(sums)), "value": sums})

    partial_sums = runs.select("counts").mapInArrow(
        compute_partial_sums, "cell bigint, value double"
    )
    cells = sorted(partial_sums.groupBy("cell").sum("value").collect())
    dim = signature_sets.shape[1] + _N_CLASSES
    return np.array([total for _, total in cells]).reshape(
        len(signature_sets), dim, dim
    )


def _refit_signatures(
    signatures: np.ndarray, moments: np.ndarray
) -> tuple[np.ndarray, float]:
    """Return the best-fit signatures and their relative error for the exposures in ``moments``."""
    n = len(signatures)
    gram = moments[:n, :n]
    products = moments[n:, :n]
    sum_of_squares = np.trace(moments[n:, n:])
    weights = nonnegative_least_squares(gram, products)
    error = 1 - (weights * products).sum() / sum_of_squares
    # Keep the previous weights of unused signatures so they can become active in a later iteration.
    refitted = np.where(weights.sum(axis=0) > 0, weights, signatures.T).T
    return refitted / refitted.sum(axis=1, keepdims=True), error


def _learn_signatures(runs: DataFrame, n_signatures: int, seed: int) -> np.ndarray:
    shape = (_N_STARTS, n_signatures)
    signature_sets = np.random.default_rng(seed).dirichlet(
        np.full(_N_CLASSES, 0.5), shape
    )
    if runs.isEmpty():
        return signature_sets[0]
    previous_error = np.inf
    while True:
        refitted, errors = zip(
            *map(
                _refit_signatures,
                signature_sets,
                _compute_moments(runs, signature_sets),
            )
        )
        signature_sets = np.array(refitted)
        error = min(errors)
        if previous_error - error < max(_MIN_RELATIVE_GAIN * error, _MIN_ABSOLUTE_GAIN):
            return signature_sets[np.argmin(errors)]
        previous_error = error


def fit_signatures(
    spectrum: DataFrame, n_signatures: int = 3, seed: int = 0
) -> DataFrame:
    """Fit mutational signatures to the output of ``substitution_spectrum``.

    Returns one row per run and signature, with the signature's weights and its ``exposure``: the
    number of the run's substitutions attributed to that signature.
    """
    counts = F.array(*SUBSTITUTION_CLASSES).cast("array<double>").alias("counts")
    runs = materialize(spectrum.select(*RUN_KEY, counts))
    signatures = _learn_signatures(runs, n_signatures, seed)

    @F.arrow_udf("array<double>")
    def compute_exposures(run_counts: pa.Array) -> pa.Array:
        fitted = _fit_exposures(_as_matrix(run_counts), signatures)
        return pa.ListArray.from_arrays(
            range(0, fitted.size + 1, n_signatures), fitted.ravel()
        )

    weights = [
        F.get(F.lit(class_weights.tolist()), "position").alias(name)
        for name, class_weights in zip(SUBSTITUTION_CLASSES, signatures.T)
    ]
    exploded_exposures = F.posexplode(compute_exposures("counts")).alias(
        "position", "exposure"
    )
    run_exposures = runs.select(*RUN_KEY, exploded_exposures)
    return run_exposures.select(
        *RUN_KEY, F.expr("position + 1 AS signature"), "exposure", *weights
    )
