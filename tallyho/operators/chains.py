"""Autocorrelation of saved sampler chains.

Lag products of all lags at once come from a Fourier transform of each chain. A task holds the
chains of one parameter, 8 bytes a draw; parameters and runs are shared among tasks.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

SCHEMA = "run_id long, parameter string, lag1 double, tau double, ess double, thin long"


def autocovariance(chain: np.ndarray) -> np.ndarray:
    """For each lag t, the sum of products of deviations t draws apart, divided by the number of draws."""
    n = len(chain)
    spectrum = np.fft.rfft(chain - chain.mean(), 1 << (2 * n - 1).bit_length())
    return np.fft.irfft(spectrum * spectrum.conj())[:n] / n


def integrated_time(chains: list[np.ndarray]) -> tuple[float, float] | None:
    """(lag-one autocorrelation, draws that count as one) of equally long chains.

    Autocorrelations are summed in pairs of lags up to the first pair that isn't positive. None without
    two draws a chain, with chains of different length, or if no chain varies."""
    sizes = {len(c) for c in chains}
    if len(sizes) != 1 or min(sizes) < 2 or all((c == c[0]).all() for c in chains):
        return None
    mean = np.mean([autocovariance(c) for c in chains], axis=0)
    rho = mean / mean[0]
    pairs = rho[: len(rho) // 2 * 2].reshape(-1, 2).sum(axis=1)
    ends = np.flatnonzero(pairs <= 0)
    total = pairs[: ends[0] if len(ends) else len(pairs)].sum()
    return float(rho[1]), max(1.0, float(2 * total - 1))


def _diagnosed(key: tuple, draws: pa.Table) -> pa.Table:
    draws = draws.sort_by([("chain", "ascending"), ("iteration", "ascending")])
    chain, value = draws.column("chain").to_numpy(), draws.column("value").to_numpy()
    chains = np.split(value, np.flatnonzero(np.diff(chain)) + 1)
    found = integrated_time(chains)
    lag1, tau = found or (None, None)
    row = {"run_id": key[0].as_py(), "parameter": key[1].as_py(), "lag1": lag1, "tau": tau}
    row |= {"ess": len(value) / tau, "thin": int(np.ceil(tau))} if found else {"ess": None, "thin": None}
    types = (pa.int64(), pa.string(), pa.float64(), pa.float64(), pa.float64(), pa.int64())
    return pa.table({name: pa.array([v], t) for (name, v), t in zip(row.items(), types)})


def chain_autocorrelation(kept: DataFrame) -> DataFrame:
    """(run_id, parameter, lag1, tau, ess, thin) of retained draws: the lag-one autocorrelation, the number of
    draws that tell as much as one independent draw, the effective sample size, and the thinning that would do."""
    series = kept.select("run_id", "parameter", "chain", "iteration", "value")
    return series.groupBy("run_id", "parameter").applyInArrow(_diagnosed, SCHEMA)
