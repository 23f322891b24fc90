"""Task-level recursive forecasting for the pooled model: predict a batch of series one day at a time.

Features match ``features_from_history``, including summation order, so results equal step-by-step predictions.
"""

import numpy as np
import pyarrow as pa

from tillwise.models.histograms import Ensemble
from tillwise.operators.features import LAGS, LOOKBACK, ROLLING_SIZES

# A series' level on a given day is the maximum of abs(feature) / divisor over these features. This is the four-week
# mean, unless refunds have almost cancelled it out.
LEVEL_DIVISORS = {"lag_1": 28, "lag_7": 28, "roll7_mean": 4, "roll28_mean": 1}


def predict_recursively(
    trees: Ensemble,
    least_level: float,
    histories: pa.Array,
    calendars: pa.Array,
    steps: int,
) -> pa.Array:
    """Forecast each row from up to ``LOOKBACK`` history values and one list of calendar features per step."""
    lengths = histories.value_lengths().to_numpy()
    flat_history = histories.flatten()
    calendar_inputs = (
        calendars.flatten()
        .flatten()
        .to_numpy(zero_copy_only=False)
        .reshape(len(lengths), steps, -1)
    )
    values, nulls = np.zeros((2, len(lengths), LOOKBACK + steps))
    has_history = np.arange(LOOKBACK, 0, -1) <= lengths[:, None]
    for matrix, source in ((values, flat_history), (nulls, flat_history.is_null())):
        matrix[:, :LOOKBACK][has_history] = source.to_numpy(zero_copy_only=False)
    for step in range(steps):
        features, null_fractions = (
            _compute_history_features(matrix[:, : LOOKBACK + step], lengths + step)
            for matrix in (values, nulls)
        )
        magnitudes = np.abs(features) / list(LEVEL_DIVISORS.values())
        levels = magnitudes.max(axis=1, where=null_fractions == 0, initial=least_level)
        inputs = np.hstack([features / levels[:, None], calendar_inputs[:, step]])
        scores = trees.score(
            pa.FixedSizeListArray.from_arrays(inputs.ravel(), inputs.shape[1])
        )
        values[:, LOOKBACK + step] = scores * levels
    return pa.ListArray.from_arrays(
        steps * np.arange(len(lengths) + 1), values[:, LOOKBACK:].ravel()
    )


def _compute_history_features(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the next step's lag and rolling-mean features for each row of ``values``, which is left-padded with zeros."""

    def trailing_mean(window_size: int) -> np.ndarray:
        return values[:, -window_size:].cumsum(axis=1)[:, -1] / np.minimum(
            lengths, window_size
        )

    lags = [
        np.where(lengths >= lag, values[:, -lag], trailing_mean(lag)) for lag in LAGS
    ]
    return np.column_stack([*lags, *map(trailing_mean, ROLLING_SIZES)])
