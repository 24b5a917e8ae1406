"""Direct multi-step linear forecasters, fitted by reweighted least squares.

Each model is a feature map and one linear head per forecast step.  Fitting minimises the
mean absolute error: the first weights are those of least squares, and every epoch weighs
each training window by one over its last error.  One pass over the windows does this for all
models at once.  It adds up each head's equations and scores the last weights on the
validation windows, whose errors also give the prediction intervals.  ``Course`` then
decides for each model whether to go on.

Nothing here needs Spark: ``hourcast.forecasting.pooled`` runs the passes over blocks of all
series, and ``station`` fits one series by itself.
"""

from __future__ import annotations

import math
import uuid
from dataclasses import dataclass, field

import numpy as np

from hourcast.forecasting.blocks import Scaling
from hourcast.forecasting.features import CHUNK_WINDOWS, Design, ModelSpec, Series, target_hours

MODELS: dict[str, ModelSpec] = {
    m.name: m
    for m in (
        ModelSpec("covariate", ("recent", "exog", "statics"), True, "recent history and weather, series statics and the target hour's calendar"),
        ModelSpec("basis", ("basis", "recent"), False, "target only: trend and seasonal projections of the history"),
        ModelSpec("patch", ("patches", "exog"), True, "24-hour patch means of the history, recent weather and the target hour's calendar"),
        ModelSpec("memory", ("memory",), False, "target only: exponentially decaying memories of the history"),
    )
}
RIDGE = 1e-4
LEAST_ERROR = 1e-3  # smaller errors weigh no more than this one
# Edges of the bins in which scaled errors are counted, finest around zero.
ERROR_EDGES = np.sinh(np.linspace(-6, 6, 241)) / 20


def get_spec(name: str) -> ModelSpec:
    if name not in MODELS:
        raise ValueError(f"unknown model: {name!r}; known: {', '.join(MODELS)}")
    return MODELS[name]


@dataclass
class Sums:
    """Equations of one head and the errors of the weights before; parts of the data add up."""

    products: np.ndarray
    moments: np.ndarray
    errors: np.ndarray  # validation errors by bin
    totals: np.ndarray  # training: absolute errors, windows; validation: absolute, squared errors, windows

    @staticmethod
    def flat_size(inputs: int) -> int:
        return inputs * inputs + inputs + len(ERROR_EDGES) + 1 + 5

    @staticmethod
    def of(flat: np.ndarray) -> Sums:
        rest = len(flat) - len(ERROR_EDGES) - 6
        n = (math.isqrt(1 + 4 * rest) - 1) // 2
        products, moments, errors, totals = np.split(flat, np.cumsum([n * n, n, len(ERROR_EDGES) + 1]))
        return Sums(products.reshape(n, n), moments, errors, totals)

    def solve(self) -> np.ndarray:
        n = len(self.moments)
        return np.linalg.solve(self.products + RIDGE * (np.trace(self.products) / n + 1e-12) * np.eye(n), self.moments)


def weighed_products(design: Design, y: np.ndarray, weigh: np.ndarray | None) -> tuple[np.ndarray, np.ndarray]:
    """Every step's products and moments over the windows of ``design``, weighed by ``weigh`` (windows x steps) if given.

    Steps share most inputs.  So the products of each pair of these are formed once per window, and
    one matrix product weighs and adds them up for all steps.  Products of what is known of a
    target hour are likewise formed once per hour.
    """
    (n, horizon), (shared, own) = y.shape, design.places()
    inputs, known = np.ascontiguousarray(design.shared.T), np.ascontiguousarray(design.known.T)
    weighed_y = y if weigh is None else weigh * y
    i, j = np.triu_indices(len(shared))
    upper, linear = np.zeros((len(i), horizon)), np.zeros((len(shared), horizon))
    across = np.zeros((len(shared), len(own) * horizon))
    pairs = np.empty((len(i), CHUNK_WINDOWS))
    following = np.lib.stride_tricks.sliding_window_view(known, horizon, axis=1).transpose(1, 0, 2)
    for start in range(0, n, CHUNK_WINDOWS):
        rows = slice(start, min(start + CHUNK_WINDOWS, n))
        part, place = inputs[:, rows], 0
        linear += part @ weighed_y[rows]
        if weigh is None:
            upper += (part @ part.T)[i, j, None]
        else:
            for k in range(len(part)):
                end = place + len(part) - k
                np.multiply(part[k], part[k:], out=pairs[place:end, : part.shape[1]])
                place = end
            upper += pairs[:, : part.shape[1]] @ weigh[rows]
        if len(own):
            values = following[design.at[rows] + 1]
            if weigh is not None:
                values *= weigh[rows, None]
            across += part @ values.reshape(len(values), -1)
    size = len(shared) + len(own)
    products, moments = np.empty((horizon, size, size)), np.empty((horizon, size))
    products[:, shared[i], shared[j]] = products[:, shared[j], shared[i]] = upper.T
    moments[:, shared] = linear.T
    if len(own):
        between = across.reshape(len(shared), len(own), horizon)
        products[:, shared[:, None], own] = between.transpose(2, 0, 1)
        products[:, own[:, None], shared] = between.transpose(2, 1, 0)
        by_hour = np.zeros((2, len(design.known), horizon))
        for values, given in zip(by_hour, (1 if weigh is None else weigh, weighed_y)):
            target_hours(values)[design.at] = given
        squares = (known[:, None] * known).reshape(-1, len(design.known)) @ by_hour[0]
        products[:, own[:, None], own] = squares.T.reshape(horizon, len(own), len(own))
        moments[:, own] = (known @ by_hour[1]).T
    return products, moments


def pass_over(
    series: Series, periods: tuple[tuple[int, int], tuple[int, int]], spec: ModelSpec, scaling: Scaling, weights: np.ndarray | None, longest: int, final: bool = False,
) -> np.ndarray:
    """Sums of every head over a series' training and validation windows, one row per step.

    ``periods`` are the first and last hour at which windows of each kind may end.  All of them
    have a history of ``longest`` hours, whatever the model reads.  A ``final`` pass only scores
    ``weights``: no others follow, so it leaves the equations at zero.
    """
    train, validation = (series.windows(first, last, longest) for first, last in periods)
    scaled_targets = lambda at: (series.targets(at, spec.horizon) - series.center) / series.scale
    design, y, weigh = Design(series, train, spec, scaling), scaled_targets(train), None
    errors, totals = np.zeros((spec.horizon, len(ERROR_EDGES) + 1)), np.zeros((spec.horizon, 5))
    totals[:, 1] = len(train)
    if weights is not None:
        miss = np.abs(y - design.forecast(weights))
        weigh = 1 / np.maximum(miss, LEAST_ERROR)
        totals[:, 0] = miss.sum(axis=0) * series.scale
    if weights is not None and len(validation):
        error = scaled_targets(validation) - Design(series, validation, spec, scaling).forecast(weights)
        for k, bins in enumerate(np.searchsorted(ERROR_EDGES, error).T):
            errors[k] = np.bincount(bins, minlength=errors.shape[1])
        in_units = np.abs(error) * series.scale
        totals[:, 2], totals[:, 3], totals[:, 4] = in_units.sum(axis=0), (in_units**2).sum(axis=0), len(error)
    size = design.shared.shape[1] + design.known.shape[1]
    products, moments = (np.zeros((spec.horizon, size, size)), np.zeros((spec.horizon, size))) if final else weighed_products(design, y, weigh)
    return np.hstack([products.reshape(spec.horizon, -1), moments, errors, totals])


@dataclass
class Forecaster:
    """A fitted model with all that it needs to forecast: inputs, weights, scaling and the spread of its errors."""

    spec: ModelSpec
    scaling: Scaling
    weights: np.ndarray  # steps x inputs
    errors: np.ndarray  # steps x bins: scaled validation errors
    epoch: int
    epochs: list[dict] = field(default_factory=list)
    run_id: str = field(default_factory=lambda: uuid.uuid4().hex)

    def interval(self, level: float) -> tuple[np.ndarray, np.ndarray]:
        """How far, in scaled units, a share ``level`` of outcomes lies below and above each step's forecast.

        Without validation windows nothing is known of the errors, and both are zero.
        """
        reached = np.cumsum(self.errors, axis=1)
        total = reached[:, -1:]
        lower = np.append(ERROR_EDGES[0], ERROR_EDGES)[(reached <= total * (1 - level) / 2).sum(axis=1).clip(max=len(ERROR_EDGES))]
        upper = np.append(ERROR_EDGES, ERROR_EDGES[-1])[(reached < total * (1 + level) / 2).sum(axis=1)]
        known = total[:, 0] > 0
        return np.where(known, np.minimum(lower, 0), 0.0), np.where(known, np.maximum(upper, 0), 0.0)

    def forecast(self, series: Series, at: np.ndarray) -> np.ndarray:
        """Forecasts from the windows at places ``at``, one column per step, in the series' own units."""
        return Design(series, at, self.spec, self.scaling).forecast(self.weights) * series.scale + series.center


class Course:
    """The course of one model's fit: its epochs so far, its best weights and whether it goes on."""

    def __init__(self, spec: ModelSpec, epochs: int, patience: int) -> None:
        self.spec, self.limit, self.patience = spec, epochs, patience
        self.weights: np.ndarray | None = None
        self.log: list[dict] = []
        self.best: tuple[float, int, np.ndarray, np.ndarray] | None = None
        self.done = False

    @property
    def final(self) -> bool:
        """Whether the next pass is the last one allowed, whatever it finds."""
        return self.weights is not None and len(self.log) + 1 >= self.limit

    def take(self, heads: list[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> None:
        """Go on with the results of a pass: each head's next weights, and the errors and totals of the present ones."""
        following, errors, totals = (np.array(part) for part in zip(*heads))
        train_error, trained, error, squared, n = totals.sum(axis=0).tolist()
        if not trained:
            raise ValueError("no training windows to fit on")
        if self.weights is not None:
            mae = error / n if n else None
            entry = {"epoch": len(self.log), "train_loss_epoch": train_error / trained, "val_MAE": mae, "val_RMSE": math.sqrt(squared / n) if n else None, "val_loss": mae}
            self.log.append(entry)
            reached = entry["train_loss_epoch"] if mae is None else mae
            if self.best is None or reached < self.best[0]:
                self.best = (reached, entry["epoch"], self.weights, errors)
            self.done = len(self.log) >= self.limit or entry["epoch"] - self.best[1] >= self.patience
        self.weights = following

    def result(self, scaling: Scaling) -> Forecaster:
        _, epoch, weights, errors = self.best
        return Forecaster(self.spec, scaling, weights, errors, epoch, self.log)
