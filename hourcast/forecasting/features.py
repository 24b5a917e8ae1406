"""Inputs of the linear forecasters, computed from the arrays of a block with NumPy.

Feature groups: ``recent`` (the last 24 values), ``basis`` (polynomial trend and daily,
half-daily and weekly waves), ``memory`` (decaying averages and the last value) and
``patches`` (24-hour means) are projections of the target's history; ``exog`` holds the
weather's means over the last 24 hours and ``statics`` the series' own centre and scale.
Models with known-future inputs also get the target hour's calendar terms, and its weather
where that is assumed to be known.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from hourcast.config import WEATHER
from hourcast.forecasting.blocks import Scaling

PATCH_HOURS = 24
CHUNK_WINDOWS = 256  # windows worked on at once, few enough for a processor's cache
# Decay rates of the memory features and periods (hours) of the seasonal projections.
MEMORY_RATES = [0.5, 0.8, 0.9, 0.95, 0.98]
SEASONAL_PERIODS = [24, 12, 168]
# Projections made so far, by history length.
_PROJECTIONS: dict[int, dict[str, np.ndarray]] = {}


@dataclass(frozen=True)
class ModelSpec:
    """A forecaster's inputs: feature groups, and what is known of each target hour."""

    name: str
    groups: tuple[str, ...]
    calendar_future: bool
    description: str = ""
    weather_future: bool = False
    encoder_hours: int = 168
    horizon: int = 24


def projection_matrices(encoder_hours: int) -> dict[str, np.ndarray]:
    """E x k matrices turning a history window (oldest first) into each target feature group but ``recent``."""
    e = encoder_hours
    if e in _PROJECTIONS:
        return _PROJECTIONS[e]
    i = np.arange(e, dtype=float)
    u = (i / max(e - 1, 1)) * 2.0 - 1.0
    basis = [u**0, u, u**2]
    for period in SEASONAL_PERIODS:
        basis += [np.sin(2 * np.pi * i / period), np.cos(2 * np.pi * i / period)]
    memory = []
    for a in MEMORY_RATES:
        wts = (1.0 - a) * a ** (e - 1 - i)
        wts[0] += a ** (e - 1) - (1.0 - a) * a ** (e - 1)
        memory.append(wts)
    memory.append(np.eye(e)[-1])
    patches = []
    for k in range(max(e // PATCH_HOURS, 1)):
        high = e - PATCH_HOURS * k
        low = max(high - PATCH_HOURS, 0)
        patches.append(((i >= low) & (i < high)) / (high - low))
    _PROJECTIONS[e] = {"basis": np.column_stack(basis) / e, "memory": np.column_stack(memory), "patches": np.column_stack(patches)}
    return _PROJECTIONS[e]


def calendar_terms(hours: np.ndarray) -> np.ndarray:
    """Sine and cosine of hour, weekday and month, for hours counted from 1970-01-01, a Thursday."""
    month = hours.astype("datetime64[h]").astype("datetime64[M]").astype(int) % 12 + 1
    places = [(hours % 24, 24), ((hours // 24 + 3) % 7, 7), (month, 12)]
    return np.column_stack([f(2 * np.pi * np.arange(n + 1) / n)[at] for at, n in places for f in (np.sin, np.cos)])


def target_hours(values: np.ndarray) -> np.ndarray:
    """A view of ``values`` (hours x steps) with a row per window: what stands for each step at its target hour."""
    hours, steps = values.shape
    down, right = values.strides
    return np.lib.stride_tricks.as_strided(values[1:], (hours - steps, steps), (down, down + right))


@dataclass
class Series:
    """Hourly arrays of one series, or of a block of it, with the scaling that its model uses."""

    start: int  # hour of the first value, counted from 1970
    y: np.ndarray
    weather: np.ndarray  # hours x columns
    center: float
    scale: float

    def windows(self, first: int, last: int, encoder_hours: int) -> np.ndarray:
        """Places of the last known hours from ``first`` to ``last`` that have a full history."""
        return np.arange(max(encoder_hours - 1, first - self.start), min(len(self.y) - 1, last - self.start) + 1)

    def targets(self, at: np.ndarray, horizon: int) -> np.ndarray:
        """The values after each place; hours beyond the end are NaN."""
        padded = np.append(self.y, np.full(horizon, np.nan))
        return np.lib.stride_tricks.sliding_window_view(padded, horizon)[at + 1]


class Design:
    """Inputs of one model for the windows at places ``at``.

    ``shared`` holds the feature groups and the constant, which are the same for every step;
    ``known`` what is known of each hour when it is a target.
    """

    def __init__(self, series: Series, at: np.ndarray, spec: ModelSpec, scaling: Scaling) -> None:
        e = spec.encoder_hours
        self.at, self.spec = at, spec
        y = (series.y - series.center) / series.scale
        if "exog" in spec.groups or spec.weather_future:
            weather = np.nan_to_num((series.weather - scaling.weather_mean) / scaling.weather_sd)
        windows = np.lib.stride_tricks.sliding_window_view(y, e) if len(at) else np.empty((0, e))
        starts = at - e + 1
        projected = [g for g in spec.groups if g not in ("exog", "statics", "recent")]
        projections = projection_matrices(e)
        if projected:
            # Histories overlap, so laid out side by side they are many times the block; few fit a processor's cache.
            onto = np.hstack([projections[g] for g in projected])
            found = np.empty((len(at), onto.shape[1]))
            for i in range(0, len(at), CHUNK_WINDOWS):
                found[i : i + CHUNK_WINDOWS] = windows[starts[i : i + CHUNK_WINDOWS]] @ onto
            ends = np.cumsum([projections[g].shape[1] for g in projected])
            history = dict(zip(projected, np.split(found, ends[:-1], axis=1)))
        parts = []
        for group in spec.groups:
            if group == "exog":
                n = min(PATCH_HOURS, e)
                sums = np.vstack([np.zeros(len(WEATHER)), np.cumsum(weather, axis=0)])
                parts.append((sums[at + 1] - sums[at + 1 - n]) / n)
            elif group == "statics":
                own = [(series.center - scaling.center_mean) / (scaling.center_sd or 1), (series.scale - scaling.scale_mean) / (scaling.scale_sd or 1)]
                parts.append(np.tile(own, (len(at), 1)))
            elif group == "recent":
                parts.append(windows[:, -min(24, e) :][starts])
            else:
                parts.append(history[group])
        hours = series.start + np.arange(len(y) + spec.horizon)
        known = [calendar_terms(hours)] if spec.calendar_future else []
        if spec.weather_future:
            known.append(np.vstack([weather, np.zeros((spec.horizon, len(WEATHER)))]))
        self.known = np.hstack(known) if known else np.empty((len(hours), 0))
        self.groups = dict(zip(spec.groups, parts))
        self.shared = np.hstack([*parts, np.ones((len(at), 1))])

    def step(self, k: int) -> np.ndarray:
        """Inputs of the forecast ``k`` hours ahead: feature groups, calendar, weather, constant."""
        return np.hstack([self.shared[:, :-1], self.known[self.at + k], self.shared[:, -1:]])

    def places(self) -> tuple[np.ndarray, np.ndarray]:
        """Where the shared inputs and those of the target hour stand among a step's inputs."""
        n, every = self.known.shape[1], np.arange(self.shared.shape[1] + self.known.shape[1])
        return np.delete(every, np.s_[-1 - n : -1]), every[-1 - n : -1]

    def forecast(self, weights: np.ndarray) -> np.ndarray:
        """Scaled forecasts by ``weights`` (steps x inputs), one row per window and one column per step."""
        shared, own = self.places()
        found = self.shared @ weights[:, shared].T
        if len(own):
            found += target_hours(self.known @ weights[:, own].T)[self.at]
        return found
