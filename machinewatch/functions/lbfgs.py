"""L-BFGS that hands out the point after every step.

The caller's objective may be a Spark job: it is called once per step, and again
only where a step of length one does not meet the Wolfe conditions.  It takes
several points at a time, so that all longer steps are tried in one call.  Step rule,
memory and stopping rule are those of Spark ML's linear classifiers, so a run
passes through the same points as theirs.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np

Objective = Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]  # points, one a row, to their values and gradients
TRIES = 10


class Point(NamedTuple):
    """A point on the search line: step length, value, slope along the line, place and gradient."""

    t: float
    value: float
    slope: float
    x: np.ndarray
    gradient: np.ndarray


def _between(a: Point, b: Point) -> float:
    """Where the cubic through two points is least, kept away from both ends."""
    low, high = sorted((a, b), key=lambda p: p.t)
    width = high.t - low.t
    d1 = low.slope + high.slope - 3 * (high.value - low.value) / width
    d2 = np.sqrt(max(d1 * d1 - low.slope * high.slope, 0.0))
    t = high.t - width * (high.slope + d2 - d1) / (high.slope - low.slope + 2 * d2)
    return float(min(max(t, low.t + 0.1 * width), low.t + 0.9 * width))


def _search(at: Callable[..., list[Point]], start: Point, t: float) -> Point | None:
    """A point that meets the strong Wolfe conditions, first trying length ``t``, or None."""
    enough = lambda p: p.value <= start.value + 1e-4 * p.t * start.slope
    flat = lambda p: abs(p.slope) <= 0.9 * abs(start.slope)
    low, high = start, None
    ahead = at(t)
    for i in range(TRIES):
        ahead = ahead or at(*(t * 1.5 ** np.arange(TRIES - i)))
        p = ahead.pop(0)
        if not np.isfinite(p.value):
            t, ahead = p.t / 2, []
            continue
        if not enough(p) or (i and p.value >= low.value):
            high = p
            break
        if flat(p):
            return p
        if p.slope >= 0:
            low, high = p, low
            break
        low, t = p, p.t * 1.5
    for _ in range(TRIES if high else 0):
        p, = at(_between(low, high))
        if not enough(p) or p.value >= low.value:
            high = p
            continue
        if flat(p):
            return p
        if p.slope * (high.t - low.t) >= 0:
            high = low
        low = p
    return None


def _direction(gradient: np.ndarray, memory: deque) -> np.ndarray:
    """The descent direction by the two-loop recursion over the last steps, newest first."""
    d, shares = -gradient, []
    for step, change in memory:
        shares.append(step @ d / (step @ change))
        d = d - shares[-1] * change
    if memory:
        step, change = memory[0]
        d = d * (step @ change / (change @ change))
    for (step, change), share in zip(reversed(memory), reversed(shares)):
        d = d + (share - change @ d / (step @ change)) * step
    return d


def steps(objective: Objective, x: np.ndarray, tolerance: float = 1e-6, memory: int = 10) -> Iterator[np.ndarray]:
    """The points after step 1, 2 and so on, until the value or the gradient no longer changes."""
    value, gradient = (found[0] for found in objective(x[None]))
    first, values = abs(value), deque([np.inf], maxlen=20)
    past: deque = deque(maxlen=memory)
    while np.linalg.norm(gradient) > max(tolerance * abs(value), 1e-8) and abs(value - max(values)) > tolerance * first:
        found = None
        while found is None:
            d = _direction(gradient, past)

            def at(*lengths: float, d: np.ndarray = d) -> list[Point]:
                places = x + np.outer(lengths, d)
                return [Point(t, v, float(g @ d), place, g) for t, place, v, g in zip(lengths, places, *objective(places))]

            t = 1.0 if len(values) > 1 else 1 / float(np.linalg.norm(d))
            if gradient @ d <= 0:
                found = _search(at, Point(0.0, value, float(gradient @ d), x, gradient), t)
            if found is None or found.t * np.linalg.norm(gradient) < 1e-10:
                if not past:
                    return
                past.clear()
                found = None
        past.appendleft((found.x - x, found.gradient - gradient))
        x, value, gradient = found.x, found.value, found.gradient
        values.append(value)
        yield x
