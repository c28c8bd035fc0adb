"""Plain-Python versions of the fit rule, used as the expected answers in tests."""

from __future__ import annotations

import math
from decimal import ROUND_HALF_UP, Decimal


def round_away(x: float, places: int) -> float:
    """Round half away from zero on the exact decimal value of ``x``."""
    return float(Decimal(repr(x)).quantize(Decimal(1).scaleb(-places), rounding=ROUND_HALF_UP))


def nearest(point, centroids) -> int:
    best, best_d = 0, None
    for j, c in enumerate(centroids):
        d = None
        for a, b in zip(point, c):
            t = (float(a) - b) * (float(a) - b)
            d = t if d is None else d + t
        if best_d is None or d < best_d:
            best, best_d = j, d
    return best


def lloyd(points, init, max_passes=40, mean_places=4, shift_places=6, tolerance=0.0009):
    """(centroids, passes, converged) of the fit rule on a list of tuples."""
    old = [tuple(float(v) for v in c) for c in init]
    passes, converged = 0, False
    new = old
    for _ in range(max_passes):
        sums = [[Decimal(0)] * len(old[0]) for _ in old]
        counts = [0] * len(old)
        for p in points:
            j = nearest(p, old)
            counts[j] += 1
            for i, v in enumerate(p):
                sums[j][i] += Decimal(repr(float(v)))
        new = []
        for j, c in enumerate(old):
            if counts[j] == 0:
                new.append(c)
            else:
                q = Decimal(1).scaleb(-mean_places)
                new.append(tuple(float((s / counts[j]).quantize(q, rounding=ROUND_HALF_UP)) for s in sums[j]))
        passes += 1
        settled = all(
            all(_round_shift((a - b) * (a - b), shift_places) <= tolerance for a, b in zip(n, o))
            for n, o in zip(new, old)
        )
        if settled:
            converged = True
            break
        old = new
    return new, passes, converged


def _round_shift(x: float, places: int) -> float:
    scale = 10.0**places
    return math.copysign(1.0, x) * math.floor(abs(x) * scale + 0.5) / scale if x else 0.0


def first_distinct(rows, order_key, features, k):
    """First k distinct feature tuples after sorting rows by order_key then features."""
    seen = []
    for r in sorted(rows, key=lambda r: (order_key(r), tuple(r[f] for f in features))):
        t = tuple(float(r[f]) for f in features)
        if t not in seen:
            seen.append(t)
            if len(seen) == k:
                break
    return seen
