"""Brute-force NumPy versions of the k-means rules, used as test oracles.

Deliberately naive: every point against every centre, one loop per round.
"""

from __future__ import annotations

import hashlib

import numpy as np


def md5_seeds(ids, k, seed=42):
    uniq = sorted(set(int(i) for i in ids), key=lambda i: (hashlib.md5(f"{seed}:{i}".encode()).hexdigest(), i))
    return sorted(uniq[:k])


def nearest(points: np.ndarray, centers: np.ndarray):
    d = np.sqrt(((points[:, None, :] - centers[None, :, :]) ** 2).sum(axis=2))
    idx = d.argmin(axis=1)  # first minimum = lowest id on ties
    return idx, d[np.arange(len(points)), idx]


def lloyd(points: np.ndarray, init: np.ndarray, tol=0.1, max_iter=100):
    """Returns (final centres, counts, membership (final ids), rounds, converged, per-round log)."""
    centers = np.asarray(init, dtype=float)
    log = []
    rounds = 0
    while True:
        rounds += 1
        idx, _ = nearest(points, centers)
        present = sorted(set(idx.tolist()))
        means = np.array([points[idx == c].mean(axis=0) for c in present])
        counts = [int((idx == c).sum()) for c in present]
        shifts = [np.sqrt(np.abs(means[j] - centers[c]).sum()) for j, c in enumerate(present)]
        moved = sum(1 for s in shifts if s > tol)
        renum = {c: j for j, c in enumerate(present)}
        member = np.array([renum[c] for c in idx])
        dist = np.sqrt(((points - means[member]) ** 2).sum(axis=1))
        log.append(dict(round=rounds, clusters=len(present), moved=moved, sum_distance=dist.sum(), sse=(dist**2).sum(),
                        counts=counts, means=means))
        centers = means
        if moved == 0 or rounds >= max_iter:
            return means, counts, member, rounds, moved == 0, log
