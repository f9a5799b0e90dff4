import os

import numpy as np
import pytest
from refrain.plans import numeric


def _exact_elastic_net(x, y, lam=0.3, alpha=0.8, iters=20000):
    """Coordinate descent on (1/2m)|y - b - Xw|^2 + lam*alpha*sum s_j|w_j| + lam*(1-alpha)/2 * sum (s_j w_j)^2 / s_y."""
    m, n = x.shape
    sx = x.std(axis=0)
    sy = y.std()
    xc = x - x.mean(axis=0)
    yc = y - y.mean()
    w = np.zeros(n)
    l1 = lam * alpha * sx
    l2 = lam * (1 - alpha) * sx ** 2 / sy
    for _ in range(iters):
        prev = w.copy()
        for j in range(n):
            if sx[j] == 0:
                w[j] = 0.0
                continue
            r = yc - xc @ w + xc[:, j] * w[j]
            rho = xc[:, j] @ r / m
            denom = xc[:, j] @ xc[:, j] / m + l2[j]
            w[j] = np.sign(rho) * max(abs(rho) - l1[j], 0.0) / denom
        if np.max(np.abs(w - prev)) < 1e-13:
            break
    b = y.mean() - x.mean(axis=0) @ w
    return b, w


def test_cluster_tracks_is_stable(spark, sf001):
    out = numeric.cluster_tracks(spark, sf001).join(
        spark.read.parquet(os.path.join(sf001, "track_features.parquet")).select("track_id", "features"), "track_id")
    rows = out.collect()
    x = np.array([r["features"] for r in rows])
    assigned = np.array([r["cluster"] for r in rows])
    centres = {r["cluster"]: np.array(r["centre"]) for r in rows}
    keys = np.array(sorted(centres))
    cmat = np.array([centres[k] for k in keys])
    nearest = keys[np.argmin(((x[:, None, :] - cmat[None, :, :]) ** 2).sum(axis=2), axis=1)]
    assert (nearest == assigned).all()
    for k, c in centres.items():
        mean = x[assigned == k].mean(axis=0)
        assert np.allclose(mean, c, rtol=1e-3, atol=1e-9)
    cost = sum(((x[assigned == k] - c) ** 2).sum() for k, c in centres.items())
    assert rows[0]["cost"] == pytest.approx(cost, rel=1e-6)
