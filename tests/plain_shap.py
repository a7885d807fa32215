"""The per-row recursion of path-dependent TreeSHAP, to compare explanations with."""

from __future__ import annotations

from collections.abc import Sequence


def _extend(path, pz, po, pi):
    d, z, o, w = (list(p) for p in path)
    n = len(d)
    d.append(pi)
    z.append(pz)
    o.append(po)
    w.append(1.0 if n == 0 else 0.0)
    for i in range(n - 1, -1, -1):
        w[i + 1] += po * w[i] * (i + 1) / (n + 1)
        w[i] = pz * w[i] * (n - i) / (n + 1)
    return d, z, o, w


def _unwind(path, i):
    d, z, o, w = (list(p) for p in path)
    last = len(d) - 1
    n = w[last]
    oi, zi = o[i], z[i]
    for j in range(last - 1, -1, -1):
        if oi != 0:
            t = w[j]
            w[j] = n * (last + 1) / ((j + 1) * oi)
            n = t - w[j] * zi * (last - j) / (last + 1)
        else:
            w[j] = w[j] * (last + 1) / (zi * (last - j))
    for j in range(i, last):
        d[j], z[j], o[j] = d[j + 1], z[j + 1], o[j + 1]
    return d[:last], z[:last], o[:last], w[:last]


def tree_shap(x: Sequence[float], tree: dict, phi: list[float]) -> None:
    """Add one tree's (scaled) Shapley values for the row ``x`` to ``phi``."""
    left, right, feat, thr, value, cover = (tree[k] for k in ("left", "right", "feat", "thr", "value", "cover"))
    scale = tree["scale"]

    def recurse(j, path, pz, po, pi):
        path = _extend(path, pz, po, pi)
        if left[j] < 0:
            d, z, o, _ = path
            for i in range(1, len(d)):
                w = sum(_unwind(path, i)[3])
                phi[d[i]] += scale * w * (o[i] - z[i]) * value[j]
            return
        f = feat[j]
        hot, cold = (left[j], right[j]) if x[f] <= thr[j] else (right[j], left[j])
        iz = io = 1.0
        d = path[0]
        k = next((i for i in range(1, len(d)) if d[i] == f), None)
        if k is not None:
            iz, io = path[1][k], path[2][k]
            path = _unwind(path, k)
        recurse(hot, path, iz * cover[hot] / cover[j], io, f)
        recurse(cold, path, iz * cover[cold] / cover[j], 0.0, f)

    recurse(0, ([], [], [], []), 1.0, 1.0, -1)
