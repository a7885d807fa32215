"""Both recommenders for one student at a time, with NumPy and pandas."""

import numpy as np
import pandas as pd

GOOD = ("Pass", "Distinction")


class Plain:
    def __init__(self, info: pd.DataFrame, courses: pd.DataFrame, keep_ties: bool = False):
        self.info = info.assign(good=info.final_result.isin(GOOD))
        self.modules = sorted(info.code_module.unique())
        by = self.info.groupby("code_module")
        length = courses.groupby("code_module").module_presentation_length.mean()
        self.rate = by.good.mean()
        left = by.final_result.apply(lambda r: (r == "Withdrawn").mean())
        x = np.array([[self.rate[m], (by.get_group(m).final_result == "Distinction").mean(), left[m], len(by.get_group(m)),
                       by.get_group(m).num_of_prev_attempts.mean(), by.get_group(m).studied_credits.mean(), length.get(m, 0)] for m in self.modules])
        spread = x.std(0)
        self.vectors = (x - x.mean(0)) / np.where(spread < 1e-12, 1, spread)
        self.default = {m: 0.6 * self.rate[m] - 0.4 * left[m] for m in self.modules}
        passed = self.info[self.info.good].groupby("id_student").code_module.unique().to_dict()
        self.passed = {s: set(passed.get(s, [])) for s in info.id_student.unique()}
        self.share = {m: sum(m in p for p in self.passed.values()) / len(self.passed) for m in self.modules}
        matrix = np.array([[m in p for m in self.modules] for p in self.passed.values()], float)
        _, size, v = np.linalg.svd(matrix.T @ matrix)
        k = min(4, min(matrix.shape) - 1)
        while keep_ties and 0 < k < len(size) and abs(size[k] - size[k - 1]) < 1e-9 * max(size[0], 1):
            k += 1
        self.factors = v[:k].T

    def struggles(self, student) -> bool:
        points = self.info[self.info.id_student == student].final_result.map({"Distinction": 3, "Pass": 2, "Fail": 1, "Withdrawn": 0})
        return student in self.passed and not points.mean() >= 1.5

    def top(self, student, raw, vectors, default, excluded, n=3):
        """``(module, score)`` by raw score; a later pick loses score for its likeness to earlier ones."""
        unit = vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-300)
        open_ = [i for i, m in enumerate(self.modules) if m not in excluded and not (self.struggles(student) and self.rate[m] < 0.45)]
        if raw is None or not open_:
            best = sorted((m for m in self.modules if m not in excluded), key=lambda m: (-default[m], m))[:n]
            return [(m, default[m]) for m in best]
        best = sorted(open_, key=lambda i: (-round(raw[i], 9), self.modules[i]))[:n]
        return [(self.modules[i], raw[i] * (1 - 0.3 * max(unit[i] @ unit[j] for j in best[:r]) if r else 1)) for r, i in enumerate(best)]

    def content(self, student, excluded=(), known=None):
        known = [self.modules.index(m) for m in (self.passed.get(student, ()) if known is None else known) if m in self.modules]
        raw = None
        if known:
            taste = self.vectors[known].mean(0)
            raw = self.vectors @ taste / np.maximum(np.linalg.norm(taste) * np.linalg.norm(self.vectors, axis=1), 1e-300)
        return self.top(student, raw, self.vectors, self.default, excluded)

    def collab(self, student, excluded=()):
        row = np.array([m in self.passed.get(student, ()) for m in self.modules], float)
        return self.top(student, row @ self.factors @ self.factors.T if student in self.passed else None, self.factors, self.share, excluded)


def ndcg(found, relevant, k=3):
    gain = lambda ranks: sum(1 / np.log2(r + 2) for r in ranks)
    return gain(r for r, m in enumerate(found[:k]) if m in relevant) / gain(range(min(len(relevant), k)))
