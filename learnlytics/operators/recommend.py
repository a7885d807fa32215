"""Student and course profiles, content-based and SVD recommenders, and the
leave-one-out holdout used to evaluate them.

The module catalog (one row per module, bounded by the course table) is the
only thing that reaches the driver: its vectors, factors and labels are
embedded in the plan as an array literal. Each student's candidate list,
top-n pick and diversity penalty are then array expressions on that
student's single row, so there is no cross join, no exploded
student-by-module table and no shuffle beyond the per-student aggregates.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from learnlytics.functions.columns import (
    age_level,
    cosine,
    dot,
    education_level,
    flag_equals,
    result_num,
    round_even,
    success_flag,
)
from learnlytics.operators.engagement import standardize
from learnlytics.operators.features import attach_assessment
from learnlytics.schema import KEY

COURSE_VECTOR_COLUMNS = [
    "avg_pass_rate", "avg_distinction_rate", "withdrawal_rate", "total_students",
    "avg_prev_attempts", "avg_credits", "avg_length",
]
STUDENT_VECTOR_COLUMNS = ["edu_level", "age_num", "total_clicks", "mean_score", "num_of_prev_attempts",
                          "studied_credits"]
DIVERSITY = 0.3


# ---------------------------------------------------------------------------
# Profiles
# ---------------------------------------------------------------------------

def student_profiles(info: DataFrame, clicks: DataFrame, subs: DataFrame, assessments: DataFrame) -> DataFrame:
    """One profile per enrolment: encodings, attempts, credits, numeric
    result, lifetime clicks (any day, 0 if none), mean score (50 if none)
    and submission count (0 if none)."""
    clicks_per = clicks.groupBy(*KEY).agg(F.sum(F.col("sum_click").cast("long")).alias("total_clicks"))
    s = attach_assessment(subs, assessments)
    subs_per = s.groupBy(*KEY).agg(F.avg("score").alias("mean_score"), F.count(F.lit(1)).alias("num_assessments"))
    base = info.select(
        *KEY,
        education_level("highest_education").alias("edu_level"),
        age_level("age_band").alias("age_num"),
        flag_equals("gender", "M").alias("gender_num"),
        flag_equals("disability", "Y").alias("disability_num"),
        "num_of_prev_attempts", "studied_credits",
        result_num("final_result").alias("result_num"),
    )
    j = base.join(clicks_per, KEY, "left").join(subs_per, KEY, "left")
    return j.select(
        *base.columns,
        F.coalesce(F.col("total_clicks"), F.lit(0).cast("long")).alias("total_clicks"),
        F.coalesce(F.col("mean_score"), F.lit(50.0)).alias("mean_score"),
        F.coalesce(F.col("num_assessments"), F.lit(0).cast("long")).alias("num_assessments"),
    )


def course_profiles(info: DataFrame, courses: DataFrame) -> DataFrame:
    """One profile per module of the enrolment table, pooling terms."""
    r = F.col("final_result")
    g = info.groupBy("code_module").agg(
        F.avg(success_flag().cast("double")).alias("avg_pass_rate"),
        F.avg(F.when(r == "Distinction", 1.0).otherwise(0.0)).alias("avg_distinction_rate"),
        F.avg(F.when(r == "Withdrawn", 1.0).otherwise(0.0)).alias("withdrawal_rate"),
        F.count(F.lit(1)).alias("total_students"),
        F.avg("num_of_prev_attempts").alias("avg_prev_attempts"),
        F.avg("studied_credits").alias("avg_credits"),
    )
    length = courses.groupBy("code_module").agg(F.avg("module_presentation_length").alias("avg_length"))
    return g.join(F.broadcast(length), ["code_module"], "left")


def difficulty_label(pass_rate: Column) -> Column:
    """easy at a pass rate of 0.60 or more, medium at 0.45 or more, else hard."""
    return F.when(pass_rate >= 0.60, "easy").when(pass_rate >= 0.45, "medium").otherwise("hard")


def course_difficulty(profiles: DataFrame) -> DataFrame:
    return profiles.select("code_module", "avg_pass_rate", difficulty_label(F.col("avg_pass_rate")).alias("difficulty"))


def student_ability(info: DataFrame) -> DataFrame:
    """Ability band from the mean numeric result over all enrolments:
    strong at 2.5 or more, average at 1.5 or more, else struggling."""
    g = info.groupBy("id_student").agg(
        F.count(F.lit(1)).alias("enrolments"), F.avg(result_num().cast("double")).alias("mean_result"))
    m = F.col("mean_result")
    return g.withColumn("ability", F.when(m >= 2.5, "strong").when(m >= 1.5, "average").otherwise("struggling"))


def interaction_matrix(info: DataFrame) -> DataFrame:
    """Sparse student-by-module success matrix: 1 if ever passed, 0 if taken
    but never passed; pairs never taken have no row."""
    return info.groupBy("id_student", "code_module").agg(F.max(success_flag()).cast("int").alias("success"))


def student_vectors(profiles: DataFrame) -> DataFrame:
    """Per student, the mean of six profile columns over their enrolments,
    standardised over all students (population std; constant column 0)."""
    g = profiles.groupBy("id_student").agg(*[F.avg(F.col(c).cast("double")).alias(c) for c in STUDENT_VECTOR_COLUMNS])
    return standardize(g, STUDENT_VECTOR_COLUMNS, ["id_student"])


def course_vectors(profiles: DataFrame) -> DataFrame:
    """Seven standardised numbers per module (nulls 0), as one array."""
    filled = profiles.select("code_module", *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c)
                                              for c in COURSE_VECTOR_COLUMNS])
    z = standardize(filled, COURSE_VECTOR_COLUMNS, ["code_module"])
    return z.select("code_module", F.array(*COURSE_VECTOR_COLUMNS).alias("vector"))


def passed_modules(info: DataFrame) -> DataFrame:
    """Distinct (id_student, code_module) pairs with a Pass or Distinction."""
    return info.where(success_flag() == 1).select("id_student", "code_module").distinct()


def mean_vector(pairs: DataFrame, vectors: DataFrame, dim: int, out: str, count_name: str | None = None) -> DataFrame:
    """Element-wise mean of the module vectors of each student's modules.

    ``vectors`` is the module catalog (one row per module) and is broadcast.
    """
    j = pairs.join(F.broadcast(vectors), ["code_module"], "inner")
    aggs = [F.avg(F.col("vector")[i]).alias(f"_v{i}") for i in range(dim)]
    if count_name:
        aggs.insert(0, F.count(F.lit(1)).alias(count_name))
    g = j.groupBy("id_student").agg(*aggs)
    cols = ["id_student"] + ([count_name] if count_name else [])
    return g.select(*cols, F.array(*[F.col(f"_v{i}") for i in range(dim)]).alias(out))


def taste_vectors(info: DataFrame, vectors: DataFrame) -> DataFrame:
    """Mean content vector of each student's distinct passed modules."""
    return mean_vector(passed_modules(info), vectors, len(COURSE_VECTOR_COLUMNS), "taste", "passed")


# ---------------------------------------------------------------------------
# The module catalog as a literal
# ---------------------------------------------------------------------------

@dataclass
class Catalog:
    """The modules with everything a recommender needs about them."""

    modules: list[str]
    vectors: dict[str, list[float]]
    difficulty: dict[str, str]
    prior: dict[str, float]

    def literal(self) -> Column:
        """``array<struct<code_module, vector, hard, prior>>`` of every module."""
        return F.array(*[
            F.struct(
                F.lit(m).alias("code_module"),
                F.array(*[F.lit(float(x)) for x in self.vectors[m]]).alias("vector"),
                F.lit(self.difficulty.get(m, "medium") == "hard").alias("hard"),
                F.lit(float(self.prior.get(m, 0.0))).alias("prior"),
            )
            for m in self.modules
        ])


def collect_catalog(vectors: DataFrame, difficulty: DataFrame, prior: DataFrame, vector_col: str = "vector",
                    prior_col: str = "score") -> Catalog:
    """Gather the per-module rows (bounded by the catalog) to the driver."""
    v = {r["code_module"]: [float(x) for x in r[vector_col]] for r in vectors.collect()}
    d = {r["code_module"]: r["difficulty"] for r in difficulty.collect()}
    p = {r["code_module"]: float(r[prior_col]) for r in prior.collect() if r[prior_col] is not None}
    return Catalog(sorted(v), v, d, p)


def module_similarity(vectors: DataFrame) -> DataFrame:
    """Cosine of every ordered pair of module vectors, the pair (a, a) included."""
    cat = {r["code_module"]: [float(x) for x in r["vector"]] for r in vectors.collect()}
    lit = F.array(*[F.struct(F.lit(m).alias("m"), F.array(*[F.lit(x) for x in v]).alias("v"))
                    for m, v in sorted(cat.items())])
    e = vectors.select(F.col("code_module").alias("module_a"), F.explode(
        F.transform(lit, lambda o: F.struct(o["m"].alias("module_b"), cosine(F.col("vector"), o["v"]).alias("cosine")))
    ).alias("p"))
    return e.select("module_a", "p.module_b", "p.cosine")


# ---------------------------------------------------------------------------
# Cold start
# ---------------------------------------------------------------------------

def content_prior(profiles: DataFrame) -> DataFrame:
    """Cold-start score per module: ``0.6 * pass rate - 0.4 * withdrawal rate``."""
    return profiles.select("code_module", (0.6 * F.col("avg_pass_rate") - 0.4 * F.col("withdrawal_rate")).alias("score"))


def collab_prior(info: DataFrame) -> DataFrame:
    """Cold-start score per module: students who passed it over all students."""
    students = info.select("id_student").distinct().count()
    im = interaction_matrix(info)
    return im.groupBy("code_module").agg(
        (F.sum("success") / F.lit(float(max(students, 1)))).alias("score"))


def top_n_table(prior: DataFrame, n: int = 3, exclude: Sequence[str] = ()) -> DataFrame:
    """Top ``n`` modules by unrounded score (ties by module), after removing
    ``exclude``; scores rounded half to even to 4 decimals. The input has
    one row per module."""
    p = prior.where(~F.col("code_module").isin(*exclude)) if exclude else prior
    w = Window.orderBy(F.desc("score"), F.asc("code_module"))
    ranked = p.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
    return ranked.select(F.col("rank").cast("int").alias("rank"), "code_module",
                         round_even(F.col("score"), 4).alias("score"))


# ---------------------------------------------------------------------------
# List construction
# ---------------------------------------------------------------------------

def _cold_list(cat: Column, excluded: Column, n: int) -> Column:
    kept = F.filter(cat, lambda m: ~F.array_contains(excluded, m["code_module"]))
    ordered = F.array_sort(F.transform(kept, lambda m: F.struct(
        (-m["prior"]).alias("k"), m["code_module"].alias("code_module"), m["prior"].alias("score"))))
    top = F.slice(ordered, 1, n)
    return F.transform(top, lambda c, i: F.struct(
        (i + 1).alias("rank"), c["code_module"].alias("code_module"), round_even(c["score"], 4).alias("score")))


def _picks(cat: Column, affinity, excluded: Column, struggling: Column, n: int, digits: int | None) -> Column:
    """Top ``n`` of the candidate modules by raw affinity, ties by module;
    with ``digits``, affinities that are equal to so many decimals tie."""
    kept = F.filter(cat, lambda m: ~F.array_contains(excluded, m["code_module"]) & ~(struggling & m["hard"]))
    order = affinity if digits is None else lambda m: F.round(affinity(m), digits)
    cand = F.transform(kept, lambda m: F.struct(
        (-order(m)).alias("k"), m["code_module"].alias("code_module"), affinity(m).alias("raw"),
        m["vector"].alias("vector")))
    return F.slice(F.array_sort(cand), 1, n)


def _penalised_list(top: Column, strength: float = DIVERSITY) -> Column:
    """The picks with ``score = raw * (1 - strength * max cosine to higher-ranked picks)``;
    the first pick keeps its raw score and the order never changes."""

    def penalised(c, i):
        above = F.slice(top, 1, i)
        worst = F.array_max(F.transform(above, lambda q: cosine(c["vector"], q["vector"])))
        score = F.when(i == 0, c["raw"]).otherwise(c["raw"] * (1.0 - strength * worst))
        return F.struct((i + 1).alias("rank"), c["code_module"].alias("code_module"),
                        round_even(score, 4).alias("score"))

    return F.transform(top, penalised)


def _per_student_set(pairs: DataFrame | None, name: str) -> DataFrame | None:
    if pairs is None:
        return None
    return pairs.groupBy("id_student").agg(F.collect_set("code_module").alias(name))


def _explode_lists(df: DataFrame) -> DataFrame:
    e = df.select("id_student", F.explode("recs").alias("r"))
    return e.select("id_student", F.col("r.rank").cast("int").alias("rank"), "r.code_module", "r.score")


def _no_lists(students: DataFrame) -> DataFrame:
    """What recommenders that know no module return."""
    return students.select("id_student", F.lit(1).alias("rank"), F.lit("").alias("code_module"), F.lit(0.0).alias("score")).limit(0)


def recommend_content(students: DataFrame, info: DataFrame, vectors: DataFrame, catalog: Catalog, n: int = 3,
                      exclude: DataFrame | None = None, known: DataFrame | None = None, digits: int | None = None) -> DataFrame:
    """Content-based top-n lists for every row of ``students`` (id_student).

    The taste is the mean vector of the student's distinct passed modules,
    or of ``known`` (id_student, code_module) when given. Candidates are all
    catalog modules minus ``exclude`` and, for struggling students, hard
    ones; taken modules stay. No taste or no candidate gives the cold-start
    list (exclusions applied).
    """
    if not catalog.modules:
        return _no_lists(students)
    dim = len(next(iter(catalog.vectors.values())))
    pairs = known if known is not None else passed_modules(info)
    taste = mean_vector(pairs, vectors, dim, "taste")
    return _recommend(students, info, catalog, n, exclude, taste, "taste",
                      lambda m: cosine(F.col("taste"), m["vector"]), digits)


def _recommend(students: DataFrame, info: DataFrame, catalog: Catalog, n: int, exclude: DataFrame | None,
               profile: DataFrame, profile_col: str, affinity, digits: int | None = None) -> DataFrame:
    ability = student_ability(info).select("id_student", "ability")
    s = students.select("id_student").distinct().join(profile, ["id_student"], "left").join(
        ability, ["id_student"], "left")
    ex = _per_student_set(exclude, "excluded")
    if ex is not None:
        s = s.join(ex, ["id_student"], "left")
    else:
        s = s.withColumn("excluded", F.lit(None).cast("array<string>"))
    cat = catalog.literal()
    excluded = F.coalesce(F.col("excluded"), F.array().cast("array<string>"))
    struggling = F.coalesce(F.col("ability") == "struggling", F.lit(False))
    # a column of its own, so that the picks are sorted once and not for every use
    s = s.withColumn("top", _picks(cat, affinity, excluded, struggling, n, digits))
    ranked = _penalised_list(F.col("top"))
    cold = _cold_list(cat, excluded, n)
    recs = F.when(F.col(profile_col).isNull() | (F.size("top") == 0), cold).otherwise(ranked)
    return _explode_lists(s.select("id_student", recs.alias("recs")))


# ---------------------------------------------------------------------------
# Truncated SVD of the success matrix
# ---------------------------------------------------------------------------

@dataclass
class SvdModel:
    """Module factors V (module -> k numbers), singular values, the Gram
    matrix and the number of students."""

    modules: list[str]
    factors: dict[str, list[float]]
    singular_values: list[float]
    gram: np.ndarray
    students: int

    @property
    def k(self) -> int:
        return len(self.singular_values)

    def projection(self) -> np.ndarray:
        v = np.array([self.factors[m] for m in self.modules]).reshape(len(self.modules), self.k)
        return v @ v.T

    def explained_variance(self) -> float:
        """``sum var(XV) / sum var(X)`` with population variances over all
        students, from the Gram matrix alone (X is 0/1, so column sums are
        its diagonal)."""
        n = float(self.students)
        if n == 0:
            return float("nan")
        v = np.array([self.factors[m] for m in self.modules]).reshape(len(self.modules), self.k)
        s = np.diag(self.gram)
        var_x = float(np.sum(s / n - (s / n) ** 2))
        var_u = float(np.sum(np.einsum("ij,ik,kj->j", v, self.gram, v) / n - ((s @ v) / n) ** 2))
        return var_u / var_x if var_x > 0 else float("nan")


def fit_svd(interactions: DataFrame, k: int = 4, keep_ties: bool = False) -> SvdModel:
    """Uncentred rank-k SVD of the 0/1 student-by-module matrix.

    ``X^T X`` counts the students who passed both modules of a pair; its
    eigen-decomposition is a modules-by-modules problem solved on the driver.
    The rank is ``min(k, min(students, modules) - 1)``; with ``keep_ties``,
    singular values that tie with the last one are kept too, since which of
    them comes last is arbitrary.
    """
    modules = sorted(r["code_module"] for r in interactions.select("code_module").distinct().collect())
    m = len(modules)
    passed = interactions.where(F.col("success") == 1)
    sets = passed.groupBy("id_student").agg(F.collect_set("code_module").alias("own"))
    pairs = sets.select(F.explode("own").alias("a"), "own").select("a", F.explode("own").alias("b")).groupBy("a", "b").count()
    students = interactions.select("id_student").distinct().count()
    at = {mod: i for i, mod in enumerate(modules)}
    g = np.zeros((m, m))
    for a, b, n in pairs.collect():
        g[at[a], at[b]] = n
    rank = max(0, min(k, min(students, m) - 1))
    vals, vecs = np.linalg.eigh(g)
    order = np.argsort(vals)[::-1]
    while keep_ties and 0 < rank < m and np.isclose(vals[order[rank]], vals[order[rank - 1]], rtol=0, atol=1e-9 * max(vals.max(), 1)):
        rank += 1
    order = order[:rank]
    v = vecs[:, order]
    sv = [float(np.sqrt(max(x, 0.0))) for x in vals[order]]
    factors = {mod: [float(x) for x in v[i]] for i, mod in enumerate(modules)}
    return SvdModel(modules, factors, sv, g, students)


def student_factors(interactions: DataFrame, model: SvdModel) -> DataFrame:
    """``u = x V`` per student with a pass: the sum of the factors of the
    modules they passed (the factor table is the module catalog)."""
    fac = interactions.sparkSession.createDataFrame(
        [(mod, model.factors[mod]) for mod in model.modules], "code_module string, vector array<double>")
    passed = interactions.where(F.col("success") == 1).select("id_student", "code_module")
    j = passed.join(F.broadcast(fac), ["code_module"], "inner")
    g = j.groupBy("id_student").agg(*[F.sum(F.col("vector")[i]).alias(f"_u{i}") for i in range(model.k)])
    return g.select("id_student", F.array(*[F.col(f"_u{i}") for i in range(model.k)]).alias("factors"))


def _factor_literal(model: SvdModel) -> Column:
    return F.array(*[F.struct(F.lit(m).alias("code_module"),
                              F.array(*[F.lit(float(x)) for x in model.factors[m]]).alias("vector"))
                     for m in model.modules])


def svd_scores(interactions: DataFrame, model: SvdModel) -> DataFrame:
    """Reconstructed affinity ``(x V V^T)[module]`` of every student for every
    module; students without a pass score 0 everywhere."""
    spine = interactions.select("id_student").distinct()
    u = student_factors(interactions, model)
    s = spine.join(u, ["id_student"], "left").withColumn(
        "factors", F.coalesce(F.col("factors"), F.array_repeat(F.lit(0.0), model.k)))
    if model.k == 0:
        s = s.withColumn("factors", F.array().cast("array<double>"))
    e = s.select("id_student", F.explode(F.transform(_factor_literal(model), lambda m: F.struct(
        m["code_module"].alias("code_module"), dot(F.col("factors"), m["vector"]).alias("score")))).alias("e"))
    return e.select("id_student", "e.code_module", "e.score")


def collab_catalog(model: SvdModel, difficulty: DataFrame, prior: DataFrame) -> Catalog:
    d = {r["code_module"]: r["difficulty"] for r in difficulty.collect()}
    p = {r["code_module"]: float(r["score"]) for r in prior.collect() if r["score"] is not None}
    return Catalog(list(model.modules), dict(model.factors), d, p)


def recommend_collab(students: DataFrame, info: DataFrame, interactions: DataFrame, model: SvdModel,
                     catalog: Catalog, n: int = 3, exclude: DataFrame | None = None, digits: int | None = None) -> DataFrame:
    """Collaborative top-n lists from the SVD reconstruction, with the same
    difficulty filter and diversity penalty (on module factors) as the
    content recommender. Students unknown to the matrix, or left without a
    candidate, get the cold-start list; a known student without a pass
    scores 0 everywhere instead."""
    if not catalog.modules:
        return _no_lists(students)
    known = interactions.select("id_student").distinct()
    u = known.join(student_factors(interactions, model), ["id_student"], "left").select(
        "id_student", F.coalesce(F.col("factors"), F.array_repeat(F.lit(0.0), model.k)).alias("factors"))
    return _recommend(students, info, catalog, n, exclude, u, "factors",
                      lambda m: dot(F.col("factors"), m["vector"]), digits)


# ---------------------------------------------------------------------------
# Holdout evaluation
# ---------------------------------------------------------------------------

def holdout_split(info: DataFrame, seed: int = 42, pick: str = "random") -> DataFrame:
    """One hidden passed module per student with two or more passing
    enrolments (repeats count); visible = the other distinct passed modules.

    ``pick="random"`` hides the module of a passing row chosen by a seeded
    hash; ``pick="last"`` hides the alphabetically last passed module.
    """
    passed = info.where(success_flag() == 1)
    if pick == "last":
        hidden = F.max("code_module")
    else:
        hidden = F.min_by("code_module", F.xxhash64(F.lit(seed), *KEY))
    g = passed.groupBy("id_student").agg(
        F.count(F.lit(1)).alias("passes"), hidden.alias("hidden_module"),
        F.collect_set("code_module").alias("_passed"))
    g = g.where(F.col("passes") >= 2)
    return g.select("id_student", "passes", "hidden_module",
                    F.array_sort(F.array_remove("_passed", F.col("hidden_module"))).alias("visible_modules"))


def visible_pairs(split: DataFrame) -> DataFrame:
    return split.select("id_student", F.explode("visible_modules").alias("code_module"))


def holdout_scores(recs: DataFrame, split: DataFrame, k: int = 3) -> DataFrame:
    """Per holdout student: hit (hidden module listed) and binary NDCG with
    the hidden module as the only relevant item."""
    hidden = split.select("id_student", F.col("hidden_module").alias("code_module"))
    found = recs.where(F.col("rank") <= k).join(hidden, ["id_student", "code_module"], "inner").groupBy(
        "id_student").agg(F.min("rank").alias("hit_rank"))
    j = split.select("id_student").join(found, ["id_student"], "left")
    return j.select("id_student", F.col("hit_rank").isNotNull().cast("int").alias("hit"),
                    F.coalesce(1.0 / F.log2(F.col("hit_rank") + 1.0), F.lit(0.0)).alias("ndcg"))


def summarise_holdout(per_student: DataFrame, name: str) -> DataFrame:
    return per_student.agg(
        F.lit(name).alias("recommender"), F.count(F.lit(1)).alias("total"),
        F.coalesce(F.sum("hit"), F.lit(0)).cast("long").alias("hits"),
        F.coalesce(F.avg("ndcg"), F.lit(0.0)).alias("mean_ndcg"),
    ).withColumn("hit_rate", F.col("hits") / F.greatest(F.col("total"), F.lit(1)).cast("double"))


def coverage(recs: DataFrame, info: DataFrame, name: str) -> DataFrame:
    """Distinct recommended modules over the distinct modules of ``info``."""
    modules = recs.agg(F.count_distinct("code_module").alias("modules"))
    catalog = info.agg(F.count_distinct("code_module").alias("catalog"))
    m, c = modules.collect()[0]["modules"], catalog.collect()[0]["catalog"]
    return recs.sparkSession.createDataFrame(
        [(name, int(m), int(c), (m / c) if c else None)],
        "recommender string, modules bigint, catalog bigint, coverage double")
