"""Recommendation analyses over a folder of input tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from learnlytics.functions.columns import success_flag
from learnlytics.operators import metrics as M
from learnlytics.operators import recommend as RC
from learnlytics.operators.engagement import sample_per_group
from learnlytics.schema import TEST_TERMS, TRAIN_TERMS
from learnlytics.session import stage_table
from learnlytics.sources.sinks import write_table
from learnlytics.sources.tables import load_tables


class Recommenders:
    """Both recommenders fitted on one set of input tables, or on some of their terms.

    ``exact_ties`` makes lists depend on no rounding error: raw scores that are
    equal to 9 decimals tie, and so do equal singular values.
    """

    def __init__(self, spark: SparkSession, data_dir: str, with_clicks: bool = False, terms: Sequence[str] | None = None,
                 exact_ties: bool = False):
        names = ["student_info", "courses"] + (["student_vle", "student_assessment", "assessments"] if with_clicks else [])
        self.t = load_tables(spark, data_dir, names)
        if terms is not None:
            for name in ("student_info", "courses"):
                self.t[name] = self.t[name].where(F.col("code_presentation").isin(*terms))
        self.exact_ties, self.digits = exact_ties, 9 if exact_ties else None
        self.info = self.t["student_info"]
        self.profiles = RC.course_profiles(self.info, self.t["courses"])
        self.vectors = RC.course_vectors(self.profiles)
        self.difficulty = RC.course_difficulty(self.profiles)
        self._content = None
        self._collab = None

    @property
    def content_catalog(self) -> RC.Catalog:
        if self._content is None:
            self._content = RC.collect_catalog(self.vectors, self.difficulty, RC.content_prior(self.profiles))
        return self._content

    @property
    def interactions(self) -> DataFrame:
        return RC.interaction_matrix(self.info)

    def svd(self) -> RC.SvdModel:
        if self._collab is None:
            model = RC.fit_svd(self.interactions, keep_ties=self.exact_ties)
            cat = RC.collab_catalog(model, self.difficulty, RC.collab_prior(self.info))
            self._collab = (model, cat)
        return self._collab[0]

    @property
    def collab_catalog(self) -> RC.Catalog:
        self.svd()
        return self._collab[1]

    def students(self) -> DataFrame:
        return self.info.select("id_student").distinct()

    def content(self, students: DataFrame | None = None, exclude: DataFrame | None = None,
                known: DataFrame | None = None) -> DataFrame:
        return RC.recommend_content(students if students is not None else self.students(), self.info,
                                    self.vectors, self.content_catalog, 3, exclude, known, self.digits)

    def collab(self, students: DataFrame | None = None, exclude: DataFrame | None = None) -> DataFrame:
        return RC.recommend_collab(students if students is not None else self.students(), self.info,
                                   self.interactions, self.svd(), self.collab_catalog, 3, exclude, self.digits)


def _written(df: DataFrame, name: str, out_dir: str | None) -> DataFrame:
    """Write a table to ``out_dir/name`` (a fresh shared folder by default) and read it back."""
    if out_dir is None:
        return stage_table(df, name)
    write_table(df, f"{out_dir.rstrip('/')}/{name}")
    return df.sparkSession.read.parquet(f"{out_dir.rstrip('/')}/{name}")


def student_profiles(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write one recommendation profile per enrolment and return the table."""
    t = load_tables(spark, data_dir, ["student_info", "student_vle", "student_assessment", "assessments"])
    profiles = RC.student_profiles(t["student_info"], t["student_vle"], t["student_assessment"], t["assessments"])
    return _written(profiles, "student_profiles", out_dir)


def course_profiles(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write one profile per module and return the table."""
    t = load_tables(spark, data_dir, ["student_info", "courses"])
    return _written(RC.course_profiles(t["student_info"], t["courses"]), "course_profiles", out_dir)


def course_difficulty(spark: SparkSession, data_dir: str) -> DataFrame:
    """easy, medium or hard per module by pass rate."""
    return RC.course_difficulty(course_profiles(spark, data_dir))


def student_ability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ability band per student."""
    return RC.student_ability(load_tables(spark, data_dir, ["student_info"])["student_info"])


def interaction_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sparse student-by-module success matrix."""
    return RC.interaction_matrix(load_tables(spark, data_dir, ["student_info"])["student_info"])


def student_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardised per-student profile vectors."""
    return RC.student_vectors(student_profiles(spark, data_dir))


def course_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardised content vector per module."""
    return RC.course_vectors(course_profiles(spark, data_dir))


def taste_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean content vector of each student's passed modules."""
    r = Recommenders(spark, data_dir)
    return RC.taste_vectors(r.info, r.vectors)


def module_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cosine between the content vectors of every module pair."""
    return RC.module_similarity(course_vectors(spark, data_dir))


def content_cold_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Default top-3 list by pass and withdrawal rates."""
    return RC.top_n_table(RC.content_prior(course_profiles(spark, data_dir)), 3)


def collab_cold_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Default top-3 list by share of students who passed."""
    info = load_tables(spark, data_dir, ["student_info"])["student_info"]
    return RC.top_n_table(RC.collab_prior(info), 3)


def recommend_content(spark: SparkSession, data_dir: str) -> DataFrame:
    """Content-based top-3 list for every student."""
    return Recommenders(spark, data_dir).content()


def recommend_collab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collaborative top-3 list for every student."""
    return Recommenders(spark, data_dir).collab()


def svd_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sign-free projection V V^T of the rank-4 SVD, per module pair."""
    r = Recommenders(spark, data_dir)
    model = r.svd()
    p = model.projection()
    rows = [(a, b, float(p[i, j])) for i, a in enumerate(model.modules) for j, b in enumerate(model.modules)]
    return spark.createDataFrame(rows, "module_a string, module_b string, projection double")


def svd_explained_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of the success matrix's variance kept by the rank-4 SVD."""
    model = Recommenders(spark, data_dir).svd()
    return spark.createDataFrame([(model.k, model.explained_variance())], "k int, explained double")


def svd_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstructed affinity of every student for every module."""
    r = Recommenders(spark, data_dir)
    return RC.svd_scores(r.interactions, r.svd())


def holdout_split(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Random leave-one-passed-module-out split."""
    return RC.holdout_split(load_tables(spark, data_dir, ["student_info"])["student_info"], seed)


def _holdout_metrics(r: Recommenders, split: DataFrame) -> tuple[DataFrame, DataFrame]:
    students = split.select("id_student")
    visible = RC.visible_pairs(split)
    content = RC.holdout_scores(r.content(students, exclude=visible, known=visible), split)
    collab = RC.holdout_scores(r.collab(students, exclude=visible), split)
    return RC.summarise_holdout(content, "content"), RC.summarise_holdout(collab, "collab")


def holdout_hit_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hit rate at 3 of both recommenders, hiding each student's last passed module."""
    r = Recommenders(spark, data_dir)
    a, b = _holdout_metrics(r, RC.holdout_split(r.info, pick="last"))
    return a.unionByName(b).select("recommender", "total", "hits", "hit_rate")


def holdout_ndcg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean NDCG at 3 of both recommenders on the same holdout."""
    r = Recommenders(spark, data_dir)
    a, b = _holdout_metrics(r, RC.holdout_split(r.info, pick="last"))
    return a.unionByName(b).select("recommender", F.col("total").alias("students"), "mean_ndcg")


def catalog_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of the catalog each recommender ever lists, without exclusions."""
    r = Recommenders(spark, data_dir)
    return RC.coverage(r.content(), r.info, "content").unionByName(RC.coverage(r.collab(), r.info, "collab"))


def persona_recommendations(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Both lists for one random Distinction, Pass and Fail student and one
    student unknown to the data (id -1)."""
    r = Recommenders(spark, data_dir)
    picks = sample_per_group(
        r.info.where(F.col("final_result").isin("Distinction", "Pass", "Fail")).select("id_student", "final_result"),
        ["final_result"], 1, seed, ["id_student"]).select("id_student", F.col("final_result").alias("persona"))
    unknown = spark.createDataFrame([(-1, "Unknown")], "id_student bigint, persona string")
    people = picks.unionByName(unknown)
    content = r.content(people.select("id_student")).withColumn("recommender", F.lit("content"))
    collab = r.collab(people.select("id_student")).withColumn("recommender", F.lit("collab"))
    return people.join(content.unionByName(collab), ["id_student"], "inner").select(
        "persona", "id_student", "recommender", "rank", "code_module", "score")


def recommend_on_request(spark: SparkSession, data_dir: str, requests: DataFrame) -> DataFrame:
    """Both recommenders' top-3 lists for a table of requests: ``id_student``,
    and the arrays ``known`` and ``excluded`` of modules.

    The content list starts from the known modules in place of the passed ones;
    unknown modules among them are ignored, and without any other the list is
    the default one. The collaborative list knows a student's results alone.
    Excluded modules never appear. Students without a result may ask too.
    Requests of one student count as one.
    """
    r = Recommenders(spark, data_dir, exact_ties=True)
    modules = lambda c: requests.select("id_student", F.explode(c).alias("code_module")).distinct()
    students, excluded = requests.select("id_student").distinct(), modules("excluded")
    content = r.content(students, excluded, modules("known")).select(F.lit("content").alias("recommender"), "*")
    return content.unionByName(r.collab(students, excluded).select(F.lit("collab").alias("recommender"), "*"))


def next_term_backtest(spark: SparkSession, data_dir: str, past: Sequence[str] = TRAIN_TERMS, future: Sequence[str] = TEST_TERMS) -> DataFrame:
    """Hit rate and mean NDCG at 3 of both recommenders on what students passed next.

    The recommenders know the past terms alone. A student counts who took
    something then and later passed a module that was new to them; all such
    modules are relevant. Modules taken in the past are not listed again.
    """
    r = Recommenders(spark, data_dir, terms=past, exact_ties=True)
    later = load_tables(spark, data_dir, ["student_info"])["student_info"].where(F.col("code_presentation").isin(*future) & (success_flag() == 1))
    taken = r.info.select("id_student", "code_module").distinct()
    relevant = later.select("id_student", "code_module").distinct().join(taken, ["id_student", "code_module"], "left_anti")
    relevant = stage_table(relevant.join(r.students(), "id_student", "left_semi"), "relevant")
    students = relevant.select("id_student").distinct()
    taken = taken.join(students, "id_student", "left_semi")
    rows = []
    for name, lists in (("content", r.content(students, exclude=taken)), ("collab", r.collab(students, exclude=taken))):
        lists = stage_table(lists, name)
        ndcg = M.ndcg_at_k(lists, relevant).agg(F.coalesce(F.avg("ndcg"), F.lit(0.0)).alias("mean_ndcg")).first()
        hit = M.hit_rate(lists, relevant).first()
        rows.append((name, hit.total, hit.hits, hit.hit_rate, ndcg.mean_ndcg))
    return spark.createDataFrame(rows, "recommender string, students bigint, hits bigint, hit_rate double, mean_ndcg double")
