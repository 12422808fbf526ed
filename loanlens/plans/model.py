"""End-to-end credit models and their outputs.

Two jobs share the cleaning, borrower joins and look-back features:

* the formula job (:func:`run_formula_job`): formula layout, missing
  predictors set to 0, independent 75/25 split by row, default forest, test
  ROC AUC;
* the dummy job (:func:`run_dummy_job`): dummy layout, stratified exact-size
  75/25 split, deep forest, recall, precision and AUC against the constant
  always-good baseline, plus confusion matrix, ROC points and the top 20
  feature importances.

The feature table is materialized once per job and reused by the split, the
fit and the scoring.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from dataclasses import dataclass

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.functions.dates import SECONDS_PER_DAY
from loanlens.operators import features as feat
from loanlens.operators import joins, lookback, metrics, profiling
from loanlens.operators.cleaning import clean_all
from loanlens.operators.columns import cast_columns
from loanlens.operators.features import DUMMY_PREDICTORS, KEYS
from loanlens.operators.forest import Forest, category_encoder, fitted_forest, grow_forest, numeric_encoder
from loanlens.operators.model import PRESETS, score, top_k, train_forest
from loanlens.operators.splits import random_split, stratified_split
from loanlens.plans.features import SEED, TEST_SHARE, feature_matrix_filled, feature_table_dummies_as_of_loan, feature_table_formula
from loanlens.session import materialize, run_folder, scratch_dir, store
from loanlens.sources.catalog import scan_catalog
from loanlens.sources.schemas import RAW_SCHEMAS, RAW_TABLES
from loanlens.sources.tables import read_tables

FORMULA_TABLES = ("account", "card", "client", "disposition", "loan", "payment_order", "trans")


# ---------------------------------------------------------------- formula job


@dataclass
class FormulaJobResult:
    summary: DataFrame
    null_audit: DataFrame
    test_scores: DataFrame
    model: Forest
    cleaned: dict[str, DataFrame]
    folder: str


def fit_formula_forest(formula_table: DataFrame) -> tuple[DataFrame, Forest]:
    """Draw the independent 75/25 split of the stored feature table and fit the
    default forest on its formula encoding, missing numbers being 0. Returns the
    rows with their ``split`` and the forest."""
    encoder = category_encoder(formula_table, feat.FORMULA_NUMERIC, feat.FORMULA_CATEGORICAL, drop_rarest=True)
    rows = materialize(random_split(formula_table.withColumnRenamed("response", "label"), KEYS, TEST_SHARE, SEED), "formula-rows")
    train = rows.where(F.col("split") == "train").drop("split")
    return rows, grow_forest(train, encoder, KEYS, scratch_dir(formula_table.sparkSession, "forest"), seed=SEED, **PRESETS["default"])


def formula_scores(rows: DataFrame, forest: Forest) -> DataFrame:
    """Held-out rows with their label, probability and predicted class."""
    return forest.score(rows.where(F.col("split") == "test")).select(*KEYS, F.col("label").cast("int").alias("label"), "probability", "prediction")


def run_formula_job(spark: SparkSession, raw: dict[str, DataFrame]) -> FormulaJobResult:
    """The formula job on seven raw tables. Its folder keeps the cleaned payment
    orders, the missing values of the feature table (counted before training),
    the test scores and the summary."""
    with run_folder(spark, "formula-job") as folder:
        cleaned = clean_all(raw)
        cleaned["payment_order"] = store(cleaned["payment_order"], f"{folder}/payment_order")
        borrowers = joins.borrower_table(cleaned["account"], cleaned["disposition"], cleaned["loan"], cleaned["client"], cleaned["card"])
        stats = lookback.lookback_features(cleaned["loan"], cleaned["trans"])
        table = materialize(feat.feature_table_formula(feat.borrower_features(borrowers, stats)), "features")
        audit = store(profiling.null_audit(table), f"{folder}/null_audit")
        rows, model = fit_formula_forest(table)
        scores = store(formula_scores(rows, model), f"{folder}/test_scores")
        auc = metrics.roc_auc(scores.withColumnRenamed("probability", "score"))
        counts = rows.agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_if(F.col("split") == "train").alias("n_train"),
            F.count_if(F.col("split") == "test").alias("n_test"),
        )
        summary = profiling.combine_rows(counts, auc).select("n_rows", "n_train", "n_test", F.col("auc").alias("test_auc"))
        return FormulaJobResult(store(summary, f"{folder}/summary"), audit, scores, model, cleaned, folder)


def run_formula_job_on_catalog(spark: SparkSession, database: str | None = None) -> FormulaJobResult:
    """The formula job reading the seven catalog tables under their physical
    names (see :mod:`loanlens.sources.catalog`). Every column gets its declared
    type first: a warehouse may keep numbers as text, which sorts otherwise."""
    return run_formula_job(spark, {name: typed(scan_catalog(spark, name, database), RAW_SCHEMAS[name]) for name in FORMULA_TABLES})


def typed(df: DataFrame, schema: str) -> DataFrame:
    """Columns cast to a declared schema; what does not convert becomes NULL."""
    return cast_columns(df, dict(column.split(" ", 1) for column in schema.split(", ")))


def forest_scores_default(spark: SparkSession, base_dir: str) -> DataFrame:
    """Held-out probability and predicted class of the default forest."""
    return formula_scores(*fit_formula_forest(materialize(feature_table_formula(spark, base_dir), "features")))


# ------------------------------------------------------------------ dummy job


@dataclass
class DummyJobResult:
    report: DataFrame
    shapes: DataFrame
    status_counts: DataFrame
    scores: DataFrame
    confusion: DataFrame
    roc: DataFrame
    top20: DataFrame
    model: Forest
    cleaned: dict[str, DataFrame]
    folder: str


def fit_dummy_forest(matrix: DataFrame, split_by_loan: bool = False) -> tuple[DataFrame, Forest]:
    """Stratified 75/25 split of the training matrix, and the deep forest for the
    training rows. Returns the rows with their ``split`` and the forest.

    ``split_by_loan`` makes loans the units of the split, so the co-holders
    of one loan never sit on both sides."""
    # The split checkpoints its units, so the rows below are a cheap join
    # and window over those files, not a rerun of the feature plan.
    if split_by_loan:
        matrix = materialize(matrix)
        loans = matrix.groupBy("loan_id").agg(F.max("label").alias("label"))
        split = stratified_split(loans, "label", ["loan_id"], TEST_SHARE, SEED).select("loan_id", "split")
        rows = matrix.join(split, "loan_id")
    else:
        # The split keeps every input column, so no join back on the keys is
        # needed (card_id is NULL for holders without a card).
        rows = stratified_split(matrix, "label", KEYS, TEST_SHARE, SEED)
    return rows, fitted_forest(rows.where(F.col("split") == "train"), DUMMY_PREDICTORS, KEYS, seed=SEED)


def dummy_scores(rows: DataFrame, forest: Forest) -> DataFrame:
    """Every row with its split, label, probability and predicted class."""
    return forest.score(rows).select(*KEYS, "split", F.col("label").cast("int").alias("label"), "probability", "prediction")


def evaluation_report(scores: DataFrame) -> DataFrame:
    """(metric, baseline, test, train) for recall, precision and roc."""

    def metric_row(part: DataFrame, name: str) -> DataFrame:
        pr = metrics.precision_recall(part)
        auc = metrics.roc_auc(part.withColumnRenamed("probability", "score"))
        wide = profiling.combine_rows(pr, auc).select("recall", "precision", F.col("auc").alias("roc"))
        return wide.unpivot([], ["recall", "precision", "roc"], "metric", name)

    test = scores.where(F.col("split") == "test")
    train = scores.where(F.col("split") == "train")
    base = metrics.baseline_metrics(test).unpivot([], ["recall", "precision", "roc"], "metric", "baseline")
    return (
        base.join(metric_row(test, "test"), "metric")
        .join(metric_row(train, "train"), "metric")
        .select("metric", "baseline", "test", "train")
    )


def run_dummy_job(
    spark: SparkSession,
    raw: dict[str, DataFrame],
    missing: str = "fill",
    split_by_loan: bool = False,
    card_as_of_loan: bool = False,
) -> DummyJobResult:
    """The dummy job on the eight raw tables. Its folder keeps what the result
    holds: table shapes, loan status counts, the renamed district census, the
    cleaned payment orders, all scores, the report, the confusion matrix, the ROC
    points and the 20 largest importances.

    ``missing`` is the policy for missing predictors (``fill`` with 0,
    ``drop`` the row, or ``error``). ``split_by_loan`` and
    ``card_as_of_loan`` remove the two leaks of the plain job: co-holders of
    a loan on both sides of the split, and cards issued after the loan."""
    with run_folder(spark, "dummy-job") as folder:
        # Input profile first, before any modelling work.
        shapes = store(profiling.table_shapes(raw), f"{folder}/table_shapes")
        cleaned = clean_all(raw)
        for name in ("district", "payment_order"):  # which the model does not use
            cleaned[name] = store(cleaned[name], f"{folder}/{name}")
        status_counts = store(profiling.value_counts(cleaned["loan"], "status").coalesce(1), f"{folder}/status_counts")
        borrowers = joins.borrower_table(cleaned["account"], cleaned["disposition"], cleaned["loan"], cleaned["client"], cleaned["card"])
        stats = lookback.lookback_features(cleaned["loan"], cleaned["trans"])
        dummies = feat.feature_table_dummies(feat.borrower_features(borrowers, stats), card_as_of_loan=card_as_of_loan)
        rows, forest = fit_dummy_forest(feat.feature_matrix(dummies, missing=missing), split_by_loan=split_by_loan)
        scores = store(dummy_scores(rows, forest), f"{folder}/scores")
        test = scores.where(F.col("split") == "test")
        return DummyJobResult(
            report=store(evaluation_report(scores), f"{folder}/report"),
            shapes=shapes,
            status_counts=status_counts,
            scores=scores,
            confusion=store(metrics.confusion_matrix(test), f"{folder}/confusion_matrix"),
            roc=store(metrics.roc_curve(test.withColumnRenamed("probability", "score")), f"{folder}/roc_curve"),
            top20=store(top_k(forest.importances, "importance", 20, "feature"), f"{folder}/top_importances"),
            model=forest,
            cleaned=cleaned,
            folder=folder,
        )


def notebook_credit_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dummy job report: recall, precision and roc of baseline, test and train."""
    return run_dummy_job(spark, read_tables(spark, base_dir, RAW_TABLES)).report


def loan_day() -> Column:
    """The loan date of a feature table, which counts seconds of whole UTC days."""
    return F.date_from_unix_date((F.col("date_loan") / SECONDS_PER_DAY).cast("int"))


def score_new_loans(spark: SparkSession, base_dir: str, since: str = "1998-01-01") -> DataFrame:
    """Scores of loans granted since a date, by a forest trained on earlier ones.

    The run's folder keeps the forest, from which the scores are taken, the scores,
    and the confusion matrix, ROC points and 20 largest importances of the rows
    that have a label by now. Without earlier labelled loans there are no
    probabilities."""
    with run_folder(spark, "new-loans") as folder:
        table = feature_table_dummies_as_of_loan(spark, base_dir)
        rows = table.select(*KEYS, loan_day().alias("granted"), *[F.col(c).cast("double").alias(c) for c in DUMMY_PREDICTORS], F.col("response").cast("double").alias("label"))
        rows = materialize(feat.fill_missing(rows, DUMMY_PREDICTORS), "features")
        past = rows.where((F.col("granted") < F.lit(since).cast("date")) & F.col("label").isNotNull())
        new = rows.where(F.col("granted") >= F.lit(since).cast("date"))
        columns = [*KEYS, F.col("granted").alias("date_loan"), F.col("label").cast("int").alias("label")]
        if past.isEmpty():
            return new.select(*columns, F.lit(None).cast("double").alias("probability"), F.lit(None).cast("int").alias("prediction"))
        grow_forest(past.select(*KEYS, *DUMMY_PREDICTORS, "label"), numeric_encoder(DUMMY_PREDICTORS), KEYS, f"{folder}/forest", seed=SEED)
        forest = Forest(spark, f"{folder}/forest")
        scored = forest.score(new).select(*columns, "probability", "prediction")
        scored = store(scored, f"{folder}/scores")
        known = scored.where(F.col("label").isNotNull())
        store(metrics.confusion_matrix(known), f"{folder}/confusion_matrix")
        store(metrics.roc_curve(known.withColumnRenamed("probability", "score")), f"{folder}/roc_curve")
        store(top_k(forest.importances, "importance", 20, "feature"), f"{folder}/top_importances")
        return scored


def forest_cross_validation(spark: SparkSession, base_dir: str, folds: int = 3, parallelism: int = 3) -> DataFrame:
    """Mean AUC of four forest settings over folds of loans, best first; the best
    is fitted on all rows and saved in the run's folder.

    ``parallelism`` forests are fitted at a time, since growing one level of trees
    after the other leaves most cores idle; the driver holds as many.
    Folds without training rows or lacking a label are left out of the mean."""
    with run_folder(spark, "cross-validation") as folder:
        matrix = feature_matrix_filled(spark, base_dir).withColumn("fold", F.pmod(F.xxhash64(F.lit(SEED), "loan_id"), F.lit(folds)))
        matrix, found = materialize(matrix, "features"), []
        fit = lambda rows, trees, depth: train_forest(rows, DUMMY_PREDICTORS, KEYS, preset="deep", seed=SEED, numTrees=trees, maxDepth=depth)
        both = {r.fold: r.n for r in matrix.groupBy("fold").agg(F.count_distinct("label").alias("n")).collect()}
        usable = [k for k in sorted(both) if both[k] == 2 and len(both) > 1]

        def area(trees: int, depth: int, k: int) -> float:
            scored = score(fit(matrix.where(F.col("fold") != k), trees, depth), matrix.where(F.col("fold") == k), DUMMY_PREDICTORS)
            return metrics.roc_auc(scored.select("label", F.col("probability").alias("score"))).first().auc

        settings = ((20, 5), (20, 30), (100, 5), (100, 30))
        with ThreadPoolExecutor(parallelism) as pool:
            # Each thread gets the context of this one, and so the run's folder.
            started = {s: [pool.submit(copy_context().run, inheritable_thread_target(spark)(area), *s, k) for k in usable] for s in settings}
        for (trees, depth), runs in started.items():
            areas = [r.result() for r in runs]
            found.append((trees, depth, sum(areas) / len(areas) if areas else None))
        order = sorted(found, key=lambda r: (r[2] is None, -(r[2] or 0), r[0], r[1]))
        if both:
            fit(matrix, *order[0][:2]).save(f"{folder}/forest")
        return spark.createDataFrame([(*row, n + 1) for n, row in enumerate(order)], "n_trees INT, max_depth INT, mean_auc DOUBLE, rank INT")


def walk_forward_backtest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per year of loans: AUC of the forest trained on all earlier years.

    There is none for the first year, nor for one whose loans are all good or
    all bad."""
    table = feature_table_dummies_as_of_loan(spark, base_dir).where("response is not null and date_loan is not null")
    rows = table.select(*KEYS, F.year(loan_day()).alias("year"), *[F.col(c).cast("double").alias(c) for c in DUMMY_PREDICTORS], F.col("response").cast("double").alias("label"))
    rows, found, n_train = materialize(feat.fill_missing(rows, DUMMY_PREDICTORS), "features"), [], 0
    for year, n_test, n_bad in rows.groupBy("year").agg(F.count(F.lit(1)), F.count_if(F.col("label") == 0)).orderBy("year").collect():
        auc = None
        if n_train and 0 < n_bad < n_test:
            forest = fitted_forest(rows.where(F.col("year") < year), DUMMY_PREDICTORS, KEYS, seed=SEED)
            scored = forest.score(rows.where(F.col("year") == year))
            auc = metrics.roc_auc(scored.select("label", F.col("probability").alias("score"))).first().auc
        found.append((year, n_train, n_test, n_bad, auc))
        n_train += n_test
    return spark.createDataFrame(found, "year INT, n_train BIGINT, n_test BIGINT, n_bad BIGINT, auc DOUBLE")


# ------------------------------------------- reports on one stored deep forest


def _deep_fit(spark: SparkSession, base_dir: str) -> tuple[DataFrame, Forest]:
    return fit_dummy_forest(feature_matrix_filled(spark, base_dir))


def forest_scores_deep(spark: SparkSession, base_dir: str) -> DataFrame:
    """Deep-forest scores of every training-matrix row, with its split."""
    return dummy_scores(*_deep_fit(spark, base_dir))


def forest_scores_deep_by_loan(spark: SparkSession, base_dir: str) -> DataFrame:
    """The same with co-holders of a loan on one side of the split."""
    return dummy_scores(*fit_dummy_forest(feature_matrix_filled(spark, base_dir), split_by_loan=True))


def forest_tree_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tree count, mean node count and mean depth of the deep forest."""
    return _deep_fit(spark, base_dir)[1].stats()


def feature_importance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Impurity importance of each of the 34 predictors in the deep forest."""
    return _deep_fit(spark, base_dir)[1].importances


def feature_importance_top20(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 most important predictors, ranked."""
    return top_k(feature_importance(spark, base_dir), "importance", 20, "feature")


def model_confusion_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Confusion matrix of the deep forest on its test rows."""
    scores = forest_scores_deep(spark, base_dir)
    return metrics.confusion_matrix(scores.where(F.col("split") == "test"))


def model_roc_curve(spark: SparkSession, base_dir: str) -> DataFrame:
    """ROC points of the deep forest on its test rows."""
    scores = forest_scores_deep(spark, base_dir).where(F.col("split") == "test")
    return metrics.roc_curve(scores.withColumnRenamed("probability", "score"))
