"""Climate and food production: profiles, encodings, an exact 70/30 split,
scaling by training deviation, regressors of food output and classifiers of
the vulnerability band, with their metrics and ROC curves.

Every job reads the ``crop_climate`` plots under ``root``.  Model inputs are
the usable plots: exact repeats kept once, rows with a missing number dropped.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import DecisionTreeClassifier, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import DecisionTreeRegressor, LinearRegression, RandomForestRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cuadro.functions.columns import threshold_bands
from cuadro.functions.hashing import seeded_hash32
from cuadro.functions.names import name_key, trimmed, usual_spelling
from cuadro.operators import metrics, profile
from cuadro.operators.encode import one_hot_long, sorted_categories
from cuadro.operators.kernel import decision_values, fit_rbf_svm
from cuadro.operators.neighbors import nearest, vote
from cuadro.operators.split import exact_split
from cuadro.operators.tables import Rounds
from cuadro.operators.tuning import FoldSums, cross_errors
from cuadro.session import new_work_path
from cuadro.sources.tables import read_table, write_parquet

TABLE = "crop_climate"
KEY = "plot_id"
COUNTRY = "pais"
TARGET = "produccion_alimentos"
FEATURES = ["temperatura_promedio", "cambio_lluvias", "frecuencia_sequias"]
NUMERIC = [*FEATURES, TARGET]

# Vulnerability bands of food output: right-closed upper bounds and labels.
BAND_BOUNDS = [500_000, 790_000]
BAND_LABELS = ["Bajo", "Medio", "Alto"]

# Stand-in rules used to check the metrics without a trained model.
RULE_BASE = 1_150_000
RULE_DROUGHT_COEF = 25_000
RULE_RAIN_COEF = 9_000
RULE_BAND_DROUGHT_COEF = 75_000

TEST_SHARE = 0.3
# Candidates of the model search and its folds.
RIDGE_PENALTIES = [0.0, 0.01, 0.1, 1.0]
TREE_DEPTHS = [2, 4, 6, 8, 10]
TUNING_FOLDS = 5
KNN_K = 5
# Memory for the node statistics of one forest pass: more nodes per pass, fewer passes.
FOREST_MEMORY_MB = 1024


def plots(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, TABLE)


def band(c: str | Column) -> Column:
    return threshold_bands(c, BAND_BOUNDS, BAND_LABELS)


# --- profile, encodings, rules --------------------------------------------------

def table_profile(spark: SparkSession, root: str) -> DataFrame:
    """count, mean, std, min, quartiles and max of the four numeric columns."""
    return profile.quartile_profile(plots(spark, root), NUMERIC)


def correlations(spark: SparkSession, root: str) -> DataFrame:
    """Correlation of every two plot measurements, whatever numeric columns the
    table has: which climate factors go with food output."""
    df = plots(spark, root)
    return profile.correlations(df, [c for c in profile.numeric_columns(df) if c != KEY])


def country_vulnerability(spark: SparkSession, root: str) -> DataFrame:
    """Each country's number of plots, mean food output and the band it lies in.

    Repeated plots count once; spelling variants of a country are one country,
    shown in its most frequent spelling."""
    known = (plots(spark, root).dropDuplicates([KEY]).select(trimmed(COUNTRY).alias("spelling"), TARGET)
             .where((F.col("spelling") != "") & F.col(TARGET).isNotNull()))
    spellings = known.groupBy("spelling").agg(F.count("*").alias("n"), F.sum(TARGET).alias("total"))
    countries = spellings.groupBy(name_key("spelling").alias("key")).agg(
        usual_spelling("n", "spelling").alias("country"), F.sum("n").alias("n_plots"),
        (F.sum("total") / F.sum("n")).alias("mean_output"))
    return countries.select("country", "n_plots", "mean_output", band("mean_output").alias("category"))


def one_hot_drop_first(spark: SparkSession, root: str) -> DataFrame:
    """Long-form country indicators without the code-point-first country."""
    df = plots(spark, root).where(F.col(COUNTRY).isNotNull())
    cats = sorted_categories(df, COUNTRY)[1:]
    return one_hot_long(df, [KEY], COUNTRY, cats, name_col="category", value_col="value")


def binarize_labels(spark: SparkSession, root: str) -> DataFrame:
    """One-vs-rest 0/1 indicator of each plot's band for every band present."""
    df = plots(spark, root).where(F.col(TARGET).isNotNull()).select(KEY, band(TARGET).alias("band"))
    classes = sorted_categories(df, "band")
    long = one_hot_long(df, [KEY], "band", classes, name_col="class", value_col="indicator")
    return long.withColumn("indicator", F.col("indicator").cast("int"))


def rule_regression_metrics(spark: SparkSession, root: str) -> DataFrame:
    """MAE, MSE and R2 of a fixed drought-and-rain rule for food output."""
    df = plots(spark, root)
    p = F.lit(RULE_BASE) - F.lit(RULE_DROUGHT_COEF) * F.col("frecuencia_sequias") + F.lit(RULE_RAIN_COEF) * F.col("cambio_lluvias")
    kept = df.where(F.col(TARGET).isNotNull() & F.col("frecuencia_sequias").isNotNull() & F.col("cambio_lluvias").isNotNull())
    return metrics.regression_metrics(kept.select(F.col(TARGET).alias("y"), p.alias("p")), "y", "p").select(
        F.col("n").cast("bigint"), "mae", "mse", "r2")


def rule_confusion(spark: SparkSession, root: str) -> DataFrame:
    """Confusion counts and accuracy of a fixed drought rule for the band."""
    df = plots(spark, root).where(F.col(TARGET).isNotNull() & F.col("frecuencia_sequias").isNotNull())
    pred = F.lit(RULE_BASE) - F.lit(RULE_BAND_DROUGHT_COEF) * F.col("frecuencia_sequias")
    rows = df.select(band(TARGET).alias("actual"), band(pred).alias("predicted")).persist()
    acc = metrics.accuracy(rows, "actual", "predicted").first()["accuracy"]
    return metrics.confusion_matrix(rows, "actual", "predicted").withColumn("accuracy", F.lit(acc).cast("double"))


# --- the model table ------------------------------------------------------------

@dataclass
class ModelTable:
    """Usable plots with part, scaled features and band, and the scale factors."""

    rows: DataFrame
    scales: dict[str, float]
    n: int


def model_table(spark: SparkSession, root: str) -> ModelTable:
    """Distinct usable plots, split exactly 70/30 by seeded hash, features divided
    by their training population deviation (1 when that is 0)."""
    df = plots(spark, root).distinct()
    usable = df.where(F.col(NUMERIC[0]).isNotNull())
    for c in NUMERIC[1:]:
        usable = usable.where(F.col(c).isNotNull())
    n = usable.count()
    # Ranking leaves the rows in few parts; every core should take part in what follows.
    split = exact_split(usable, KEY, TEST_SHARE, n_rows=n).repartition(spark.sparkContext.defaultParallelism, KEY).persist()
    sd = split.where(F.col("part") == "train").agg(*[F.stddev_pop(c).alias(c) for c in FEATURES]).first()
    scales = {c: (sd[c] if sd[c] else 1.0) for c in FEATURES}
    scaled = split.select(KEY, COUNTRY, "part", TARGET, band(TARGET).alias("band"),
                          *[(F.col(c) / F.lit(scales[c])).alias(c) for c in FEATURES])
    return ModelTable(scaled, scales, n)


def split_70_30(spark: SparkSession, root: str) -> DataFrame:
    """Exactly ceil(0.3 n) usable plots in test, chosen by seeded hash."""
    return model_table(spark, root).rows.select(KEY, "part")


def scale_by_train_std(spark: SparkSession, root: str) -> DataFrame:
    """Features divided by their training deviation, same factors for test rows."""
    return model_table(spark, root).rows.select(KEY, "part", *FEATURES)


def _training_columns(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """(country, n) of the training rows that have a country, and one row with
    their number ``n`` and each feature's mean and variance.

    An indicator's mean is its country's share of the rows, so the indicators need
    no columns of their own, however many countries there are."""
    mt = model_table(spark, root)
    train = mt.rows.where((F.col("part") == "train") & F.col(COUNTRY).isNotNull())
    moments = [f(c).alias(f"{name}_{c}") for c in FEATURES for name, f in (("mean", F.avg), ("var", F.var_pop))]
    return (train.groupBy(COUNTRY).agg(F.count(F.lit(1)).alias("n")), train.agg(F.count(F.lit(1)).alias("n"), *moments))


def feature_means(spark: SparkSession, root: str) -> DataFrame:
    """Mean of every column of the scaled training matrix, indicators included."""
    countries, numbers = _training_columns(spark, root)
    numbers = numbers.first()
    first = countries.agg(F.min(COUNTRY)).first()[0]
    shares = countries.where(F.col(COUNTRY) != F.lit(first)).select(
        F.concat(F.lit(f"{COUNTRY}_"), COUNTRY).alias("feature"), (F.col("n") / F.lit(numbers["n"])).alias("mean"))
    return shares.unionByName(spark.createDataFrame([(c, numbers[f"mean_{c}"]) for c in FEATURES], "feature string, mean double"))


def matrix_std(spark: SparkSession, root: str) -> DataFrame:
    """Population deviation of all cells of the scaled training matrix together.

    The columns' means and variances are pooled (law of total variance), so no cell
    is exploded into its own row."""
    countries, numbers = _training_columns(spark, root)
    numbers = numbers.first()
    n = numbers["n"]
    if n == 0:
        return spark.createDataFrame([(0, None)], "n_cells bigint, std double")
    found = countries.agg(F.count(F.lit(1)).alias("countries"), F.min_by("n", COUNTRY).alias("first")).first()
    indicators, share = found["countries"] - 1, 1 - found["first"] / n
    d = indicators + len(FEATURES)
    means = [numbers[f"mean_{c}"] for c in FEATURES]
    grand = (share + sum(means)) / d
    # An indicator of mean p adds p (1 - p) + (p - grand)^2 = p (1 - 2 grand) + grand^2.
    var = (share * (1 - 2 * grand) + indicators * grand ** 2
           + sum(numbers[f"var_{c}"] + (m - grand) ** 2 for c, m in zip(FEATURES, means))) / d
    return spark.createDataFrame([(n * d, var ** 0.5)], "n_cells bigint, std double")


# --- regressors -------------------------------------------------------------------

def _assembled(mt: ModelTable) -> DataFrame:
    return VectorAssembler(inputCols=FEATURES, outputCol="features").transform(mt.rows)


def _regression(mt: ModelTable, estimator) -> DataFrame:
    data = _assembled(mt).withColumn("label", F.col(TARGET).cast("double")).persist()
    model = estimator.fit(data.where(F.col("part") == "train"))
    out = model.transform(data.where(F.col("part") == "test"))
    return out.select(KEY, F.col(TARGET).alias("actual"), F.col("prediction").cast("double"))


def linear_regression(spark: SparkSession, root: str) -> DataFrame:
    """Ordinary least squares with intercept, fitted on training plots."""
    return _regression(model_table(spark, root), LinearRegression(solver="normal", regParam=0.0,
                                                                   elasticNetParam=0.0, standardization=False))


def tree_regressor(spark: SparkSession, root: str) -> DataFrame:
    """Regression tree of depth at most 4."""
    return _regression(model_table(spark, root), DecisionTreeRegressor(maxDepth=4, seed=42))


def forest_regressor(spark: SparkSession, root: str) -> DataFrame:
    """Random forest of 100 bootstrapped trees of depth at most 10."""
    return _regression(model_table(spark, root), RandomForestRegressor(
        numTrees=100, maxDepth=10, seed=42, featureSubsetStrategy="all", bootstrap=True, maxMemoryInMB=FOREST_MEMORY_MB))


def regression_comparison(spark: SparkSession, root: str, table_path: str | None = None) -> DataFrame:
    """Held-out MAE, MSE and R2 of the linear, tree and forest regressors,
    written as a table and returned."""
    mt = model_table(spark, root)
    preds = [
        _regression(mt, LinearRegression(solver="normal", regParam=0.0, standardization=False))
        .withColumn("model", F.lit("linear")),
        _regression(mt, DecisionTreeRegressor(maxDepth=4, seed=42)).withColumn("model", F.lit("tree")),
        _regression(mt, RandomForestRegressor(numTrees=100, maxDepth=10, seed=42, featureSubsetStrategy="all",
                                                  maxMemoryInMB=FOREST_MEMORY_MB))
        .withColumn("model", F.lit("forest")),
    ]
    allp = preds[0].unionByName(preds[1]).unionByName(preds[2])
    table = metrics.regression_metrics(allp, "actual", "prediction", group=["model"]).select(
        "model", F.col("n").cast("bigint").alias("n_test"), "mae", "mse", "r2")
    path = table_path or new_work_path(spark, "climate_regression_comparison")
    write_parquet(table, path)
    return spark.read.parquet(path)


def model_tuning(spark: SparkSession, root: str, report_path: str | None = None) -> DataFrame:
    """Cross-validated squared error of ridge regressions and trees of food output
    over the training plots, with the best one marked.

    That one is fitted again on all training plots; its squared error on the test
    plots is written as a table to ``report_path``."""
    mt = model_table(spark, root)
    data = Rounds(spark, "climate_tuning").save(
        _assembled(mt).withColumn("label", F.col(TARGET).cast("double")).withColumn("fold", seeded_hash32(KEY) % TUNING_FOLDS))
    train, test = (data.where(F.col("part") == part) for part in ("train", "test"))
    sums = FoldSums(train, FEATURES, "label", "fold")
    trees = [DecisionTreeRegressor(maxDepth=depth, seed=42) for depth in TREE_DEPTHS]
    errors = [("ridge", p, sums.cross_error(p)) for p in RIDGE_PENALTIES]
    errors += [("tree", float(d), e) for d, e in zip(TREE_DEPTHS, cross_errors(train, trees, "label", "fold"))]
    model, parameter, _ = best = min(errors, key=lambda row: (row[2], row[0], row[1]))
    if model == "ridge":
        intercept, slopes = sums.predictor(parameter)
        predicted = test.withColumn("prediction", sum((F.col(c) * s for c, s in zip(FEATURES, slopes)), F.lit(intercept)))
    else:
        predicted = trees[TREE_DEPTHS.index(parameter)].fit(train).transform(test)
    miss = F.col("label") - F.col("prediction")
    write_parquet(predicted.agg(F.lit(model).alias("model"), F.lit(parameter).alias("parameter"), F.count("*").alias("n_test"),
                                F.avg(miss * miss).alias("test_mse")), report_path or new_work_path(spark, "climate_tuning_test"))
    return spark.createDataFrame([(*row, row == best) for row in errors],
                                 "model string, parameter double, cv_mse double, chosen boolean")


# --- classifiers ------------------------------------------------------------------

def _classes(mt: ModelTable) -> list[str]:
    return sorted_categories(mt.rows.where(F.col("part") == "train"), "band")


def _knn(mt: ModelTable) -> tuple[DataFrame, DataFrame]:
    rows = mt.rows.select(KEY, "part", "band", F.array(*FEATURES).alias("features")).persist()
    train = rows.where(F.col("part") == "train")
    test = rows.where(F.col("part") == "test")
    nb = nearest(test, train, KEY, KNN_K)
    preds, scores = vote(nb, train, KEY, "band", _classes(mt), KNN_K)
    actual = test.select(F.col(KEY).alias("qid"), F.col("band").alias("actual"))
    return (actual.join(preds, "qid").select(F.col("qid").alias(KEY), "actual", "predicted"),
            scores.select(F.col("qid").alias(KEY), "class", "score"))


def knn_classifier(spark: SparkSession, root: str) -> DataFrame:
    """Band of each test plot by majority of its 5 nearest training plots."""
    return _knn(model_table(spark, root))[0]


def knn_class_scores(spark: SparkSession, root: str) -> DataFrame:
    """Share of each test plot's 5 nearest training plots in every band."""
    return _knn(model_table(spark, root))[1]


def _indexed(mt: ModelTable):
    """The model table with ``band_idx``, the place of a row's band among the
    training rows' bands.  Test rows of other bands stay, without an index."""
    data = _assembled(mt)
    labels = sorted(r["band"] for r in data.where((F.col("part") == "train") & F.col("band").isNotNull())
                    .select("band").distinct().collect())
    index = F.when(F.lit(False), F.lit(0.0))
    for k, label in enumerate(labels):
        index = index.when(F.col("band") == label, F.lit(float(k)))
    return data.withColumn("band_idx", index), labels


def _tree_scores(mt: ModelTable) -> tuple[DataFrame, list[str]]:
    data, labels = _indexed(mt)
    model = DecisionTreeClassifier(labelCol="band_idx", maxDepth=4, seed=42, impurity="gini").fit(
        data.where(F.col("part") == "train"))
    out = model.transform(data.where(F.col("part") == "test"))
    probs = vector_to_array("probability")
    pred = F.element_at(F.array(*[F.lit(x) for x in labels]), F.col("prediction").cast("int") + 1)
    return out.select(KEY, F.col("band").alias("actual"), pred.alias("predicted"),
                      *[probs.getItem(i).alias(f"score_{c.lower()}") for i, c in enumerate(labels)]), labels


def tree_classifier(spark: SparkSession, root: str) -> DataFrame:
    """Gini tree of depth at most 4 with the class shares of each test plot's leaf."""
    scored, labels = _tree_scores(model_table(spark, root))
    for c in BAND_LABELS:
        if f"score_{c.lower()}" not in scored.columns:
            scored = scored.withColumn(f"score_{c.lower()}", F.lit(0.0))
    return scored.select(KEY, "actual", "predicted", "score_alto", "score_bajo", "score_medio")


def forest_classifier(spark: SparkSession, root: str) -> DataFrame:
    """Random forest of 100 Gini trees of depth at most 10, sqrt features per split."""
    data, labels = _indexed(model_table(spark, root))
    model = RandomForestClassifier(labelCol="band_idx", numTrees=100, maxDepth=10, seed=42,
                                   featureSubsetStrategy="sqrt", impurity="gini",
                                   maxMemoryInMB=FOREST_MEMORY_MB).fit(data.where(F.col("part") == "train"))
    out = model.transform(data.where(F.col("part") == "test"))
    pred = F.element_at(F.array(*[F.lit(x) for x in labels]), F.col("prediction").cast("int") + 1)
    return out.select(KEY, F.col("band").alias("actual"), pred.alias("predicted"))


def _svm(mt: ModelTable) -> tuple[DataFrame, list[str]]:
    data, labels = _indexed(mt)
    train = data.where(F.col("part") == "train")
    # gamma = 1 / (d * variance of all scaled training cells)
    stats = train.select(F.explode(F.array(*FEATURES)).alias("v")).agg(F.var_pop("v").alias("var")).first()
    gamma = 1.0 / (len(FEATURES) * stats["var"]) if stats["var"] else 1.0
    model = fit_rbf_svm(train, FEATURES, "band_idx", len(labels), gamma)
    scored = decision_values(data.where(F.col("part") == "test"), FEATURES, model, [KEY, "band"])
    pred = F.element_at(F.array(*[F.lit(x) for x in labels]), F.col("pred_index") + 1)
    return scored.select(KEY, F.col("band").alias("actual"), pred.alias("predicted"),
                         F.array_max("margins").alias("margin"), "margins"), labels


def svm_rbf(spark: SparkSession, root: str) -> DataFrame:
    """One-vs-rest RBF support vector classifier (random Fourier features)."""
    return _svm(model_table(spark, root))[0].drop("margins")


def vulnerability_classifiers(spark: SparkSession, root: str, table_path: str | None = None) -> DataFrame:
    """Held-out confusion counts, accuracy and micro precision of the kNN, tree
    and kernel classifiers, written as a table and returned."""
    mt = model_table(spark, root)
    knn_pred, _ = _knn(mt)
    tree, _ = _tree_scores(mt)
    svm, _ = _svm(mt)
    allp = (knn_pred.withColumn("model", F.lit("knn"))
            .unionByName(tree.select(KEY, "actual", "predicted").withColumn("model", F.lit("tree")))
            .unionByName(svm.select(KEY, "actual", "predicted").withColumn("model", F.lit("svm")))).persist()
    cm = metrics.confusion_matrix(allp, "actual", "predicted", group=["model"])
    acc = metrics.accuracy(allp, "actual", "predicted", group=["model"]).select("model", "accuracy", "precision_micro")
    table = cm.join(acc, "model").select("model", "actual", "predicted", "n", "accuracy", "precision_micro")
    path = table_path or new_work_path(spark, "climate_classifier_metrics")
    write_parquet(table, path)
    return spark.read.parquet(path)


def vulnerability_roc(spark: SparkSession, root: str) -> DataFrame:
    """One-vs-rest ROC curve and area per classifier and band on test plots."""
    mt = model_table(spark, root)
    _, knn_scores = _knn(mt)
    tree, labels = _tree_scores(mt)
    svm, svm_labels = _svm(mt)
    actual = mt.rows.where(F.col("part") == "test").select(KEY, F.col("band").alias("actual"))
    knn_long = knn_scores.withColumn("model", F.lit("knn"))
    tree_long = tree.select(KEY, F.inline(F.array(*[
        F.struct(F.lit(c).alias("class"), F.col(f"score_{c.lower()}").alias("score")) for c in labels
    ]))).withColumn("model", F.lit("tree"))
    svm_long = svm.select(KEY, F.inline(F.array(*[
        F.struct(F.lit(c).alias("class"), F.col("margins").getItem(i).alias("score")) for i, c in enumerate(svm_labels)
    ]))).withColumn("model", F.lit("svm"))
    scores = knn_long.unionByName(tree_long).unionByName(svm_long).join(actual, KEY)
    scores = scores.withColumn("positive", (F.col("actual") == F.col("class")).cast("int")).persist()
    curve = metrics.roc_curve(scores, "positive", "score", group=["model", "class"])
    auc = metrics.roc_auc(scores, "positive", "score", group=["model", "class"]).select("model", "class", "auc")
    return curve.join(auc, ["model", "class"]).select("model", "class", "threshold", "fpr", "tpr", "auc")
