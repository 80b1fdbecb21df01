"""Music taste by country: cleaning, clustering and two-dimensional maps.

Every job reads the ``music_taste`` survey under ``root``.  The cleaning chain
(median filling, interquartile fences, standardization) is fitted with
distributed aggregates and applied as expressions; clustering jobs work on the
eight standardized genre scores, with the country kept only as a label.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml.feature import PCA, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cuadro.functions.hashing import seeded_unit_hash
from cuadro.operators import cluster, metrics, profile
from cuadro.operators.clean import CleanModel, fit_clean, fit_medians
from cuadro.operators.density import dbscan
from cuadro.operators.encode import one_hot_long, sorted_categories
from cuadro.operators.hierarchy import cut_rows, merges_table, ward_tree
from cuadro.operators.manifold import tsne
from cuadro.operators.ordering import row_index
from cuadro.operators.tables import Rounds
from cuadro.session import new_work_path
from cuadro.sources.tables import read_table, write_parquet

TABLE = "music_taste"
KEY = "respondent_id"
COUNTRY = "pais"

# The eight genre score columns of the survey, in table order.
GENRES = ["pop", "rock", "reggaeton", "hip_hop", "electronica", "clasica", "jazz", "metal"]

# Density-clustering settings (radius, minimum neighbours); the first is the default.
DBSCAN_SETTINGS = [(2.0, 4), (2.0, 5), (5.5, 4), (5.5, 5)]

KMEANS_K = 2
KMEANS_STARTS = 10
ELBOW_STARTS = 8
SAMPLED_SILHOUETTE_ROWS = 20_000
# Ward tree: leaves (micro-clusters) kept for the merges, and clusters shown.
WARD_LEAVES = 256
WARD_CLUSTERS = 30
TSNE_PERPLEXITIES = [6, 1, 3]


def survey(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, TABLE)


def fit_cleaning(spark: SparkSession, root: str, exact: bool = True) -> tuple[DataFrame, CleanModel]:
    df = survey(spark, root)
    return df, fit_clean(df, GENRES, keep=[KEY, COUNTRY], exact=exact)


def standardized(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned, standardized survey rows (respondent_id, pais, eight genres)."""
    df, model = fit_cleaning(spark, root)
    return model.transform(df, [KEY, COUNTRY])


# --- profiles and cleaning ---------------------------------------------------

def table_profile(spark: SparkSession, root: str) -> DataFrame:
    """count, mean, std, min, quartiles and max of every genre score as stored."""
    return profile.quartile_profile(survey(spark, root), GENRES)


def impute_median(spark: SparkSession, root: str) -> DataFrame:
    """Missing genre scores filled with each genre's exact median."""
    df = survey(spark, root)
    model = CleanModel(GENRES)
    model.medians = fit_medians(df, GENRES)
    return model.impute(df, [KEY, COUNTRY])


def iqr_fences(spark: SparkSession, root: str) -> DataFrame:
    """Exact quartiles and outlier fences of every filled genre score."""
    df = survey(spark, root)
    model = fit_clean(df, GENRES, keep=[KEY, COUNTRY], standardize=False)
    return model.fences_table(spark)


def iqr_fences_approx(spark: SparkSession, root: str) -> DataFrame:
    """Quartiles and fences from quantile sketches: one pass per statistic, for
    surveys too large for exact order statistics."""
    df = survey(spark, root)
    model = fit_clean(df, GENRES, keep=[KEY, COUNTRY], exact=False, standardize=False)
    return model.fences_table(spark)


def outlier_filter(spark: SparkSession, root: str) -> DataFrame:
    """Filled rows whose every genre score lies within its fences."""
    df = survey(spark, root)
    model = fit_clean(df, GENRES, keep=[KEY, COUNTRY], standardize=False)
    return model.filter_outliers(model.impute(df, [KEY, COUNTRY]))


def outlier_count(spark: SparkSession, root: str) -> DataFrame:
    """Rows before and after the fence filter, and how many it removed."""
    _, model = fit_cleaning(spark, root)
    return spark.createDataFrame([(model.n_before, model.n_after, model.n_before - model.n_after)],
                                 "n_before bigint, n_after bigint, removed bigint")


def one_hot_country(spark: SparkSession, root: str) -> DataFrame:
    """Long-form country indicators: every sorted country plus 'null' last."""
    df = survey(spark, root)
    cats = sorted_categories(df, COUNTRY, include_null=True)
    names = [f"{COUNTRY}_{'null' if c is None else c}" for c in cats]
    return one_hot_long(df, [KEY], COUNTRY, cats, names, name_col="column", value_col="value")


def standardize(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned genre scores centred and scaled to population deviation 1."""
    return standardized(spark, root)


def clean_features(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Clean end to end and store the feature table every clustering job reads.

    Writes Parquet at ``path`` (a new folder under the shared folder when None)
    and returns the stored table; the fitted medians, fences, means and
    deviations and the number of removed rows are kept beside it as
    ``<path>_model`` (one row per genre)."""
    df, model = fit_cleaning(spark, root)
    path = path or new_work_path(spark, "music_features")
    write_parquet(model.transform(df, [KEY, COUNTRY]), path)
    stats = [(c, model.medians[c], model.q1[c], model.q3[c], model.lower(c), model.upper(c),
              model.means[c], model.sds[c], model.n_before - model.n_after) for c in GENRES]
    write_parquet(spark.createDataFrame(stats, "genre string, median double, q1 double, q3 double, lower double, "
                                               "upper double, mean double, sd double, removed bigint"), f"{path}_model")
    return spark.read.parquet(path)


def renumber_rows(spark: SparkSession, root: str) -> DataFrame:
    """Gap-free index 0 ... n - 1 of the rows kept by the fence filter, by respondent."""
    kept = outlier_filter(spark, root).select(KEY, COUNTRY)
    return row_index(kept, [KEY], out="row_index").select("row_index", KEY, COUNTRY)


# --- country groups -----------------------------------------------------------

def country_centroids(spark: SparkSession, root: str) -> DataFrame:
    """Mean standardized taste vector of each country."""
    std = standardized(spark, root).where(F.col(COUNTRY).isNotNull())
    return cluster.group_centroids(std, COUNTRY, GENRES)


def country_inertia(spark: SparkSession, root: str) -> DataFrame:
    """Squared distances of rows to their country mean, per country and in total."""
    std = standardized(spark, root).where(F.col(COUNTRY).isNotNull())
    per = cluster.group_inertia(std, COUNTRY, GENRES).persist()
    total = per.agg(F.sum("n").cast("bigint").alias("n"), F.sum("inertia").alias("inertia"))
    return per.unionByName(total.select(F.lit(None).cast("string").alias(COUNTRY), "n", "inertia"))


def _points(std: DataFrame, group: str) -> DataFrame:
    return cluster.weighted_points(std, KEY, GENRES, extra=[group]).select(
        KEY, group, cluster.feature_array(GENRES).alias("features"), "w")


def country_silhouette(spark: SparkSession, root: str) -> DataFrame:
    """Exact Euclidean silhouette of the rows grouped by country."""
    std = standardized(spark, root)
    n, sil = cluster.silhouette(_points(std, COUNTRY), KEY, COUNTRY)
    return spark.createDataFrame([(n, sil)], "n bigint, silhouette double")


def silhouette_sampled(spark: SparkSession, root: str, target_rows: int = SAMPLED_SILHOUETTE_ROWS) -> DataFrame:
    """Silhouette averaged over a reproducible hash sample of about
    ``target_rows`` rows, each measured against every row."""
    std = standardized(spark, root)
    pts = _points(std, COUNTRY).persist()
    n = pts.where(F.col(COUNTRY).isNotNull()).agg(F.sum("w")).first()[0] or 0
    share = 1.0 if n <= target_rows else target_rows / n
    sample = pts.where(seeded_unit_hash(KEY) < share).select(KEY)
    n_s, sil = cluster.silhouette(pts, KEY, COUNTRY, left=sample)
    pts.unpersist()
    return spark.createDataFrame([(n_s, sil)], "n_sampled bigint, silhouette double")


# --- principal components -------------------------------------------------------

def _pca(std: DataFrame, k: int):
    vec = VectorAssembler(inputCols=GENRES, outputCol="_v").transform(std.select(*GENRES)).select("_v")
    return PCA(k=k, inputCol="_v").fit(vec)


def pca_variance(spark: SparkSession, root: str) -> DataFrame:
    """Share of variance per principal component, running total and 90% flag."""
    model = _pca(standardized(spark, root), len(GENRES))
    ratios = [float(x) for x in model.explainedVariance.toArray()]
    total = sum(ratios)
    rows, cum = [], 0.0
    for i, r in enumerate(ratios, start=1):
        share = r / total if total else 0.0
        cum += share
        rows.append((i, share, cum, cum >= 0.9 - 1e-12))
    return spark.createDataFrame(rows, "component int, ratio double, cumulative double, reaches_90 boolean")


def pca_project(spark: SparkSession, root: str) -> DataFrame:
    """Scores of every cleaned row on the first two principal components, each
    signed so its largest loading is positive."""
    std = standardized(spark, root).persist()
    loadings = _pca(std, 2).pc.toArray()
    means = std.agg(*[F.avg(c).alias(c) for c in GENRES]).first()
    comps = []
    for j in range(loadings.shape[1]):
        v = loadings[:, j]
        if v[int(np.argmax(np.abs(v)))] < 0:
            v = -v
        comps.append(v)
    score = [sum(((F.col(c) - F.lit(float(means[c]))) * F.lit(float(v[i])) for i, c in enumerate(GENRES)), F.lit(0.0))
             for v in comps]
    return std.select(KEY, COUNTRY, score[0].alias("pc1"), score[1].alias("pc2"))


# --- k-means --------------------------------------------------------------------

def _kmeans_labels(spark: SparkSession, root: str, k: int = KMEANS_K) -> tuple[DataFrame, np.ndarray, float]:
    std = standardized(spark, root).persist()
    centers, inertia = cluster.kmeans(std, GENRES, k, n_init=KMEANS_STARTS)
    return cluster.label_rows(std, GENRES, centers, KEY), centers, inertia


def kmeans(spark: SparkSession, root: str) -> DataFrame:
    """Two taste clusters; cluster 0 holds the smallest respondent_id."""
    labelled, _, _ = _kmeans_labels(spark, root)
    return labelled.select(KEY, COUNTRY, "cluster")


def kmeans_centroids(spark: SparkSession, root: str) -> DataFrame:
    """Members, centroid per genre and inertia of each k-means cluster."""
    labelled, _, _ = _kmeans_labels(spark, root)
    cents = cluster.group_centroids(labelled, "cluster", GENRES)
    inert = cluster.group_inertia(labelled, "cluster", GENRES).select("cluster", "inertia")
    return cents.join(inert, "cluster").select("cluster", "genre", "n", "centroid", "inertia")


def kmeans_cluster_profile(spark: SparkSession, root: str) -> DataFrame:
    """Members per country in each cluster and their share of the cluster."""
    labelled, _, _ = _kmeans_labels(spark, root)
    counts = labelled.groupBy("cluster", COUNTRY).agg(F.count(F.lit(1)).alias("n"))
    sizes = counts.groupBy("cluster").agg(F.sum("n").alias("_size"))
    return counts.join(sizes, "cluster").select("cluster", COUNTRY, F.col("n").cast("bigint"),
                                                 (F.col("n") / F.col("_size")).alias("share"))


def elbow_curve(spark: SparkSession, root: str, k_max: int = 7) -> DataFrame:
    """Lowest k-means inertia over 8 starts for k = 1 ... k_max."""
    std = standardized(spark, root).persist()
    k_values = range(1, k_max + 1)
    rows = [(k, inertia) for k, (_, inertia) in zip(k_values, cluster.kmeans_each(std, GENRES, k_values, n_init=ELBOW_STARTS))]
    std.unpersist()
    return spark.createDataFrame(rows, "k int, inertia double")


def kmeans_k_search(spark: SparkSession, root: str, k_values=range(2, 8), labels_path: str | None = None) -> DataFrame:
    """Inertia and exact silhouette per k; the highest silhouette (smallest k on
    ties) is chosen and its labels are written as Parquet."""
    store, inertias = Rounds(spark, "music_k_labels"), []
    std = labelled = Rounds(spark, "music_standardized").save(standardized(spark, root))
    for k, (centers, inertia) in zip(k_values, cluster.kmeans_each(std, GENRES, k_values, n_init=KMEANS_STARTS)):
        labelled = store.save(cluster.label_rows(labelled, GENRES, centers, KEY, out=f"k{k}"))
        inertias.append(inertia)
    names = [f"k{k}" for k in k_values]
    points = cluster.weighted_points(labelled, KEY, GENRES, extra=names).select(
        KEY, *names, cluster.feature_array(GENRES).alias("features"), "w")
    scores = [score for _, score in cluster.silhouettes(points, KEY, names)]
    known = [(-score, k) for k, score in zip(k_values, scores) if score is not None]
    chosen = min(known)[1] if known else None
    if chosen is not None:
        write_parquet(labelled.select(KEY, COUNTRY, F.col(f"k{chosen}").alias("cluster")),
                      labels_path or new_work_path(spark, "music_kmeans_labels"))
    return spark.createDataFrame([(k, i, s, k == chosen) for k, i, s in zip(k_values, inertias, scores)],
                                 "k int, inertia double, silhouette double, chosen boolean")


# --- density clusters -------------------------------------------------------------

def _dbscan_labels(spark: SparkSession, root: str, settings) -> tuple[DataFrame, DataFrame]:
    std = standardized(spark, root).persist()
    pts = cluster.weighted_points(std, KEY, GENRES).select(KEY, cluster.feature_array(GENRES).alias("features"), "w")
    labels = dbscan(pts, KEY, settings)
    return std, labels


def dbscan_default(spark: SparkSession, root: str) -> DataFrame:
    """Density clusters with radius 2 and 4 minimum neighbours; noise is -1."""
    std, labels = _dbscan_labels(spark, root, DBSCAN_SETTINGS[:1])
    return std.select(KEY, COUNTRY).join(labels.select(KEY, "cluster"), KEY)


def dbscan_sweep(spark: SparkSession, root: str) -> DataFrame:
    """Density clusters for the four (radius, minimum neighbours) settings."""
    std, labels = _dbscan_labels(spark, root, DBSCAN_SETTINGS)
    return std.select(KEY).join(labels, KEY).select("eps", "min_samples", KEY, "cluster")


def dbscan_noise(spark: SparkSession, root: str) -> DataFrame:
    """Noise rows of the default density clustering per country."""
    rows = dbscan_default(spark, root)
    per = rows.groupBy(COUNTRY).agg(F.count_if(F.col("cluster") == -1).alias("n_noise"),
                                    F.count(F.lit(1)).alias("n_rows"))
    return per.where(F.col("n_noise") > 0).select(COUNTRY, F.col("n_noise").cast("bigint"), F.col("n_rows").cast("bigint"))


# --- Ward hierarchy ---------------------------------------------------------------

def ward_linkage(spark: SparkSession, root: str) -> DataFrame:
    """Ward merge tree of the standardized survey over at most 256 weighted
    micro-clusters: (step, left_id, right_id, height, size), leaves numbered
    0 ... m - 1 and merged clusters m + step."""
    tree, _ = ward_tree(standardized(spark, root), KEY, GENRES, max_leaves=WARD_LEAVES)
    return merges_table(spark, tree)


def ward_clusters(spark: SparkSession, root: str, n_clusters: int = WARD_CLUSTERS) -> DataFrame:
    """Every cleaned row with its cluster when the Ward tree is cut to the last
    ``n_clusters`` clusters (numbered by their smallest leaf)."""
    std = standardized(spark, root).persist()
    tree, leaves = ward_tree(std, KEY, GENRES, max_leaves=WARD_LEAVES)
    labelled = cut_rows(leaves, tree, n_clusters).select(KEY, "cluster").distinct()
    return std.select(KEY, COUNTRY).join(labelled, KEY)


# --- comparison of the methods ------------------------------------------------------

def cluster_comparison(spark: SparkSession, root: str, scored_rows: int = SAMPLED_SILHOUETTE_ROWS) -> DataFrame:
    """k-means, density and Ward clusters of the cleaned survey side by side: how
    many clusters and noise rows, how tight and how separate they are, and how far
    they agree with k-means.  The best one has the highest silhouette.

    Silhouettes are averaged over a reproducible sample of about ``scored_rows``
    rows, each measured against all rows; noise rows are left out."""
    std = Rounds(spark, "music_standardized").save(standardized(spark, root))
    centers, _ = cluster.kmeans(std, GENRES, KMEANS_K, n_init=KMEANS_STARTS)
    points = cluster.weighted_points(std, KEY, GENRES).select(KEY, cluster.feature_array(GENRES).alias("features"), "w")
    density = dbscan(points, KEY, DBSCAN_SETTINGS[:1]).select(KEY, F.col("cluster").alias("dbscan"))
    tree, leaves = ward_tree(std, KEY, GENRES, max_leaves=WARD_LEAVES)
    ward = cut_rows(leaves, tree, KMEANS_K, out="ward").select(KEY, "ward").distinct()
    rows = Rounds(spark, "music_methods").save(
        cluster.label_rows(std, GENRES, centers, KEY, out="kmeans").join(density, KEY).join(ward, KEY))
    methods = ["dbscan", "kmeans", "ward"]
    members = rows.select("*", *[F.when(F.col(m) >= 0, F.col(m)).alias(f"in_{m}") for m in methods])
    points = cluster.weighted_points(members, KEY, GENRES, extra=[f"in_{m}" for m in methods]).withColumn(
        "features", cluster.feature_array(GENRES))
    sample = points.where(seeded_unit_hash(KEY) < min(1.0, scored_rows / max(1, rows.count())))
    scores = dict(zip(methods, cluster.silhouettes(points, KEY, [f"in_{m}" for m in methods], left=sample)))
    best = min(((-s, m) for m, (_, s) in scores.items() if s is not None), default=(None, None))[1]
    table = []
    for m in methods:
        clusters, noise = rows.agg(F.countDistinct(F.when(F.col(m) >= 0, F.col(m))), F.count_if(F.col(m) < 0)).first()
        inertia = cluster.cluster_inertia(rows.where(F.col(m) >= 0), GENRES, label=m)
        table.append((m, clusters, noise, inertia, scores[m][1], metrics.adjusted_rand(rows, "kmeans", m), m == best))
    return spark.createDataFrame(table, "method string, n_clusters bigint, n_noise bigint, inertia double, "
                                        "silhouette double, agreement double, best boolean")


# --- t-SNE maps ----------------------------------------------------------------------

def tsne_map(spark: SparkSession, root: str) -> DataFrame:
    """A two-dimensional t-SNE layout of all cleaned rows for each of the
    perplexities 6, 1 and 3, with each respondent's country."""
    std = Rounds(spark, "music_standardized").save(standardized(spark, root))
    points = std.select(KEY, cluster.feature_array(GENRES).alias("features")).distinct()
    layout = tsne(points, KEY, TSNE_PERPLEXITIES)
    return std.select(KEY, COUNTRY).join(layout, KEY).select(F.col("perplexity").cast("int"), KEY, COUNTRY, "x", "y")
