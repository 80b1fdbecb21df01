"""Survey, vulnerability and migration reports on the sf0.01 tables against NumPy
and pandas."""

from __future__ import annotations

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from cuadro.plans import climate, migration, music, music_sql
from tests.test_operators import _brute_dbscan


@pytest.fixture(scope="module")
def std(sf01):
    """The cleaned survey, one row for each respondent, and how often it is repeated."""
    con = duckdb.connect()
    con.execute(f"CREATE VIEW music_taste AS SELECT * FROM read_parquet('{sf01}/music_taste.parquet')")
    df = con.execute(music_sql.STANDARDIZE_SQL).df()
    df["w"] = df.groupby("respondent_id")["pop"].transform("size")
    return df.drop_duplicates("respondent_id").sort_values("respondent_id").reset_index(drop=True)


def inertia(x, w, labels):
    total = 0.0
    for k in np.unique(labels):
        part, weight = x[labels == k], w[labels == k, None]
        total += (((part - (part * weight).sum(0) / weight.sum()) ** 2) * weight).sum()
    return total


def test_kmeans_reports_agree_with_its_labels(spark, sf01, std):
    labels = music.kmeans(spark, sf01).toPandas()
    joined = labels.drop_duplicates("respondent_id").merge(std.drop(columns="pais"), on="respondent_id")
    x, w, own = joined[music.GENRES].to_numpy(), joined["w"].to_numpy(), joined["cluster"].to_numpy()
    got = {(r["cluster"], r["genre"]): r for r in music.kmeans_centroids(spark, sf01).collect()}
    for k in (0, 1):
        mean = np.average(x[own == k], axis=0, weights=w[own == k])
        for j, genre in enumerate(music.GENRES):
            assert got[k, genre]["centroid"] == pytest.approx(mean[j], abs=1e-9) and got[k, genre]["n"] == w[own == k].sum()
        assert got[k, "pop"]["inertia"] == pytest.approx(inertia(x[own == k], w[own == k], own[own == k]))
    counts = labels.groupby(["cluster", "pais"], dropna=False).size()
    profile = music.kmeans_cluster_profile(spark, sf01).toPandas()
    assert sorted(profile["n"]) == sorted(counts)
    assert profile.groupby("cluster")["share"].sum().tolist() == pytest.approx([1, 1])


def test_inertia_falls_with_k_and_the_best_silhouette_is_chosen(spark, sf01, std, tmp_path):
    elbow = [r["inertia"] for r in music.elbow_curve(spark, sf01).orderBy("k").collect()]
    x, w = std[music.GENRES].to_numpy(), std["w"].to_numpy()
    assert elbow[0] == pytest.approx(inertia(x, w, np.zeros(len(x)))) and elbow == sorted(elbow, reverse=True)
    search = music.kmeans_k_search(spark, sf01, labels_path=f"{tmp_path}/labels").toPandas()
    chosen = search[search["chosen"]].iloc[0]
    assert chosen["silhouette"] == search["silhouette"].max()
    labels = spark.read.parquet(f"{tmp_path}/labels").toPandas()
    assert labels["cluster"].nunique() == chosen["k"] and len(labels) == w.sum()


def test_density_clusters_of_all_settings(spark, sf01, std):
    got = music.dbscan_sweep(spark, sf01).toPandas()
    x, w = std[music.GENRES].to_numpy(), std["w"].to_numpy()
    for eps, least in music.DBSCAN_SETTINGS:
        mine = got[(got["eps"] == eps) & (got["min_samples"] == least)]
        assert len(mine) == w.sum()
        mine = mine.drop_duplicates("respondent_id").sort_values("respondent_id")
        assert mine["cluster"].tolist() == _brute_dbscan(x, w, eps, least)
    default = music.dbscan_default(spark, sf01).toPandas()
    noise = default[default["cluster"] == -1].groupby("pais", dropna=False).size()
    assert sorted(r["n_noise"] for r in music.dbscan_noise(spark, sf01).collect()) == sorted(noise)


def test_ward_tree_accounts_for_all_variance(spark, sf01, std):
    merges = music.ward_linkage(spark, sf01).orderBy("step").toPandas()
    w = std["w"].to_numpy()
    assert len(merges) == music.WARD_LEAVES - 1 and merges["size"].iloc[-1] == w.sum()
    assert (np.diff(merges["height"]) >= -1e-9).all()
    clusters = music.ward_clusters(spark, sf01).toPandas()
    assert clusters["cluster"].nunique() == music.WARD_CLUSTERS and len(clusters) == w.sum()


def test_cluster_comparison(spark, sf01, std):
    table = {r["method"]: r for r in music.cluster_comparison(spark, sf01).collect()}
    assert set(table) == {"kmeans", "dbscan", "ward"} and table["kmeans"]["agreement"] == 1.0
    assert table["ward"]["n_clusters"] == 2 and table["ward"]["inertia"] <= 1.1 * table["kmeans"]["inertia"]
    labels = music.kmeans(spark, sf01).toPandas().drop_duplicates("respondent_id").sort_values("respondent_id")
    x, w = std[music.GENRES].to_numpy(), std["w"].to_numpy()
    assert table["kmeans"]["inertia"] == pytest.approx(inertia(x, w, labels["cluster"].to_numpy()))
    scored = [r for r in table.values() if r["silhouette"] is not None]
    assert [r["method"] for r in scored if r["best"]] == [max(scored, key=lambda r: r["silhouette"])["method"]]


def test_map_keeps_neighbours(spark, sf01, std):
    maps = music.tsne_map(spark, sf01).toPandas()
    assert len(maps) == 3 * std["w"].sum() and np.isfinite(maps[["x", "y"]].to_numpy()).all()
    pca = music.pca_project(spark, sf01).toPandas().drop_duplicates("respondent_id").sort_values("respondent_id")
    x, rows = std[music.GENRES].to_numpy(), np.arange(0, len(std), 5)
    far = np.sqrt(((x[rows, None] - x[None]) ** 2).sum(-1))
    far[np.arange(len(rows)), rows] = np.inf

    def spread(y):
        d = ((y[rows, None] - y[None]) ** 2).sum(-1)
        d[np.arange(len(rows)), rows] = np.inf
        return d, np.take_along_axis(far, np.argsort(d, axis=1)[:, :10], axis=1).mean()

    _, plain = spread(pca[["pc1", "pc2"]].to_numpy())
    for perplexity, part in maps.groupby("perplexity"):
        d, near = spread(part.drop_duplicates("respondent_id").sort_values("respondent_id")[["x", "y"]].to_numpy())
        to_nearest = np.take_along_axis(d, far.argmin(1)[:, None], axis=1)
        assert ((d <= to_nearest).sum(1) - 1 < 10).mean() >= 0.75
        assert perplexity == 1 or near < plain


def test_vulnerability_reports_agree_with_the_classifiers(spark, sf01):
    table = climate.vulnerability_classifiers(spark, sf01).toPandas()
    tree = climate.tree_classifier(spark, sf01).toPandas()
    mine = table[table["model"] == "tree"]
    assert mine["accuracy"].iloc[0] == pytest.approx((tree["actual"] == tree["predicted"]).mean())
    cells = tree.groupby(["actual", "predicted"]).size()
    assert all(r.n == cells.get((r.actual, r.predicted), 0) for r in mine.itertuples())
    curves = climate.vulnerability_roc(spark, sf01).toPandas()
    assert set(curves["model"]) == {"knn", "tree", "svm"}
    scores, positive = tree["score_alto"].to_numpy(), (tree["actual"] == "Alto").to_numpy()
    above = (scores[positive][:, None] > scores[~positive]).mean() + (scores[positive][:, None] == scores[~positive]).mean() / 2
    own = curves[(curves["model"] == "tree") & (curves["class"] == "Alto")]
    assert own["auc"].iloc[0] == pytest.approx(above)


def test_feature_vectors_of_complete_records(spark, sf01, tmp_path):
    whole = migration.records(spark, sf01).na.drop().where(~F.isnan("tasa_desempleo_destino"))
    whole.write.parquet(f"{tmp_path}/migration_records.parquet")
    df = whole.toPandas()
    ranked = df.groupby("razon").size().reset_index(name="n").sort_values(["n", "razon"], ascending=[False, True])["razon"].tolist()
    got = migration.feature_vectors(spark, str(tmp_path)).collect()
    want = sorted((r["id"], *(float(r["razon"] == c) for c in ranked[:-1]), *(float(r[c]) for c in migration.SOCIO_ECONOMIC))
                  for _, r in df.iterrows())
    assert sorted((r["id"], *r["features"]) for r in got) == want


def test_feature_vectors_name_the_gaps_of_a_record(spark, tmp_path):
    numbers = ", ".join(f"{c} double" for c in migration.SOCIO_ECONOMIC)
    whole = [float(k) for k in range(8)]
    rows = [("a", "work", *whole), ("b", "work", *whole), ("c", "war", *whole), ("d", None, None, *whole[1:]),
            ("e", "study", *whole[:7], float("nan"))]
    spark.createDataFrame(rows, f"id string, razon string, {numbers}").write.parquet(f"{tmp_path}/migration_records.parquet")
    got = {r["id"]: (r["features"], r["missing"]) for r in migration.feature_vectors(spark, str(tmp_path)).collect()}
    assert got == {"a": ([1.0, 0.0, *whole], []), "b": ([1.0, 0.0, *whole], []), "c": ([0.0, 0.0, *whole], []),
                   "d": (None, ["razon", migration.SOCIO_ECONOMIC[0]]), "e": (None, [migration.SOCIO_ECONOMIC[7]])}
    with pytest.raises(ValueError):
        migration.feature_vectors(spark, str(tmp_path), strict=True)


def test_describe_matches_pandas(spark, sf01):
    df = migration.records(spark, sf01).toPandas()
    got = {(r["statistic"], r["column_name"]): r["value"] for r in migration.describe(spark, sf01).collect()}
    for column in ("anio", "pib_origen", "tasa_desempleo_origen"):
        for statistic, want in (("count", df[column].count()), ("mean", df[column].mean()), ("min", df[column].min()), ("max", df[column].max())):
            assert float(got[statistic, column]) == pytest.approx(float(want))
