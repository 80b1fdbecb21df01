"""Jobs without a SQL statement of their result, checked on the sf0.01 tables
against brute-force NumPy, exact counterparts or the bounds they promise."""

from __future__ import annotations

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from cuadro.plans import climate, migration, music
from cuadro.plans import music_sql


@pytest.fixture(scope="module")
def std_matrix(sf01):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW music_taste AS SELECT * FROM read_parquet('{sf01}/music_taste.parquet')")
    df = con.execute(music_sql.STANDARDIZE_SQL).df()
    return df.sort_values("respondent_id").reset_index(drop=True)


def test_pca_variance_and_scores_match_numpy(spark, sf01, std_matrix):
    x = std_matrix[music.GENRES].to_numpy()
    cov = np.cov(x, rowvar=False, bias=True)
    vals, vecs = np.linalg.eigh(cov)
    order = np.argsort(vals)[::-1]
    vals, vecs = vals[order], vecs[:, order]
    ratios = [r["ratio"] for r in music.pca_variance(spark, sf01).orderBy("component").collect()]
    assert ratios == pytest.approx(list(vals / vals.sum()), abs=1e-9)
    got = music.pca_project(spark, sf01).toPandas().sort_values("respondent_id")
    for j, col in enumerate(["pc1", "pc2"]):
        v = vecs[:, j] * np.sign(vecs[np.argmax(np.abs(vecs[:, j])), j])
        want = (x - x.mean(0)) @ v
        assert got[col].to_numpy() == pytest.approx(want, abs=1e-6)


def test_kmeans_is_a_fixed_point_with_cluster_zero_first(spark, sf01, std_matrix):
    got = music.kmeans(spark, sf01).toPandas().sort_values("respondent_id").reset_index(drop=True)
    x = std_matrix[music.GENRES].to_numpy()
    lab = got["cluster"].to_numpy()
    assert set(lab) == {0, 1} and lab[0] == 0
    means = np.array([x[lab == c].mean(0) for c in (0, 1)])
    d = ((x[:, None] - means[None]) ** 2).sum(-1)
    assert (d[np.arange(len(x)), lab] <= d.min(1) + 1e-9).all()


def test_sampled_silhouette_is_close_to_exact(spark, sf01):
    exact = music.country_silhouette(spark, sf01).first()["silhouette"]
    sampled = music.silhouette_sampled(spark, sf01, target_rows=1500).first()
    assert sampled["n_sampled"] < 3000
    assert abs(sampled["silhouette"] - exact) <= 0.02


def test_approx_fences_rank_error(spark, sf01):
    imputed = music.impute_median(spark, sf01).toPandas()
    approx = {r["genre"]: r for r in music.iqr_fences_approx(spark, sf01).collect()}
    for g in music.GENRES:
        v = np.sort(imputed[g].to_numpy())
        m = len(v)
        for p, key in ((0.25, "q1"), (0.75, "q3")):
            rank_lo = np.searchsorted(v, approx[g][key], "left")
            rank_hi = np.searchsorted(v, approx[g][key], "right")
            target = (m - 1) * p
            assert rank_lo - 0.001 * m - 1 <= target <= rank_hi + 0.001 * m + 1


def test_distinct_origins_estimate_within_ten_percent(spark, sf01):
    df = migration.records(spark, sf01).select("origen", "destino").toPandas()
    seen: dict = {}
    for origin, dest in zip(df["origen"], df["destino"]):
        group = seen.setdefault(dest, set())
        if origin is not None:
            group.add(origin)
    exact = {dest: len(v) for dest, v in seen.items()}
    got = migration.distinct_origins_approx(spark, sf01).collect()
    total = [r for r in got if r["all_destinations"]][0]["n_origins"]
    assert abs(total - df["origen"].nunique()) <= 0.1 * df["origen"].nunique()
    for r in got:
        if not r["all_destinations"]:
            want = exact[r["destino"]]
            assert abs(r["n_origins"] - want) <= max(0.1 * want, 0.5)


def test_linear_regression_matches_least_squares(spark, sf01):
    rows = climate.scale_by_train_std(spark, sf01).toPandas()
    target = climate.plots(spark, sf01).select("plot_id", "produccion_alimentos").distinct().toPandas()
    rows = rows.merge(target, on="plot_id")
    train, test = rows[rows.part == "train"], rows[rows.part == "test"]
    a = np.column_stack([np.ones(len(train)), train[climate.FEATURES].to_numpy()])
    coef, *_ = np.linalg.lstsq(a, train["produccion_alimentos"].to_numpy(float), rcond=None)
    want = dict(zip(test["plot_id"], np.column_stack([np.ones(len(test)), test[climate.FEATURES].to_numpy()]) @ coef))
    got = {r["plot_id"]: r["prediction"] for r in climate.linear_regression(spark, sf01).collect()}
    assert got.keys() == want.keys()
    assert all(abs(got[k] - want[k]) <= 1e-6 * max(1.0, abs(want[k])) for k in got)


def test_logistic_model_beats_majority_with_good_auc(spark, sf01):
    err = migration.logistic_test_error(spark, sf01).first()
    preds = migration.logistic_predictions(spark, sf01).toPandas()
    majority = max(preds["label"].mean(), 1 - preds["label"].mean())
    assert err["accuracy"] > majority and err["auc"] >= 0.7
    assert err["mae"] == pytest.approx(float((preds["label"] - preds["prediction"]).abs().mean()))


def test_classifiers_beat_the_majority_band(spark, sf01):
    split = climate.scale_by_train_std(spark, sf01)
    bands = climate.model_table(spark, sf01).rows.where("part = 'train'").groupBy("band").count().toPandas()
    majority_band = bands.sort_values("count").iloc[-1]["band"]
    for job in (climate.tree_classifier, climate.forest_classifier, climate.svm_rbf, climate.knn_classifier):
        out = job(spark, sf01).toPandas()
        acc = (out["actual"] == out["predicted"]).mean()
        assert acc > (out["actual"] == majority_band).mean(), job.__name__
    assert split.count() > 0


def test_regressors_beat_the_mean_and_the_tree_cap(spark, sf01):
    table = {r["model"]: r for r in climate.regression_comparison(spark, sf01).collect()}
    assert table["tree"]["r2"] > 0 and table["forest"]["r2"] > table["tree"]["r2"] - 0.02
    tree = climate.tree_regressor(spark, sf01).toPandas()
    assert tree["prediction"].nunique() <= 16


def test_landed_lines_are_all_scored_alike_for_alike_cases(spark, sf01):
    scored = migration.score_landed_lines(spark, sf01).persist()
    valid = migration.lines_ingest(spark, sf01).persist()
    assert scored.count() == valid.count()
    assert scored.where("probability BETWEEN 0 AND 1").count() == valid.count()
    inputs = ["`Razón`", *(f"`{c}`" for c in migration.CSV_COLUMNS[5:])]
    groups = scored.join(valid.drop("ID"), ["file_name", "line_no"]).groupBy(*inputs).agg(
        F.min("probability").alias("low"), F.max("probability").alias("high"))
    assert groups.where("high - low > 1e-12").isEmpty()


def test_model_tuning_matches_fits_of_each_fold(spark, sf01, tmp_path):
    table = {(r["model"], r["parameter"]): r for r in climate.model_tuning(spark, sf01, f"{tmp_path}/report").collect()}
    assert len(table) == 9 and sum(r["chosen"] for r in table.values()) == 1
    rows = climate.model_table(spark, sf01).rows.select(
        "part", *climate.FEATURES, F.col(climate.TARGET).alias("y"),
        (F.conv(F.substring(F.md5(F.concat(F.lit("42:"), F.col("plot_id").cast("string"))), 1, 8), 16, 10).cast("bigint") % 5)
        .alias("fold")).toPandas()
    train = rows[rows.part == "train"]
    x, y, fold = train[climate.FEATURES].to_numpy(), train["y"].to_numpy(float), train["fold"].to_numpy()
    for penalty in climate.RIDGE_PENALTIES:
        squares = 0.0
        for k in range(5):
            a, b = x[fold != k], y[fold != k]
            centred = a - a.mean(0)
            slopes = np.linalg.solve(centred.T @ centred / len(a) + penalty * np.eye(3), centred.T @ (b - b.mean()) / len(a))
            squares += ((y[fold == k] - b.mean() - (x[fold == k] - a.mean(0)) @ slopes) ** 2).sum()
        assert table["ridge", penalty]["cv_mse"] == pytest.approx(squares / len(y), rel=1e-9)
    assert all(r["cv_mse"] < y.var() for r in table.values())
    best = min(table.values(), key=lambda r: r["cv_mse"])
    report = spark.read.parquet(f"{tmp_path}/report").first()
    assert best["chosen"] and (report["model"], report["parameter"]) == (best["model"], best["parameter"])
    test = rows[rows.part == "test"]
    assert report["n_test"] == len(test) and 0 < report["test_mse"] < test["y"].var()


def test_matrix_deviation_needs_no_column_for_each_country(spark, tmp_path):
    rows = [(i, f"c{i % 900}", float(i % 7), float(i % 11), i % 5, 1000 * i) for i in range(3000)]
    spark.createDataFrame(rows, "plot_id bigint, pais string, temperatura_promedio double, cambio_lluvias double, "
                                "frecuencia_sequias int, produccion_alimentos bigint").write.parquet(f"{tmp_path}/crop_climate.parquet")
    table = climate.model_table(spark, str(tmp_path)).rows.where("part = 'train'").toPandas()
    names = sorted(table["pais"].unique())[1:]
    cells = np.c_[table["pais"].to_numpy()[:, None] == np.array(names), table[climate.FEATURES]].astype(float)
    got = climate.matrix_std(spark, str(tmp_path)).first()
    assert got["n_cells"] == cells.size and got["std"] == pytest.approx(cells.std())
    means = {r["feature"]: r["mean"] for r in climate.feature_means(spark, str(tmp_path)).collect()}
    assert means == pytest.approx(dict(zip([f"pais_{c}" for c in names] + climate.FEATURES, cells.mean(0))))


def test_model_rows_are_spread_over_all_cores(spark, sf01):
    rows = climate.model_table(spark, sf01).rows
    assert rows.select(F.spark_partition_id()).distinct().count() == spark.sparkContext.defaultParallelism
