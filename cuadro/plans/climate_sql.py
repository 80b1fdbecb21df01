"""Reference SQL (DuckDB dialect) stating what the climate jobs return.

Each constant reads ``crop_climate`` as a view.  The usable plots, the exact
split and the training-deviation scaling are written out once and shared.
"""

from __future__ import annotations

FEATURES = ["temperatura_promedio", "cambio_lluvias", "frecuencia_sequias"]
NUMERIC = [*FEATURES, "produccion_alimentos"]

_STATS = [
    ("count", "count({g})::DOUBLE"), ("mean", "avg({g})"), ("std", "stddev_samp({g})"), ("min", "min({g})::DOUBLE"),
    ("q25", "quantile_cont({g}, 0.25)"), ("q50", "quantile_cont({g}, 0.5)"), ("q75", "quantile_cont({g}, 0.75)"),
    ("max", "max({g})::DOUBLE"),
]

CLIMATE_TABLE_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{s}' AS statistic, '{g}' AS column_name, ({e.format(g=g)})::DOUBLE AS value FROM crop_climate"
    for g in NUMERIC for s, e in _STATS
)


def _band(x: str) -> str:
    return f"(CASE WHEN {x} <= 500000 THEN 'Bajo' WHEN {x} <= 790000 THEN 'Medio' ELSE 'Alto' END)"


USABLE = ("SELECT DISTINCT * FROM crop_climate WHERE " + " AND ".join(f"{c} IS NOT NULL" for c in NUMERIC))

SPLIT = f"""
SELECT *, CASE WHEN rn <= ceil(0.3 * n) THEN 'test' ELSE 'train' END AS part FROM (
  SELECT *, row_number() OVER (ORDER BY ('0x' || substr(md5('42:' || plot_id::VARCHAR), 1, 8))::BIGINT, plot_id) AS rn,
         count(*) OVER () AS n
  FROM ({USABLE}))
"""

_SDS = ("SELECT " + ", ".join(
    f"CASE WHEN coalesce(stddev_pop({c}), 0) = 0 THEN 1 ELSE stddev_pop({c}) END AS {c}_sd" for c in FEATURES
) + f" FROM ({SPLIT}) WHERE part = 'train'")

SCALED = (f"SELECT s.plot_id, s.pais, s.part, s.produccion_alimentos, {_band('s.produccion_alimentos')} AS band, "
          + ", ".join(f"s.{c} / d.{c}_sd AS {c}" for c in FEATURES)
          + f" FROM ({SPLIT}) s CROSS JOIN ({_SDS}) d")

SPLIT_70_30_SQL = f"SELECT plot_id, part FROM ({SPLIT})"

SCALE_BY_TRAIN_STD_SQL = f"SELECT plot_id, part, {', '.join(FEATURES)} FROM ({SCALED})"

ONE_HOT_DROP_FIRST_SQL = """
WITH rows AS (SELECT * FROM crop_climate WHERE pais IS NOT NULL),
     cats AS (SELECT DISTINCT pais AS cat FROM rows WHERE pais > (SELECT min(pais) FROM rows))
SELECT r.plot_id, c.cat AS category, CASE WHEN r.pais = c.cat THEN 1.0 ELSE 0.0 END AS value
FROM rows r CROSS JOIN cats c
"""

BINARIZE_LABELS_SQL = f"""
WITH rows AS (SELECT plot_id, {_band('produccion_alimentos')} AS band FROM crop_climate
              WHERE produccion_alimentos IS NOT NULL),
     classes AS (SELECT DISTINCT band AS class FROM rows)
SELECT r.plot_id, c.class, CASE WHEN r.band = c.class THEN 1 ELSE 0 END AS indicator
FROM rows r CROSS JOIN classes c
"""

RULE_REGRESSION_METRICS_SQL = """
WITH r AS (SELECT produccion_alimentos::DOUBLE AS y,
                  (1150000 - 25000 * frecuencia_sequias + 9000 * cambio_lluvias)::DOUBLE AS p
           FROM crop_climate
           WHERE produccion_alimentos IS NOT NULL AND frecuencia_sequias IS NOT NULL AND cambio_lluvias IS NOT NULL),
     m AS (SELECT avg(y) AS ybar FROM r)
SELECT count(*)::BIGINT AS n, avg(abs(y - p)) AS mae, avg((y - p) * (y - p)) AS mse,
       CASE WHEN sum((y - ybar) * (y - ybar)) > 0 THEN 1 - sum((y - p) * (y - p)) / sum((y - ybar) * (y - ybar))
            WHEN sum((y - p) * (y - p)) = 0 THEN 1.0 ELSE 0.0 END AS r2
FROM r CROSS JOIN m
"""

RULE_CONFUSION_SQL = f"""
WITH r AS (SELECT {_band('produccion_alimentos')} AS actual,
                  {_band('1150000 - 75000 * frecuencia_sequias')} AS predicted
           FROM crop_climate WHERE produccion_alimentos IS NOT NULL AND frecuencia_sequias IS NOT NULL),
     labs AS (SELECT actual AS v FROM r UNION SELECT predicted FROM r),
     acc AS (SELECT avg(CASE WHEN actual = predicted THEN 1.0 ELSE 0.0 END)::DOUBLE AS accuracy FROM r)
SELECT a.v AS actual, b.v AS predicted,
       (SELECT count(*) FROM r WHERE r.actual = a.v AND r.predicted = b.v)::BIGINT AS n, acc.accuracy
FROM labs a CROSS JOIN labs b CROSS JOIN acc
"""

_TRAIN = f"SELECT * FROM ({SCALED}) WHERE part = 'train' AND pais IS NOT NULL"

FEATURE_MEANS_SQL = f"""
WITH t AS ({_TRAIN}),
     cats AS (SELECT DISTINCT pais AS cat FROM t WHERE pais > (SELECT min(pais) FROM t))
SELECT 'pais_' || cat AS feature, (SELECT avg(CASE WHEN t.pais = cats.cat THEN 1.0 ELSE 0.0 END) FROM t) AS mean
FROM cats
UNION ALL
{" UNION ALL ".join(f"SELECT '{c}', avg({c}) FROM t" for c in FEATURES)}
"""

MATRIX_STD_SQL = f"""
WITH t AS ({_TRAIN}),
     cats AS (SELECT DISTINCT pais AS cat FROM t WHERE pais > (SELECT min(pais) FROM t)),
     cells AS (SELECT CASE WHEN t.pais = cats.cat THEN 1.0 ELSE 0.0 END AS v FROM t CROSS JOIN cats
               {" ".join(f"UNION ALL SELECT {c} FROM t" for c in FEATURES)})
SELECT count(*)::BIGINT AS n_cells, stddev_pop(v) AS std FROM cells
"""

_KNN = f"""
WITH s AS ({SCALED}),
     tr AS (SELECT * FROM s WHERE part = 'train'),
     te AS (SELECT * FROM s WHERE part = 'test'),
     pairs AS (SELECT te.plot_id AS qid, tr.plot_id AS rid, tr.band AS nb,
                      {" + ".join(f"(te.{c} - tr.{c}) * (te.{c} - tr.{c})" for c in FEATURES)} AS d2
               FROM te CROSS JOIN tr),
     ranked AS (SELECT *, row_number() OVER (PARTITION BY qid ORDER BY round(d2, 12), rid) AS k FROM pairs),
     top AS (SELECT * FROM ranked WHERE k <= 5),
     classes AS (SELECT DISTINCT band AS class FROM tr),
     votes AS (SELECT t.qid, c.class, count(top.nb) AS v
               FROM (SELECT DISTINCT qid FROM top) t CROSS JOIN classes c
               LEFT JOIN top ON top.qid = t.qid AND top.nb = c.class
               GROUP BY t.qid, c.class)
"""

KNN_CLASSIFIER_SQL = _KNN + f"""
SELECT v.qid AS plot_id, te.band AS actual,
       arg_min(v.class, (-v.v, v.class)) AS predicted
FROM votes v JOIN ({SCALED}) te ON te.plot_id = v.qid
GROUP BY v.qid, te.band
"""

KNN_CLASS_SCORES_SQL = _KNN + """
SELECT qid AS plot_id, class, v / 5.0 AS score FROM votes
"""

COUNTRY_VULNERABILITY_SQL = r"""
WITH plots AS (SELECT plot_id, any_value(regexp_replace(pais, '^\s+|\s+$', '', 'g')) AS spelling,
                      any_value(produccion_alimentos) AS output
               FROM crop_climate GROUP BY plot_id),
     keyed AS (SELECT *, nfc_normalize(lower(nfc_normalize(spelling))) AS key
               FROM plots WHERE spelling <> '' AND output IS NOT NULL),
     spelled AS (SELECT key, spelling, count(*) AS n, sum(output) AS total FROM keyed GROUP BY ALL)
SELECT first(spelling ORDER BY n DESC, spelling) AS country, sum(n)::BIGINT AS n_plots,
       sum(total) / sum(n) AS mean_output,
       CASE WHEN sum(total) / sum(n) <= 500000 THEN 'Bajo' WHEN sum(total) / sum(n) <= 790000 THEN 'Medio'
            ELSE 'Alto' END AS category
FROM spelled GROUP BY key
"""

_MEASUREMENTS = ["temperatura_promedio", "cambio_lluvias", "frecuencia_sequias", "produccion_alimentos"]

CORRELATIONS_SQL = " UNION ALL ".join(
    f"SELECT '{a}' AS column_a, '{b}' AS column_b, regr_count({a}, {b})::BIGINT AS n, corr({a}, {b}) AS correlation FROM crop_climate"
    for i, a in enumerate(_MEASUREMENTS) for b in _MEASUREMENTS[i + 1:])
