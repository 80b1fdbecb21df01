"""Reference SQL (DuckDB dialect) stating what the music jobs return.

Each constant reads ``music_taste`` as a view.  Quantiles use
``quantile_cont`` (linear interpolation at (m - 1) * p), the definition the
jobs implement with distributed order statistics.
"""

from __future__ import annotations

GENRES = ["pop", "rock", "reggaeton", "hip_hop", "electronica", "clasica", "jazz", "metal"]

_STATS = [
    ("count", "count({g})::DOUBLE"), ("mean", "avg({g})"), ("std", "stddev_samp({g})"), ("min", "min({g})::DOUBLE"),
    ("q25", "quantile_cont({g}, 0.25)"), ("q50", "quantile_cont({g}, 0.5)"), ("q75", "quantile_cont({g}, 0.75)"),
    ("max", "max({g})::DOUBLE"),
]

MUSIC_TABLE_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{s}' AS statistic, '{g}' AS column_name, ({e.format(g=g)})::DOUBLE AS value FROM music_taste"
    for g in GENRES for s, e in _STATS
)

MEDIANS = "SELECT " + ", ".join(f"quantile_cont({g}, 0.5) AS {g}" for g in GENRES) + " FROM music_taste"

IMPUTE_MEDIAN_SQL = (
    "SELECT t.respondent_id, t.pais, " + ", ".join(f"coalesce(t.{g}, m.{g}) AS {g}" for g in GENRES)
    + f" FROM music_taste t CROSS JOIN ({MEDIANS}) m"
)

_QUARTILES = ("SELECT " + ", ".join(
    f"quantile_cont({g}, 0.25) AS {g}_q1, quantile_cont({g}, 0.75) AS {g}_q3" for g in GENRES
) + f" FROM ({IMPUTE_MEDIAN_SQL})")

IQR_FENCES_SQL = " UNION ALL ".join(
    f"SELECT '{g}' AS genre, {g}_q1 AS q1, {g}_q3 AS q3, {g}_q3 - {g}_q1 AS iqr, "
    f"{g}_q1 - 1.5 * ({g}_q3 - {g}_q1) AS lower, {g}_q3 + 1.5 * ({g}_q3 - {g}_q1) AS upper FROM ({_QUARTILES})"
    for g in GENRES
)

OUTLIER_FILTER_SQL = (
    f"SELECT i.* FROM ({IMPUTE_MEDIAN_SQL}) i CROSS JOIN ({_QUARTILES}) q WHERE "
    + " AND ".join(
        f"i.{g} BETWEEN q.{g}_q1 - 1.5 * (q.{g}_q3 - q.{g}_q1) AND q.{g}_q3 + 1.5 * (q.{g}_q3 - q.{g}_q1)"
        for g in GENRES
    )
)

OUTLIER_COUNT_SQL = f"""
SELECT (SELECT count(*) FROM music_taste)::BIGINT AS n_before,
       (SELECT count(*) FROM ({OUTLIER_FILTER_SQL}))::BIGINT AS n_after,
       ((SELECT count(*) FROM music_taste) - (SELECT count(*) FROM ({OUTLIER_FILTER_SQL})))::BIGINT AS removed
"""

_MOMENTS = ("SELECT " + ", ".join(f"avg({g}) AS {g}_m, stddev_pop({g}) AS {g}_s" for g in GENRES)
            + f" FROM ({OUTLIER_FILTER_SQL})")

STANDARDIZE_SQL = (
    "SELECT k.respondent_id, k.pais, "
    + ", ".join(f"(k.{g} - s.{g}_m) / (CASE WHEN s.{g}_s = 0 THEN 1 ELSE s.{g}_s END) AS {g}" for g in GENRES)
    + f" FROM ({OUTLIER_FILTER_SQL}) k CROSS JOIN ({_MOMENTS}) s"
)

RENUMBER_ROWS_SQL = f"""
SELECT (row_number() OVER (ORDER BY respondent_id) - 1)::BIGINT AS row_index, respondent_id, pais
FROM ({OUTLIER_FILTER_SQL})
"""

ONE_HOT_COUNTRY_SQL = """
WITH cats AS (SELECT DISTINCT pais AS cat FROM music_taste)
SELECT t.respondent_id, 'pais_' || coalesce(c.cat, 'null') AS "column",
       CASE WHEN t.pais IS NOT DISTINCT FROM c.cat THEN 1.0 ELSE 0.0 END AS value
FROM music_taste t CROSS JOIN cats c
"""

COUNTRY_CENTROIDS_SQL = " UNION ALL ".join(
    f"SELECT pais, '{g}' AS genre, count(*)::BIGINT AS n, avg({g}) AS centroid FROM ({STANDARDIZE_SQL}) "
    "WHERE pais IS NOT NULL GROUP BY pais"
    for g in GENRES
)

_GROUP_MEANS = ("SELECT pais, " + ", ".join(f"avg({g}) AS {g}_c" for g in GENRES)
                + f" FROM ({STANDARDIZE_SQL}) WHERE pais IS NOT NULL GROUP BY pais")

_PER_ROW_SQ = (
    "SELECT s.pais, " + " + ".join(f"(s.{g} - c.{g}_c) * (s.{g} - c.{g}_c)" for g in GENRES) + " AS sq "
    f"FROM ({STANDARDIZE_SQL}) s JOIN ({_GROUP_MEANS}) c ON s.pais = c.pais"
)

COUNTRY_INERTIA_SQL = f"""
WITH r AS ({_PER_ROW_SQ})
SELECT pais, count(*)::BIGINT AS n, sum(sq) AS inertia FROM r GROUP BY pais
UNION ALL
SELECT NULL, count(*)::BIGINT, sum(sq) FROM r
"""

_DIST = "sqrt(" + " + ".join(f"(a.{g} - b.{g}) * (a.{g} - b.{g})" for g in GENRES) + ")"

COUNTRY_SILHOUETTE_SQL = f"""
WITH s AS (SELECT row_number() OVER () AS rid, * FROM ({STANDARDIZE_SQL}) WHERE pais IS NOT NULL),
     sizes AS (SELECT pais, count(*) AS n_g FROM s GROUP BY pais),
     sums AS (SELECT a.rid, a.pais AS own, b.pais AS grp, sum({_DIST}) AS d
              FROM s a CROSS JOIN s b WHERE a.rid <> b.rid GROUP BY a.rid, a.pais, b.pais),
     per AS (SELECT sums.rid, sums.own,
                    max(CASE WHEN grp = own THEN d / (z.n_g - 1) END) AS a,
                    min(CASE WHEN grp <> own THEN d / z.n_g END) AS b
             FROM sums JOIN sizes z ON z.pais = sums.grp GROUP BY sums.rid, sums.own),
     scored AS (SELECT s.rid, CASE WHEN so.n_g = 1 OR greatest(coalesce(p.a, 0), p.b) = 0 THEN 0.0
                                   ELSE (p.b - coalesce(p.a, 0)) / greatest(coalesce(p.a, 0), p.b) END AS sil
                FROM s JOIN sizes so ON so.pais = s.pais LEFT JOIN per p ON p.rid = s.rid)
SELECT count(*)::BIGINT AS n,
       CASE WHEN (SELECT count(*) FROM sizes) < 2 THEN NULL ELSE avg(sil) END AS silhouette
FROM scored
"""
