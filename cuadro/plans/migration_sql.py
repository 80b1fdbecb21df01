"""Reference SQL (DuckDB dialect) stating what the migration jobs return.

Each constant reads the tables ``migration_records`` / ``migration_csv_lines``
as views and computes one job's result independently of Spark; the tests run
both and compare.
"""

from __future__ import annotations

RECORD_COLUMNS = [
    ("id", "string"), ("origen", "string"), ("destino", "string"), ("anio", "bigint"), ("razon", "string"),
    ("pib_origen", "bigint"), ("pib_destino", "bigint"), ("tasa_desempleo_origen", "double"),
    ("tasa_desempleo_destino", "double"), ("nivel_educativo_origen", "double"), ("nivel_educativo_destino", "double"),
    ("poblacion_origen", "bigint"), ("poblacion_destino", "bigint"), ("label", "int"), ("reported_at", "timestamp"),
]

REGION_CASE = ("CASE WHEN origen = 'Siria' THEN 'Medio Oriente' WHEN origen = 'India' THEN 'Asia' "
               "ELSE 'América Latina' END")

SHAPE_SQL = "SELECT count(*)::BIGINT AS n_rows, 15::INTEGER AS n_columns FROM migration_records"

NULL_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL"
    + (f" OR isnan({c})" if t == "double" else "") + ")::BIGINT AS nulls FROM migration_records"
    for c, t in RECORD_COLUMNS
)

COLUMN_INFO_SQL = " UNION ALL ".join(
    f"SELECT {i + 1}::INTEGER AS position, '{c}' AS column_name, '{t}' AS type, count({c})::BIGINT AS non_null "
    "FROM migration_records"
    for i, (c, t) in enumerate(RECORD_COLUMNS)
)

MISSING_ORIGIN_SQL = "SELECT * FROM migration_records WHERE origen IS NULL"

ORIGINS_GDP_OVER_4000_SQL = "SELECT origen FROM migration_records WHERE pib_origen > 4000"

DESTINATIONS_GDP_OVER_40000_SQL = "SELECT destino FROM migration_records WHERE pib_origen > 40000"

ORIGIN_REGIONS_SQL = f'SELECT *, {REGION_CASE} AS "Region" FROM migration_records'

REASONS_BY_REGION_SQL = f"""
SELECT {REGION_CASE} AS "Region", razon, count(*)::BIGINT AS count
FROM migration_records GROUP BY 1, 2
"""

DISTINCT_REASONS_SQL = """
SELECT razon, (count(*) OVER ())::BIGINT AS n_distinct
FROM (SELECT DISTINCT razon FROM migration_records)
"""

DUPLICATE_IDS_SQL = """
WITH versions AS (SELECT *, count(*) AS n FROM migration_records GROUP BY ALL)
SELECT id, sum(n)::BIGINT AS n_rows, count(*)::BIGINT AS n_versions,
       min(reported_at) AS first_reported, max(reported_at) AS last_reported
FROM versions GROUP BY id HAVING sum(n) >= 2
"""

_OTHER_ORDER = ", ".join(f"{c} ASC NULLS FIRST" for c, _ in RECORD_COLUMNS if c not in ("id", "reported_at"))

LATEST_PER_ID_SQL = f"""
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY reported_at DESC, {_OTHER_ORDER}) AS rn
  FROM migration_records)
WHERE rn = 1
"""

FIRST_TEN_RECORDS_SQL = f"""
SELECT * FROM (
  SELECT *, (row_number() OVER (ORDER BY id ASC NULLS FIRST, reported_at ASC NULLS FIRST, {_OTHER_ORDER}))::INTEGER AS rank
  FROM migration_records)
WHERE rank <= 10
"""

SPLIT_80_20_SQL = """
SELECT id, CASE WHEN ('0x' || substr(md5('42:' || id), 1, 8))::BIGINT / 4294967296.0 < 0.2
                THEN 'test' ELSE 'train' END AS part
FROM migration_records
"""

REASON_INDEX_SQL = """
SELECT razon, (row_number() OVER (ORDER BY count(*) DESC, razon) - 1)::DOUBLE AS reason_index,
       count(*)::BIGINT AS frequency
FROM migration_records WHERE razon IS NOT NULL GROUP BY razon
"""

REASON_ONE_HOT_SQL = f"""
WITH idx AS ({REASON_INDEX_SQL}),
     width AS (SELECT count(*) - 1 AS w FROM idx),
     pos AS (SELECT range AS position FROM range((SELECT w FROM width)))
SELECT r.id, r.razon, pos.position::INTEGER AS position,
       CASE WHEN idx.reason_index = pos.position THEN 1.0 ELSE 0.0 END AS value
FROM migration_records r JOIN idx ON r.razon = idx.razon CROSS JOIN pos
"""

_RULE_ROWS = """
SELECT label AS actual, CASE WHEN tasa_desempleo_origen > 15 THEN 1 ELSE 0 END AS predicted,
       tasa_desempleo_origen AS score
FROM migration_records
WHERE tasa_desempleo_origen IS NOT NULL AND NOT isnan(tasa_desempleo_origen)
"""

RULE_CONFUSION_SQL = f"""
WITH k AS ({_RULE_ROWS}),
     labs AS (SELECT actual AS v FROM k UNION SELECT predicted FROM k)
SELECT a.v::INTEGER AS actual, b.v::INTEGER AS predicted,
       (SELECT count(*) FROM k WHERE k.actual = a.v AND k.predicted = b.v)::BIGINT AS n
FROM labs a CROSS JOIN labs b
"""

RULE_ACCURACY_SQL = f"""
WITH k AS ({_RULE_ROWS})
SELECT count(*)::BIGINT AS n,
       avg(CASE WHEN actual = predicted THEN 1.0 ELSE 0.0 END)::DOUBLE AS accuracy,
       avg(CASE WHEN actual = predicted THEN 1.0 ELSE 0.0 END)::DOUBLE AS precision_micro
FROM k
"""

UNEMPLOYMENT_ROC_SQL = f"""
WITH k AS ({_RULE_ROWS}),
     c AS (SELECT score, count(*) FILTER (WHERE actual = 1) AS pos, count(*) FILTER (WHERE actual <> 1) AS neg
           FROM k GROUP BY score),
     t AS (SELECT sum(pos) AS p, sum(neg) AS n FROM c)
SELECT score::DOUBLE AS threshold,
       (sum(neg) OVER (ORDER BY score DESC) / t.n)::DOUBLE AS fpr,
       (sum(pos) OVER (ORDER BY score DESC) / t.p)::DOUBLE AS tpr
FROM c CROSS JOIN t
UNION ALL SELECT NULL::DOUBLE, 0.0::DOUBLE, 0.0::DOUBLE
"""

UNEMPLOYMENT_AUC_SQL = f"""
WITH roc AS ({UNEMPLOYMENT_ROC_SQL}),
     ordered AS (SELECT fpr, tpr,
                        lag(fpr) OVER (ORDER BY threshold DESC NULLS FIRST) AS f0,
                        lag(tpr) OVER (ORDER BY threshold DESC NULLS FIRST) AS t0 FROM roc),
     k AS ({_RULE_ROWS})
SELECT (SELECT sum((fpr - f0) * (tpr + t0) / 2) FROM ordered WHERE f0 IS NOT NULL)::DOUBLE AS auc,
       (SELECT count(*) FROM k WHERE actual = 1)::BIGINT AS n_pos,
       (SELECT count(*) FROM k WHERE actual <> 1)::BIGINT AS n_neg
"""

_STRIPPED = ("CASE WHEN ends_with(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END")

LINES_WITHOUT_HEADERS_SQL = f"""
WITH h AS (SELECT {_STRIPPED} AS header FROM migration_csv_lines WHERE line_no = 1 ORDER BY file_name LIMIT 1)
SELECT file_name, line_no, line FROM migration_csv_lines CROSS JOIN h WHERE {_STRIPPED} <> h.header
"""

HEADER_TEXT = ("ID,Origen,Destino,Año,Razón,PIB_Origen,PIB_Destino,Tasa_Desempleo_Origen,Tasa_Desempleo_Destino,"
               "Nivel_Educativo_Origen,Nivel_Educativo_Destino,Población_Origen,Población_Destino")


def _int_ok(x: str) -> str:
    return f"(regexp_full_match({x}, '\\s*[+-]?[0-9]+\\s*') AND TRY_CAST(trim({x}) AS BIGINT) IS NOT NULL)"


def _dec_ok(x: str) -> str:
    return (f"(regexp_full_match({x}, '\\s*[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?\\s*') "
            f"AND isfinite(TRY_CAST(trim({x}) AS DOUBLE)))")


_VALID = " AND ".join(
    ["len(f) = 13"]
    + [_int_ok(f"f[{i}]") for i in (4, 6, 7, 12, 13)]
    + [_dec_ok(f"f[{i}]") for i in (8, 9, 10, 11)]
)

_KINDS = f"""
SELECT file_name, line_no, received_at, t, f,
       CASE WHEN t = '{HEADER_TEXT}' THEN 'header' WHEN {_VALID} THEN 'valid' ELSE 'bad' END AS kind
FROM (SELECT *, string_split(t, ',') AS f FROM (SELECT *, {_STRIPPED} AS t FROM migration_csv_lines))
"""

LINE_QUALITY_BY_FILE_SQL = f"""
SELECT file_name, count(*)::BIGINT AS n_lines,
       count(*) FILTER (WHERE kind = 'header')::BIGINT AS n_headers,
       count(*) FILTER (WHERE kind = 'valid')::BIGINT AS n_valid,
       count(*) FILTER (WHERE kind = 'bad')::BIGINT AS n_bad,
       min(received_at) AS received_at
FROM ({_KINDS}) GROUP BY file_name
"""

_PARSED = ", ".join(
    [f"f[{i}] AS c{i}" for i in (1, 2, 3, 5)]
    + [f"TRY_CAST(trim(f[{i}]) AS BIGINT) AS c{i}" for i in (4, 6, 7, 12, 13)]
    + [f"TRY_CAST(trim(f[{i}]) AS DOUBLE) AS c{i}" for i in (8, 9, 10, 11)]
)

VALID_LINES_SQL = f"""
SELECT file_name, line_no, received_at, {", ".join(f"c{i}" for i in range(1, 14))}
FROM (SELECT file_name, line_no, received_at, {_PARSED} FROM ({_KINDS}) WHERE kind = 'valid')
"""

RESENT_COPIES_SQL = f"""
WITH v AS (SELECT file_name, line_no, received_at, {_PARSED} FROM ({_KINDS}) WHERE kind = 'valid'),
     g AS (SELECT *, count(*) OVER w AS n_copies,
                  row_number() OVER (w ORDER BY received_at, file_name, line_no) AS rn
           FROM v WINDOW w AS (PARTITION BY c1, c2, c3, c4, c5, c6, c7, c8, c9, c10, c11, c12, c13))
SELECT file_name, line_no, n_copies::BIGINT AS n_copies FROM g WHERE rn = 1 AND n_copies >= 2
"""

_INFER_PARTS = " UNION ALL ".join(
    f"""SELECT {i}::INTEGER AS position, '{name}' AS column_name,
       CASE WHEN count(v{i}) = 0 THEN 'string'
            WHEN bool_and({_int_ok(f'v{i}')}) FILTER (WHERE v{i} IS NOT NULL) THEN 'bigint'
            WHEN bool_and({_dec_ok(f'v{i}')}) FILTER (WHERE v{i} IS NOT NULL) THEN 'double'
            ELSE 'string' END AS type
FROM body"""
    for i, name in enumerate(HEADER_TEXT.split(","), start=1)
)

CSV_INFER_SCHEMA_SQL = f"""
WITH lines AS (SELECT {_STRIPPED} AS t FROM migration_csv_lines),
     fields AS (SELECT string_split(t, ',') AS f FROM lines WHERE t <> '{HEADER_TEXT}' AND t <> ''),
     body AS (SELECT {", ".join(f"nullif(f[{i}], '') AS v{i}" for i in range(1, 14))} FROM fields)
{_INFER_PARTS}
"""

REASON_PROFILE_BY_DESTINATION_SQL = """
SELECT destino, razon, count(*) AS n_records, avg(label) AS move_rate,
       avg(tasa_desempleo_origen) FILTER (WHERE NOT isnan(tasa_desempleo_origen)) AS mean_unemployment_origin
FROM migration_records GROUP BY destino, razon
"""

MAIN_COUNTRIES_SQL = r"""
WITH roles AS (SELECT 'origen' AS role, origen AS name, id FROM migration_records
               UNION ALL SELECT 'destino', destino, id FROM migration_records),
     named AS (SELECT role, id, regexp_replace(name, '^\s+|\s+$', '', 'g') AS spelling FROM roles),
     keyed AS (SELECT *, nfc_normalize(lower(nfc_normalize(spelling))) AS key FROM named WHERE spelling <> ''),
     spelled AS (SELECT role, key, spelling, count(*) AS n FROM keyed GROUP BY ALL),
     shown AS (SELECT role, key, first(spelling ORDER BY n DESC, spelling) AS country FROM spelled GROUP BY ALL),
     counted AS (SELECT role, key, count(*) AS n_records, count(DISTINCT id) AS n_cases FROM keyed GROUP BY ALL)
SELECT role, country, n_records, n_cases, rank() OVER (PARTITION BY role ORDER BY n_cases DESC) AS rank
FROM counted JOIN shown USING (role, key)
"""
