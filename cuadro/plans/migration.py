"""Migration analysis: profiles, SQL filters, the reasons-by-region report,
deduplication, encodings and a logistic model of whether a case ends in a move.

Every job reads the ``migration_records`` table (or the raw landed CSV lines,
``migration_csv_lines``) under the folder ``root`` and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cuadro.functions.columns import map_categories, nan_to_null
from cuadro.functions.hashing import seeded_unit_hash
from cuadro.functions.names import name_key, trimmed, usual_spelling
from cuadro.operators import dedupe, encode, metrics, profile
from cuadro.operators.split import hash_split
from cuadro.operators.tables import Rounds, merge_latest, task_count
from cuadro.session import new_work_path
from cuadro.sources.csv_lines import (
    drop_header_lines,
    header_of_first_file,
    infer_csv_types,
    line_kind,
    parsed_columns,
)
from cuadro.sources.files import read_csv
from cuadro.sources.tables import read_table, roundtrip_parquet, write_parquet

RECORDS = "migration_records"
LINES = "migration_csv_lines"
VIEW = "migraciones"

# Origin region of a migration case: exact origin names mapped to a region,
# every other origin (and a missing one) to the default.
REGION_BY_ORIGIN = {"Siria": "Medio Oriente", "India": "Asia"}
DEFAULT_REGION = "América Latina"

# Column names of the landed migration CSV files, in file order, and the kind
# of each field.
CSV_COLUMNS = [
    "ID", "Origen", "Destino", "Año", "Razón", "PIB_Origen", "PIB_Destino",
    "Tasa_Desempleo_Origen", "Tasa_Desempleo_Destino", "Nivel_Educativo_Origen",
    "Nivel_Educativo_Destino", "Población_Origen", "Población_Destino",
]
CSV_KINDS = [
    "text", "text", "text", "int", "text", "int", "int",
    "decimal", "decimal", "decimal", "decimal", "int", "int",
]
CSV_HEADER = ",".join(CSV_COLUMNS)

# The eight socio-economic numbers used as model features.
SOCIO_ECONOMIC = [
    "pib_origen", "pib_destino", "tasa_desempleo_origen", "tasa_desempleo_destino",
    "nivel_educativo_origen", "nivel_educativo_destino", "poblacion_origen", "poblacion_destino",
]

# Stand-in rule: a case is predicted to end in a move when origin unemployment
# is above this rate.
UNEMPLOYMENT_RULE_RATE = 15


def records(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, RECORDS)


def lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, LINES)


def region_column(origin: str = "origen") -> F.Column:
    return map_categories(origin, REGION_BY_ORIGIN, DEFAULT_REGION)


# --- profiles ---------------------------------------------------------------

def shape(spark: SparkSession, root: str) -> DataFrame:
    """Row and column counts of the records."""
    return profile.shape(records(spark, root))


def null_counts(spark: SparkSession, root: str) -> DataFrame:
    """Missing values per column (NaN counts as missing)."""
    return profile.null_counts(records(spark, root))


def column_info(spark: SparkSession, root: str) -> DataFrame:
    """Name, Spark type and non-null count of each column, in table order."""
    return profile.column_info(records(spark, root))


def describe(spark: SparkSession, root: str) -> DataFrame:
    """count, mean, stddev, min and max of every column but the report time."""
    df = records(spark, root)
    return profile.describe(df, [c for c in df.columns if c != "reported_at"])


def table_profile(spark: SparkSession, root: str) -> DataFrame:
    """Type, counts and summary statistics of every column in one report."""
    return profile.table_profile(records(spark, root))


# --- SQL filters and the main report ----------------------------------------

ORIGINS_GDP_OVER_4000_SQL = f"SELECT origen FROM {VIEW} WHERE pib_origen > 4000"
DESTINATIONS_GDP_OVER_40000_SQL = f"SELECT destino FROM {VIEW} WHERE pib_origen > 40000"


def _sql_over_records(spark: SparkSession, root: str, text: str) -> DataFrame:
    records(spark, root).createOrReplaceTempView(VIEW)
    return spark.sql(text)


def origins_gdp_over_4000(spark: SparkSession, root: str) -> DataFrame:
    """Origin of every record whose origin GDP is above 4000 (repeats kept)."""
    return _sql_over_records(spark, root, ORIGINS_GDP_OVER_4000_SQL)


def destinations_gdp_over_40000(spark: SparkSession, root: str) -> DataFrame:
    """Destination of every record whose *origin* GDP is above 40000."""
    return _sql_over_records(spark, root, DESTINATIONS_GDP_OVER_40000_SQL)


def missing_origin(spark: SparkSession, root: str) -> DataFrame:
    """Records whose origin is NULL (blank text is not missing)."""
    return records(spark, root).where(F.col("origen").isNull())


def origin_regions(spark: SparkSession, root: str) -> DataFrame:
    """Every record with its origin region attached."""
    return records(spark, root).withColumn("Region", region_column())


def reasons_by_region(spark: SparkSession, root: str) -> DataFrame:
    """Records per (origin region, reason), region ascending, count descending.

    Only two columns are read; the count is a partial plus final hash
    aggregate, so a hot origin is combined in every task before the shuffle."""
    counted = (
        records(spark, root)
        .select(region_column().alias("Region"), "razon")
        .groupBy("Region", "razon")
        .agg(F.count(F.lit(1)).alias("count"))
    )
    return counted.orderBy(F.col("Region").asc(), F.col("count").desc(), F.col("razon").asc_nulls_first())


def reason_profile_by_destination(spark: SparkSession, root: str) -> DataFrame:
    """Records, share that ended in a move and mean origin unemployment for each
    destination and reason, as stored."""
    return records(spark, root).groupBy("destino", "razon").agg(
        F.count("*").alias("n_records"), F.avg("label").alias("move_rate"),
        F.avg(nan_to_null("tasa_desempleo_origen")).alias("mean_unemployment_origin"))


def main_countries(spark: SparkSession, root: str) -> DataFrame:
    """Countries of origin and of destination ranked by distinct cases.

    Spelling variants are one country, shown in its most frequent spelling."""
    roles = F.array(*(F.struct(F.lit(c).alias("role"), trimmed(c).alias("spelling")) for c in ("origen", "destino")))
    named = records(spark, root).select("id", F.inline(roles)).where("spelling <> ''")
    spellings = Rounds(spark, "country_spellings").save(
        named.groupBy("role", "spelling").agg(F.count("*").alias("n")).withColumn("key", name_key("spelling")))
    countries = spellings.groupBy("role", "key").agg(usual_spelling("n", "spelling").alias("country"))
    # A task that counts cases holds their ids, so larger tables get more tasks.
    n_tasks = task_count(spellings.agg(F.sum("n")).first()[0])
    cases = (named.join(spellings.drop("n"), ["role", "spelling"]).repartition(n_tasks, "id")
             .groupBy("role", "key", "id").agg(F.count("*").alias("n"))
             .groupBy("role", "key").agg(F.sum("n").alias("n_records"), F.count("*").alias("n_cases")))
    place = F.rank().over(Window.partitionBy("role").orderBy(F.desc("n_cases")))
    return cases.join(countries, ["role", "key"]).select(
        "role", "country", "n_records", "n_cases", place.cast("bigint").alias("rank"))


def distinct_reasons(spark: SparkSession, root: str) -> DataFrame:
    """Distinct reasons as stored (NULL is one value) and how many there are."""
    distinct = records(spark, root).select("razon").distinct().persist()
    n = distinct.count()
    return distinct.withColumn("n_distinct", F.lit(n).cast("bigint"))


def distinct_origins_approx(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct origins per destination and overall (HyperLogLog++).

    ``rollup`` computes both levels in one aggregate; ``grouping`` tells the
    overall row from the group of NULL destinations."""
    return (
        records(spark, root)
        .rollup("destino")
        .agg(F.approx_count_distinct("origen", rsd).cast("double").alias("n_origins"),
             (F.grouping("destino") == 1).alias("all_destinations"))
        .select("destino", "all_destinations", "n_origins")
    )


# --- repeats and corrections ------------------------------------------------

def duplicate_ids(spark: SparkSession, root: str) -> DataFrame:
    """Case ids occurring more than once, with row and version counts."""
    return dedupe.duplicate_keys(records(spark, root), "id", "reported_at")


def upsert_latest(spark: SparkSession, root: str, table_path: str) -> DataFrame:
    """Merge all records into the current-state table at ``table_path`` (one row
    per id, the latest report winning) and return the merged table."""
    return merge_latest(spark, table_path, records(spark, root), "id", "reported_at")


def head(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """The first ``n`` records ordered by id, report time, then every other column
    (NULL first), with rank 1 ... n.  A top-n, not a sort of the whole table."""
    df = records(spark, root)
    order = ["id", "reported_at"] + [c for c in df.columns if c not in ("id", "reported_at")]
    top = df.orderBy(*[F.col(c).asc_nulls_first() for c in order]).limit(n)
    w = Window.orderBy(*[F.col(c).asc_nulls_first() for c in order])
    return top.withColumn("rank", F.row_number().over(w))


def parquet_roundtrip(spark: SparkSession, root: str, path: str) -> DataFrame:
    """Store the records as Parquet at ``path`` (replacing it), reload them in a
    fresh session and register them as the SQL view ``migraciones``."""
    return roundtrip_parquet(spark, records(spark, root), path, VIEW)


# --- encodings and the model --------------------------------------------------

def reason_index(spark: SparkSession, root: str) -> DataFrame:
    """Index of each distinct reason, most frequent first, with its frequency."""
    return encode.frequency_index_table(records(spark, root), "razon", out="reason_index")


def reason_one_hot(spark: SparkSession, root: str) -> DataFrame:
    """Long-form reason indicators without the rarest reason: one row per record
    with a reason and per position 0 ... m - 2."""
    index = Rounds(spark, "reason_index").save(reason_index(spark, root).drop("frequency"))
    width = index.count() - 1
    indexed = records(spark, root).select("id", "razon").join(index, "razon")
    positions = F.explode(F.sequence(F.lit(0), F.lit(width - 1))) if width > 0 else F.explode(F.array().cast("array<int>"))
    exploded = indexed.select("id", "razon", "reason_index", positions.alias("position"))
    return exploded.select("id", "razon", F.col("position").cast("int"),
                           (F.col("reason_index") == F.col("position")).cast("double").alias("value"))


def _reason_features(df: DataFrame, handle_invalid: str = "error") -> DataFrame:
    model = encode.indexed_one_hot_pipeline("razon", drop_last=True, handle_invalid=handle_invalid).fit(df)
    encoded = model.transform(df)
    return encode.assemble(encoded, ["razon_vec", *SOCIO_ECONOMIC], "features", handle_invalid="error")


def feature_vectors(spark: SparkSession, root: str, strict: bool = False) -> DataFrame:
    """Reason indicators (rarest reason dropped) followed by the eight
    socio-economic numbers, as one array per record.

    A record with a gap (NULL or NaN) has no array; ``missing`` lists the columns
    with a gap.  With ``strict`` any such record is an error."""
    index = Rounds(spark, "reason_index").save(reason_index(spark, root).drop("frequency"))
    width = index.count() - 1
    inputs = ["razon", *SOCIO_ECONOMIC]
    gap = lambda c: F.col(c).isNull() | F.isnan(F.col(c).cast("double")) if c != "razon" else F.col(c).isNull()
    missing = F.filter(F.array(*[F.when(gap(c), F.lit(c)) for c in inputs]), lambda c: c.isNotNull())
    df = records(spark, root).select("id", *inputs, missing.alias("missing"))
    if strict and (first := df.where(F.size("missing") > 0).select("id", "missing").first()):
        raise ValueError(f"record {first['id']} has no value in {', '.join(first['missing'])}")
    place, zeros = F.col("reason_index").cast("int"), lambda n: F.array_repeat(F.lit(0.0), n)
    features = F.concat(zeros(F.least(place, F.lit(width))), F.array_repeat(F.lit(1.0), (place < width).cast("int")),
                        zeros(F.lit(width - 1) - place), F.array(*[F.col(c).cast("double") for c in SOCIO_ECONOMIC]))
    return df.join(index, "razon", "left").select(
        "id", F.when(F.size("missing") == 0, features).alias("features"), "missing")


def _model_rows(spark: SparkSession, root: str) -> DataFrame:
    df = records(spark, root)
    complete = F.col("razon").isNotNull() & F.col("label").isNotNull()
    for c in SOCIO_ECONOMIC:
        complete = complete & F.col(c).isNotNull() & ~F.isnan(F.col(c))
    return df.where(complete)


def logistic_predictions(spark: SparkSession, root: str, report_path: str | None = None) -> DataFrame:
    """Held-out predictions of a logistic model of ``label``.

    Reason indicators (least frequent dropped) and the eight numbers are the
    features; test rows are those whose id hashes below 0.2, the rest train.  The
    mean absolute error on the test rows is written as a table to ``report_path``."""
    rows = _model_rows(spark, root)
    assembled = _reason_features(rows).withColumn("_test", seeded_unit_hash("id") < 0.2)
    assembled = assembled.select("id", F.col("label").cast("double").alias("label_d"), "label", "features", "_test")
    train = assembled.where(~F.col("_test"))
    test = assembled.where(F.col("_test"))
    model = LogisticRegression(featuresCol="features", labelCol="label_d", maxIter=100).fit(train)
    scored = Rounds(spark, "logistic_scores").save(model.transform(test).select(
        "id", "label", F.col("prediction").cast("double"), vector_to_array("probability").getItem(1).alias("probability")))
    write_parquet(scored.agg(F.count("*").alias("n"), F.avg(F.abs(F.col("prediction") - F.col("label"))).alias("mae")),
                  report_path or new_work_path(spark, "logistic_error"))
    return scored


def logistic_test_error(spark: SparkSession, root: str) -> DataFrame:
    """Mean absolute error, accuracy and ROC area of the logistic model on test rows."""
    preds = logistic_predictions(spark, root).withColumn("label", F.col("label").cast("double")).persist()
    mae = RegressionEvaluator(labelCol="label", predictionCol="prediction", metricName="mae").evaluate(preds)
    acc = metrics.accuracy(preds, "label", "prediction").first()
    auc = metrics.roc_auc(preds, "label", "probability").first()
    preds.unpersist()
    return spark.createDataFrame([(int(acc["n"]), float(mae), float(acc["accuracy"]), auc["auc"])],
                                 "n bigint, mae double, accuracy double, auc double")


def landed_files(spark: SparkSession, path: str) -> DataFrame:
    """The typed records of the migration CSV files under ``path``, each with its
    folder; a line that is no record stands whole in ``rejected``."""
    types = {"text": "string", "int": "bigint", "decimal": "double"}
    schema = ", ".join(f"`{name}` {types[kind]}" for name, kind in zip(CSV_COLUMNS, CSV_KINDS))
    table = read_csv(spark, path, schema, rejected="rejected")
    return table.withColumn("folder", F.element_at(F.split(F.col("_metadata.file_path"), "/"), -2))


def score_landed_lines(spark: SparkSession, root: str) -> DataFrame:
    """The probability that each valid landed line ends in a move, from a logistic
    model of all complete records.

    Reasons with one label only have no finite weight and tell nothing about the
    other weights, so they do not train; lines with such a reason, or an unknown
    one, are scored by their numbers."""
    complete = _model_rows(spark, root).select("razon", *SOCIO_ECONOMIC, F.col("label").cast("double").alias("label"))
    mixed = Rounds(spark, "mixed_reasons").save(complete.groupBy("razon").agg(
        F.min("label").alias("low"), F.max("label").alias("high"), F.count("*").alias("n")).where("low < high"))
    # Every training step reads its task's rows again, so larger tables get more tasks.
    n_tasks = max(spark.sparkContext.defaultParallelism, task_count(mixed.agg(F.sum("n")).first()[0]))
    train = complete.join(mixed.select("razon"), "razon", "left_semi").repartition(n_tasks)
    model = Pipeline(stages=[
        StringIndexer(inputCol="razon", outputCol="reason_index", handleInvalid="keep"),
        OneHotEncoder(inputCol="reason_index", outputCol="reason"),
        VectorAssembler(inputCols=["reason", *SOCIO_ECONOMIC], outputCol="features"),
        LogisticRegression(maxIter=1000, tol=1e-9),
    ]).fit(train)
    numbers = [F.col(name).cast("double").alias(c) for name, c in zip(CSV_COLUMNS[5:], SOCIO_ECONOMIC)]
    landed = valid_records(lines(spark, root)).select("file_name", "line_no", "ID", F.col("Razón").alias("razon"), *numbers)
    scored = model.transform(landed).withColumn("probability", vector_to_array("probability")[1])
    return scored.select("file_name", "line_no", "ID", "probability",
                         (F.col("probability") > 0.5).cast("double").alias("prediction"))


def split_80_20(spark: SparkSession, root: str) -> DataFrame:
    """'test' for ids whose seeded hash is below 0.2, else 'train'."""
    return hash_split(records(spark, root).select("id"), "id", 0.2)


# --- rule-based predictions for the metric checks ----------------------------

def _unemployment_rule(spark: SparkSession, root: str) -> DataFrame:
    rate = F.col("tasa_desempleo_origen")
    return (
        records(spark, root)
        .where(rate.isNotNull() & ~F.isnan(rate))
        .select(F.col("label").alias("actual"),
                (rate > UNEMPLOYMENT_RULE_RATE).cast("int").alias("predicted"),
                rate.alias("score"))
    )


def rule_confusion(spark: SparkSession, root: str) -> DataFrame:
    """Confusion counts of the unemployment rule against the label."""
    return metrics.confusion_matrix(_unemployment_rule(spark, root), "actual", "predicted")


def rule_accuracy(spark: SparkSession, root: str) -> DataFrame:
    """Accuracy and micro precision of the unemployment rule."""
    return metrics.accuracy(_unemployment_rule(spark, root), "actual", "predicted")


def unemployment_roc(spark: SparkSession, root: str) -> DataFrame:
    """ROC curve of the label scored by origin unemployment rate."""
    return metrics.roc_curve(_unemployment_rule(spark, root), "actual", "score")


def unemployment_auc(spark: SparkSession, root: str) -> DataFrame:
    """Area under that ROC curve, with the class counts."""
    return metrics.roc_auc(_unemployment_rule(spark, root), "actual", "score")


# --- landed CSV lines ---------------------------------------------------------

def lines_without_headers(spark: SparkSession, root: str) -> DataFrame:
    """Every landed line except header lines, wherever they stand.  The header is
    line 1 of the first file by name."""
    df = lines(spark, root)
    header = header_of_first_file(df)
    kept = df if header is None else drop_header_lines(df, header)
    return kept.select("file_name", "line_no", "line")


def lines_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Every valid landed line as a typed record, with the file and line it is from."""
    return valid_records(lines(spark, root))


def lines_quality_by_file(spark: SparkSession, root: str) -> DataFrame:
    """Header, valid and bad line counts per landed file."""
    return line_quality(lines(spark, root))


def line_quality(df: DataFrame) -> DataFrame:
    kind = line_kind(CSV_HEADER, CSV_KINDS)
    return (
        df.select("file_name", "received_at", kind.alias("kind"))
        .groupBy("file_name")
        .agg(
            F.count(F.lit(1)).alias("n_lines"),
            F.count_if(F.col("kind") == "header").alias("n_headers"),
            F.count_if(F.col("kind") == "valid").alias("n_valid"),
            F.count_if(F.col("kind") == "bad").alias("n_bad"),
            F.min("received_at").alias("received_at"),
        )
    )


def valid_records(df: DataFrame, keep: tuple[str, ...] = ("file_name", "line_no", "received_at")) -> DataFrame:
    """Valid landed lines parsed into the 13 typed columns."""
    valid = df.where(line_kind(CSV_HEADER, CSV_KINDS) == "valid")
    return valid.select(*keep, *parsed_columns(CSV_COLUMNS, CSV_KINDS, strict=False))


def lines_resent_copies(spark: SparkSession, root: str) -> DataFrame:
    """Groups of valid lines with equal parsed values sent more than once: the
    first arrival (by received_at, file_name, line_no) and the group size."""
    parsed = valid_records(lines(spark, root))
    first = F.min(F.struct("received_at", "file_name", "line_no")).alias("_first")
    groups = parsed.groupBy(*CSV_COLUMNS).agg(first, F.count(F.lit(1)).alias("n_copies"))
    return groups.where(F.col("n_copies") >= 2).select(
        F.col("_first.file_name").alias("file_name"), F.col("_first.line_no").alias("line_no"),
        F.col("n_copies").cast("bigint"))


def csv_infer_schema(spark: SparkSession, root: str) -> DataFrame:
    """The column types a headered CSV reader infers for the landed files."""
    return infer_csv_types(lines(spark, root), CSV_COLUMNS, CSV_HEADER)


# --- jobs that write under the session's shared folder ------------------------

def upsert_latest_job(spark: SparkSession, root: str) -> DataFrame:
    """Merge every record into a new current-state table under the shared folder."""
    return upsert_latest(spark, root, new_work_path(spark, "migration_current"))


def parquet_roundtrip_job(spark: SparkSession, root: str) -> DataFrame:
    """Round-trip the records through a new Parquet folder under the shared folder."""
    return parquet_roundtrip(spark, root, new_work_path(spark, "migration_parquet"))
