"""Models over stored trips, trained and scored with Spark ML.

Features are plain column expressions, assembled and fitted by Spark ML so
training data never leaves the executors.  The demand forecast works on the
daily count table, which holds one row per day.
"""

from pyspark.ml import Pipeline
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from velotrack.functions.text import trim_space
from velotrack.operators import stations

# Usertype labels after trimming and lower-casing.
POSITIVE_LABEL = "customer"
NEGATIVE_LABEL = "subscriber"


def station_zones(trips: DataFrame, k: int = 8, seed: int = 7) -> DataFrame:
    """Service zones: k-means over the latest known station positions.

    Stations whose position is unknown (0.0) get no zone.
    """
    dim = stations.dimension_latest(trips).select("station_id", "station_name", "lat", "lon")
    known = dim.filter((F.col("lat") != 0.0) & (F.col("lon") != 0.0))
    features = VectorAssembler(inputCols=["lat", "lon"], outputCol="features").transform(known)
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="zone").fit(features)
    zoned = model.transform(features).select("station_id", F.col("zone").cast("int").alias("zone"))
    return dim.join(zoned, "station_id", "left")


def usertype_features(trips: DataFrame) -> DataFrame:
    """Label (1 for casual customers) and numeric features of each trip."""
    clean = F.lower(trim_space(F.col("usertype")))
    by = trim_space(F.col("birthyear"))
    return trips.select(
        "starttime",
        F.when(clean == POSITIVE_LABEL, 1.0).when(clean == NEGATIVE_LABEL, 0.0).alias("label"),
        F.log1p(F.col("tripduration").cast("double")).alias("log_duration"),
        F.hour("starttime").cast("double").alias("hour"),
        F.dayofweek("starttime").cast("double").alias("weekday"),
        F.dayofweek("starttime").isin(1, 7).cast("double").alias("weekend"),
        F.month("starttime").cast("double").alias("month"),
        F.col("gender").cast("double").alias("gender"),
        F.when(by.rlike(r"^[0-9]{4}$"), F.year("starttime") - by.cast("int")).otherwise(-1)
        .cast("double").alias("age"),
        (F.col("start_station_id") == F.col("end_station_id")).cast("double").alias("round_trip"),
        F.col("start_station_lat"), F.col("start_station_lon"),
        F.col("end_station_lat"), F.col("end_station_lon"),
    ).filter(F.col("label").isNotNull())


FEATURES = ["log_duration", "hour", "weekday", "weekend", "month", "gender", "age", "round_trip",
            "start_station_lat", "start_station_lon", "end_station_lat", "end_station_lon"]


# Rows of training data that one task keeps in memory.
ROWS_PER_TASK = 250_000


def dealt_out(rows: DataFrame, count: int) -> DataFrame:
    """Rows in parts of at most about ``ROWS_PER_TASK``, however large the files they come from."""
    tasks = -(-count // ROWS_PER_TASK)
    if tasks <= 1:
        return rows
    return rows.repartition(max(tasks, rows.sparkSession.sparkContext.defaultParallelism))


def usertype_classifier(trips: DataFrame, split: str = "2024-04-01", seed: int = 11) -> DataFrame:
    """Train on trips before ``split``, evaluate on the rest: one row with
    row counts, ROC AUC and accuracy at a 0.5 threshold."""
    data = usertype_features(trips)
    cut = F.lit(f"{split} 00:00:00").cast("timestamp_ntz")
    n_train, n_test = data.agg(F.count_if(F.col("starttime") < cut), F.count_if(F.col("starttime") >= cut)).first()
    train = dealt_out(data.filter(F.col("starttime") < cut), n_train)
    test = data.filter(F.col("starttime") >= cut)
    model = Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="features"),
        GBTClassifier(labelCol="label", featuresCol="features", maxIter=20, maxDepth=4, seed=seed),
    ]).fit(train)
    scored = model.transform(test).withColumn("p", vector_to_array("probability")[1])
    auc = BinaryClassificationEvaluator(
        labelCol="label", rawPredictionCol="p", metricName="areaUnderROC"
    ).evaluate(scored)
    acc = scored.agg(F.avg(((F.col("p") >= 0.5).cast("double") == F.col("label")).cast("double"))).first()[0]
    spark = trips.sparkSession
    return spark.createDataFrame(
        [(n_train, n_test, float(auc), float(acc) if acc is not None else None)],
        "train_rows bigint, eval_rows bigint, auc double, accuracy double",
    )


def demand_forecast(trips: DataFrame, month_start: str = "2024-06-01", weeks: int = 4) -> DataFrame:
    """Forecast each day's trips of the month starting at ``month_start``.

    The forecast is the mean daily count of the last ``weeks`` weeks before
    the month, scaled by the weekday's share learned from all earlier days.
    Only days before ``month_start`` feed the model.
    """
    start = F.to_date(F.lit(month_start))
    end = F.add_months(start, 1)
    daily = trips.groupBy(F.to_date("starttime").alias("date")).agg(
        F.count(F.lit(1)).alias("trips")
    )
    history = daily.filter(F.col("date") < start)
    recent = history.filter(F.col("date") >= F.date_sub(start, 7 * weeks))
    level = recent.agg(F.avg("trips")).first()[0]
    # At most seven weekday rows, so one window over all of them is cheap.
    overall = Window.partitionBy()
    weekday = (
        history.groupBy(F.dayofweek("date").alias("dow"))
        .agg(F.avg("trips").alias("dow_mean"))
        .withColumn("factor", F.col("dow_mean") / F.avg("dow_mean").over(overall))
    )
    target = daily.filter((F.col("date") >= start) & (F.col("date") < end))
    scored = (
        target.withColumn("dow", F.dayofweek("date"))
        .join(F.broadcast(weekday.select("dow", "factor")), "dow", "left")
    )
    return scored.select(
        "date",
        (F.lit(level).cast("double") * F.coalesce("factor", F.lit(1.0))).alias("predicted_trips"),
        F.col("trips").alias("actual_trips"),
    )
