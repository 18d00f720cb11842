"""The tip model: a linear regression of tip_amount on seven trip features.

Features are four numbers (passenger count, distance, fare, tolls) and
three categories (pickup zone, drop-off zone, payment type).  Training,
scoring and explanation run as Spark ML pipelines and column expressions;
nothing but the fitted coefficients reaches the driver.

Rows are split for evaluation by a hash of their values, so the split does
not depend on partitioning or row order.
"""

from __future__ import annotations

import hashlib
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import Imputer, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.plans.inputs import TripTables
from tripflow.session import checkpoint_root, path_exists, run_dir
from tripflow.sources.tables import table_path

NUMERIC_FEATURES = ["passenger_count", "trip_distance", "fare_amount", "tolls_amount"]
CATEGORICAL_FEATURES = ["PULocationID", "DOLocationID", "payment_type"]
FEATURES = ["passenger_count", "trip_distance", "PULocationID", "DOLocationID", "payment_type",
            "fare_amount", "tolls_amount"]
LABEL = "tip_amount"
PREDICTION = "predicted_tip_amount"
EVALUATION_BUCKETS = 5  # one bucket of five goes to evaluation: about 20%


def feature_table(yellow: DataFrame) -> DataFrame:
    """Feature rows of trips with a non-zero fare; categories as decimal text."""
    return yellow.filter(F.col("fare_amount") != 0).select(
        F.col("passenger_count").cast("bigint").alias("passenger_count"),
        "trip_distance",
        F.col("PULocationID").cast("string").alias("PULocationID"),
        F.col("DOLocationID").cast("string").alias("DOLocationID"),
        F.col("payment_type").cast("string").alias("payment_type"),
        "fare_amount", "tolls_amount", LABEL,
    )


def is_evaluation_row() -> Column:
    """True for about a fifth of rows, decided by the row's own values."""
    return F.pmod(F.xxhash64(*FEATURES, LABEL), F.lit(EVALUATION_BUCKETS)) == 0


def split(features: DataFrame) -> tuple[DataFrame, DataFrame]:
    labelled = features.filter(F.col(LABEL).isNotNull())
    return labelled.filter(~is_evaluation_row()), labelled.filter(is_evaluation_row())


def pipeline(reg_param: float = 0.0, elastic_net: float = 0.0) -> Pipeline:
    """Impute numbers, one-hot categories (unseen and NULL kept), fit a linear model."""
    indexers = [StringIndexer(inputCol=c, outputCol=f"{c}_idx", handleInvalid="keep")
                for c in CATEGORICAL_FEATURES]
    encoder = OneHotEncoder(inputCols=[f"{c}_idx" for c in CATEGORICAL_FEATURES],
                            outputCols=[f"{c}_vec" for c in CATEGORICAL_FEATURES], handleInvalid="keep")
    imputer = Imputer(inputCols=NUMERIC_FEATURES, outputCols=[f"{c}_num" for c in NUMERIC_FEATURES],
                      strategy="median")
    assembler = VectorAssembler(
        inputCols=[f"{c}_num" for c in NUMERIC_FEATURES] + [f"{c}_vec" for c in CATEGORICAL_FEATURES],
        outputCol="features", handleInvalid="keep")
    solver = "normal" if elastic_net == 0 else "auto"
    lr = LinearRegression(featuresCol="features", labelCol=LABEL, predictionCol=PREDICTION,
                          regParam=reg_param, elasticNetParam=elastic_net, solver=solver)
    return Pipeline(stages=[*indexers, encoder, imputer, assembler, lr])


def _numeric_inputs(df: DataFrame) -> DataFrame:
    return df.withColumns({c: F.col(c).cast("double") for c in NUMERIC_FEATURES})


def train(features: DataFrame, reg_param: float = 0.0, elastic_net: float = 0.0) -> PipelineModel:
    training, _ = split(features)
    return pipeline(reg_param, elastic_net).fit(_numeric_inputs(training))


def predict(model: PipelineModel, features: DataFrame) -> DataFrame:
    """Input rows unchanged plus the predicted tip."""
    scored = model.transform(_numeric_inputs(features.withColumn("_row", F.struct(*features.columns))))
    return scored.select("_row.*", PREDICTION)


def evaluate(model: PipelineModel, features: DataFrame) -> DataFrame:
    """Row counts of both sides and error metrics on the evaluation rows.

    One scan scores the labelled rows and one aggregate computes
    everything, restricted to evaluation rows where it matters.
    """
    labelled = features.filter(F.col(LABEL).isNotNull()).withColumn("_eval", is_evaluation_row())
    scored = predict(model, labelled)
    e = F.col("_eval")
    r = F.when(e, F.col(LABEL) - F.col(PREDICTION))
    y = F.when(e, F.col(LABEL))
    return scored.agg(
        F.count_if(~e).alias("training_rows"),
        F.count_if(e).alias("evaluation_rows"),
        F.avg(F.abs(r)).alias("mean_absolute_error"),
        F.avg(r * r).alias("mean_squared_error"),
        (1 - F.sum(r * r) / (F.var_pop(y) * F.count(y))).alias("r2_score"),
        (1 - F.var_pop(r) / F.var_pop(y)).alias("explained_variance"),
    )


def _feature_slots(prepared: DataFrame) -> list[tuple[str, int, int]]:
    """(feature, first index, width) of each input inside the assembled vector."""
    widths = prepared.select(*[F.size(vector_to_array(f"{c}_vec")).alias(c)
                               for c in CATEGORICAL_FEATURES]).first()
    slots, start = [], 0
    for c in NUMERIC_FEATURES:
        slots.append((c, start, 1))
        start += 1
    for c in CATEGORICAL_FEATURES:
        slots.append((c, start, widths[c]))
        start += widths[c]
    return slots


def explain(model: PipelineModel, features: DataFrame, training: DataFrame, top_k: int = 3) -> DataFrame:
    """The ``top_k`` features contributing most to each prediction.

    A feature's contribution is weight x (value - training mean), summed
    over the indicator columns of a category, so contributions add up to
    the prediction minus the prediction at the training mean.  A category
    sets exactly one indicator, so its contribution is one weight looked up
    by the category's index, minus a per-feature constant; everything runs
    as column expressions on the executors.
    """
    lr = model.stages[-1]
    weights = lr.coefficients.toArray().tolist()
    prepared = model.transform(_numeric_inputs(training))
    mean = prepared.agg(Summarizer.mean(F.col("features")).alias("m")).first().m.toArray().tolist()
    scored = model.transform(_numeric_inputs(features.withColumn("_row", F.struct(*features.columns))))
    parts = []
    for name, start, width in _feature_slots(prepared.limit(1)):
        w = weights[start:start + width]
        base = sum(wi * mi for wi, mi in zip(w, mean[start:start + width]))
        if name in NUMERIC_FEATURES:
            value = F.lit(w[0]) * F.col(f"{name}_num")
        else:
            slot = F.col(f"{name}_idx").cast("int") + 1
            value = F.coalesce(F.try_element_at(F.array(*[F.lit(v) for v in w]), slot), F.lit(0.0))
        contribution = value - F.lit(base)
        parts.append(F.struct((-F.abs(contribution)).alias("_key"), F.lit(name).alias("feature"),
                              contribution.alias("attribution")))
    top = F.slice(F.sort_array(F.array(*parts)), 1, top_k)
    baseline = lr.intercept + sum(wi * mi for wi, mi in zip(weights, mean))
    return scored.select(
        "_row.*", PREDICTION, F.lit(baseline).alias("baseline_prediction_value"),
        F.transform(top, lambda s: F.struct(s["feature"].alias("feature"),
                                            s["attribution"].alias("attribution")))
        .alias("top_feature_attributions"),
    )


# Five tuning trials: L1 penalty in [0, 20], L2 penalty from {0, 0.1, 1, 10}.
TUNING_TRIALS = [(0.0, 0.0), (0.0, 0.1), (0.5, 1.0), (5.0, 0.0), (20.0, 10.0)]


def tune(features: DataFrame, trials=TUNING_TRIALS, parallelism: int = 2) -> tuple[DataFrame, PipelineModel]:
    """Train one model per (l1, l2) trial, ``parallelism`` at a time.

    Spark's penalty is regParam * (a * L1 + (1 - a) / 2 * L2), so a trial
    uses regParam = l1 + l2 and a = l1 / (l1 + l2) (0 when both are 0).
    Each trial is scored on the evaluation rows; the best model is returned.
    """
    spark = features.sparkSession

    def run(trial):
        l1, l2 = trial
        reg = l1 + l2
        model = train(features, reg, l1 / reg if reg else 0.0)
        m = evaluate(model, features).first()
        return model, m.r2_score, m.mean_absolute_error

    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        results = list(pool.map(run, trials))
    best = max(range(len(trials)), key=lambda i: (results[i][1], -i))
    rows = [(i + 1, float(l1), float(l2), float(results[i][1]), float(results[i][2]), i == best)
            for i, (l1, l2) in enumerate(trials)]
    report = spark.createDataFrame(rows, "trial_id int, l1_reg double, l2_reg double, r2_score double, "
                                         "mean_absolute_error double, is_optimal boolean")
    return report, results[best][0]


# Jobs: each reads the yellow trips under ``base_dir``.

def _registry(spark: SparkSession) -> str:
    return f"{checkpoint_root(spark)}/models/registry"


def save_model(spark: SparkSession, model: PipelineModel, name: str) -> str:
    """Save ``model`` to a new folder and record it as the newest ``name``.

    The registry is an append-only table of (name, path, saved_at); earlier
    versions stay where they were saved.
    """
    path = f"{run_dir(spark, 'models')}/{name}"
    model.write().save(path)
    spark.createDataFrame([(name, path)], "name string, path string") \
        .withColumn("saved_at", F.current_timestamp()).write.mode("append").parquet(_registry(spark))
    return path


def model_path(spark: SparkSession, name: str) -> str | None:
    """Path of the newest saved version of ``name``, or None."""
    if not path_exists(spark, _registry(spark)):
        return None
    versions = spark.read.parquet(_registry(spark)).filter(F.col("name") == name)
    newest = versions.orderBy(F.desc("saved_at")).select("path").first()
    return newest.path if newest else None


def tip_model_name(spark: SparkSession, base_dir: str) -> str:
    """The registry name of the model of these trips: it changes with their files."""
    # One row for each file.
    files = spark.read.parquet(table_path(base_dir, "yellow_trips")).groupBy(
        "_metadata.file_path", "_metadata.file_modification_time").count().collect()
    state = "\n".join(sorted(str(tuple(f)) for f in files))
    return f"tip_model-{hashlib.sha256(state.encode()).hexdigest()[:16]}"


def _features(spark: SparkSession, base_dir: str) -> DataFrame:
    return feature_table(TripTables(spark, base_dir).yellow)


def tip_feature_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Build and store the feature table."""
    path = f"{run_dir(spark, 'tip_features')}/features"
    _features(spark, base_dir).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def feature_info(features: DataFrame) -> DataFrame:
    """Range, centre, spread, categories and NULLs of every input feature."""
    aggs = []
    for c in FEATURES:
        x = F.col(c)
        if c in NUMERIC_FEATURES:
            x = x.cast("double")
            aggs += [F.min(x).alias(f"min_{c}"), F.max(x).alias(f"max_{c}"), F.avg(x).alias(f"mean_{c}"),
                     F.percentile(x, 0.5).alias(f"median_{c}"), F.stddev_samp(x).alias(f"sd_{c}"),
                     F.lit(None).cast("bigint").alias(f"cats_{c}")]
        else:
            aggs += [F.lit(None).cast("double").alias(f"{k}_{c}") for k in ("min", "max", "mean", "median", "sd")]
            aggs.append(F.count_distinct(x).alias(f"cats_{c}"))
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"nulls_{c}"))
    wide = features.agg(*aggs)
    rows = F.array(*[F.struct(
        F.lit(c).alias("input"), F.col(f"min_{c}").alias("min"), F.col(f"max_{c}").alias("max"),
        F.col(f"mean_{c}").alias("mean"), F.col(f"median_{c}").alias("median"),
        F.col(f"sd_{c}").alias("stddev"), F.col(f"cats_{c}").alias("category_count"),
        F.col(f"nulls_{c}").alias("null_count")) for c in FEATURES])
    return wide.select(F.inline(rows))


def tip_feature_info(spark: SparkSession, base_dir: str) -> DataFrame:
    return feature_info(_features(spark, base_dir))


def train_and_store(spark: SparkSession, base_dir: str) -> PipelineModel:
    model = train(_features(spark, base_dir))
    save_model(spark, model, tip_model_name(spark, base_dir))
    return model


def stored_or_trained(spark: SparkSession, base_dir: str) -> PipelineModel:
    """The newest stored model of these trips, trained and stored first when there is none."""
    path = model_path(spark, tip_model_name(spark, base_dir))
    return PipelineModel.load(path) if path else train_and_store(spark, base_dir)


def tip_model_train(spark: SparkSession, base_dir: str) -> DataFrame:
    model = train_and_store(spark, base_dir)
    return evaluate(model, _features(spark, base_dir))


def tip_model_evaluate(spark: SparkSession, base_dir: str) -> DataFrame:
    return evaluate(stored_or_trained(spark, base_dir), _features(spark, base_dir))


def tip_model_predict(spark: SparkSession, base_dir: str) -> DataFrame:
    return predict(stored_or_trained(spark, base_dir), _features(spark, base_dir))


def tip_model_explain(spark: SparkSession, base_dir: str) -> DataFrame:
    features = _features(spark, base_dir)
    training, _ = split(features)
    return explain(stored_or_trained(spark, base_dir), features, training)


def tip_model_tune(spark: SparkSession, base_dir: str) -> DataFrame:
    report, best = tune(_features(spark, base_dir))
    save_model(spark, best, "tip_model_tuned")
    return report


INSTANCE_SCHEMA = ("passenger_count bigint, trip_distance double, PULocationID string, DOLocationID string, "
                   "payment_type string, fare_amount double, tolls_amount double")


def score_json_instances(spark: SparkSession, instances_path: str, model_path_: str) -> DataFrame:
    """Score JSON-lines feature instances with the model stored at ``model_path_``."""
    model = PipelineModel.load(model_path_)
    parsed = spark.read.text(instances_path).filter(F.trim("value") != "").select(
        F.from_json("value", INSTANCE_SCHEMA).alias("f")).select("f.*")
    return predict(model, parsed)


def tip_model_export_score(spark: SparkSession, base_dir: str,
                           source_file: str = "yellow_tripdata_2023-12.csv.gz") -> DataFrame:
    """Save the model, reload it in a new session and score one month sent as JSON.

    The instances are written as JSON lines, as a client would send them;
    the new session (separate SQL state, as a serving job has) loads the
    saved model and scores them.
    """
    model = stored_or_trained(spark, base_dir)
    root = run_dir(spark, "tip_model_export")
    model.write().save(f"{root}/model")
    month = feature_table(TripTables(spark, base_dir).yellow.filter(F.col("source_file") == source_file))
    month.select(F.to_json(F.struct(*FEATURES)).alias("value")).write.mode("overwrite").text(f"{root}/instances")
    return score_json_instances(spark.newSession(), f"{root}/instances", f"{root}/model")


TIP_FEATURE_TABLE_SQL = """
SELECT CAST(passenger_count AS BIGINT) AS passenger_count, trip_distance, CAST(PULocationID AS VARCHAR) AS PULocationID,
  CAST(DOLocationID AS VARCHAR) AS DOLocationID, CAST(payment_type AS VARCHAR) AS payment_type, fare_amount,
  tolls_amount, tip_amount
FROM yellow_trips WHERE fare_amount <> 0"""

TIP_FEATURE_INFO_SQL = "\nUNION ALL\n".join(
    [f"""SELECT '{c}' AS input, min({c})::DOUBLE AS min, max({c})::DOUBLE AS max, avg({c}::DOUBLE) AS mean,
  quantile_cont({c}::DOUBLE, 0.5) AS median, stddev_samp({c}::DOUBLE) AS stddev, NULL::BIGINT AS category_count,
  count(*) FILTER (WHERE {c} IS NULL) AS null_count FROM ({TIP_FEATURE_TABLE_SQL})""" for c in NUMERIC_FEATURES]
    + [f"""SELECT '{c}', NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE, count(DISTINCT {c}),
  count(*) FILTER (WHERE {c} IS NULL) FROM ({TIP_FEATURE_TABLE_SQL})""" for c in CATEGORICAL_FEATURES])
