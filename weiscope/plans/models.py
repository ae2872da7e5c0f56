"""Learned models over the ledger: scoring addresses for scam likelihood and
forecasting the daily gas price.

Features are built with grouped aggregations over the whole transaction table
and models are Spark ML estimators, so both training and scoring are
distributed; nothing is collected to the driver except fitted coefficients.
"""

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StandardScaler, VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from weiscope.checkpoints import checkpointed
from weiscope.plans.activity import daily_average_gas_price

HALF_LIFE_DAYS = 14

ADDRESS_FEATURES = [
    "log_received",
    "log_value_received",
    "log_senders",
    "zero_value_share",
    "log_sent",
    "log_value_sent",
    "log_recipients",
    "log_gas_price",
    "active_days",
]


def address_features(tx: DataFrame) -> DataFrame:
    """Behaviour of every named address: how much and from how many it receives,
    how much and to how many it sends, the gas prices it pays and how long it is
    active.  Counterparties are counted exactly."""
    sides = tx.select(
        "block_timestamp",
        "gas_price",
        F.explode(
            F.array(
                F.struct(
                    F.col("to_address").alias("address"),
                    F.col("from_address").alias("other"),
                    F.lit(True).alias("incoming"),
                    F.col("value").cast("double").alias("value"),
                ),
                F.struct(
                    F.col("from_address").alias("address"),
                    F.col("to_address").alias("other"),
                    F.lit(False).alias("incoming"),
                    F.col("value").cast("double").alias("value"),
                ),
            )
        ).alias("s"),
    ).select("block_timestamp", "gas_price", "s.*")
    named = sides.where(F.col("address").isNotNull() & (F.col("address") != ""))
    # One row per counterparty first, so that counting them needs no set of them per address.
    pairs = named.groupBy("address", "other", "incoming").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("value").alias("value"),
        F.count(F.when(F.col("value") == 0, 1)).alias("zeros"),
        F.sum(F.col("gas_price").cast("double")).alias("prices"),
        F.count("gas_price").alias("priced"),
        F.min("block_timestamp").alias("first_seen"),
        F.max("block_timestamp").alias("last_seen"),
    )
    inc, out = F.col("incoming"), ~F.col("incoming")
    agg = pairs.groupBy("address").agg(
        F.sum(F.when(inc, F.col("n"))).alias("received"),
        F.sum(F.when(inc, F.col("value"))).alias("value_received"),
        F.count(F.when(inc, F.col("other"))).alias("senders"),
        F.sum(F.when(inc, F.col("zeros"))).alias("zero_received"),
        F.sum(F.when(out, F.col("n"))).alias("sent"),
        F.sum(F.when(out, F.col("value"))).alias("value_sent"),
        F.count(F.when(out, F.col("other"))).alias("recipients"),
        F.try_divide(F.sum(F.when(out, F.col("prices"))), F.sum(F.when(out, F.col("priced")))).alias("gas_price"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
    )

    def log1p(c):
        return F.log1p(F.coalesce(F.col(c).cast("double"), F.lit(0.0)))

    return agg.select(
        "address",
        log1p("received").alias("log_received"),
        F.log1p(F.coalesce(F.col("value_received"), F.lit(0.0)) / 1e18).alias("log_value_received"),
        log1p("senders").alias("log_senders"),
        F.coalesce(F.try_divide(F.col("zero_received"), F.col("received")), F.lit(0.0)).alias("zero_value_share"),
        log1p("sent").alias("log_sent"),
        F.log1p(F.coalesce(F.col("value_sent"), F.lit(0.0)) / 1e18).alias("log_value_sent"),
        log1p("recipients").alias("log_recipients"),
        log1p("gas_price").alias("log_gas_price"),
        F.coalesce((F.col("last_seen") - F.col("first_seen")) / 86400.0, F.lit(0.0)).alias("active_days"),
    )


def scam_address_classifier(tx: DataFrame, scams: DataFrame, test_percent: int = 20) -> DataFrame:
    """Scam likelihood of every named address, learned from the reported list.

    Labels: 1 for addresses on the scam list (verbatim), 0 otherwise.  Addresses
    are split by a hash of the address into training and held-out rows; the
    logistic regression is fitted on the training rows with positives weighted up
    to balance the classes, and every address is scored.
    Columns: address, is_scam, score (probability), split ('train' or 'test').
    """
    listed = scams.select("address").distinct().withColumn("_listed", F.lit(1))
    labelled = (
        address_features(tx)
        .join(listed, "address", "left")
        .withColumn("is_scam", F.coalesce("_listed", F.lit(0)))
        .withColumn(
            "split",
            F.when(F.pmod(F.xxhash64("address"), F.lit(100)) < test_percent, F.lit("test")).otherwise(F.lit("train")),
        )
        .drop("_listed")
    )
    # Fitting reads the features several times (label counts, scaler, model,
    # scoring); checkpointing computes them once and cuts the lineage.
    labelled = checkpointed(labelled)
    train = labelled.where(F.col("split") == "train")
    counts = train.agg(F.sum("is_scam").alias("pos"), F.count(F.lit(1)).alias("n")).first()
    if counts["n"] == 0:
        # Nothing to learn from: every address (if any) gets no score.
        return labelled.select("address", "is_scam", F.lit(None).cast("double").alias("score"), "split")
    pos = max(counts["pos"] or 0, 1)
    ratio = max((counts["n"] - pos) / pos, 1.0)
    weighted = train.withColumn("_weight", F.when(F.col("is_scam") == 1, F.lit(ratio)).otherwise(F.lit(1.0)))
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=ADDRESS_FEATURES, outputCol="_raw"),
            StandardScaler(inputCol="_raw", outputCol="_features"),
            LogisticRegression(
                featuresCol="_features", labelCol="is_scam", weightCol="_weight",
                maxIter=100, regParam=0.001, probabilityCol="_probability",
            ),
        ]
    )
    model = pipeline.fit(weighted)
    scored = model.transform(labelled)
    return scored.select(
        "address",
        "is_scam",
        _probability_of_one("_probability").alias("score"),
        "split",
    )


def _probability_of_one(col: str):
    from pyspark.ml.functions import vector_to_array

    return vector_to_array(F.col(col)).getItem(1)


def held_out_auc(scored: DataFrame) -> float:
    """Area under the ROC curve of the scores on the held-out addresses."""
    test = scored.where(F.col("split") == "test").select(
        F.col("score").alias("rawPrediction"), F.col("is_scam").cast("double").alias("label")
    )
    return BinaryClassificationEvaluator(rawPredictionCol="rawPrediction", labelCol="label").evaluate(test)


def _daily_log_prices(tx: DataFrame) -> DataFrame:
    return (
        daily_average_gas_price(tx)
        .where(F.col("avg_gas_price") > 0)
        .select("day", F.col("avg_gas_price").cast("double").alias("actual"))
        .withColumn("_log_price", F.log("actual"))
    )


def gas_price_forecast(tx: DataFrame, horizon_days: int = 30) -> DataFrame:
    """Forecast the daily mean gas price for `horizon_days` after the last day with data.

    A linear regression of the log daily mean on time and weekday over all days.  A day's
    weight halves every `HALF_LIFE_DAYS`, so the trend follows changes of level.
    Columns: day, forecast (wei, a double).
    """
    daily = checkpointed(_daily_log_prices(tx))  # one row per day
    last = daily.agg(F.max("day")).first()[0]
    if last is None:
        return daily.sparkSession.createDataFrame([], "day date, forecast double")
    future = daily.sparkSession.range(1, horizon_days + 1).select(
        F.date_add(F.lit(last), F.col("id").cast("int")).alias("day")
    )
    return _fit_trend(daily, last).transform(_time_features(future)).select("day", F.exp("prediction").alias("forecast"))


def backtest_gas_price_forecast(tx: DataFrame, holdout_days: int = 30) -> DataFrame:
    """Fit on all but the last `holdout_days` days and compare with what happened.
    Columns: day, actual, forecast."""
    daily = checkpointed(_daily_log_prices(tx))
    cut = daily.agg(F.max("day")).first()[0] - dt.timedelta(days=holdout_days)
    model = _fit_trend(daily.where(F.col("day") <= F.lit(cut)), cut)
    later = daily.where(F.col("day") > F.lit(cut))
    return model.transform(_time_features(later)).select("day", "actual", F.exp("prediction").alias("forecast"))


def _fit_trend(daily: DataFrame, last: dt.date) -> PipelineModel:
    """Fit the trend to the daily series, the days before `last` weighing less and less."""
    age = F.datediff(F.lit(last), "day")
    return _trend_pipeline().fit(_time_features(daily).withColumn("_weight", F.pow(F.lit(0.5), age / HALF_LIFE_DAYS)))


def _time_features(df: DataFrame) -> DataFrame:
    return df.withColumn("_t", F.unix_date("day").cast("double")).withColumn(
        "_weekday", (F.pmod(F.unix_date("day") + 3, F.lit(7))).cast("double")
    )


def _trend_pipeline() -> Pipeline:
    return Pipeline(
        stages=[
            OneHotEncoder(inputCol="_weekday", outputCol="_weekday_vec", handleInvalid="keep"),
            VectorAssembler(inputCols=["_t", "_weekday_vec"], outputCol="_features"),
            LinearRegression(featuresCol="_features", labelCol="_log_price", weightCol="_weight", regParam=0.0),
        ]
    )


USE_FEATURES = ["tx_count", "senders", "total_value"]
TYPE_SEEDS = 20  # starting points tried until every type has contracts


def contract_types(tx: DataFrame, contracts: DataFrame, k: int = 5) -> DataFrame:
    """Group contracts into `k` types by how they are used: the transactions and the exact value
    they received, and from how many senders.

    The three are compared on a logarithmic scale, each with mean 0 and deviation 1.  Many
    contracts are used alike (most not at all), so clusters are learned from the different
    uses, each weighted by its contracts; equal use gives the same type.  With fewer than
    `k` different uses, each is a type of its own.
    """
    received = tx.select("to_address", "from_address", "value").where(F.col("to_address").isNotNull())
    per_sender = received.groupBy("to_address", "from_address").agg(F.count(F.lit(1)).alias("_n"), F.sum("value").alias("_value"))
    totals = per_sender.groupBy(F.col("to_address").alias("address")).agg(
        F.sum("_n").alias("tx_count"), F.count("from_address").alias("senders"), F.sum("_value").alias("total_value")
    )
    used = checkpointed(
        contracts.select("address").distinct().join(totals, "address", "left").select(
            "address", *[F.coalesce(c, F.lit(0)).cast("decimal(38,0)" if c == "total_value" else "bigint").alias(c) for c in USE_FEATURES]
        )
    )
    logs = [F.log1p(F.greatest(F.col(c).cast("double"), F.lit(0.0))) for c in USE_FEATURES]
    scale = used.agg(*[f(x) for x in logs for f in (F.avg, F.stddev_pop)]).first()
    scaled = [
        ((x - F.lit(scale[2 * i] or 0.0)) / F.lit(scale[2 * i + 1])) if scale[2 * i + 1] else F.lit(0.0) for i, x in enumerate(logs)
    ]
    uses = used.groupBy(*USE_FEATURES).agg(F.count(F.lit(1)).cast("double").alias("_contracts"))
    points = checkpointed(uses.withColumn("_features", array_to_vector(F.array(*scaled))))
    few = points.limit(k + 1).count()
    if few <= k:
        typed = points.withColumn("type", F.row_number().over(Window.orderBy(*USE_FEATURES)) - 1)  # at most k rows
    else:
        for seed in range(TYPE_SEEDS):
            model = KMeans(k=k, seed=seed, maxIter=200, tol=1e-9, featuresCol="_features", predictionCol="type", weightCol="_contracts").fit(points)
            typed = checkpointed(model.transform(points))
            if typed.select("type").distinct().count() == k:
                break
        else:
            raise RuntimeError(f"found no {k} types of contracts")
    types = typed.select(*USE_FEATURES, F.col("type").cast("int"))
    return used.join(types, USE_FEATURES).select("address", *USE_FEATURES, "type")
