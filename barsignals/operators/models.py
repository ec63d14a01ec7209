"""Learning from batch summaries: a trend forecast, a direction classifier, symbol clusters.

Fits are expressed as aggregates (least squares from sums) or as Spark ML
estimators, which train across the cluster. An estimator passes over its
input several times (scaling, then each solver iteration, then scoring), so
the feature table is checkpointed first: the pipeline from raw messages runs
once, and a lost executor re-reads the checkpoint instead of recomputing it.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barsignals.config import checkpoint_root
from barsignals.operators import batches
from barsignals.operators.reports import signals_with_history

FEATURES = ["ret_prev", "range_share", "delta_clipped", "volume_change", "is_sell", "is_buy"]


def predict_next_close(records: DataFrame, pattern: str = "prices", min_batches: int = 3) -> DataFrame:
    """Per symbol: least-squares trend of mean close over all but the latest batch, tested on the latest.

    The fit is one aggregate per symbol: Spark's `regr_slope` and
    `regr_intercept` over the batches that have a next batch (the others are
    passed as nulls, which the regression skips). They merge partial
    moments, so a symbol with billions of batches neither gathers in one
    task nor loses precision the way raw sums of squares would.
    """
    s = batches.summarise_topics(records, pattern, neighbours=(batches.NEXT,))
    fit = F.col("next_n") > 0
    x = F.when(fit, F.col("batch_id").cast("double"))
    y = F.when(fit, F.col("mean_close"))
    g = s.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("batches"),
        F.regr_intercept(y, x).alias("a"),
        F.regr_slope(y, x).alias("b"),
        F.max("batch_id").alias("last"),
        F.max_by("mean_close", "batch_id").alias("actual"))
    out = (g.where(F.col("batches") >= min_batches)
           .withColumn("predicted", F.col("a") + F.col("b") * F.col("last")))
    return out.select("symbol", "a", "b", "predicted", "actual",
                      F.abs(F.col("predicted") - F.col("actual")).alias("abs_error"))


def _direction_features(records: DataFrame, pattern: str) -> DataFrame:
    s = signals_with_history(records, pattern, (batches.PREVIOUS, batches.NEXT))
    d = F.col("delta_percentage")
    return (s.where(F.col("next_n") > 0)
            .withColumn("label", (F.col("next_mean_close") > F.col("mean_close")).cast("double"))
            .withColumn("ret_prev", F.when(F.col("previous_n") > 0,
                                           F.col("mean_close") / F.col("previous_mean_close") - 1).otherwise(0.0))
            .withColumn("range_share", F.when(F.col("mean_close") != 0,
                                              (F.col("mean_high") - F.col("mean_low")) / F.col("mean_close"))
                        .otherwise(0.0))
            .withColumn("delta_clipped", F.when(F.isnan(d), 0.0).otherwise(F.greatest(F.least(d, F.lit(1.0)),
                                                                                      F.lit(-1.0))))
            .withColumn("volume_change", F.when((F.col("previous_n") > 0) & (F.col("previous_mean_volume") > 0),
                                                F.log(F.greatest(F.col("mean_volume"), F.lit(1.0))
                                                      / F.col("previous_mean_volume"))).otherwise(0.0))
            .withColumn("is_sell", (F.col("position") == "sell").cast("double"))
            .withColumn("is_buy", (F.col("position") == "buy").cast("double"))
            .na.fill(0.0, FEATURES)
            .withColumn("is_test", F.abs(F.xxhash64("symbol", "batch_id")) % 5 == 0))


def direction_classifier(records: DataFrame, pattern: str = "prices") -> DataFrame:
    """Logistic regression predicting whether the next batch's mean close rises; held-out accuracy.

    Rows are split 80/20 by a hash of (symbol, batch), so the split repeats.
    Returns one row per split with rows, accuracy and the majority-class
    accuracy as a baseline.
    """
    checkpoint_root(records.sparkSession)
    data = _direction_features(records, pattern).checkpoint()
    train = data.where(~F.col("is_test"))
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="raw")
    scaler = StandardScaler(inputCol="raw", outputCol="features")
    model = Pipeline(stages=[assembler, scaler, LogisticRegression(maxIter=50, regParam=0.01)]).fit(train)
    scored = model.transform(data)
    rate = F.avg(F.col("label"))
    return (scored.withColumn("split", F.when(F.col("is_test"), "test").otherwise("train"))
            .groupBy("split")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("accuracy"),
                 F.greatest(rate, 1 - rate).alias("majority_accuracy")))


def cluster_symbols(records: DataFrame, pattern: str = "prices", k: int = 4, seed: int = 7) -> DataFrame:
    """Cluster symbols by the shape of their signal history with k-means.

    Features per symbol: sell, buy and hold shares, mean and standard
    deviation of the finite deltas (clipped to [-1, 1]), and the share of
    non-finite deltas. Returns symbol, cluster and the features.
    """
    checkpoint_root(records.sparkSession)
    s = signals_with_history(records, pattern)
    d = F.col("delta_percentage")
    finite = ~F.isnan(d) & (F.abs(d) != F.lit(float("inf")))
    clipped = F.when(finite, F.greatest(F.least(d, F.lit(1.0)), F.lit(-1.0)))
    feats = s.groupBy("symbol").agg(
        F.avg((F.col("position") == "sell").cast("double")).alias("sell_share"),
        F.avg((F.col("position") == "buy").cast("double")).alias("buy_share"),
        F.avg((F.col("position") == "hold").cast("double")).alias("hold_share"),
        F.coalesce(F.avg(clipped), F.lit(0.0)).alias("mean_delta"),
        F.coalesce(F.stddev_samp(clipped), F.lit(0.0)).alias("delta_volatility"),
        F.avg((~finite).cast("double")).alias("non_finite_share")).checkpoint()
    cols = ["sell_share", "buy_share", "hold_share", "mean_delta", "delta_volatility", "non_finite_share"]
    assembler = VectorAssembler(inputCols=cols, outputCol="raw")
    scaler = StandardScaler(inputCol="raw", outputCol="features", withMean=True)
    model = Pipeline(stages=[assembler, scaler, KMeans(k=k, seed=seed, predictionCol="cluster")]).fit(feats)
    return model.transform(feats).select("symbol", F.col("cluster").cast("int").alias("cluster"), *cols)
