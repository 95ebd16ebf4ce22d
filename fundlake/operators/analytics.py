"""Approximate summaries and a fund-type model over the fund data."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlake.operators.common import latest_by

# percentile_approx accuracy: rank error at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10000
# Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.01


def return_quantiles_by_type(report: DataFrame, registry: DataFrame) -> DataFrame:
    """Approximate quartiles of one-year returns of registered tracked funds, per fund type.

    Each distinct ISIN contributes its ``abs_1y`` once; null values are skipped.
    """
    per_isin = (report.where(F.col("isin").isNotNull())
                .groupBy("isin").agg(F.max("abs_1y").alias("abs_1y"))
                .where(F.col("abs_1y").isNotNull()))
    typed = per_isin.join(registry.select("isin", "fund_type").dropDuplicates(["isin"]), "isin")
    q = F.percentile_approx("abs_1y", [0.25, 0.5, 0.75], QUANTILE_ACCURACY)
    out = typed.groupBy("fund_type").agg(F.count(F.lit(1)).cast("bigint").alias("n"), q.alias("_q"))
    return out.select("fund_type", "n", F.col("_q")[0].alias("p25"), F.col("_q")[1].alias("p50"),
                      F.col("_q")[2].alias("p75"))


def priced_schemes_per_day(clean: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Approximate count of distinct schemes with a price on each date (HyperLogLog++)."""
    return clean.groupBy("nav_date").agg(
        F.approx_count_distinct("scheme_code", rsd).cast("bigint").alias("schemes"))


def unregistered_feed_schemes(feed: DataFrame, registry: DataFrame) -> DataFrame:
    """Feed schemes with no registered ISIN on any line of any day, one row per code (last line wins)."""
    reg = registry.select(F.col("isin").alias("_isin")).where(F.col("_isin").isNotNull()).distinct()
    isins = feed.select("scheme_code", F.explode(F.array("isin_payout", "isin_reinvest")).alias("_isin"))
    known = isins.distinct().join(reg, "_isin", "left_semi").select("scheme_code").distinct()
    return latest_by(feed.join(known, "scheme_code", "left_anti"), ["scheme_code"], [F.col("feed_date"), F.col("line_no")],
                     ["isin_payout", "isin_reinvest", "scheme_name"])


def fund_type_pipeline(num_features: int = 1 << 16):
    """Word and word-pair features of scheme names feeding a multinomial naive Bayes model."""
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import NaiveBayes
    from pyspark.ml.feature import HashingTF, NGram, RegexTokenizer, SQLTransformer

    return Pipeline(stages=[
        RegexTokenizer(inputCol="scheme_name", outputCol="words", pattern=r"[^\p{L}\p{N}]+", toLowercase=True),
        NGram(n=2, inputCol="words", outputCol="pairs"),
        SQLTransformer(statement="SELECT *, concat(words, pairs) AS terms FROM __THIS__"),
        HashingTF(inputCol="terms", outputCol="features", numFeatures=num_features),
        NaiveBayes(featuresCol="features", labelCol="label", smoothing=1.0, modelType="multinomial"),
    ])


def train_fund_type_model(registry: DataFrame):
    """Fit the name model on registered funds' names and fund types.

    Returns ``(model, labels)``; ``labels[i]`` is the fund type of class ``i``.
    """
    from pyspark.ml.feature import StringIndexer

    train = registry.where(F.col("scheme_name").isNotNull() & F.col("fund_type").isNotNull()).select(
        "scheme_name", "fund_type")
    indexer = StringIndexer(inputCol="fund_type", outputCol="label").fit(train)
    model = fund_type_pipeline().fit(indexer.transform(train))
    return model, list(indexer.labels)


def predict_fund_type(model, labels: list[str], schemes: DataFrame) -> DataFrame:
    """Predicted fund type and its probability for rows with a ``scheme_name``."""
    from pyspark.ml.functions import vector_to_array

    scored = model.transform(schemes)
    names = F.array(*[F.lit(x) for x in labels])
    return scored.select(*schemes.columns,
                         F.element_at(names, F.col("prediction").cast("int") + 1).alias("predicted_type"),
                         F.array_max(vector_to_array("probability")).alias("probability"))


def fund_type_classifier(feed: DataFrame, registry: DataFrame) -> DataFrame:
    """Predict the fund type of feed schemes missing from the registry from their names."""
    model, labels = train_fund_type_model(registry)
    return predict_fund_type(model, labels, unregistered_feed_schemes(feed, registry)).select(
        "scheme_code", "scheme_name", "isin_payout", "isin_reinvest", "predicted_type", "probability")
