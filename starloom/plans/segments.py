"""Customer behaviour segments: k-means over purchase features."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.session import materialize, new_run_dir


def customer_features(star: dict[str, DataFrame]) -> DataFrame:
    """Per customer with facts: revenue, facts, units, recency in days
    before the last sale date in the fact, and pet type."""
    dates = star["dim_date"].select(F.col("date_id").alias("sale_date_id"), "full_date")
    facts = star["fact_sales"].join(dates, "sale_date_id")
    last_day = facts.agg(F.max("full_date")).first()[0]
    per = facts.groupBy("customer_id").agg(
        F.coalesce(F.sum("sale_total_price"), F.lit(0)).cast("double").alias("revenue"),
        F.count(F.lit(1)).alias("facts"),
        F.coalesce(F.sum("sale_quantity"), F.lit(0)).cast("double").alias("units"),
        F.datediff(F.lit(last_day), F.max("full_date")).alias("recency_days"),
    )
    pets = star["dim_customer"].select("customer_id", F.coalesce("pet_type", F.lit("unknown")).alias("pet_type"))
    return per.join(pets, "customer_id", "left").fillna({"pet_type": "unknown"})


def customer_segments(star: dict[str, DataFrame], k: int = 4, seed: int = 7) -> DataFrame:
    """Assign each customer a segment (0..k-1) by k-means on scaled
    revenue, frequency, units, recency and one-hot pet type."""
    # Every stage of the pipeline reads the features again
    feats = materialize(customer_features(star), new_run_dir(star["fact_sales"].sparkSession, "features"))
    pipeline = Pipeline(stages=[
        StringIndexer(inputCol="pet_type", outputCol="pet_idx", handleInvalid="keep"),
        OneHotEncoder(inputCols=["pet_idx"], outputCols=["pet_vec"]),
        VectorAssembler(inputCols=["revenue", "facts", "units", "recency_days"], outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="scaled", withMean=True, withStd=True),
        VectorAssembler(inputCols=["scaled", "pet_vec"], outputCol="features"),
        KMeans(k=k, seed=seed, featuresCol="features", predictionCol="segment"),
    ])
    model = pipeline.fit(feats)
    return model.transform(feats).select(
        "customer_id", F.col("segment").cast("int"), "revenue", "facts", "units",
        "recency_days", "pet_type")
