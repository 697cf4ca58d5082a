"""Version history of customer attributes over the load order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.operators.ordered import DEFAULT_CHUNK, lag_within_key, running_count_within_key
from starloom.plans import dimensions


def customer_change_history(valid: DataFrame, chunk: int = DEFAULT_CHUNK) -> DataFrame:
    """One row per version of each customer email's nine attributes.

    A version starts at the email's first row and wherever the attributes
    differ from the email's previous row. The scans are chunked by seq, so a
    customer with a large share of the rows is still processed in parallel.
    """
    spec = dimensions.customer()
    names = list(spec.attrs)
    rows = valid.select("customer_email", "seq", *[c.alias(n) for n, c in spec.attrs.items()])
    rows = lag_within_key(rows, ["customer_email"], "seq", F.struct(*names), "_prev", chunk)
    starts = F.col("_prev").isNull() | ~F.col("_prev").eqNullSafe(F.struct(*names))
    rows = rows.withColumn("_start", starts)
    versions = running_count_within_key(rows.where("_start"), ["customer_email"], "seq",
                                        F.lit(True), "version", chunk)
    versions = versions.select("customer_email", F.col("version").cast("int"),
                               F.col("seq").alias("from_seq"), *names)
    nxt = versions.select("customer_email", (F.col("version") - 1).cast("int").alias("version"),
                          F.col("from_seq").alias("to_seq"))
    out = versions.join(nxt, ["customer_email", "version"], "left")
    return out.select("customer_email", "version", "from_seq", "to_seq",
                      F.col("to_seq").isNull().alias("is_current"), *names)
