"""Health advice lists chosen by advice tier from a replaceable message table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smogline.functions.indices import advice_tier

AUDIENCES = ["general", "sensitive_groups", "actions"]
TIERS = [1, 2, 3]


def advice_lists(messages: DataFrame) -> DataFrame:
    """One row per tier with the three ordered message lists (empty when none)."""

    def ordered(audience: str):
        picked = F.collect_list(
            F.when(F.col("audience") == audience, F.struct(F.col("position"), F.col("message")))
        )
        return F.transform(F.sort_array(picked), lambda x: x["message"]).alias(audience)

    return messages.groupBy(F.col("tier").cast("int").alias("advice_tier")).agg(*[ordered(a) for a in AUDIENCES])


def with_advice(df: DataFrame, messages: DataFrame, risk_col: str, aqi_col: str) -> DataFrame:
    """Add advice_tier and the general, sensitive_groups and actions lists.

    A tier without messages has empty lists; rows without a tier have none.
    """
    tiers = F.broadcast(advice_lists(messages.where(F.col("tier").isin(TIERS))))
    tiered = df.withColumn("advice_tier", advice_tier(F.col(risk_col), F.col(aqi_col)))
    joined = tiered.join(tiers, on="advice_tier", how="left")
    empty = F.when(F.col("advice_tier").isNotNull(), F.array().cast("array<string>"))
    return joined.withColumns({a: F.coalesce(F.col(a), empty) for a in AUDIENCES})

