"""The best crop sequence for every field over several seasons.

A field's plan depends only on its current crop and its soil, so plans are worked
out once for each such pair and joined to the fields. A season's score depends on the crop before it
alone: the best plan is found backwards, one season at a time, from the best
continuations after each crop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coop_analytics.operators.common import sized
from coop_analytics.operators.rotation import planted_soils, rule_scores

SEASONS = 4


def rotation_plan(fields: DataFrame, crops: DataFrame, prices: DataFrame, rules: DataFrame, seasons: int = SEASONS) -> DataFrame:
    """(field_id, season, crop_type_id, total_score, plan_score) for seasons 1 to ``seasons``.

    The plan of a field has the largest sum of ``rotation_by_rules`` scores at
    today's latest prices, and never the same crop twice running. Equal sums go to the
    lower crop in the first season that differs. Fields without a current crop or a possible plan get no rows.
    """
    if seasons < 1:
        raise ValueError("a plan needs at least one season")
    planted = planted_soils(fields)
    # Any crop can come before another within a plan, so every soil is scored after every crop.
    every_crop = crops.select(F.collect_set("crop_type_id")).scalar()
    keys = planted.groupBy("soil").agg(F.collect_set("prev").alias("prev")).select(
        "soil", F.explode(F.array_union("prev", every_crop)).alias("prev"))
    scores = rule_scores(keys, crops, prices, rules).where(F.col("total_score").isNotNull()).groupBy(
        "soil", "prev", F.col("crop_type_id").alias("crop")).agg(F.max("total_score").cast("decimal(38,5)").alias("score"))
    scores = sized(scores)
    # Crops in order break ties: the lower one in the first season that differs has the smaller array.
    best_first = Window.partitionBy("soil", "prev").orderBy(F.col("total").desc(), "plan")
    step = F.struct(F.col("crop").alias("crop_type_id"), F.col("score").alias("total_score"))
    plans = None
    for _ in range(seasons):
        if plans is None:
            longer = scores.withColumns({"total": F.col("score"), "plan": F.array(step)})
        else:
            later = plans.select(F.col("soil").alias("_soil"), F.col("prev").alias("crop"), F.col("total").alias("_total"),
                                 F.col("plan").alias("_plan"))
            longer = scores.join(later, "crop").where(F.col("soil").eqNullSafe(F.col("_soil"))).withColumns({
                "total": (F.col("score") + F.col("_total")).cast("decimal(38,5)"), "plan": F.concat(F.array(step), "_plan")})
        plans = longer.withColumn("_place", F.row_number().over(best_first)).where("_place = 1").select(
            "soil", "prev", "total", "plan")
    plans = sized(plans).withColumnsRenamed({"soil": "_soil", "prev": "_prev"})
    chosen = planted.join(plans, (F.col("prev") == F.col("_prev")) & F.col("soil").eqNullSafe(F.col("_soil")))
    return chosen.select("field_id", "total", F.posexplode("plan").alias("place", "step")).select(
        "field_id", (F.col("place") + 1).alias("season"), "step.crop_type_id",
        F.col("step.total_score").cast("decimal(22,5)").alias("total_score"), F.col("total").alias("plan_score"))
