"""What the cooperative grew: yearly production with totals, and yields by crop sequence."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coop_analytics.functions.decimals import trunc_div
from coop_analytics.functions.units import yield_bushels
from coop_analytics.operators.common import distinct_harvests, year_of


#: The harvests that one task adds up. More harvests make more tasks, not larger ones.
HARVESTS_PER_TASK = 100_000


def task_count(harvests: DataFrame) -> int:
    """How many tasks should share the harvests, whatever the session's number of shuffle partitions."""
    return 1 + harvests.count() // HARVESTS_PER_TASK


def field_crop_year(harvests: DataFrame, fields: DataFrame, tasks: int) -> DataFrame:
    """Bushels and harvests of every known field, calendar year and crop, with the field's columns.

    Harvests are dealt out by field over ``tasks`` first, which serves all sums by field.
    """
    columns = ["harvest_id", "field_id", "crop_type_id", "harvest_date", "quantity", "unit_type"]
    dated = distinct_harvests(harvests.where("harvest_date IS NOT NULL AND field_id IS NOT NULL").select(*columns).repartition(tasks, "field_id"))
    sums = dated.groupBy("field_id", year_of("harvest_date").alias("harvest_year"), "crop_type_id").agg(
        F.sum(yield_bushels(F.col("quantity"), F.col("unit_type"))).alias("total_yield"), F.count(F.lit(1)).alias("harvest_count"))
    return sums.join(fields.select("field_id", "member_id", "acreage", "soil_type"), "field_id")


def production_report(harvests: DataFrame, fields: DataFrame) -> DataFrame:
    """Production by year and crop, with rows for all crops of a year, all years of a crop, and everything.

    Fields, members and acreage count once in each row, however often they were harvested.
    """
    no_year, no_crop = F.lit(None).cast("int"), F.lit(None).cast("long")
    levels = [F.struct(F.lit(i).alias("level"), y.alias("harvest_year"), c.alias("crop_type_id")) for i, (y, c) in enumerate((
        (F.col("harvest_year"), F.col("crop_type_id")), (F.col("harvest_year"), no_crop), (no_year, F.col("crop_type_id")), (no_year, no_crop)))]
    tasks = task_count(harvests)
    rows = field_crop_year(harvests, fields, tasks).select("field_id", "member_id", "acreage", "total_yield", "harvest_count",
                                                           F.explode(F.array(*levels)).alias("of"))
    # First fields, then members: each step leaves one row where the next counts one.
    by_field = rows.groupBy("of", "member_id", "field_id").agg(
        F.first("acreage").alias("acreage"), F.sum("total_yield").alias("total_yield"), F.sum("harvest_count").alias("harvest_count"))
    sums = [F.sum(c).alias(c) for c in ("total_yield", "harvest_count", "acreage")]
    by_member = by_field.repartition(tasks, "member_id").groupBy("of", "member_id").agg(*sums, F.count(F.lit(1)).alias("field_count"))
    report = by_member.groupBy("of").agg(*sums, F.sum("field_count").alias("field_count"), F.count("member_id").alias("member_count"))
    return report.select("of.harvest_year", "of.crop_type_id", F.col("total_yield").cast("decimal(22,2)").alias("total_yield"),
                         "harvest_count", "field_count", "member_count", F.col("acreage").cast("decimal(20,2)").alias("harvested_acreage"))


def crop_sequence_yields(harvests: DataFrame, fields: DataFrame) -> DataFrame:
    """What each crop yielded per acre, by the crop of the year before and the soil.

    A field's crop of a year is the one with the most bushels, the lower id among
    equals. A season needs a crop in the year just before.
    """
    usable = fields.where("acreage > 0").withColumn("soil_type", F.lower(F.trim("soil_type")))
    best = F.max_by(F.struct("crop_type_id", "total_yield"), F.struct("total_yield", -F.col("crop_type_id"))).alias("best")
    crops = field_crop_year(harvests, usable, task_count(harvests)).groupBy("field_id", "harvest_year").agg(
        best, F.first("acreage").alias("acreage"), F.first("soil_type").alias("soil_type"))
    # A field has one row a year, so its window stays small.
    by_year = Window.partitionBy("field_id").orderBy("harvest_year")
    before = F.lag(F.struct("harvest_year", "best.crop_type_id")).over(by_year)
    seasons = crops.withColumn("before", before).where(F.col("before.harvest_year") == F.col("harvest_year") - 1)
    sums = seasons.groupBy(F.col("before.crop_type_id").alias("previous_crop_id"), "soil_type", F.col("best.crop_type_id").alias("crop_type_id")).agg(
        F.count(F.lit(1)).alias("season_count"), F.sum("best.total_yield").cast("decimal(22,2)").alias("total_yield"),
        F.sum("acreage").cast("decimal(20,2)").alias("total_acreage"))
    return sums.withColumn("yield_per_acre", trunc_div(F.col("total_yield"), F.col("total_acreage"), 6))
