"""Member settlement: yields, grades, quality bonus, dominant crop and payments.

The settlement procedure this replaces ran once per member and year and joined
harvests to fields three times. Here every member and year is settled in one
pass: harvests are aggregated once to (field, year, crop), joined to their
member, and rolled up from there, so the fact table is shuffled once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, LongType

from coop_analytics.functions.decimals import checked_cast, dlit, exact_product
from coop_analytics.functions.grades import grade_hundredths, grade_value, rounded_mean
from coop_analytics.functions.units import yield_bushels
from coop_analytics.operators.common import distinct_harvests, year_of
from coop_analytics.operators.prices import crop_year_end_prices, year_end_prices

MULTIPLIER_TYPE = DecimalType(5, 3)


def _harvest_measures(harvests: DataFrame) -> DataFrame:
    """Distinct harvests with their year, bushels and numeric grade parts."""
    h = distinct_harvests(
        harvests,
        ["harvest_id", "field_id", "crop_type_id", "harvest_date", "quantity", "unit_type", "grade_code"],
    )
    return _measured(h)


def _measured(harvests: DataFrame, *more: str) -> DataFrame:
    return harvests.select(
        *more,
        "field_id",
        "crop_type_id",
        year_of("harvest_date").alias("settlement_year"),
        yield_bushels(F.col("quantity"), F.col("unit_type")).alias("yield"),
        grade_hundredths(F.col("grade_code")).alias("grade_h"),
    )


def member_crop_year(harvests: DataFrame, fields: DataFrame) -> DataFrame:
    """Sums per (member, year, crop) over distinct harvests on known fields.

    settlement_year is NULL for harvests without a date; those rows feed only
    the all-years dominant crop. Columns: member_id, settlement_year,
    crop_type_id, total_yield decimal(22,2), harvest_count, grade_sum (hundredths),
    grade_count.
    """
    per_field = (
        _harvest_measures(harvests)
        .groupBy("field_id", "settlement_year", "crop_type_id")
        .agg(
            F.sum("yield").alias("total_yield"),
            F.count(F.lit(1)).alias("harvest_count"),
            F.sum("grade_h").alias("grade_sum"),
            F.count("grade_h").alias("grade_count"),
        )
    )
    owners = fields.select("field_id", "member_id")
    return (
        per_field.join(owners, "field_id", "inner")
        .groupBy("member_id", "settlement_year", "crop_type_id")
        .agg(
            F.sum("total_yield").alias("total_yield"),
            F.sum("harvest_count").alias("harvest_count"),
            F.sum("grade_sum").alias("grade_sum"),
            F.sum("grade_count").alias("grade_count"),
        )
        .withColumn("total_yield", checked_cast(F.col("total_yield"), 22, 2, "total_yield"))
    )


MEMBER_CROP_YEAR = ["member_id", "settlement_year", "crop_type_id"]


def owned_crop_year(harvests: DataFrame, fields: DataFrame) -> DataFrame:
    """``member_crop_year`` for lookups: harvests meet their owners before anything is summed, so a
    condition on the member leaves only that member's harvests to read and sum."""
    owned = harvests.join(fields.select("field_id", "member_id"), "field_id").select(
        "harvest_id", "member_id", "field_id", "crop_type_id", "harvest_date", "quantity", "unit_type", "grade_code").distinct()
    return _summed(_measured(owned, "member_id").withColumn("sign", F.lit(1)))


def crop_year_changes(images: DataFrame, fields: DataFrame) -> DataFrame:
    """What changed harvests add to the sums of ``member_crop_year``.

    ``images`` holds harvest rows with a ``sign``: 1 for a row that now counts, -1 for one that no longer does.
    """
    return _summed(_measured(images, "sign").join(fields.select("field_id", "member_id"), "field_id"))


def _summed(measured: DataFrame) -> DataFrame:
    sign = F.col("sign")
    return measured.groupBy(*MEMBER_CROP_YEAR).agg(
        F.sum(F.col("yield") * sign).cast("decimal(22,2)").alias("total_yield"),
        F.sum(sign).cast("long").alias("harvest_count"),
        F.sum(F.col("grade_h") * sign).cast("long").alias("grade_sum"),
        F.sum(F.when(F.col("grade_h").isNotNull(), sign)).cast("long").alias("grade_count"))


def added_up(parts: DataFrame) -> DataFrame:
    """``member_crop_year`` from its parts: the sums of a starting table and later changes."""
    sums = [F.sum(F.coalesce(c, F.lit(0))).cast(t).alias(c) for c, t in (
        ("total_yield", "decimal(22,2)"), ("harvest_count", "long"), ("grade_sum", "long"), ("grade_count", "long"))]
    return parts.groupBy(*MEMBER_CROP_YEAR).agg(*sums).where(F.col("harvest_count") > 0)


def member_crop_yield(harvests: DataFrame, fields: DataFrame) -> DataFrame:
    """Bushels, harvest count and rounded mean grade per member, year and crop."""
    mcy = member_crop_year(harvests, fields).where(F.col("settlement_year").isNotNull())
    return mcy.select(
        "member_id",
        "settlement_year",
        "crop_type_id",
        F.col("total_yield").cast(DecimalType(22, 2)).alias("total_yield"),
        F.col("harvest_count").cast(LongType()).alias("harvest_count"),
        rounded_mean(F.col("grade_sum"), F.col("grade_count")).alias("average_grade"),
    )


def _member_year(mcy: DataFrame) -> DataFrame:
    return (
        mcy.where(F.col("settlement_year").isNotNull())
        .groupBy("member_id", "settlement_year")
        .agg(
            F.sum("total_yield").alias("total_yield"),
            F.sum("grade_sum").alias("grade_sum"),
            F.sum("grade_count").alias("grade_count"),
        )
        .select(
            "member_id",
            "settlement_year",
            checked_cast(F.col("total_yield"), 12, 2, "member total_yield").alias("total_yield"),
            rounded_mean(F.col("grade_sum"), F.col("grade_count")).alias("average_grade"),
        )
    )


def member_yield(harvests: DataFrame, fields: DataFrame) -> DataFrame:
    """Bushels per member and calendar year, all crops together (decimal(12,2))."""
    return _member_year(member_crop_year(harvests, fields)).select(
        "member_id", "settlement_year", "total_yield")


def member_grade(harvests: DataFrame, fields: DataFrame) -> DataFrame:
    """Rounded mean numeric grade per member and year; NULL when none is numeric."""
    return _member_year(member_crop_year(harvests, fields)).select(
        "member_id", "settlement_year", "average_grade")


def multiplier_for(average_grade: Column) -> Column:
    """Quality bonus from the rounded mean grade: 1.150 from 90, 1.100 from 80,
    1.050 from 70, otherwise (NULL included) 1.000."""
    return (
        F.when(average_grade >= dlit(90), dlit("1.150"))
        .when(average_grade >= dlit(80), dlit("1.100"))
        .when(average_grade >= dlit(70), dlit("1.050"))
        .otherwise(dlit("1.000"))
        .cast(MULTIPLIER_TYPE)
    )


def quality_multiplier(harvests: DataFrame, fields: DataFrame) -> DataFrame:
    g = member_grade(harvests, fields)
    return g.withColumn("quality_multiplier", multiplier_for(F.col("average_grade")))


def dominant_crops(mcy: DataFrame) -> DataFrame:
    """``dominant_crop`` from the sums of ``member_crop_year``."""
    return _with_dominant(mcy).where(F.col("crop_type_id") == F.col("dominant_crop")).select(
        "member_id",
        F.col("dominant_crop").alias("crop_type_id"),
        F.col("dominant_total").alias("total_yield"),
    ).distinct()


def _with_dominant(mcy: DataFrame) -> DataFrame:
    """Tag every (member, year, crop) row with the member's dominant crop over all years.

    The rows are shuffled once by member; the per-crop totals, the member's
    best crop and any later roll-up by (member, year) all run on that
    partitioning without another exchange. The rows are aggregates, at most
    fields x years x crops per member, so a member with many harvests does not
    make one task large.
    """
    by_member = mcy.repartition("member_id")
    per_crop = Window.partitionBy("member_id", "crop_type_id")
    best_first = Window.partitionBy("member_id").orderBy(
        F.col("crop_total").desc(), F.col("crop_type_id").asc())
    tagged = by_member.withColumn("crop_total", F.sum("total_yield").over(per_crop))
    return (tagged.withColumn("dominant_crop", F.first("crop_type_id").over(best_first))
            .withColumn("dominant_total", checked_cast(F.first("crop_total").over(best_first), 22, 2,
                                                       "dominant total_yield")))


def dominant_crop(harvests: DataFrame, fields: DataFrame) -> DataFrame:
    """Each member's highest-yield crop over all years; ties to the lowest crop id."""
    return dominant_crops(member_crop_year(harvests, fields))


PAYMENT_COLUMNS = [
    "member_id",
    "settlement_year",
    "total_yield",
    "average_grade",
    "quality_multiplier",
    "crop_type_id",
    "price_per_bushel",
    "total_payment",
]


def payment(total_yield: Column, price: Column, multiplier: Column, precision: int = 19) -> Column:
    """yield x price x multiplier, exact, rounded half away from zero to 4 places."""
    return exact_product([(total_yield, 2), (price, 4), (multiplier, 3)], precision, 4, "total_payment")


def member_payments(harvests: DataFrame, fields: DataFrame, prices: DataFrame,
                    member_id: int | None = None, year: int | None = None) -> DataFrame:
    """Grade-adjusted payment for every member and year with harvests.

    The member's crop is its dominant crop over all years; its price is the
    quote on the settlement year's last market date, NULL when that crop was
    not quoted that day. The optional filters narrow the result; the dominant
    crop is still taken over all of the member's years.
    """
    if member_id is not None:
        fields = fields.where(F.col("member_id") == F.lit(member_id))
    return payments_from(member_crop_year(harvests, fields), prices, year)


def payments_from(crop_years: DataFrame, prices: DataFrame, year: int | None = None) -> DataFrame:
    """``member_payments`` from the sums of ``member_crop_year``."""
    tagged = _with_dominant(crop_years)
    years = (
        tagged.where(F.col("settlement_year").isNotNull())
        .groupBy("member_id", "settlement_year")
        .agg(
            F.sum("total_yield").alias("total_yield"),
            F.sum("grade_sum").alias("grade_sum"),
            F.sum("grade_count").alias("grade_count"),
            F.first("dominant_crop").alias("crop_type_id"),
        )
    )
    if year is not None:
        years = years.where(F.col("settlement_year") == F.lit(year))
    years = years.select(
        "member_id",
        "settlement_year",
        checked_cast(F.col("total_yield"), 12, 2, "member total_yield").alias("total_yield"),
        rounded_mean(F.col("grade_sum"), F.col("grade_count")).alias("average_grade"),
        "crop_type_id",
    )
    yep = year_end_prices(prices).select("settlement_year", "crop_type_id", "price_per_bushel")
    if year is not None:
        yep = yep.where(F.col("settlement_year") == F.lit(year))
    out = (
        years.withColumn("quality_multiplier", multiplier_for(F.col("average_grade")))
        .join(yep, ["settlement_year", "crop_type_id"], "left")
        .withColumn(
            "total_payment",
            payment(F.col("total_yield"), F.col("price_per_bushel"), F.col("quality_multiplier")),
        )
    )
    return out.select(*PAYMENT_COLUMNS)


def year_settlement(harvests: DataFrame, fields: DataFrame, prices: DataFrame, year: int) -> DataFrame:
    """member_payments rows of one settlement year."""
    return member_payments(harvests, fields, prices, year=year)


def bad_grades(harvests: DataFrame, fields: DataFrame) -> DataFrame:
    """Members and years with a grade that is neither NULL nor a number, with the least such grade."""
    bad = harvests.where(F.col("grade_code").isNotNull() & grade_value(F.col("grade_code")).isNull())
    return bad.join(fields.select("field_id", "member_id"), "field_id").groupBy(
        "member_id", year_of("harvest_date").alias("settlement_year")).agg(F.min("grade_code").alias("grade_code"))


def member_payment_history(harvests: DataFrame, fields: DataFrame, prices: DataFrame, member_id: int) -> DataFrame:
    """The payments of every year in which one member has a harvest; reads only that member's harvests."""
    own = fields.where(F.col("member_id") == F.lit(member_id))
    return member_payments(harvests.join(own.select("field_id"), "field_id", "left_semi"), own, prices, member_id=member_id)


def settlement_adjustments(old: DataFrame, new: DataFrame) -> DataFrame:
    """Members and years whose payment differs between two settlements, with the amount owed to the member."""
    key = ["member_id", "settlement_year"]
    both = old.select(*key, F.col("total_payment").alias("old_payment")).join(
        new.select(*key, F.col("total_payment").alias("new_payment")), key, "full")
    zero = F.lit(0).cast("decimal(19,4)")
    owed = F.coalesce("new_payment", zero) - F.coalesce("old_payment", zero)
    return both.where(~F.col("old_payment").eqNullSafe(F.col("new_payment"))).withColumn("adjustment", owed.cast("decimal(20,4)"))


def member_payment_lookup(harvests: DataFrame, fields: DataFrame, prices: DataFrame,
                          member_id: int, year: int) -> DataFrame:
    """Exactly one row for (member, year), as the procedure's single call returns.

    Fails, as the procedure's cast does, when a harvest of that member dated in
    that year has a grade that is neither NULL nor numeric.
    """
    mf = fields.where(F.col("member_id") == F.lit(member_id))
    start = F.make_date(F.lit(year), F.lit(1), F.lit(1))
    end = F.make_date(F.lit(year + 1), F.lit(1), F.lit(1))
    own = harvests.join(mf.select("field_id"), "field_id", "left_semi")
    in_year = own.where((F.col("harvest_date") >= start) & (F.col("harvest_date") < end))
    guarded = in_year.withColumn(
        "grade_code",
        F.when(
            F.col("grade_code").isNotNull() & grade_value(F.col("grade_code")).isNull(),
            F.raise_error(F.concat(F.lit("grade_code is not numeric: "), F.col("grade_code"))),
        ).otherwise(F.col("grade_code")),
    )
    other = own.where(~((F.col("harvest_date") >= start) & (F.col("harvest_date") < end))
                      | F.col("harvest_date").isNull())
    bulk = member_payments(guarded.unionByName(other), mf, prices, member_id=member_id, year=year)
    spine = harvests.sparkSession.range(1).select(
        F.lit(member_id).cast("bigint").alias("member_id"), F.lit(year).cast("int").alias("settlement_year"))
    dom = dominant_crop(own, mf).select("member_id", F.col("crop_type_id").alias("dom_crop"))
    yep = year_end_prices(prices).where(F.col("settlement_year") == F.lit(year)).select(
        F.col("crop_type_id").alias("dom_crop"), F.col("price_per_bushel").alias("dom_price"))
    filled = (
        spine.join(bulk, ["member_id", "settlement_year"], "left")
        .join(dom, "member_id", "left")
        .join(yep, "dom_crop", "left")
    )
    has_row = F.col("total_yield").isNotNull() | F.col("quality_multiplier").isNotNull()
    return filled.select(
        "member_id",
        "settlement_year",
        "total_yield",
        "average_grade",
        F.coalesce(F.col("quality_multiplier"), dlit("1.000").cast(MULTIPLIER_TYPE)).alias("quality_multiplier"),
        F.when(has_row, F.col("crop_type_id")).otherwise(F.col("dom_crop")).alias("crop_type_id"),
        F.when(has_row, F.col("price_per_bushel")).otherwise(F.col("dom_price")).alias("price_per_bushel"),
        "total_payment",
    )


def band_multiplier(scored: DataFrame, bands: DataFrame) -> DataFrame:
    """Attach a grade band multiplier to rows with crop_type_id and average_grade.

    A crop with bands of its own uses only those; other crops use the default
    matrix (NULL crop_type_id). A band covers min_grade inclusive to max_grade
    exclusive; no band or a NULL grade gives 1.000. The band table is tiny and
    joined on the crop key plus a range condition.
    """
    own_crops = bands.where(F.col("crop_type_id").isNotNull()).select("crop_type_id").distinct()
    own = own_crops.withColumn("_own", F.lit(True))
    keyed = scored.join(own, "crop_type_id", "left").withColumn(
        "_matrix", F.when(F.col("_own"), F.col("crop_type_id")))
    b = bands.select(
        F.col("crop_type_id").alias("_b_crop"), "min_grade", "max_grade", F.col("multiplier").alias("_b_mult"))
    cond = (
        F.col("_matrix").eqNullSafe(F.col("_b_crop"))
        & (F.col("average_grade") >= F.col("min_grade"))
        & (F.col("average_grade") < F.col("max_grade"))
    )
    joined = keyed.join(b, cond, "left")
    return joined.withColumn(
        "quality_multiplier",
        F.coalesce(F.col("_b_mult"), dlit("1.000")).cast(MULTIPLIER_TYPE),
    ).drop("_own", "_matrix", "_b_crop", "min_grade", "max_grade", "_b_mult")


def settlement_by_crop(harvests: DataFrame, fields: DataFrame, prices: DataFrame,
                       bands: DataFrame) -> DataFrame:
    """Pays each crop at its own year-end price with multipliers from a grade matrix."""
    mcy = member_crop_yield(harvests, fields)
    cyp = crop_year_end_prices(prices).select("settlement_year", "crop_type_id", "price_per_bushel")
    priced = mcy.join(cyp, ["settlement_year", "crop_type_id"], "left")
    banded = band_multiplier(priced, bands)
    return banded.select(
        "member_id",
        "settlement_year",
        "crop_type_id",
        "total_yield",
        "average_grade",
        "quality_multiplier",
        "price_per_bushel",
        payment(F.col("total_yield"), F.col("price_per_bushel"), F.col("quality_multiplier"),
                precision=38).alias("total_payment"),
    )


def member_settlement_report(payments: DataFrame, members: DataFrame) -> DataFrame:
    """Payment rows with member number, name and status for mailing; rows of
    members without an account keep NULLs there."""
    m = members.select(
        "member_id",
        "member_number",
        F.concat(F.col("first_name"), F.lit(" "), F.col("last_name")).alias("member_name"),
        "status",
    )
    return payments.join(m, "member_id", "left").select(
        *PAYMENT_COLUMNS, "member_number", "member_name", "status")
