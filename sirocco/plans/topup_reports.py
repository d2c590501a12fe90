"""Top-up reports: revenue by day and shop, hourly profiles, retailer rankings,
streaks and totals, subscriber recency, bundle pricing and popularity,
blocklist audits, approximate statistics and a per-retailer forecast.

Every job takes ``(spark, data_dir)`` and reads the landed top-up documents
through the load transforms, so the figures match the processed tables.
Aggregations are partial (map-side) before their shuffle; windows run only
over pre-aggregated rows (one per retailer and day or month), so the retailer
that makes a tenth of all top-ups is no hot spot.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sirocco.functions import json_fields as J
from sirocco.operators.aggregates import money_sum, month_start, space_trimmed
from sirocco.operators.parties import transform_shops
from sirocco.operators.pricing import price_at
from sirocco.operators.topups import blocked_only
from sirocco.plans.loader import TABLE_SOURCES, Loader
from sirocco.session import checkpoint_dir
from sirocco.settings import DEFAULT_NOW, POS_DB
from sirocco.sources.payloads import is_object_text


def _valid(df: DataFrame) -> DataFrame:
    return df.filter(F.col("is_valid"))


def daily_revenue_by_shop(topuplights: DataFrame) -> DataFrame:
    """Valid revenue and valid/invalid counts per local day and shop."""
    valid = F.col("is_valid")
    return topuplights.groupBy(F.to_date("created_at").alias("day"), "shop_name").agg(
        F.count_if(valid).alias("valid_topups"),
        F.coalesce(money_sum(F.when(valid, F.col("amount"))), F.lit(0.0)).alias("revenue"),
        F.count_if(~valid).alias("invalid_topups"),
    )


def daily_topup_revenue_by_shop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid airtime revenue per local day and shop, with rejected top-ups counted."""
    return daily_revenue_by_shop(Loader(spark, data_dir).topuplights())


def region_revenue(topuplights: DataFrame, shops: DataFrame, regions: DataFrame) -> DataFrame:
    """Valid revenue per month and region, by the place of the retailer's latest shop.

    ``regions``: city, region. Top-ups are summed per retailer first, so the one that
    makes a tenth of them is a few rows in the joins.
    """
    place = lambda c: F.nullif(F.lower(F.regexp_replace(c, r"^\s+|\s+$", "")), F.lit(""))
    regions = regions.filter(F.trim("region") != "").select(place("city").alias("place"), "region").dropna()
    regions = regions.groupBy("place").agg(F.min("region").alias("region"))
    latest = shops.filter("is_valid and owner is not null").groupBy(F.col("owner").alias("retailer_id")).agg(
        F.max(F.struct("first_seen_date", "id", "gouvernorat")).alias("shop")
    ).select("retailer_id", place("shop.gouvernorat").alias("place"))
    sold = topuplights.filter("is_valid").groupBy(month_start("created_at").alias("month"), "retailer_id").agg(
        F.count("*").alias("topups"), money_sum("amount").alias("revenue")
    )
    placed = sold.join(latest, "retailer_id", "left").join(regions, "place", "left")
    return placed.groupBy("month", "region").agg(F.sum("topups").alias("topups"), money_sum("revenue").alias("revenue"))


def region_topup_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid airtime revenue per month and region of the retailer's outlet."""
    loader = Loader(spark, data_dir)
    text = lambda name: F.expr(J.string_or_null(J.field("v", f"$.{name}"))).alias(name)
    regions = loader.objects([(POS_DB, "regions")]).select(text("city"), text("region"))
    return region_revenue(loader.topuplights(), transform_shops(loader.outlet_objects("shops"), loader.now), regions)


def hourly_topup_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid airtime top-ups per shop and local hour of day."""
    rows = _valid(Loader(spark, data_dir).topuplights())
    return rows.groupBy("shop_name", F.hour("created_at").alias("hour")).agg(
        F.count(F.lit(1)).alias("topups"), money_sum("amount").alias("amount")
    )


def top_retailers_by_month(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` retailers with the largest valid airtime amount in each month."""
    rows = _valid(Loader(spark, data_dir).topuplights())
    monthly = rows.groupBy(month_start("created_at").alias("month"), "retailer_id").agg(
        money_sum("amount").alias("amount"), F.count(F.lit(1)).alias("topups")
    )
    w = Window.partitionBy("month").orderBy(F.desc("amount"), F.asc("retailer_id"))
    ranked = monthly.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
    return ranked.select("month", "rank", "retailer_id", "amount", "topups")


def retailer_active_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maximal runs of consecutive local days with a valid airtime top-up, per retailer."""
    rows = _valid(Loader(spark, data_dir).topuplights())
    daily = rows.groupBy("retailer_id", F.to_date("created_at").alias("day")).agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("retailer_id").orderBy("day")
    islands = daily.withColumn("_island", F.date_sub("day", F.row_number().over(w).cast("int")))
    return islands.groupBy("retailer_id", "_island").agg(
        F.min("day").alias("streak_start"), F.max("day").alias("streak_end"), F.sum("n").alias("topups")
    ).select(
        "retailer_id", "streak_start", "streak_end",
        (F.datediff("streak_end", "streak_start") + 1).alias("days"),
        F.col("topups").cast("bigint").alias("topups"),
    )


def msisdn_recharge_recency(spark: SparkSession, data_dir: str, as_of: _dt.datetime = DEFAULT_NOW) -> DataFrame:
    """Recency, frequency and amount of valid airtime recharges per subscriber number."""
    rows = _valid(Loader(spark, data_dir).topuplights()).filter(F.col("msisdn").isNotNull())
    per = rows.groupBy(space_trimmed("msisdn").alias("msisdn")).agg(
        F.count(F.lit(1)).alias("recharges"), money_sum("amount").alias("amount"), F.max("created_at").alias("last_at")
    )
    as_of_lit = F.lit(as_of.replace(tzinfo=None)).cast("timestamp_ntz")
    micros = F.timestamp_diff("MICROSECOND", F.col("last_at"), as_of_lit)
    return per.withColumn("days_since_last", F.floor(micros / F.lit(86400 * 1_000_000)).cast("int"))


def _both_topups(loader: Loader, valid_only: bool = True) -> DataFrame:
    """Airtime and bundle top-ups as one frame with ``kind`` and ``amount``."""
    light = loader.topuplights().select(
        "retailer_id", "msisdn", "mvno_id", "created_at", "amount", "is_valid", F.lit("airtime").alias("kind")
    )
    bundle = loader.topupbundles().select(
        "retailer_id", "msisdn", "mvno_id", "created_at", F.lit(None).cast("double").alias("amount"), "is_valid",
        F.lit("bundle").alias("kind"),
    )
    both = light.unionByName(bundle)
    return _valid(both) if valid_only else both


def retailer_topup_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per retailer: valid airtime and bundle top-ups, amount, subscribers, first and last."""
    rows = _both_topups(Loader(spark, data_dir))
    airtime = F.col("kind") == "airtime"
    return rows.groupBy("retailer_id").agg(
        F.count_if(airtime).alias("airtime_topups"),
        F.coalesce(money_sum(F.when(airtime, F.col("amount"))), F.lit(0.0)).alias("airtime_amount"),
        F.count_if(~airtime).alias("bundle_topups"),
        F.count_distinct(space_trimmed("msisdn")).alias("subscribers"),
        F.min("created_at").alias("first_at"),
        F.max("created_at").alias("last_at"),
    )


def blocked_retailer_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top-ups dropped because their retailer is blocklisted, per retailer and collection."""
    loader = Loader(spark, data_dir)
    docs = loader.accepted(TABLE_SOURCES["topuplights"] + TABLE_SOURCES["topupbundles"]).filter(is_object_text())
    blocked = blocked_only(docs, loader.blocklist())
    amount = J.field("v", "$.reloadAmount.amount")
    created_ms = J.long_of(J.field("v", "$.createdAt"))
    rows = blocked.select(
        "retailer_id", "collection_name",
        F.expr(f"CASE WHEN collection_name = 'topuplights' AND {J.is_number(amount)} THEN {J.as_double(amount)} END")
        .alias("_amount"),
        F.expr(created_ms).alias("_created_ms"),
    )
    return rows.groupBy("retailer_id", "collection_name").agg(
        F.count(F.lit(1)).alias("documents"),
        F.coalesce(money_sum("_amount"), F.lit(0.0)).alias("amount"),
        F.min("_created_ms").alias("first_ms"),
        F.max("_created_ms").alias("last_ms"),
    )


def bundle_popularity_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid bundle top-ups and distinct subscribers per month and (successor) bundle."""
    rows = _valid(Loader(spark, data_dir).topupbundles())
    return rows.groupBy(month_start("created_at").alias("month"), "bundle_id").agg(
        F.count(F.lit(1)).alias("topups"), F.count_distinct(space_trimmed("msisdn")).alias("subscribers")
    )


def priced_topup_bundles(loader: Loader) -> DataFrame:
    """Bundle top-ups priced from the bundle price validity intervals."""
    topups = loader.topupbundles()
    history = loader.bundle_price_history()
    return price_at(topups, history, "bundle_id", "created_at").select(
        "id", "bundle_id", "created_at", "is_valid", "price", "mvno_id"
    )


def price_topup_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each bundle top-up with the bundle price valid at its time (null when none)."""
    return priced_topup_bundles(Loader(spark, data_dir)).drop("mvno_id")


def daily_bundle_revenue_by_mvno(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid bundle top-up revenue per local day and virtual operator."""
    rows = _valid(priced_topup_bundles(Loader(spark, data_dir)))
    return rows.groupBy(F.to_date("created_at").alias("day"), "mvno_id").agg(
        F.count(F.lit(1)).alias("topups"),
        F.coalesce(money_sum("price"), F.lit(0.0)).alias("revenue"),
        F.count_if(F.col("price").isNull()).alias("unpriced"),
    )


def approx_distinct_msisdn_by_mvno_day(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct subscribers topping up per day and virtual operator (HyperLogLog++)."""
    rows = _both_topups(Loader(spark, data_dir)).filter(F.col("msisdn").isNotNull())
    return rows.groupBy(F.to_date("created_at").alias("day"), "mvno_id").agg(
        F.approx_count_distinct(space_trimmed("msisdn"), rsd).cast("double").alias("subscribers")
    )


def approx_topup_amount_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Median, 90th and 99th percentile valid airtime amount per shop (approximate, rank error 1/accuracy)."""
    rows = _valid(Loader(spark, data_dir).topuplights()).filter(F.col("amount").isNotNull())
    q = F.percentile_approx("amount", [0.5, 0.9, 0.99], accuracy)
    return rows.groupBy("shop_name").agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        "shop_name", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99")
    )


def heavy_hitters(rows: DataFrame, key: str, share: float) -> DataFrame:
    """Keys holding at least ``share`` of all rows, with their counts.

    Per-key counts are aggregated map-side; the total is a scalar subquery over
    those counts, so a hot key never gathers its rows in one task.
    """
    counts = rows.groupBy(key).agg(F.count(F.lit(1)).alias("topups"))
    total = counts.agg(F.sum("topups")).scalar()
    return counts.filter(F.col("topups") >= total * share).select(key, "topups")


def dormant_retailers(rows: DataFrame, min_days: int) -> DataFrame:
    """Retailers idle for at least ``min_days`` days before the latest event in ``rows``.

    ``rows`` are valid top-ups with ``retailer_id``, ``kind``, ``amount``,
    ``msisdn`` and ``created_at``. The reference time is a scalar subquery
    over the per-retailer last times (top-ups without a retailer included).
    """
    airtime = F.col("kind") == "airtime"
    per = rows.groupBy("retailer_id").agg(
        F.count_if(airtime).alias("airtime_topups"),
        F.coalesce(money_sum(F.when(airtime, F.col("amount"))), F.lit(0.0)).alias("airtime_amount"),
        F.count_if(~airtime).alias("bundle_topups"),
        F.count_distinct(space_trimmed("msisdn")).alias("subscribers"),
        F.min("created_at").alias("first_at"),
        F.max("created_at").alias("last_at"),
    )
    # Written once to the shared checkpoint folder: both the reference time
    # and the report then read this small table, not the top-ups again.
    checkpoint_dir(rows.sparkSession)
    per = per.checkpoint()
    as_of = per.agg(F.max("last_at")).scalar()
    micros = F.timestamp_diff("MICROSECOND", F.col("last_at"), as_of)
    idle = F.floor(micros / F.lit(86400 * 1_000_000)).cast("int")
    out = per.filter(F.col("retailer_id").isNotNull()).withColumns({"as_of": as_of, "days_dormant": idle})
    return out.filter(F.col("days_dormant") >= min_days)


def retailer_dormancy(spark: SparkSession, data_dir: str, min_days: int = 30) -> DataFrame:
    """Retailers whose last valid top-up is ``min_days`` or more days old, with lifetime totals."""
    return dormant_retailers(_both_topups(Loader(spark, data_dir)), min_days)


def approx_heavy_hitter_retailers(spark: SparkSession, data_dir: str, share: float = 0.01) -> DataFrame:
    """Retailers that make at least one percent of valid top-ups (both kinds)."""
    return heavy_hitters(_both_topups(Loader(spark, data_dir)), "retailer_id", share)


def retailer_topup_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next-month valid airtime amount per retailer, from its monthly history.

    Two forecasts: a least-squares linear trend over the observed months
    (floored at 0), and the mean of the last three observed months. All sums
    are per-retailer aggregates; no retailer's history leaves its group.
    """
    rows = _valid(Loader(spark, data_dir).topuplights())
    monthly = rows.groupBy("retailer_id", month_start("created_at").alias("month")).agg(
        money_sum("amount").alias("amount")
    )
    x = F.months_between("month", F.lit(_dt.date(2000, 1, 1))).cast("double")
    w = Window.partitionBy("retailer_id").orderBy(F.desc("month"))
    monthly = monthly.withColumn("x", x).withColumn("_recent", F.row_number().over(w))
    fit = monthly.groupBy("retailer_id").agg(
        F.count(F.lit(1)).alias("months_observed"),
        F.max("month").alias("last_month"),
        F.max("x").alias("_last_x"),
        F.sum("x").alias("_sx"), F.sum("amount").alias("_sy"),
        F.sum(F.col("x") * F.col("amount")).alias("_sxy"), F.sum(F.col("x") * F.col("x")).alias("_sxx"),
        F.max_by("amount", "month").alias("last_amount"),
        F.avg(F.when(F.col("_recent") <= 3, F.col("amount"))).alias("forecast_avg3"),
    )
    n, sx, sy, sxy, sxx = (F.col(c) for c in ("months_observed", "_sx", "_sy", "_sxy", "_sxx"))
    denom = n * sxx - sx * sx
    slope = F.when(denom != 0, (n * sxy - sx * sy) / denom).otherwise(F.lit(0.0))
    intercept = (sy - slope * sx) / n
    trend = F.greatest(intercept + slope * (F.col("_last_x") + 1), F.lit(0.0))
    return fit.select(
        "retailer_id", "last_month", F.add_months("last_month", 1).alias("forecast_month"), "months_observed",
        "last_amount", trend.alias("forecast_amount"), "forecast_avg3",
    )


def monthly_retailer_growth(topuplights: DataFrame) -> DataFrame:
    """Valid airtime amount per retailer and month, against its previous active month.

    The rows are first aggregated to one per retailer and month, so the lag
    window only ever sees a retailer's months, however many top-ups it makes.
    """
    monthly = _valid(topuplights).groupBy("retailer_id", month_start("created_at").alias("month")).agg(
        money_sum("amount").alias("amount"), F.count(F.lit(1)).alias("topups")
    )
    w = Window.partitionBy("retailer_id").orderBy("month")
    prev_month = F.lag("month").over(w)
    prev_amount = F.lag("amount").over(w)
    out = monthly.select(
        "retailer_id", "month", "amount", "topups",
        prev_month.alias("previous_month"), prev_amount.alias("previous_amount"),
    )
    return out.withColumns({
        "months_since_previous": F.months_between("month", "previous_month").cast("int"),
        "growth": F.when(F.col("previous_amount") > 0, F.col("amount") / F.col("previous_amount") - 1),
    })


def retailer_monthly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month-over-month change of each retailer's valid airtime amount."""
    return monthly_retailer_growth(Loader(spark, data_dir).topuplights())


def mvno_bundle_revenue_share(priced: DataFrame) -> DataFrame:
    """Each virtual operator's share of the month's priced, valid bundle revenue."""
    monthly = _valid(priced).groupBy(month_start("created_at").alias("month"), "mvno_id").agg(
        F.count(F.lit(1)).alias("topups"),
        F.coalesce(money_sum("price"), F.lit(0.0)).alias("revenue"),
    )
    month_total = F.sum("revenue").over(Window.partitionBy("month"))
    return monthly.withColumn("share", F.when(month_total > 0, F.col("revenue") / month_total))


def mvno_monthly_bundle_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly bundle revenue per virtual operator and its share of the month."""
    return mvno_bundle_revenue_share(priced_topup_bundles(Loader(spark, data_dir)))


def mvno_daily_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily valid top-ups, activations and portabilities per virtual operator."""
    loader = Loader(spark, data_dir)

    def part(df: DataFrame, kind: str, amount=None) -> DataFrame:
        return _valid(df).select(
            F.to_date("created_at").alias("day"), "mvno_id", F.lit(kind).alias("kind"),
            (F.col(amount) if amount else F.lit(None).cast("double")).alias("amount"),
        )

    rows = (
        part(loader.topuplights(), "airtime", "amount")
        .unionByName(part(loader.topupbundles(), "bundle"))
        .unionByName(part(loader.activation(), "activation"))
        .unionByName(part(loader.portability(), "portability"))
        .filter(F.col("day").isNotNull() & F.col("mvno_id").isNotNull())
    )
    k = F.col("kind")
    return rows.groupBy("day", "mvno_id").agg(
        F.count_if(k == "airtime").alias("airtime_topups"),
        F.coalesce(money_sum(F.when(k == "airtime", F.col("amount"))), F.lit(0.0)).alias("airtime_amount"),
        F.count_if(k == "bundle").alias("bundle_topups"),
        F.count_if(k == "activation").alias("activations"),
        F.count_if(k == "portability").alias("portabilities"),
    )
