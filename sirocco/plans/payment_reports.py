"""Payment and credit-transfer reports: reconciliation of payments with the
transfers they settle, net balances, a daily credit ledger, daily status figures and
the connected components of the transfer network.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sirocco.operators.aggregates import money_sum
from sirocco.operators.graph import connected_components
from sirocco.operators.pricing import price_at
from sirocco.plans.loader import Loader


def reconcile(payments: DataFrame, transactions: DataFrame) -> DataFrame:
    """Each payment row with the least matching transfer amount and a status.

    Transfers are first reduced to one row per id (the set of their distinct
    amounts), so the join is one-to-one per payment.
    """
    per_tx = (
        transactions.filter(F.col("transaction_amount").isNotNull())
        .select(F.col("id").alias("transaction_id"), "transaction_amount")
        .distinct()
        .groupBy("transaction_id")
        .agg(F.min("transaction_amount").alias("transaction_amount"),
             F.collect_set("transaction_amount").alias("_amounts"))
    )
    joined = payments.select("id", "transaction_id", F.col("amount").alias("payment_amount")).join(
        per_tx, "transaction_id", "left"
    )
    status = (
        F.when(F.col("transaction_amount").isNull(), F.lit("missing_transaction"))
        .when(F.array_contains("_amounts", F.col("payment_amount")), F.lit("matched"))
        .otherwise(F.lit("amount_mismatch"))
    )
    return joined.select("id", "transaction_id", "payment_amount", "transaction_amount", status.alias("status"))


def payment_transaction_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid payments matched to the valid credit transfer they settle."""
    loader = Loader(spark, data_dir)
    return reconcile(
        loader.paiement().filter(F.col("is_valid")), loader.transactions().filter(F.col("is_valid"))
    )


def net_transfers_per_participant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credit sent, received and net per participant from valid accepted transfers.

    A transfer exported several times counts once, with its greatest amount.
    """
    tx = Loader(spark, data_dir).transactions().filter(F.col("is_valid") & (F.col("status") == "accepted"))
    once = tx.groupBy("id").agg(
        F.max(F.struct("transaction_amount", "sender_id", "recipient_id")).alias("_t")
    ).select("id", "_t.transaction_amount", "_t.sender_id", "_t.recipient_id")
    sides = once.select(
        "id", F.explode(F.array(
            F.struct(F.col("sender_id").alias("participant_id"), F.col("transaction_amount").alias("sent"),
                     F.lit(None).cast("double").alias("received")),
            F.struct(F.col("recipient_id").alias("participant_id"), F.lit(None).cast("double").alias("sent"),
                     F.col("transaction_amount").alias("received")),
        )).alias("s")
    ).select("id", "s.*").filter(F.col("participant_id").isNotNull())
    out = sides.groupBy("participant_id").agg(
        F.coalesce(money_sum("sent"), F.lit(0.0)).alias("sent"),
        F.coalesce(money_sum("received"), F.lit(0.0)).alias("received"),
        F.count_distinct("id").alias("transfers"),
    )
    return out.select("participant_id", "sent", "received", (F.col("received") - F.col("sent")).alias("net"),
                      "transfers")


def transaction_status_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily transfers and amount by status and validity."""
    tx = Loader(spark, data_dir).transactions()
    return tx.groupBy(F.to_date("created_at").alias("day"), "status", "is_valid").agg(
        F.count(F.lit(1)).alias("transfers"),
        F.coalesce(money_sum("transaction_amount"), F.lit(0.0)).alias("amount"),
    )


def transfer_network_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Connected components of the valid credit-transfer network (undirected)."""
    tx = Loader(spark, data_dir).transactions().filter(
        F.col("is_valid") & F.col("sender_id").isNotNull() & F.col("recipient_id").isNotNull()
    )
    labels = connected_components(tx.select("sender_id", "recipient_id"), "sender_id", "recipient_id")
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "component").select(
        F.col("vertex").alias("participant_id"), F.col("component").alias("component_id"), "component_size"
    )


def _movements(rows: DataFrame, order: list[str], amount: Column, sides: dict[str, str]) -> DataFrame:
    """Each id's first row by ``order``, as one movement per side (its column of the ledger: who it concerns).

    ``amount`` is last in that order, the greatest first, so a top-up with several prices counts at the greatest.
    """
    first = rows.filter(F.col("id").isNotNull()).groupBy("id").agg(F.min(F.struct(*order, (-amount).alias("negated"))).alias("m")).select("m.*")
    return reduce(DataFrame.unionByName, [
        first.select(F.col(who).alias("retailer_id"), F.to_date("created_at").alias("day"), F.lit(kind).alias("kind"), (-F.col("negated")).alias("amount"))
        for kind, who in sides.items()
    ])


def credit_ledger(retailers: DataFrame, transfers: DataFrame, airtime: DataFrame, bundles: DataFrame, prices: DataFrame) -> DataFrame:
    """Per retailer and day: credit received and passed on, airtime and bundles sold, and the balance since the start.

    A movement exported several times counts once. Rows are summed by day before the running
    balance, so its window holds a retailer's days, not its sales.
    """
    priced = price_at(bundles, prices, "bundle_id", "created_at")
    moved = _movements(transfers, ["created_at", "transaction_amount", "recipient_id", "sender_id"], F.col("transaction_amount"),
                       {"credit_in": "recipient_id", "credit_out": "sender_id"})
    moved = moved.unionByName(_movements(airtime, ["created_at", "amount", "retailer_id"], F.col("amount"), {"airtime_sold": "retailer_id"}))
    moved = moved.unionByName(_movements(priced, ["created_at", "bundle_id", "retailer_id"], F.coalesce("price", F.lit(0.0)), {"bundles_sold": "retailer_id"}))
    kinds = ["credit_in", "credit_out", "airtime_sold", "bundles_sold"]
    signed = F.when(F.col("kind") == "credit_in", F.col("amount")).otherwise(-F.col("amount"))
    days = moved.groupBy("retailer_id", "day").agg(
        *(F.coalesce(money_sum(F.when(F.col("kind") == k, F.col("amount"))), F.lit(0.0)).alias(k) for k in kinds), money_sum(signed).alias("change"))
    until_now = Window.partitionBy("retailer_id").orderBy("day")
    return days.join(retailers, "retailer_id", "left_semi").select("retailer_id", "day", *kinds, money_sum("change", until_now).alias("balance"))


def retailer_credit_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily credit ledger of every retailer that isn't blocklisted; a negative balance shows sales beyond the credit."""
    loader = Loader(spark, data_dir)
    retailers = loader.roles().filter("role = 'retailer' and id is not null").select(F.col("id").alias("retailer_id")).distinct()
    return credit_ledger(
        retailers.join(loader.blocklist(), "retailer_id", "left_anti"), loader.transactions().filter("is_valid and status = 'accepted'"),
        loader.topuplights().filter("is_valid"), loader.topupbundles().filter("is_valid"), loader.bundle_price_history(),
    )
