"""Customer-account operators: validity tiers, duplicate accounts, stored credit."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from subsight.functions.money import to_major
from subsight.functions.predicates import valid_customer
from subsight.params import INTERNAL_EMAIL_DOMAIN, NO_MAIL_MARKER
from subsight.sources.tables import Tables


def valid_customer_tiers(t: Tables, internal_domain: str = INTERNAL_EMAIL_DOMAIN) -> DataFrame:
    """Flag every shopper as basic-, standard- and strict-valid.

    Separates real customers from staff, test and placeholder accounts; the
    flags nest (strict implies standard implies basic) and are never NULL.
    """
    return t.shopper.select(
        "id", "region",
        valid_customer("basic", internal_domain).alias("is_basic"),
        valid_customer("standard", internal_domain).alias("is_standard"),
        valid_customer("strict", internal_domain).alias("is_strict"),
    )


def valid_customers(t: Tables, tier: str = "basic", region: str | None = None,
                    exclude_region: str | None = None,
                    internal_domain: str = INTERNAL_EMAIL_DOMAIN) -> DataFrame:
    """Shopper rows of one validity tier, optionally of (or outside) a region.

    ``exclude_region`` drops that region and NULL regions, as a SQL
    ``region != x`` does.
    """
    df = t.shopper.filter(valid_customer(tier, internal_domain))
    if region is not None:
        df = df.filter(F.col("region") == F.lit(region))
    if exclude_region is not None:
        df = df.filter(F.col("region") != F.lit(exclude_region))
    return df


def current_credit_by_customer(t: Tables) -> DataFrame:
    """Current stored credit of each strict-valid customer, in major units."""
    return valid_customers(t, "strict").select(
        "id", "email", "firstname", "lastname", "region",
        to_major(F.coalesce(F.col("credit"), F.lit(0))).alias("credit"))


def _normal_email() -> Column:
    """E-mail address without surrounding white space, in lower case."""
    return F.lower(F.regexp_replace(F.col("email"), r"(?U)^\s+|\s+$", ""))


def duplicate_account_emails(t: Tables) -> DataFrame:
    """Accounts sharing an e-mail address after trimming and case folding.

    Grouping is by the normalised address; the partial aggregation before the
    shuffle keeps one row per address and partition, so a very common address
    does not concentrate raw rows in one task.
    """
    return (t.shopper
            .select(_normal_email().alias("email_norm"), "id", "createdat")
            .filter(F.col("email_norm").isNotNull() & (F.col("email_norm") != "")
                    & F.col("email_norm").contains("@"))
            .groupBy("email_norm")
            .agg(F.count_distinct("id").alias("accounts"),
                 F.min("id").alias("first_id"),
                 F.min("createdat").alias("first_created"))
            .filter(F.col("accounts") >= 2))


def surviving_accounts(t: Tables) -> DataFrame:
    """Every account and the one it is merged into: ``old_id``, ``customer_id``.

    Accounts with one e-mail address belong to one person, whose earliest account
    survives (of equal times the smallest id). Accounts without a real address stay alone."""
    email = F.col("email_norm")
    shared = F.coalesce(email.rlike(r"(?s).@.") & ~email.contains(NO_MAIL_MARKER), F.lit(False))
    accounts = t.shopper.select("id", "createdat", _normal_email().alias("email_norm"))
    first = accounts.where(shared).groupBy("email_norm").agg(F.min_by("id", F.struct("createdat", "id")).alias("first"))
    return (accounts.withColumn("email_norm", F.when(shared, email)).join(first, "email_norm", "left")
            .select(F.col("id").alias("old_id"), F.coalesce("first", "id").alias("customer_id")))


def with_surviving_account(df: DataFrame, accounts: DataFrame) -> DataFrame:
    """``df`` with the surviving account in ``customerid``; ids without an account stay.
    Only accounts that were merged into another are joined, which are few."""
    moved = accounts.where("old_id != customer_id").select(F.col("old_id").alias("customerid"), F.col("customer_id").alias("_survivor"))
    return df.join(moved, "customerid", "left").withColumn("customerid", F.coalesce("_survivor", "customerid")).select(df.columns)


#: Tables whose ``customerid`` follows a merge.
CUSTOMER_TABLES = ("order_customer", "subscription", "credit_log")


def merge_duplicate_accounts(t: Tables, output: str) -> DataFrame:
    """Merge the accounts of each person. Writes to ``output`` the map from every
    account to the surviving one (``account_map``) and the order links, subscriptions
    and ledger with the surviving account's id; returns what each of these now holds."""
    spark = t.spark
    surviving_accounts(t).write.mode("overwrite").parquet(f"{output}/account_map")
    accounts = spark.read.parquet(f"{output}/account_map")
    for name in CUSTOMER_TABLES:
        with_surviving_account(t.table(name), accounts).write.mode("overwrite").parquet(f"{output}/{name}")
    links, subscriptions, ledger = (spark.read.parquet(f"{output}/{name}").withColumnRenamed("customerid", "customer_id") for name in CUSTOMER_TABLES)
    credit = t.shopper.select(F.col("id").alias("old_id"), "credit")
    held = [accounts.join(credit, "old_id").groupBy("customer_id").agg(
                F.count("*").alias("accounts"), F.sum(F.coalesce("credit", F.lit(0))).alias("recorded_credit")),
            links.groupBy("customer_id").agg(F.count_distinct("orderid").alias("orders")),
            subscriptions.groupBy("customer_id").agg(F.count("*").alias("subscriptions")),
            ledger.dropDuplicates(["id"]).groupBy("customer_id").agg(F.sum("valueadded").alias("ledger_balance"))]
    rows = held[0]
    for other in held[1:]:
        rows = rows.join(other, "customer_id", "left")
    return rows.na.fill(0).select("customer_id", "accounts", "orders", "subscriptions", "recorded_credit", "ledger_balance")
