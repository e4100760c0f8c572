"""The customer change feed: current state of each account and a slowly changing dimension."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SHOPPER_COLUMNS = ["customer_id", "change_seq", "updated_at", "email", "country", "channel", "marketing_opt_in"]
FEED_COLUMNS = SHOPPER_COLUMNS + ["is_deleted"]


def clean_text(col: str) -> Column:
    """Trim surrounding white space and lower-case."""
    return F.lower(F.regexp_replace(F.col(col), r"^\s+|\s+$", ""))


def normalise_contact(df: DataFrame) -> DataFrame:
    return df.withColumns({"email": clean_text("email"), "channel": clean_text("channel")})


def latest_versions(feed: DataFrame) -> DataFrame:
    """Per customer, the change with the highest ``change_seq`` (repeats of it are copies).

    An aggregation rather than a window: each task keeps the latest change per
    customer before the shuffle, so customers with many changes cost nothing
    extra.
    """
    latest = feed.groupBy("customer_id").agg(
        F.max_by(F.struct(*[c for c in FEED_COLUMNS if c != "customer_id"]), "change_seq").alias("_v")
    )
    return latest.select("customer_id", "_v.*")


def shopper_latest(feed: DataFrame) -> DataFrame:
    """Current state of every open account, contact fields normalised."""
    current = latest_versions(feed).where(~F.col("is_deleted"))
    return normalise_contact(current).select(*SHOPPER_COLUMNS)


def shopper_history(feed: DataFrame) -> DataFrame:
    """One row per distinct change with its validity interval and a current flag.

    The window is per customer, whose versions are few (one per change).
    """
    changes = feed.select(*FEED_COLUMNS).dropDuplicates(["change_seq"])
    w = Window.partitionBy("customer_id").orderBy("change_seq")
    nxt = F.lead("updated_at").over(w)
    is_last = F.lead("change_seq").over(w).isNull()
    out = changes.select(
        "customer_id",
        "change_seq",
        F.col("updated_at").alias("valid_from"),
        nxt.alias("valid_to"),
        "email",
        "country",
        "channel",
        "marketing_opt_in",
        "is_deleted",
        (is_last & ~F.col("is_deleted")).alias("is_current"),
    )
    return normalise_contact(out)


def dimension_as_changes(dim: DataFrame) -> DataFrame:
    """Turn stored dimension rows back into the changes they came from."""
    return dim.select(
        "customer_id",
        "change_seq",
        F.col("valid_from").alias("updated_at"),
        "email",
        "country",
        "channel",
        "marketing_opt_in",
        "is_deleted",
    )


def detach_closed_accounts(ledger: DataFrame, updates: DataFrame) -> DataFrame:
    """The ledger with the customer id removed from the lines of closed accounts; nothing else changes.

    An account is closed if its latest change deletes it. Its sales stay as anonymous lines.
    """
    latest = updates.groupBy("customer_id").agg(F.max_by("is_deleted", "change_seq").alias("_closed"))
    marked = ledger.join(latest.where("_closed"), "customer_id", "left")
    owner = F.when(F.col("_closed").isNull(), F.col("customer_id")).alias("customer_id")
    return marked.select(*[owner if c == "customer_id" else c for c in ledger.columns])
