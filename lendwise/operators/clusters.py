"""Accounts that belong to one person: connected components over shared contacts.

Accounts are linked when their normalised emails or phones are equal.
Every shared contact is stood for by the smallest id among its accounts.
An account with two contacts links their ids, and only these links, which
are few and hold two numbers each, are followed round by round: a label
takes the smallest label that a link leads to, then the label of its label
(pointer jumping), which shortens long chains quickly. Rounds continue
until both ends of every link agree; the labels are checkpointed every
round so the plan does not grow. Contacts are aggregated on the map side
first, so one shared by a huge number of accounts is not one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendwise.session import ensure_checkpoint_dir


def normalised_email(email: Column) -> Column:
    """Trimmed, lower-cased email; NULL unless it contains '@'."""
    e = F.lower(F.trim(email))
    return F.when(e.contains("@"), e)


def normalised_phone(phone: Column) -> Column:
    """Digits only, without a leading ``001`` or else ``1`` at 11 digits; NULL unless 10 digits remain."""
    digits = F.regexp_replace(phone, "[^0-9]", "")
    rest = (F.when(digits.startswith("001"), digits.substr(4, 1 << 30))
            .when((F.length(digits) == 11) & digits.startswith("1"), digits.substr(2, 1 << 30))
            .otherwise(digits))
    return F.when(F.length(rest) == 10, rest)


def contact_links(users: DataFrame) -> DataFrame:
    """(user_id, contact) pairs, one per usable normalised email or phone."""
    emails = F.concat(F.lit("e:"), normalised_email(F.col("email")))
    phones = F.concat(F.lit("p:"), normalised_phone(F.col("phone")))
    return (users.where(F.col("user_id").isNotNull()).select("user_id", F.explode(F.array(emails, phones)).alias("contact"))
            .where(F.col("contact").isNotNull()))


def smallest_linked(links: DataFrame) -> DataFrame:
    """(id, label) for every id in the pairs ``a``, ``b`` of ``links``: the smallest id that they lead to, either way."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct().checkpoint()
    labels = both.select(F.col("a").alias("id")).distinct().withColumn("label", F.col("id")).checkpoint()
    while True:
        ends = (both.join(labels.select(F.col("id").alias("a"), F.col("label").alias("_own")), "a")
                .join(labels.select(F.col("id").alias("b"), F.col("label").alias("_other")), "b").where("_other < _own"))
        # The id that a label names moves as well, and with it all that carry the label.
        lower = (ends.select(F.explode(F.array("a", "_own")).alias("id"), "_other").groupBy("id").agg(F.min("_other").alias("_lower"))
                 .checkpoint())
        if lower.isEmpty():
            return labels
        moved = labels.join(lower, "id", "left").select("id", F.least("label", "_lower").alias("label"))
        labels = (moved.join(moved.select(F.col("id").alias("label"), F.col("label").alias("_next")), "label")
                  .select("id", F.col("_next").alias("label")).checkpoint())


def connected_labels(links: DataFrame) -> DataFrame:
    """(user_id, label) of accounts that share a contact: the smallest user_id reachable through shared contacts."""
    ensure_checkpoint_dir(links.sparkSession)
    shared = links.groupBy("contact").agg(F.min("user_id").alias("_first"), F.max("user_id").alias("_last")).where("_first < _last")
    members = (links.join(shared.select("contact", "_first"), "contact")
               .groupBy("user_id").agg(F.min("_first").alias("a"), F.collect_set("_first").alias("_all")).checkpoint())
    labels = smallest_linked(members.select("a", F.explode("_all").alias("b")).where("a < b"))
    return (members.join(labels.withColumnRenamed("id", "a"), "a", "left")
            .select("user_id", F.coalesce("label", "a").alias("label")))


def duplicate_user_clusters(users: DataFrame) -> DataFrame:
    """Accounts in clusters of two or more, with the cluster's smallest id and its size."""
    labels = connected_labels(contact_links(users))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("cluster_size"))
    return labels.join(sizes, "label").select("user_id", F.col("label").alias("cluster_id"), "cluster_size")
