"""Accounts that belong together by the contacts they share."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lyceum.functions.text import strip_white_space
from lyceum.operators.graph import connected_components_bipartite
from lyceum.sources.tables import read_table

PHONE_DIGITS = 10


def shared_contact_clusters(account: DataFrame) -> DataFrame:
    """Accounts linked by an equal email or phone, directly or through others, with their cluster.

    Emails compare in lower case without surrounding white space, phones by
    their last ten digits.  Contacts of a single account are dropped first.
    """
    email = F.lower(strip_white_space(F.col("email")))
    digits = F.regexp_replace("phone", "[^0-9]", "")
    contacts = F.array(
        F.when(email != "", F.concat(F.lit("email:"), email)),
        F.when(F.length(digits) >= PHONE_DIGITS, F.concat(F.lit("phone:"), F.right(digits, F.lit(PHONE_DIGITS)))),
    )
    links = account.select(F.explode(F.array_compact(contacts)).alias("set_id"), F.col("user_id").alias("item")).distinct()
    shared = links.groupBy("set_id").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1).select("set_id")
    label = connected_components_bipartite(links.join(shared, "set_id", "left_semi"))
    sizes = label.groupBy("component_id").agg(F.count(F.lit(1)).alias("accounts"))
    return label.join(sizes, "component_id").select(F.col("item").alias("user_id"), F.col("component_id").alias("cluster_id"), "accounts")


def run_shared_contact_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    return shared_contact_clusters(read_table(spark, data_dir, "account"))
