"""Identity resolution for user accounts. Every fetch gets a new id, so ids alone cannot identify a person."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    lit,
    lower,
    posexplode,
    regexp_replace,
    regexp_substr,
    trim,
)

from lakewright.functions.text import normalize_text, null_if_empty
from lakewright.operators.edit_distance import find_similar_pairs
from lakewright.operators.graphs import connected_components
from lakewright.operators.joins import lookup_join
from lakewright.operators.keyed import last_per_key
from lakewright.plans.users.messages import MESSAGE_ORDER, extract_user_messages
from lakewright.workspace import store


def find_fuzzy_matches(messages_df: DataFrame) -> DataFrame:
    """Find all account pairs with the same birth date and names within an edit distance of two."""
    versions_df = extract_user_messages(
        messages_df, ["first_name", "last_name", "dob"]
    ).select(
        "id",
        *MESSAGE_ORDER,
        regexp_substr("dob", lit(r"^\d{4}-\d\d-\d\d")).alias("block"),
        lower(concat(trim("first_name"), lit(" "), trim("last_name"))).alias("text"),
    )
    accounts_df = last_per_key(versions_df, ["id"], MESSAGE_ORDER).dropna(
        subset=["block", "text"]
    )
    return find_similar_pairs(accounts_df).toDF(
        "id_a", "id_b", "birth_date", "name_distance"
    )


def build_identity_clusters(messages_df: DataFrame) -> DataFrame:
    """Cluster ids that are transitively connected by shared email addresses or phone numbers.

    Each id is linked only to the smallest id with the same address or number. This keeps the edge count linear
    rather than quadratic when many accounts share a placeholder address.
    """
    contacts = array(
        normalize_text(col("email")), regexp_replace("phone", "[^0-9]", "")
    )
    contacts_df = extract_user_messages(messages_df, ["email", "phone"]).select(
        "id", posexplode(contacts).alias("kind", "contact")
    )
    contacts_df = store(
        contacts_df.withColumn("contact", null_if_empty(col("contact")))
    ).rows
    non_null_df = contacts_df.filter("contact IS NOT NULL")

    id_bounds_df = non_null_df.groupBy("kind", "contact").agg(
        F.min("id").alias("target"), F.max("id").alias("last")
    )
    shared_df = id_bounds_df.filter("target <> last").drop("last")
    edges_df = lookup_join(non_null_df, shared_df, ["kind", "contact"]).select(
        col("id").alias("source"), "target"
    )
    components_df = connected_components(edges_df).toDF("id", "cluster_id")

    sizes_df = components_df.groupBy("cluster_id").agg(
        (count("*") + 1).alias("cluster_size")
    )
    ids_df = contacts_df.select("id").distinct().join(components_df, "id", "left")
    clustered_df = lookup_join(
        ids_df.withColumn("cluster_id", coalesce("cluster_id", "id")),
        sizes_df,
        ["cluster_id"],
        "left",
    )
    return clustered_df.select(
        "id", "cluster_id", coalesce("cluster_size", lit(1)).alias("cluster_size")
    )
