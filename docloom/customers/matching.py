"""Entity resolution for customers stored under multiple IDs."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, least, lit

from docloom.customers.contacts import get_stored_contacts
from docloom.customers.documents import PERSONAL_CONTACTS
from docloom.operators.components import connected_components
from docloom.operators.joins import salted_join, tiled_join
from docloom.operators.near_matches import find_one_edit_pairs
from docloom.runtime.scratch import materialize

# People with the same name and address all match each other, so the join output is quadratic
# and even a few hundred rows produce many pairs.
_SAME_NAME_ROWS_PER_TASK = 500


def cluster_by_shared_contacts(
    tables: Mapping[str, DataFrame], max_holders: int = 50
) -> DataFrame:
    """Cluster people connected through shared cards, emails or phone numbers.

    Values shared by more than `max_holders` people are ignored as placeholders, such as dummy
    numbers. For other values, each holder is linked to the holder with the lowest ID, which
    yields the same connected components as linking every pair.
    """
    people = tables["person"].select("person_id")
    contact_key = ["kind", "contact"]
    contacts = get_stored_contacts(tables, PERSONAL_CONTACTS).filter(
        col("contact") != ""
    )
    contacts = materialize(contacts.distinct())
    holders = salted_join(contacts, people, ["person_id"], "left_semi")
    shared_contacts = (
        holders.groupBy(*contact_key)
        .agg(F.min("person_id").alias("first_holder"), count("*").alias("holders"))
        .filter(col("holders").between(2, max_holders))
    )
    edges = salted_join(holders, shared_contacts, contact_key, like=contacts)

    members = connected_components(edges.select("person_id", "first_holder"))
    members = materialize(members.withColumnRenamed("node", "person_id"))
    clusters = members.groupBy("component").agg(
        F.min("person_id").alias("cluster_id"), count("*").alias("cluster_size")
    )
    clustered = salted_join(members, clusters, ["component"])
    return people.join(clustered, "person_id", "left").select(
        "person_id",
        coalesce("cluster_id", "person_id").alias("cluster_id"),
        coalesce("cluster_size", lit(1)).alias("cluster_size"),
    )


def find_similar_people(person: DataFrame, abode: DataFrame) -> DataFrame:
    """Find pairs with the same address and first name, and last names within edit distance 1.

    Matching is case-insensitive. Distinct names are matched first and then joined back to people,
    so no non-matching pairs are generated, even for an address shared by very many people.
    """
    names = person.selectExpr(
        "person_id", "lower(first_name) AS first_name", "lower(last_name) AS last_name"
    )
    person_addresses = abode.select("person_id", "address_id").dropna()
    residents = materialize(
        salted_join(
            person_addresses.distinct(), names, ["person_id"], like=person_addresses
        )
    )
    blocking_key = ["address_id", "first_name"]
    name_key = [*blocking_key, "last_name"]
    name_counts = residents.groupBy(*name_key).count()
    exact_matches = name_counts.filter("count > 1").selectExpr(
        *name_key, "last_name AS other_last_name"
    )
    multi_name_blocks = name_counts.groupBy(*blocking_key).count().filter("count > 1")
    candidates = materialize(
        salted_join(
            name_counts, multi_name_blocks, blocking_key, "left_semi", like=residents
        )
    )
    matches = exact_matches.unionByName(
        find_one_edit_pairs(candidates, blocking_key, "last_name")
    )

    probe_rows = salted_join(residents, matches, name_key).select(
        *blocking_key,
        col("other_last_name").alias("last_name"),
        col("person_id").alias("seeker_id"),
        (col("last_name") != col("other_last_name")).cast("int").alias("distance"),
    )
    pairs = tiled_join(residents, probe_rows, name_key, _SAME_NAME_ROWS_PER_TASK)
    return (
        pairs.filter("distance = 1 OR person_id < seeker_id")
        .select(
            least("person_id", "seeker_id").alias("person_id"),
            greatest("person_id", "seeker_id").alias("other_person_id"),
            "distance",
        )
        .distinct()
    )
