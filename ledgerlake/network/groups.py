"""Groups of customers connected by transfers or shared contact details."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr, trim

from ledgerlake.functions.money import wealth
from ledgerlake.functions.text import fold
from ledgerlake.model import TOTAL
from ledgerlake.network.links import build_transfer_edges
from ledgerlake.operators.aggregates import count, minimum, summarise, total
from ledgerlake.operators.frames import select_and_cast
from ledgerlake.operators.graphs.communities import louvain_communities
from ledgerlake.operators.graphs.components import connected_components
from ledgerlake.operators.graphs.edges import with_endpoint_attribute
from ledgerlake.operators.joins import lookup_join
from ledgerlake.sources.ledger import Ledger, Source
from ledgerlake.sources.scratch import materialize

_CONTACT_COLUMNS = ("email", "phone_number", "address")


def _summarise_customer_groups(
    ledger: Ledger, labels: DataFrame, metrics: DataFrame, prefix: str
) -> DataFrame:
    """Return every customer with their group's id (its lowest user id), size and summed member metrics.

    ``labels`` and ``metrics`` are keyed by ``node``. A label is the id of a group member, so an
    unlabelled customer can safely default to their own id and form a singleton group.
    """
    metric_sums = {name: total(name) for name in metrics.columns if name != "node"}
    members = materialize(
        ledger.users.selectExpr("id AS node")
        .join(labels.toDF("node", "label"), "node", "left")
        .join(metrics, "node", "left")
        .withColumn("label", coalesce("label", "node"))
    )
    groups = summarise(
        members,
        ["label"],
        {f"{prefix}_id": minimum("node"), f"{prefix}_size": count(), **metric_sums},
    )
    return lookup_join(members.selectExpr("node AS user_id", "label"), groups, "label")


def transfer_networks(spark: SparkSession, source: Source) -> DataFrame:
    """Group customers into networks, the connected components of the transfer graph.

    Direction, amount and date do not affect the grouping. Returns every customer with their network's
    id (its lowest user id), size and total transfer amount.
    """
    ledger = Ledger.of(spark, source)
    edges = materialize(build_transfer_edges(ledger, {"amount": total("amount")}))
    sender_totals = summarise(
        edges, [col("src").alias("node")], {"network_amount": total("amount")}
    )
    return select_and_cast(
        _summarise_customer_groups(
            ledger, connected_components(edges), sender_totals, "network"
        ),
        f"user_id bigint, network_id bigint, network_size bigint, network_amount {TOTAL}",
    )


def linked_customers(
    spark: SparkSession, source: Source, *, placeholder_above: int = 20
) -> DataFrame:
    """Group customers who share an email, phone or address, and compute each group's total wealth.

    Matching ignores surrounding spaces, case and accents. Values shared by more than
    ``placeholder_above`` customers are treated as placeholders, such as 'n/a', and excluded from matching.
    """
    ledger = Ledger.of(spark, source)
    contacts = ledger.users.unpivot("id", list(_CONTACT_COLUMNS), "contact", "value")
    contacts = contacts.withColumn("value", fold(trim("value"))).filter("value != ''")
    contact_counts = summarise(
        contacts, ["contact", "value"], {"src": minimum("id"), "holders": count()}
    )
    # Link customers who share a value to the lowest id among them, which needs only one edge per customer.
    shared_contacts = materialize(
        contact_counts.filter(col("holders").between(2, placeholder_above))
    )
    edges = (
        lookup_join(contacts, shared_contacts, ["contact", "value"])
        .filter("id != src")
        .selectExpr("src", "id AS dst")
    )
    owner_wealth = summarise(
        ledger.accounts, [col("owner").alias("node")], {"group_wealth": total(wealth())}
    )
    return select_and_cast(
        _summarise_customer_groups(
            ledger, connected_components(materialize(edges)), owner_wealth, "group"
        ),
        f"user_id bigint, group_id bigint, group_size bigint, group_wealth {TOTAL}",
    )


def transfer_communities(
    spark: SparkSession, source: Source, *, resolution: float = 2.0
) -> DataFrame:
    """Detect communities of customers who mostly pay each other, using the Louvain algorithm.

    Edges are weighted by transfer count. Returns every customer with their community's id (its lowest
    user id) and size, the number of transfers its members sent, and the count and amount of
    intra-community transfers. A higher ``resolution`` gives smaller communities.
    """
    ledger = Ledger.of(spark, source)
    edges = materialize(
        build_transfer_edges(ledger, {"weight": count(), "amount": total("amount")})
    )
    labels = louvain_communities(edges.drop("amount"), resolution)
    is_internal = expr("src_community = dst_community")
    sender_totals = summarise(
        with_endpoint_attribute(edges, labels, "community"),
        [col("src").alias("node")],
        {
            "sent_count": total("weight"),
            "internal_count": total("weight", is_internal),
            "internal_amount": total("amount", is_internal),
        },
    )
    return select_and_cast(
        _summarise_customer_groups(ledger, labels, sender_totals, "community"),
        "user_id bigint, community_id bigint, community_size bigint, sent_count bigint, internal_count bigint, "
        f"internal_amount {TOTAL}",
    )
