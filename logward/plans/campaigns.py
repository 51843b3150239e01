"""Attack campaigns: clients linked by sending the same flagged URL.

Clients and flagged URLs form a bipartite graph; a campaign is a
connected component, named by its smallest client address. Each URL first
becomes a star (every client of the URL linked to its smallest client, so
edges stay linear in the input and no pairs are formed). Components of the
client graph are then found by ``operators.components``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logward.operators.components import connected_components
from logward.plans import base
from logward.schemas import FLAG_COLUMNS
from logward.session import shared_dir


def connected_clients(edges: DataFrame, max_rounds: int = 100) -> DataFrame:
    """``edges(client_ip, url)`` to ``(client_ip, group_id)``, exact."""
    shared_dir(edges.sparkSession)
    edges = edges.distinct().checkpoint()
    clients = edges.select("client_ip").distinct()
    star = edges.groupBy("url").agg(F.min("client_ip").alias("b"))
    links = edges.join(star, "url").select(F.col("client_ip").alias("a"), "b")
    groups = connected_components(links, max_rounds)
    return (clients.join(groups, clients["client_ip"] == groups["node"], "left")
            .select("client_ip", F.coalesce("component", "client_ip").alias("group_id")))


def attack_campaign_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per flagged client: its campaign, campaign size and flagged URL count."""
    # One row per (client, URL), flagged when the URL carries any threat
    # flag. The test comes after the grouping: a filter on the flags alone
    # would be pushed below the projection that computes them and inline
    # the whole URL decoding into the condition once per flag.
    any_flag = F.greatest(*[F.col(c) for c in FLAG_COLUMNS])
    shared_dir(spark)
    edges = (base.flagged(spark, tables_dir).groupBy("client_ip", "url")
             .agg(F.max(any_flag).alias("_flag"))
             .where(F.col("_flag") == 1).drop("_flag")
             .checkpoint())
    groups = connected_clients(edges)
    sizes = groups.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_size"))
    urls = edges.groupBy("client_ip").agg(F.count(F.lit(1)).alias("flagged_urls"))
    return (groups.join(sizes, "group_id").join(urls, "client_ip")
            .select("client_ip", "group_id", "group_size", "flagged_urls"))
