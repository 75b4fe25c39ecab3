"""Customer ids that belong to the same person: connected components."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ludostat.functions.text import trim_whitespace
from ludostat.session import materialize


def identity_links(shoppers: DataFrame) -> DataFrame:
    """Undirected links ``(src, dst)`` between customer ids sharing a key.

    Keys are the trimmed, lower-cased e-mail, and (name, sign-up day).  A key
    shared by k ids gives k - 1 links to its smallest id (a star), never all
    k * (k - 1) / 2 pairs, and the same components.
    """
    email = F.lower(trim_whitespace(F.col("email")))
    by_email = (shoppers.filter(F.col("email").isNotNull())
                .select("customer_id", F.concat(F.lit("e:"), email).alias("_key")))
    by_name_day = (shoppers.filter(F.col("name").isNotNull() & F.col("registered_on").isNotNull())
                   .select("customer_id", F.concat(F.lit("n:"), F.col("name"), F.lit("|"),
                                                   F.col("registered_on").cast("string"))
                           .alias("_key")))
    members = by_email.unionByName(by_name_day).distinct()
    hubs = members.groupBy("_key").agg(F.min("customer_id").alias("dst"))
    return (members.join(hubs, "_key").filter(F.col("customer_id") != F.col("dst"))
            .select(F.col("customer_id").alias("src"), "dst").distinct())


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links``; component = smallest node id.

    Min-label propagation: each round every node takes the smallest label
    among itself and its neighbours, then follows its label one hop (pointer
    jumping), which shortens long chains.  Rounds repeat until no label
    changes; each round's labels are written to the session's shared work
    folder, so lineage stays short and a lost executor recomputes one round.
    Links may repeat and point either way.
    """
    both = materialize(
        links.select(F.col("src").alias("node"), F.col("dst").alias("other"))
        .unionByName(links.select(F.col("dst").alias("node"), F.col("src").alias("other"))),
        "component-edges")
    labels = materialize(
        both.groupBy("node").agg(F.least(F.min("other"), F.first("node")).alias("label")),
        "component-labels")
    while True:
        own = labels.select("node", "label", F.col("label").alias("_old"))
        via = (both.join(labels.select(F.col("node").alias("other"), "label"), "other")
               .select("node", "label"))
        proposed = (own.unionByName(via, allowMissingColumns=True).groupBy("node")
                    .agg(F.min("label").alias("label"), F.max("_old").alias("_old")))
        jumped = (proposed.join(proposed.select(F.col("node").alias("label"),
                                                F.col("label").alias("_hop")), "label", "left")
                  .select("node", F.least("label", F.coalesce("_hop", "label")).alias("label"), "_old"))
        labels = materialize(jumped, "component-labels")
        if labels.filter(F.col("label") != F.col("_old")).isEmpty():
            return labels.select("node", F.col("label").alias("component"))


def shopper_identity_groups(shoppers: DataFrame) -> DataFrame:
    """Customer ids in a group of two or more, with the group's smallest id and size."""
    comp = connected_components(identity_links(shoppers))
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"))
    return (comp.join(sizes, "component")
            .select(F.col("node").alias("customer_id"), F.col("component").alias("group_id"),
                    "group_size"))


def customer_masters(shoppers: DataFrame) -> DataFrame:
    """Every ``customer_id`` with its ``master_id``, the smallest id of the same person."""
    groups = shopper_identity_groups(shoppers).select("customer_id", F.col("group_id").alias("master_id"))
    return (shoppers.select("customer_id").filter(F.col("customer_id").isNotNull()).distinct()
            .join(groups, "customer_id", "left")
            .select("customer_id", F.coalesce("master_id", "customer_id").alias("master_id")))


def unify_customers(masters: DataFrame, customers: DataFrame, clean: DataFrame, reviews: DataFrame) -> DataFrame:
    """One row per person: the latest known details, and the sales and reviews of all their ids.

    A detail missing from the latest registration comes from the one before it.
    Sales are summed per id before ids are brought together; a review
    stored again counts once.  Sales and reviews of unknown ids belong to nobody.
    """
    latest = [F.col("registered_on").isNull().alias("undated"), (-F.unix_date("registered_on")).alias("age"), "customer_id"]
    detail = lambda c: F.min(F.when(F.col(c).isNotNull(), F.struct(*latest, F.col(c).alias("value"))))["value"].alias(c)
    people = masters.join(customers, "customer_id", "left").groupBy("master_id").agg(
        F.count("*").alias("n_ids"), *map(detail, ["name", "email", "district", "tier"]))
    bought = (clean.groupBy("customer_id").agg(F.count("*").alias("n"), F.sum("total").alias("spend"),
                                               F.max("sale_date").alias("last"))
              .join(masters, "customer_id").groupBy("master_id").agg(
                  F.sum("n").alias("n_purchases"), F.sum("spend").alias("spend"), F.max("last").alias("last_purchase")))
    wrote = (reviews.select("customer_id", "review_id").distinct().join(masters, "customer_id")
             .groupBy("master_id").agg(F.countDistinct("review_id").alias("n_reviews")))
    return people.join(bought, "master_id", "left").join(wrote, "master_id", "left").select(
        "master_id", "n_ids", "name", "email", "district", "tier",
        F.coalesce("n_purchases", F.lit(0).cast("long")).alias("n_purchases"),
        F.coalesce("spend", F.lit(0)).cast("decimal(28,2)").alias("spend"), "last_purchase",
        F.coalesce("n_reviews", F.lit(0).cast("long")).alias("n_reviews"))
