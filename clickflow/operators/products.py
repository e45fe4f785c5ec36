"""How products sell: the way from click to payment, joint orders, and what to offer next."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickflow.functions.text import split_list
from clickflow.operators.visits import ABSENT_ID, ABSENT_TEXT
from clickflow.session import new_work_folder

#: Clicked products, of whole users, from which one task finds recommendations; each brings about ten candidates.
CLICKED_IN_A_TASK = 50_000


def _listed(actions: DataFrame, ids: str) -> DataFrame:
    """(user_id, product, action_time) of every product in the packed list ``ids``."""
    return actions.where(F.col(ids) != ABSENT_TEXT).select("user_id", F.explode(split_list(ids)).alias("product"), "action_time")


def product_purchase_funnel(actions: DataFrame) -> DataFrame:
    """Users who clicked a product, then ordered it, then paid for it, for every clicked product.

    Only the earliest time of each step matters for the next one, so every step is a minimum
    per (user, product) that Spark combines before the shuffle.  Steps may share a second.
    Output: product_id, clicked_users, ordered_users, paid_users, order_rate, pay_rate.
    """
    pair = ["user_id", "product"]
    clicked = (actions.where(F.col("click_product_id") > ABSENT_ID)
               .groupBy("user_id", F.col("click_product_id").cast("string").alias("product"))
               .agg(F.min("action_time").alias("clicked_at")))
    ordered = (_listed(actions, "order_product_ids").join(clicked, pair).where("action_time >= clicked_at")
               .groupBy(*pair).agg(F.min("action_time").alias("ordered_at")))
    paid = (_listed(actions, "pay_product_ids").join(ordered, pair).where("action_time >= ordered_at")
            .groupBy(*pair).agg(F.min("action_time").alias("paid_at")))
    users = (clicked.join(ordered, pair, "left").join(paid, pair, "left")
             .groupBy(F.col("product").cast("bigint").alias("product_id"))
             .agg(F.count("clicked_at").alias("clicked_users"), F.count("ordered_at").alias("ordered_users"),
                  F.count("paid_at").alias("paid_users")))
    return users.select("*", (F.col("ordered_users") / F.col("clicked_users")).alias("order_rate"),
                        F.try_divide("paid_users", "ordered_users").alias("pay_rate"))


def products_ordered_together(actions: DataFrame) -> DataFrame:
    """Every pair of products that share an order, and how much more often than by chance.

    Output: product_a, product_b (a before b in byte order), orders_together, orders_a,
    orders_b (orders with the product, alone or not), lift.
    """
    products = F.array_sort(F.array_distinct(F.array_remove(split_list("order_product_ids"), "")))
    orders = (actions.where(F.col("order_product_ids") != ABSENT_TEXT).select(products.alias("products"))
              .where(F.size("products") > 0))
    total = orders.agg(F.count(F.lit(1))).scalar()
    alone = orders.select(F.explode("products").alias("product")).groupBy("product").agg(F.count(F.lit(1)).alias("orders"))
    pairs = (orders.select("products", F.posexplode("products").alias("place", "product_a"))
             .select("product_a", F.explode(F.slice("products", F.col("place") + 2, F.size("products"))).alias("product_b"))
             .groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders_together")))
    return (pairs.join(alone.select(F.col("product").alias("product_a"), F.col("orders").alias("orders_a")), "product_a")
            .join(alone.select(F.col("product").alias("product_b"), F.col("orders").alias("orders_b")), "product_b")
            .select("product_a", "product_b", "orders_together", "orders_a", "orders_b",
                    (F.col("orders_together").cast("double") * total
                     / (F.col("orders_a").cast("double") * F.col("orders_b"))).alias("lift")))


def _stored(df: DataFrame, job: str) -> DataFrame:
    """``df`` written under the shared checkpoint folder and read back: computed once, of known size."""
    path = new_work_folder(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def product_recommendations(actions: DataFrame, before: str, k: int = 10, prior: float = 10.0) -> DataFrame:
    """The ``k`` most promising products for each user among those they have not clicked yet.

    Learns from the clicks before the time ``before``.  A product's score is the number of its
    users, weighted by how much more than others the user clicks its category; ``prior`` is the
    number of products a user must have clicked before their own taste counts half.

    Within a category, and among the categories new to a user, products rank by their number of
    users alone.  So the first k products that a user has not clicked on each of their shelves
    hold all that can win; a shelf is a category they know, or the whole list of products.  Their
    places follow from those of the clicked ones.  The work grows with the clicks, never with users
    times products.  A user's few clicks turn into many candidates, so users are dealt to tasks by
    the number of clicks, not by the size of their rows.  Only the list of products is ranked as a
    whole.  Output: user_id, rank, product_id, score.
    """
    clicked = _stored(actions.where((F.col("click_product_id") > ABSENT_ID) & (F.col("action_time") < before))
                      .groupBy("user_id", F.col("click_product_id").alias("product_id"))
                      .agg(F.min("click_category_id").alias("category_id")), "clicked-products")
    total = clicked.count()
    most_users = [F.desc("users"), "product_id"]
    products = _stored(
        clicked.groupBy("product_id").agg(F.count(F.lit(1)).alias("users"), F.min("category_id").alias("category_id"))
        .withColumn("place", F.row_number().over(Window.orderBy(*most_users)))
        .withColumn("category_place", F.row_number().over(Window.partitionBy("category_id").orderBy(*most_users))),
        "ranked-products")
    share = products.groupBy(F.col("category_id").alias("shelf")).agg((F.sum("users") / total).alias("share"))

    shelf = ["everything", "shelf"]
    shelves = F.inline(F.array(
        F.struct(F.lit(True).alias("everything"), F.lit(0).cast("bigint").alias("shelf"), "place"),
        F.struct(F.lit(False).alias("everything"), F.col("category_id").alias("shelf"), F.col("category_place").alias("place"))))
    # The j-th product not clicked stands at place j plus the number of clicked ones before it.
    passed = F.col("place") - F.row_number().over(Window.partitionBy("user_id", *shelf).orderBy("place"))
    user = Window.partitionBy("user_id")
    known = (clicked.select("user_id", "product_id").join(products, "product_id")
             .repartition(1 + total // CLICKED_IN_A_TASK, "user_id").select("user_id", shelves)
             .withColumn("passed", passed).groupBy("user_id", *shelf)
             .agg(F.count(F.lit(1)).alias("n"),
                  F.array(*(F.count_if(F.col("passed") < j) + j for j in range(1, k + 1))).alias("places"))
             .withColumn("all", F.max("n").over(user))
             .withColumn("categories", F.collect_set(F.when(~F.col("everything"), F.col("shelf"))).over(user))
             .join(share, "shelf", "left"))
    taste = F.when(F.col("everything"), F.lit(prior)).otherwise(prior + F.col("n") / F.col("share"))
    # A product of a known category is a candidate on that category's shelf only.
    new = ~F.coalesce(F.array_contains("categories", F.col("category_id")), F.lit(False))
    candidates = (known.select("user_id", *shelf, taste.alias("taste"), "all", "categories", F.explode("places").alias("place"))
                  .join(products.select("product_id", "users", "category_id", shelves), [*shelf, "place"])
                  .where(~F.col("everything") | new)
                  .select("user_id", "product_id", (F.col("users") * F.col("taste") / (prior + F.col("all"))).alias("score")))
    best = Window.partitionBy("user_id").orderBy(F.desc("score"), "product_id")
    return (candidates.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("user_id", "rank", "product_id", "score"))
