"""Items that share most of their users, exact also where a few users touched very many items.

A user with few items adds each pair of them. For busy users that would grow with the square of their items, so theirs
are compared by class: all items with the same busy users form one class, and two classes share the same busy users
whichever members are taken. Of a class, only its least used members can be the best partners of an item with which
they have no other user in common; pairs with another user in common are counted one by one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.operators.joins import bounded_broadcast
from eventide.operators.rank import top_n


def _best_first(item_users: str, related_users: str) -> list[Column]:
    """Order by share of common users, compared as exact fractions, then by their number, then by id."""
    whole = "decimal(18,0)"
    either = F.col(item_users) + F.col(related_users) - F.col("users")
    return [(F.col("users").cast(whole) / either.cast(whole)).desc(), F.col("users").desc(), F.col("related").asc()]


def _busy_partners(busy: DataFrame, sizes: DataFrame, n: int) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Class of each item, busy users shared by each two classes, and candidates (item, related, users) from them."""
    # two independent 64-bit sums name the set of users, so that no item's users are gathered in one row
    name = F.struct(F.bit_xor(F.xxhash64("user")).alias("a"), F.bit_xor(F.xxhash64(F.lit(1), "user")).alias("b"), F.count("*").alias("n"))
    classes = busy.groupBy("item").agg(name.alias("class"))
    users = busy.join(classes.groupBy("class").agg(F.min("item").alias("item")), "item").select("class", "user")
    shared = (users.join(users.withColumnRenamed("class", "other"), "user")
              .groupBy("class", "other").agg(F.count("*").alias("busy_users")))
    members = classes.join(sizes, "item")
    least = top_n(members, ["class"], [F.col("size").asc(), F.col("item").asc()], n + 1).select(
        F.col("class").alias("other"), F.col("item").alias("related"), F.col("size").alias("related_size"))
    # members of equal size have the same order of partners; one more than asked for, as an item may meet itself
    alike = members.select("class", "size").distinct().join(shared, "class").join(least, "other").withColumnRenamed("busy_users", "users")
    alike = top_n(alike, ["class", "size"], _best_first("size", "related_size"), n + 1)
    found = members.join(alike, ["class", "size"]).where("item <> related").select("item", "related", "users")
    return classes, shared, found


def related_items(uses: DataFrame, n: int = 5, busy: int = 1000) -> DataFrame:
    """The ``n`` items with the highest share of common users for each item, with ``rank``, ``users`` and ``share``.

    ``uses`` has one row per ``user`` and ``item``, both non-null. The share is users of both items by users of either.
    ``busy`` is the number of items from which a user's items are compared by class; it changes the plan only.
    """
    sizes = uses.groupBy("item").agg(F.count("*").alias("size"))
    many = bounded_broadcast(uses.groupBy("user").agg(F.count("*").alias("items")).where(F.col("items") >= busy).select("user"))
    few = uses.join(many, "user", "left_anti")
    classes, shared, from_busy = _busy_partners(uses.join(many, "user", "left_semi"), sizes, n)

    pairs = few.join(few.withColumnRenamed("item", "related"), "user").where("item < related")
    pairs = pairs.groupBy("item", "related").agg(F.count("*").alias("users"))
    pairs = (pairs.join(classes, "item", "left")
             .join(classes.select(F.col("item").alias("related"), F.col("class").alias("other")), "related", "left")
             .join(shared, ["class", "other"], "left")
             .select("item", "related", (F.col("users") + F.coalesce("busy_users", F.lit(0))).alias("users")))
    both = pairs.select(F.explode(F.array(F.struct("item", "related", "users"), F.struct(
        F.col("related").alias("item"), F.col("item").alias("related"), "users"))).alias("p")).select("p.*")
    # a pair found both ways has its full count among the pairs above
    found = both.unionByName(from_busy).groupBy("item", "related").agg(F.max("users").alias("users"))
    found = found.join(sizes, "item").join(sizes.select(F.col("item").alias("related"), F.col("size").alias("related_size")), "related")
    share = F.col("users") / (F.col("size") + F.col("related_size") - F.col("users"))
    return top_n(found, ["item"], _best_first("size", "related_size"), n).select("item", "rank", "related", "users", share.alias("share"))
