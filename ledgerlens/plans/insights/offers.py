"""Products that belong together, and those to offer a customer next."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators.communities import communities
from ledgerlens.operators.dimensions import broadcast_if_small
from ledgerlens.session import new_output_folder
from ledgerlens.sources.tables import StarSchema

#: How many buyers' worth of evidence the general popularity of a product has beside those who bought two products.
PRIOR_BUYERS = 20
#: Neighbours looked at per product bought, beyond the number of products that the customer has.
SPARE_NEIGHBOURS = 25
#: Pairs of products that a task counts at once.
PAIRS_AT_ONCE = 1 << 22
#: Neighbours that a task adds up at once.
AT_ONCE = 1 << 19
#: Neighbours that the customers of one portion look at, together.
PORTION = 1 << 24


def copurchase_communities(order_lines: DataFrame, products: DataFrame) -> DataFrame:
    """The group of each product that shares an order with another; groups are named by their smallest product.

    Two products are linked as often as orders hold both, whatever the quantities and repeats.
    """
    known = broadcast_if_small(products.select("productkey").distinct())
    baskets = order_lines.select("orderkey", "productkey").join(known, "productkey").distinct()
    left, right = (baskets.select("orderkey", F.col("productkey").alias(name)) for name in ("a", "b"))
    links = left.join(right, "orderkey").where("a < b").groupBy("a", "b").agg(F.count("*").alias("weight"))
    return communities(links).select(F.col("node").alias("productkey"), "community")


def product_recommendations(order_lines: DataFrame, products: DataFrame, as_of: dt.date | None = None, offers: int = 5) -> DataFrame:
    """The products that each customer known at ``as_of`` most likely buys next, best first.

    A product is offered if somebody bought both it and one of the customer's products, and the customer has not bought it.
    For each product that the customer has, its score adds the share of buyers who also bought the offered one, drawn
    towards that one's share among all customers where there are few buyers.

    Each product passes on only its best neighbours: as many as the customer has products, and some more.  Whatever the
    customer has already, enough are then left, and a product with fewer neighbours passes on all.  By default ``as_of``
    lies 365 days before the last order.
    """
    spark = order_lines.sparkSession
    as_of = as_of or (order_lines.agg(F.max("orderdate")).first()[0] or dt.date(1971, 1, 1)) - dt.timedelta(days=365)
    known = broadcast_if_small(products.select("productkey").distinct())
    bought = order_lines.where((F.col("orderdate") <= F.lit(as_of)) & (F.col("quantity") > 0) & F.col("customerkey").isNotNull())
    folder = new_output_folder(spark, "purchases")
    bought = bought.select("customerkey", "productkey").join(known, "productkey").repartition("customerkey")
    bought.groupBy("customerkey").agg(F.sort_array(F.collect_set("productkey")).alias("items")).write.parquet(folder)
    baskets = spark.read.parquet(folder).withColumn("had", F.size("items").cast("long"))

    customers = baskets.count()
    buyers = baskets.select(F.explode("items").alias("productkey")).groupBy("productkey").agg(F.count("*").alias("buyers"))
    both = baskets.where("had > 1").select("items").mapInArrow(_pair_counts, "a long, b long, both long").groupBy("a", "b").agg(F.sum("both").alias("both"))
    both = both.select(F.inline(F.array(*(F.struct(F.col(x).alias("productkey"), F.col(y).alias("offer"), "both") for x, y in ("ab", "ba")))))
    usual = F.col("offer_buyers") * (PRIOR_BUYERS / max(customers, 1))
    share = (F.col("both") + usual) / (F.col("buyers") + PRIOR_BUYERS)
    neighbours = both.join(buyers, "productkey").join(buyers.select(F.col("productkey").alias("offer"), F.col("buyers").alias("offer_buyers")), "offer")
    neighbours = neighbours.groupBy("productkey").agg(F.sort_array(F.collect_list(F.struct(share.alias("share"), "offer")), asc=False).alias("near"))

    # Customers with about as many products form portions, and each portion gets the neighbours of its products once.
    # The lists are spread over many tasks, as they are small before they go to the portions and large after.
    spare = max(SPARE_NEIGHBOURS, offers)
    neighbours = neighbours.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "productkey")
    baskets = baskets.withColumn("reach", F.pow(F.lit(2), F.ceil(F.log2("had"))).cast("int"))
    parts = baskets.groupBy("reach").agg(F.ceil(F.sum(F.col("had") * (F.col("had") + spare)) / PORTION).alias("parts"))
    baskets = baskets.join(F.broadcast(parts), "reach").withColumn("part", F.pmod(F.xxhash64("customerkey"), "parts"))
    lists = baskets.select("reach", "part", F.explode("items").alias("productkey")).distinct().join(neighbours, "productkey").select(
        F.col("reach").alias("to_reach"), F.col("part").alias("to_part"), "productkey", F.slice("near", F.lit(1), F.col("reach") + spare).alias("near"))
    baskets = baskets.select("reach", "part", "customerkey", "items")
    return baskets.groupBy("reach", "part").cogroup(lists.groupBy("to_reach", "to_part")).applyInArrow(
        _best_offers(spare, offers), "customerkey long, product_rank int, productkey long")


def _pair_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many of some baskets hold both products of each pair.  A pair can come several times, with a part of its count."""

    def counted() -> pa.RecordBatch:
        found, both = np.unique(np.concatenate(pairs), return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(x) for x in (keys[found // len(keys)], keys[found % len(keys)], both)], ["a", "b", "both"])

    for baskets in _joined(batches):
        keys, product = np.unique(baskets.flatten().to_numpy(), return_inverse=True)
        product = product.astype(np.uint32 if len(keys) < 1 << 16 else np.uint64)  # short numbers are sorted faster
        sizes = baskets.value_lengths().to_numpy()
        end = np.repeat(np.cumsum(sizes), sizes)
        first, pairs, waiting = np.arange(len(product)), [], 0
        for ahead in range(1, int(sizes.max())):  # each product with the one so many places ahead in its basket
            first = first[first + ahead < end[first]]
            pairs.append(product[first] * product.dtype.type(len(keys)) + product[first + ahead])
            waiting += len(first)
            if waiting >= PAIRS_AT_ONCE:
                yield counted()
                pairs, waiting = [], 0
        if pairs:
            yield counted()


def _joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.ListArray]:
    """The first column of the batches, in larger pieces."""
    waiting, items = [], 0
    for batch in batches:
        if batch.num_rows:
            waiting.append(batch.column(0))
            items += len(batch.column(0).flatten())
        if items >= PAIRS_AT_ONCE // 4:
            yield pa.concat_arrays(waiting)
            waiting, items = [], 0
    if waiting:
        yield pa.concat_arrays(waiting)


def _summed(cells: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different cells in ascending order, and the sum of the values of each."""
    bits = len(cells).bit_length()
    order = np.sort(cells << bits | np.arange(len(cells)))  # faster than argsort
    cells, values = order >> bits, values[order & ((1 << bits) - 1)]
    starts = np.flatnonzero(np.diff(cells, prepend=-1))
    return cells[starts], np.add.reduceat(values, starts) if len(starts) else values


def _best_offers(spare: int, offers: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Finds the best offers to some customers, from their products and the neighbours of these."""

    def work(baskets: pa.Table, lists: pa.Table) -> pa.Table:
        customers, items, listed, near = (
            column.chunk(0) if column.num_chunks == 1 else column.combine_chunks()  # the latter makes a copy
            for column in (baskets["customerkey"], baskets["items"], lists["productkey"], lists["near"]))
        had, bought = items.value_lengths().to_numpy().astype(np.int64), items.flatten().to_numpy()
        shares, offer = (near.flatten().field(name).to_numpy() for name in ("share", "offer"))
        products = np.unique(offer)
        offer = np.searchsorted(products, offer).astype(np.int32)
        lengths = np.append(near.value_lengths().to_numpy().astype(np.int64), 0)
        starts = np.cumsum(lengths) - lengths
        # The list of each product; those without neighbours get the empty one at the end.
        order, keys = np.argsort(listed.to_numpy()), np.sort(listed.to_numpy())
        at = np.searchsorted(keys, bought)
        at = np.where(np.append(keys, 0)[at] == bought, np.append(order, len(keys))[at], len(keys))
        owner = np.repeat(np.arange(len(had)), had)
        looked = np.minimum(lengths[at], had[owner] + spare)
        before, ends = np.append(0, np.cumsum(looked)), np.append(0, np.cumsum(had))
        before_customer = before[ends]
        own = np.searchsorted(products, bought)
        own = (owner * len(products) + own)[np.append(products, 0)[own] == bought] if len(products) else own[:0]

        def scores(low: int, high: int) -> tuple[np.ndarray, np.ndarray]:
            """What the products from ``low`` to ``high`` add to each offer."""
            count = looked[low:high]
            place = np.arange(before[high] - before[low]) + np.repeat(starts[at[low:high]] - before[low:high] + before[low], count)
            return _summed(np.repeat(owner[low:high] * len(products), count) + offer[place], shares[place])

        out, done = [], 0
        while done < len(had):
            # As many customers as can be worked on at once, or one, whose products then come in several steps.
            some = max(done + 1, int(np.searchsorted(before_customer, before_customer[done] + AT_ONCE, "right")) - 1)
            steps, low = [], ends[done]
            while low < ends[some]:
                high = min(ends[some], max(low + 1, int(np.searchsorted(before, before[low] + AT_ONCE, "right")) - 1))
                steps.append(scores(low, high))
                low = high
            cells, score = steps[0] if len(steps) == 1 else _summed(*map(np.concatenate, zip(*steps)))
            mine = own[np.searchsorted(own, done * len(products)):np.searchsorted(own, some * len(products))]
            new = np.ones(len(cells), bool)
            found = np.searchsorted(cells, mine)
            new[found[np.append(cells, -1)[found] == mine]] = False
            cells, score, done = cells[new], np.round(score[new], 9), some
            if not len(cells):
                continue
            customer = cells // len(products)
            first = np.flatnonzero(np.diff(customer, prepend=-1))
            sizes = np.diff(first, append=len(cells))
            for rank in range(1, offers + 1):
                best = np.flatnonzero(score == np.repeat(np.maximum.reduceat(score, first), sizes))
                best = best[np.diff(customer[best], prepend=-1) > 0]  # of equal ones the smallest product
                best = best[score[best] >= 0]
                out.append((customer[best], np.full(len(best), rank, np.int32), products[cells[best] % len(products)]))
                score[best] = -1
        who, rank, product = map(np.concatenate, zip(*out)) if out else (np.zeros(0, t) for t in (np.int64, np.int32, np.int64))
        return pa.table({"customerkey": customers.take(pa.array(who)), "product_rank": rank, "productkey": product})

    return work


def run_copurchase_communities(spark: SparkSession, folder: str) -> DataFrame:
    t = StarSchema(spark, folder)
    return copurchase_communities(t.order_lines, t.products)


def run_product_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    t = StarSchema(spark, folder)
    return product_recommendations(t.order_lines, t.products)
