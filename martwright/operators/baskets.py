"""Exact co-occurrence measures over baskets, without enumerating the item pairs of every basket.

A basket of n items has O(n^2) pairs, so one wholesale order could dominate the cost. Two techniques avoid this:

* Sums over an item's neighbours can be computed as sums over its baskets, so weights and PageRank need no pairs.
* Pair generation skips each item's *home* basket, the largest basket containing it, and covers that basket with a
  membership lookup instead (prefix filtering; Chaudhuri, Ganti and Kaushik, 2006). The largest basket is the home
  of all its items and is never expanded; any other is expanded only for the items it shares with a larger one.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    ceil,
    col,
    count,
    count_if,
    explode,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from martwright.functions.numbers import zero_if_null, sum_columns
from martwright.operators.joins import hot_keys, lookup, salted_lookup
from martwright.sources.scratch import materialize

# Approximate number of items per tile. Baskets are split into tiles to spread pair generation across tasks.
_TILE_ITEMS = 128


@dataclass(frozen=True)
class Baskets:
    """An index of baskets with two or more items, with the original ids replaced by long surrogate ids.

    Attributes:
        members: One row per (`basket`, `item`), with the item's `home` basket. Basket ids increase with basket size.
        items: One row per `item`: its `name`, `home`, `home_size`, `weight_sum` (weighted degree, or total
            co-occurrences), `shared_cnt` (multi-item baskets) and `baskets_cnt` (including single-item baskets).
        total: A single row with the total number of baskets of any size.
    """

    members: DataFrame
    items: DataFrame
    total: DataFrame

    @classmethod
    def of(cls, rows: DataFrame, basket: str, item: str) -> "Baskets":
        """Build the index from the distinct, non-null combinations of the `basket` and `item` columns."""
        basket_items = materialize(
            rows.select(col(basket).alias("basket_name"), col(item).alias("name"))
            .dropna()
            .distinct()
        )
        sizes = basket_items.groupBy("basket_name").agg(count("*").alias("size"))
        sorted_sizes = sizes.repartitionByRange(
            "size", "basket_name"
        ).sortWithinPartitions("size", "basket_name")
        baskets = materialize(
            sorted_sizes.withColumn("basket", monotonically_increasing_id())
        )

        joined_df = lookup(basket_items, baskets, "basket_name", "inner")
        is_multi_item = col("size") > 1
        item_stats = joined_df.groupBy("name").agg(
            F.max("basket").alias("home"),
            F.max("size").alias("home_size"),
            F.sum(col("size") - 1).alias("weight_sum"),
            count_if(is_multi_item).alias("shared_cnt"),
            count("*").alias("baskets_cnt"),
        )
        connected_items = item_stats.filter(col("shared_cnt") > 0).sortWithinPartitions(
            "name"
        )
        items = materialize(
            connected_items.withColumn("item", monotonically_increasing_id())
        )
        members = materialize(
            lookup(joined_df.filter(is_multi_item), items, "name", "inner").select(
                "basket", "item", "home"
            )
        )
        return cls(members, items, baskets.agg(count("*")))

    def repeated_pairs(self) -> DataFrame:
        """Return the pairs (`item` < `mate`) that co-occur in at least two baskets, with the count as `together_cnt`.

        Every basket that two items share ranks below both of their home baskets, except possibly the smaller home
        itself, so a single membership lookup completes the count.
        """
        non_home = self._away_from_home()
        candidates = (
            _join_within_baskets(non_home, non_home)
            .filter(col("item") < col("mate"))
            .groupBy("item", "mate", "home", "mate_home")
            .agg(count("*").alias("away_cnt"))
        )
        probe_item = when(col("home") < col("mate_home"), col("mate")).otherwise(
            col("item")
        )
        probes = candidates.withColumns(
            {"basket": least("home", "mate_home"), "guest": probe_item}
        )
        memberships = self.members.select(
            "basket", col("item").alias("guest"), lit(1).alias("home_cnt")
        )
        return (
            lookup(probes, memberships, ["basket", "guest"])
            .select(
                "item",
                "mate",
                (col("away_cnt") + zero_if_null("home_cnt")).alias("together_cnt"),
            )
            .filter(col("together_cnt") >= 2)
        )

    def with_neighbour_counts(self) -> DataFrame:
        """Return `items` with `neighbours_cnt`, the number of distinct other items that each shares a basket with.

        Simple counts cover the neighbours in an item's home basket and those whose home is one of its other baskets.
        Pairs are needed only for items with different homes that co-occur outside both. Items with identical basket
        sets have the same neighbours, so pair generation uses one representative per set, which also avoids expanding
        large overlapping baskets.
        """
        non_home = self._away_from_home()
        items_per_home = self.items.groupBy(col("home").alias("basket")).agg(
            count("*").alias("met")
        )
        home_counts = lookup(non_home, items_per_home, "basket", "inner").select(
            "item", "met"
        )
        item_groups = self._twins()
        group_sizes = materialize(
            item_groups.groupBy(col("stand_in").alias("item")).agg(
                count("*").alias("met")
            )
        )
        pairs = _find_visitor_only_pairs(
            materialize(lookup(non_home, group_sizes, "item", "left_semi"))
        )
        edges = array(
            struct("item", "mate"),
            struct(col("mate").alias("item"), col("item").alias("mate")),
        )
        grouped_edges = lookup(
            pairs.select(inline(edges)), group_sizes, "item", "inner"
        ).groupBy(col("mate").alias("stand_in"))
        pair_counts = lookup(
            item_groups, grouped_edges.agg(*sum_columns("met")), "stand_in", "inner"
        ).select("item", "met")
        counts_df = self.items.join(
            home_counts.unionByName(pair_counts)
            .groupBy("item")
            .agg(*sum_columns("met")),
            "item",
            "left",
        )
        return counts_df.withColumn(
            "neighbours_cnt", col("home_size") - 1 + zero_if_null("met")
        ).drop("met")

    def page_rank(self, iterations: int, damping: float) -> DataFrame:
        """Compute the PageRank `score` of each `item` in the co-occurrence graph, weighted by shared basket count.

        Each item splits its score equally across its co-occurrences. An item's incoming score is the sum of the
        contributions in its baskets, minus its own.
        """
        uniform_score = 1 / max(self.items.count(), 1)
        scores = self.items.select(
            "item", "weight_sum", "shared_cnt", lit(uniform_score).alias("score")
        )
        contribution = col("score") / col("weight_sum")
        hot_items = hot_keys(self.members, "item")
        hot_baskets = hot_keys(self.members, "basket")
        for _ in range(iterations):
            item_contributions = scores.select("item", contribution.alias("offer"))
            member_contributions = salted_lookup(
                self.members, item_contributions, "item", hot_items, "inner"
            )
            basket_totals = member_contributions.groupBy("basket").agg(
                F.sum("offer").alias("pot")
            )
            members_with_totals = salted_lookup(
                self.members, basket_totals, "basket", hot_baskets, "inner"
            )
            item_totals = members_with_totals.groupBy("item").agg(
                F.sum("pot").alias("pots")
            )
            incoming_score = col("pots") - col("shared_cnt") * contribution
            next_score = (1 - damping) * uniform_score + damping * incoming_score
            scores = materialize(
                scores.join(item_totals, "item")
                .withColumn("score", next_score)
                .drop("pots")
            )
        return scores.select("item", "score")

    def _away_from_home(self) -> DataFrame:
        return self.members.filter(col("basket") != col("home"))

    def _twins(self) -> DataFrame:
        """Map each multi-basket `item` to its representative (`stand_in`), the lowest id with the same basket set.

        Basket sets are compared by a 128-bit digest.
        """
        digest = struct(
            *(bit_xor(xxhash64(lit(seed), "basket")) for seed in (0, 1))
        ).alias("digest")
        digests = (
            self.members.groupBy("item")
            .agg(digest, count("*").alias("baskets"))
            .filter(col("baskets") > 1)
        )
        representatives = digests.groupBy("digest").agg(F.min("item").alias("stand_in"))
        return materialize(
            lookup(digests, representatives, "digest", "inner").select(
                "item", "stand_in"
            )
        )


def _find_visitor_only_pairs(non_home: DataFrame) -> DataFrame:
    """Return the co-occurring pairs in which neither `item` nor `mate` is in the other's home basket."""
    max_homes = non_home.groupBy("basket").agg(F.max("home").alias("top_home"))
    below_max_home = lookup(non_home, max_homes, "basket", "inner").filter(
        col("home") < col("top_home")
    )
    pairs = _join_within_baskets(below_max_home, non_home).filter(
        col("home") < col("mate_home")
    )
    memberships = non_home.select(
        col("basket").alias("home"), col("item").alias("mate")
    )
    return lookup(
        pairs.select("item", "home", "mate").distinct(),
        memberships,
        ["home", "mate"],
        "left_anti",
    )


def _join_within_baskets(left_df: DataFrame, right_df: DataFrame) -> DataFrame:
    """Join on `basket`, limiting skew by salting the left side into tiles and replicating the right side to each."""
    tile_counts = left_df.groupBy("basket").agg(
        ceil(count("*") / _TILE_ITEMS).alias("tiles")
    )
    salted_df = lookup(left_df, tile_counts, "basket", "inner").withColumn(
        "tile", pmod(xxhash64("item"), "tiles")
    )
    replicated_df = lookup(right_df, tile_counts, "basket", "inner").select(
        "basket",
        explode(sequence(lit(0), col("tiles") - 1)).alias("tile"),
        col("item").alias("mate"),
        col("home").alias("mate_home"),
    )
    return salted_df.join(replicated_df, ["basket", "tile"]).select(
        "item", "home", "mate", "mate_home"
    )
