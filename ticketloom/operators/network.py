"""Co-membership graphs, such as engineers connected by shared tickets.

The edge weight between two members is the number of groups they share. Only groups up to a fixed
size are expanded into pairwise edges, which bounds the edges per membership. Larger groups
(`crowds`) are kept as membership rows and handled exactly by aggregating over those rows.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    bitmap_bit_position,
    bitmap_bucket_number,
    bitmap_construct_agg,
    bitmap_count,
    bitmap_or_agg,
    col,
    collect_list,
    count,
    count_distinct,
    explode,
    expr,
    lit,
    max_by,
    struct,
    xxhash64,
)

from ticketloom.operators.joins import join_group_columns
from ticketloom.operators.ordered import number_rows
from ticketloom.workspace import materialize

MAX_LINKED_GROUP_SIZE = 32

# Materialize the scores at this interval to limit query plan size and recomputation.
_ITERATIONS_PER_PLAN = 5


@dataclass(frozen=True)
class Network:
    """A weighted co-membership graph.

    `links` holds the edges (member, partner, weight), `crowds` holds any large-group memberships
    (group, member, size), and `members` is the node count.
    """

    links: DataFrame
    crowds: DataFrame | None
    members: int

    @classmethod
    def of(
        cls,
        df: DataFrame,
        group_col: str,
        member_col: str,
        max_linked_size: int = MAX_LINKED_GROUP_SIZE,
    ) -> "Network":
        """Build the graph, ignoring duplicates and rows with a null group or member."""
        memberships = df.select(
            col(group_col).alias("group"), col(member_col).alias("member")
        )
        memberships = memberships.filter(
            "group IS NOT NULL AND member IS NOT NULL"
        ).distinct()
        group_sizes = (
            memberships.groupBy("group")
            .agg(count("*").alias("size"))
            .filter("size > 1")
        )
        shared_memberships = materialize(
            join_group_columns(memberships, group_sizes, ["group"]), "seats"
        )

        edges = (
            shared_memberships.filter(col("size") <= max_linked_size)
            .groupBy("group")
            .agg(collect_list("member").alias("team"))
            .withColumn("member", explode("team"))
            .select("member", explode("team").alias("partner"))
            .filter("member <> partner")
            .groupBy("member", "partner")
            .agg(count("*").alias("weight"))
        )
        member_count, max_size = shared_memberships.agg(
            count_distinct("member"), F.max("size")
        ).first()
        large_groups = shared_memberships.filter(col("size") > max_linked_size)
        has_large_groups = member_count > 0 and max_size > max_linked_size
        return cls(
            materialize(edges, "links"),
            large_groups if has_large_groups else None,
            member_count,
        )

    def page_rank(self, iterations: int = 20, damping: float = 0.85) -> DataFrame:
        """Compute a weighted PageRank `score` per `member`. Scores start uniform and sum to 1."""
        uniform_score = 1 / max(self.members, 1)
        hops = self._hops()

        def aggregate_messages(messages: DataFrame) -> DataFrame:
            """Return each node's weighted sum of neighbour amounts and its weighted degree."""
            for hop in hops:
                messages = (
                    join_group_columns(hop, messages, ["node"])
                    .groupBy(col("target").alias("node"))
                    .agg(
                        expr("sum(weight * amount) AS amount"),
                        expr("sum(weight * strength) AS strength"),
                    )
                )
            return messages

        nodes = hops[0].select("node").distinct()
        node_totals = aggregate_messages(
            nodes.selectExpr("node", "0D AS amount", "1 AS strength")
        )
        score = lit(uniform_score)
        for iteration in range(iterations):
            score_per_weight = score / col("strength")
            contributions = node_totals.withColumns(
                {"amount": score_per_weight, "strength": lit(1)}
            )
            if iteration and iteration % _ITERATIONS_PER_PLAN == 0:
                contributions = materialize(contributions, "scores")
            node_totals = aggregate_messages(contributions)
            score = (1 - damping) * uniform_score + damping * col("amount")
        return node_totals.select(col("node").alias("member"), score.alias("score"))

    def partner_counts(self) -> DataFrame:
        """Return the exact number of distinct neighbours (`partners`) of each `member`."""
        if self.crowds is None:
            return self.links.groupBy("member").agg(count("*").alias("partners"))
        bitmap_index = Circles.of(self.crowds)
        small_group_only_edges = bitmap_index.without_crowd_mates(self.links)
        return (
            small_group_only_edges.select("member", lit(1).alias("partners"))
            .unionByName(bitmap_index.crowd_mate_counts())
            .groupBy("member")
            .agg(F.sum("partners").alias("partners"))
        )

    def _hops(self) -> list[DataFrame]:
        """Return the (node, target, weight) edge tables to traverse in sequence.

        Each large group becomes a virtual node that sums its members' contributions and sends
        the total back to each. A self-loop of weight -1 cancels a member's own contribution.
        """
        columns = ("node", "target", "weight")
        if self.crowds is None:
            return [self.links.toDF(*columns)]
        direct_edges = self.links.union(
            self.crowds.selectExpr("member", "member", "-1")
        )
        group_node = "struct(true AS crowd, string(group) AS name)"
        partner_node = "struct(false AS crowd, string(partner) AS name)"
        gather_edges = direct_edges.selectExpr("member", partner_node, "weight").union(
            self.crowds.selectExpr("member", group_node, "1")
        )
        scatter_edges = self.crowds.selectExpr(group_node, "member", "1").union(
            direct_edges.select("partner")
            .distinct()
            .selectExpr(partner_node, "partner", "1")
        )
        return [
            materialize(hop.toDF(*columns), "hop")
            for hop in (gather_edges, scatter_edges)
        ]


@dataclass(frozen=True)
class Circles:
    """A bitmap index of large-group co-membership that avoids enumerating member pairs.

    Members get sequential IDs, and each group is a bitmap of IDs split into buckets of 32,768.
    Members with identical sets of large groups share a `circle` key; `mates` holds the union of
    those groups' bitmaps for each key.
    """

    members: DataFrame
    mates: DataFrame

    @classmethod
    def of(cls, large_groups: DataFrame) -> "Circles":
        """Build the index from a DataFrame of `group`, `member` and the group's `size`."""
        # Identify a member's set of groups by a 128-bit digest, as automated accounts have many.
        digest = struct(*(bit_xor(xxhash64(lit(seed), "group")) for seed in (0, 1)))
        members = large_groups.groupBy("member").agg(
            digest.alias("circle"),
            max_by("group", struct("size", "group")).alias("home"),
        )
        # Ordering IDs by each member's largest group clusters a group's members into few buckets.
        members = number_rows(members, ["home", "member"], "number").select(
            "member",
            "circle",
            bitmap_bucket_number("number").alias("bucket"),
            bitmap_bit_position("number").cast("int").alias("bit"),
        )
        members = materialize(members, "circles")
        memberships = join_group_columns(large_groups, members, ["member"])
        group_bitmaps = memberships.groupBy("group", "bucket").agg(
            bitmap_construct_agg("bit").alias("bitmap")
        )
        neighbour_bitmaps = (
            join_group_columns(
                memberships.select("circle", "group").distinct(),
                group_bitmaps,
                ["group"],
            )
            .groupBy("circle", "bucket")
            .agg(bitmap_or_agg("bitmap").alias("bitmap"))
        )
        return cls(members, materialize(neighbour_bitmaps, "mates"))

    def crowd_mate_counts(self) -> DataFrame:
        """Count the distinct `partners` that share a large group with each `member`."""
        neighbour_count = F.sum(bitmap_count("bitmap")) - 1
        counts = self.mates.groupBy("circle").agg(neighbour_count.alias("partners"))
        return join_group_columns(self.members, counts, ["circle"]).select(
            "member", "partners"
        )

    def without_crowd_mates(self, edges: DataFrame) -> DataFrame:
        """Return the edges whose `member` and `partner` share no large group."""
        member_keys = self.members.select("member", "circle")
        partner_bits = self.members.selectExpr("member AS partner", "bucket", "bit")
        indexed_edges = join_group_columns(
            join_group_columns(edges, member_keys, ["member"], "left"),
            partner_bits,
            ["partner"],
            "left",
        )
        byte_sql = "int(conv(hex(substr(bitmap, int(bit DIV 8) + 1, 1)), 16, 10))"
        return join_group_columns(
            indexed_edges, self.mates, ["circle", "bucket"], "left"
        ).filter(f"bitmap IS NULL OR getbit({byte_sql}, bit % 8) = 0")
