"""An exact Jaccard self-join on word shingles, implemented as a grouped prefix join (Bouros, Ge and Mamoulis, 2012).

With shingles globally ordered by ascending frequency, two similar sets must share a shingle in their short prefixes.
Sets with the same size and prefix form a *group*; shingles unique to one document are interchangeable, as they can
never match. Group pairs are filtered by prefix, size and position before being expanded into set pairs and verified.

Words are split on ASCII whitespace, with A to Z lowercased. A text with fewer words than the shingle width yields one
shingle, and a null text or one without words yields an empty set, which matches nothing. Shingles are compared by
64-bit hash. Repeated rows are treated as ordinary duplicates, and rows that share an id are compared by their own text.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    first,
    isnull,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    size,
    struct,
    xxhash64,
)

from tripstrata.llm.components import connected_components
from tripstrata.llm.shingle_sets import build_shingle_sets
from tripstrata.llm.skew import aggregate_for_skew_join
from tripstrata.llm.workspace import Workspace

GROUPS_PER_PART = 256


class SimilarPairs(NamedTuple):
    """``members`` maps each ``doc_id`` to its set's ``representative``; ``links`` pairs similar representatives."""

    members: DataFrame
    links: DataFrame


def find_similar_pairs(
    docs: DataFrame, width: int = 5, percent: int = 80
) -> SimilarPairs:
    """Find all pairs of distinct shingle sets with a Jaccard similarity of at least ``percent / 100``.

    Documents with identical sets are represented by their smallest id. A link has ``left_id``, ``right_id`` and
    ``similarity``. Links grow quadratically with near-duplicates; ``find_similarity_components`` avoids most of them.
    """
    with Workspace("jaccard") as workspace:
        prefix_join = _GroupedPrefixJoin(workspace, docs, width, percent)
        output_workspace = Workspace("jaccard")
        representatives = prefix_join.sets.select(
            "digest", "set_id", col("doc_id").alias("representative")
        )
        members = prefix_join.documents.join(representatives, "digest").select(
            "doc_id", "representative"
        )
        links = (
            prefix_join.verify(
                prefix_join.candidates_across(
                    prefix_join.members.withColumn("component", col("set_id"))
                )
            )
            .join(
                representatives.selectExpr("set_id AS one", "representative AS one_id"),
                "one",
            )
            .join(
                representatives.selectExpr(
                    "set_id AS other", "representative AS other_id"
                ),
                "other",
            )
            .selectExpr(
                "least(one_id, other_id) AS left_id",
                "greatest(one_id, other_id) AS right_id",
                "similarity",
            )
        )
        return SimilarPairs(
            output_workspace.store(
                members.union(prefix_join.loners.select("doc_id", "doc_id"))
            ),
            output_workspace.store(links),
        )


def find_similarity_components(
    docs: DataFrame, width: int = 5, percent: int = 80
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id in its connected component.

    ``component_id`` is null only if every id in the component is null.
    """
    return _with_canonical_document(docs, width, percent).selectExpr(
        "doc_id", "n_shingles", "first.doc_id AS component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, percent: int = 80
) -> DataFrame:
    """Keep only the row with the smallest id in each connected component, preserving all columns."""
    flagged = _with_canonical_document(docs, width, percent).withColumn(
        "stays", expr("doc_id <=> first.doc_id AND variant = first.variant")
    )
    duplicates = flagged.filter("NOT stays")
    join_condition = docs["doc_id"].eqNullSafe(duplicates["doc_id"]) & (
        F.hash(docs["text"]) == duplicates["variant"]
    )
    canonical_docs = docs.join(duplicates, join_condition, "anti")
    duplicate_keys = (
        flagged.filter("stays").groupBy("doc_id", "variant").count().filter("count > 1")
    )
    return (
        canonical_docs
        if duplicate_keys.isEmpty()
        else canonical_docs.dropDuplicates(["doc_id", "text"])
    )


def _with_canonical_document(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """Map each row to the canonical row of its connected component, in the ``first`` column.

    The first pass compares each set with a few likely matches, connecting a near-duplicate cluster in linear time. The
    second verifies all candidate pairs still in different components, so no link that affects connectivity is missed.
    """
    with Workspace("jaccard") as workspace:
        prefix_join = _GroupedPrefixJoin(workspace, docs, width, percent)
        components = connected_components(
            workspace,
            prefix_join.verify(prefix_join.candidates_with_leaders()).drop(
                "similarity"
            ),
        )
        cross_links = prefix_join.verify(
            prefix_join.candidates_across(
                workspace.store(_assign_components(prefix_join.members, components))
            )
        ).drop("similarity")
        components = connected_components(workspace, cross_links.union(components))

        sort_key = struct(isnull("doc_id").alias("is_last"), "doc_id", "variant")
        labelled = workspace.store(
            prefix_join.documents.join(
                _assign_components(
                    prefix_join.sets.select("set_id", "digest"), components
                ),
                "digest",
            )
        )
        with_canonical = labelled.join(
            aggregate_for_skew_join(labelled, "component", first=F.min(sort_key)),
            "component",
        )
        columns = ["doc_id", "variant", col("size").alias("n_shingles"), "first"]
        all_docs = with_canonical.select(columns).union(
            prefix_join.loners.withColumn("first", sort_key).select(columns)
        )
        return Workspace("jaccard").store(all_docs)


def _assign_components(sets: DataFrame, components: DataFrame) -> DataFrame:
    labelled = sets.join(
        components.withColumnRenamed("node", "set_id"), "set_id", "left"
    )
    return labelled.withColumn("component", coalesce("component", "set_id"))


class _GroupedPrefixJoin:
    """Distinct candidate sets, their groups, and an inverted index from shared prefix shingles to groups."""

    def __init__(
        self, workspace: Workspace, docs: DataFrame, width: int, percent: int
    ) -> None:
        if width < 1 or not 0 < percent <= 100:
            raise ValueError(
                "a shingle needs at least one word, and the percentage must be from 1 to 100"
            )
        self._work, self._percent = workspace, percent
        shingled_docs = build_shingle_sets(workspace, docs, width, percent)
        self.loners = shingled_docs.filter("digest IS NULL").drop("shared")
        self.documents = shingled_docs.filter("digest IS NOT NULL").drop("shared")

        prefix = expr(
            f"slice(shared, 1, CAST(size(shared) - (size * {percent} + 99) DIV 100 + 1 AS int))"
        )
        self.sets = workspace.store(
            shingled_docs.filter("digest IS NOT NULL")
            .groupBy("digest", "size")
            .agg(F.min("doc_id").alias("doc_id"), first("shared").alias("shared"))
            .withColumn("group_id", xxhash64("size", size("shared"), prefix))
            .withColumn("set_id", monotonically_increasing_id())
        )
        self.members = self.sets.select("set_id", "group_id")
        groups = self.sets.select(
            "group_id", "size", size("shared").alias("n_shared"), prefix.alias("prefix")
        )
        self._postings = workspace.store(
            groups.distinct()
            .select(
                "group_id",
                "size",
                "n_shared",
                posexplode("prefix").alias("position", "shingle"),
            )
            .selectExpr(
                "shingle",
                "size - n_shared AS n_own",
                "group_id",
                "size",
                "n_shared - position AS reach",
            )
        )

    def _could_link(self) -> Column:
        """Build the size and positional filter for two postings of a shingle, ``one`` and ``other``.

        The overlap of two sets is bounded by the smaller ``reach``: the shingles remaining from their first common one.
        """
        return self._is_enough("least(one.reach, other.reach)", "one.size + other.size")

    def _is_enough(self, overlap_expr: str, total_size_expr: str) -> Column:
        return expr(
            f"{100 + self._percent}L * {overlap_expr} >= {self._percent} * ({total_size_expr})"
        )

    def candidates_with_leaders(self) -> DataFrame:
        """Pair each set with the lowest-id set of its own group and of each prefix shingle's leader group.

        A shingle's leader is the group with the fewest shingles that appear in no other document.
        """
        postings = self._postings.select(
            "shingle", struct("n_own", "group_id", "size", "reach").alias("one")
        )
        leaders = aggregate_for_skew_join(
            postings, "shingle", other=F.min("one"), n=count("*")
        ).filter("n > 1")
        group_pairs = (
            postings.join(leaders, "shingle")
            .filter(self._could_link())
            .selectExpr("one.group_id", "other.group_id AS leading_group")
            .union(self.members.select("group_id", "group_id"))
            .distinct()
        )
        min_set_ids = aggregate_for_skew_join(
            self.members, "group_id", other=F.min("set_id")
        ).toDF("leading_group", "other")
        set_pairs = group_pairs.join(min_set_ids, "leading_group").join(
            self.members, "group_id"
        )
        return set_pairs.selectExpr("set_id AS one", "other").filter("one != other")

    def candidates_across(self, members: DataFrame) -> DataFrame:
        """Return all set pairs whose groups pass the filters and that belong to different components in ``members``.

        For each shingle, only groups outside its largest component probe the index. Long posting lists are salted to
        spread the join across tasks.
        """
        postings = self._work.store(
            self._postings.join(
                members.select("group_id", "component").distinct(), "group_id"
            )
        )
        shingle_stats = aggregate_for_skew_join(
            postings.groupBy("shingle", "component").count(),
            "shingle",
            largest=F.max(struct("count", "component"))["component"],
            n_parts=ceil(F.sum("count") / GROUPS_PER_PART),
            n_components=count("*"),
        )
        candidate_postings = self._work.store(
            postings.join(shingle_stats.filter("n_components > 1"), "shingle")
        )
        posting = struct("group_id", "component", "size", "reach")
        probe_side = candidate_postings.filter("component != largest").select(
            "shingle",
            explode(sequence(lit(0), col("n_parts") - 1)).alias("part"),
            posting.alias("one"),
        )
        salt = pmod("group_id", "n_parts").alias("part")
        index_side = candidate_postings.select(
            "shingle", salt, "largest", posting.alias("other")
        )
        group_pairs = (
            probe_side.join(index_side, ["shingle", "part"])
            .filter(
                expr("other.component = largest OR one.component < other.component")
                & self._could_link()
            )
            .select(
                "one.group_id", "one.component", "other.group_id", "other.component"
            )
            .toDF("group_id", "component", "other_group", "other_component")
            .distinct()
        )
        other_members = members.selectExpr(
            "group_id AS other_group", "component AS other_component", "set_id AS other"
        )
        set_pairs = group_pairs.join(members, ["group_id", "component"])
        set_pairs = set_pairs.join(other_members, ["other_group", "other_component"])
        return set_pairs.selectExpr("set_id AS one", "other")

    def verify(self, pairs: DataFrame) -> DataFrame:
        """Return the set pairs (``one``, ``other``) that meet the Jaccard threshold, with their ``similarity``."""
        pairs = self._work.store(pairs)
        for side in ("one", "other"):
            side_sets = self.sets.selectExpr(
                f"set_id AS {side}", f"size AS {side}_size", f"shared AS {side}_shared"
            )
            pairs = pairs.join(side_sets, side)
        overlap_expr = "size(array_intersect(one_shared, other_shared))"
        total_size_expr = "one_size + other_size"
        overlaps = pairs.selectExpr(
            "one",
            "other",
            f"{overlap_expr} AS overlap",
            f"{total_size_expr} AS both_sizes",
        )
        similar_pairs = overlaps.filter(self._is_enough("overlap", "both_sizes"))
        return similar_pairs.selectExpr(
            "one", "other", "overlap / (both_sizes - overlap) AS similarity"
        )
