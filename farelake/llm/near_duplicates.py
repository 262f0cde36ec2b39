"""Near-duplicate detection using MinHash LSH with tensored banding.

Standard banding computes separate minhashes for every hash table. Here each document gets ``m`` small
collections of minhashes (half keys), and each pair of them keys one table (Andoni and Indyk, 2006). The
default 32 minhashes give 120 tables of four minhashes each, where standard banding would need 480.

Documents that share a bucket are candidates, and every match is verified against the full shingle
sets. Buckets can be arbitrarily skewed, so their pairs are never enumerated directly:

1. Deduplicate identical shingle sets, keeping one representative of each.
2. Compare each document with its pivot, the document with the most frequent half keys in any of its
   buckets, and add it to the pivot's group if they match. This resolves a cluster of near-duplicates
   with one comparison per document.
3. In buckets that still span multiple groups, count the shingles unique to one group. These counts
   bound a document's similarity to other groups, which prunes documents that only share a passage.
   A parity bitmap of the remaining shingles gives a per-pair bound (Sandes et al., 2020).
4. Compare all cross-group pairs that these bounds cannot prune, with no cap on their number.

The bounds always hold, so steps 2 and 3 are pure optimizations: no match within a bucket is lost.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelake.llm import shingles
from farelake.llm.batches import sanitize_text
from farelake.llm.salting import (
    join_salted,
    join_salted_many_to_many,
    used_salts,
    with_totals,
)
from farelake.operators.components import connected_components
from farelake.operators.joins import broadcast_if_small, possible_matches
from farelake.sources.scratch import snapshot, temporary_snapshots

# Columns storing a document's parity bitmap, 64 bits each.
_BITMAP_COLUMNS = [f"bits_{word}" for word in range(16)]


@dataclass(frozen=True)
class LshConfig:
    """Similarity threshold and LSH parameters for candidate generation.

    Two documents match if the Jaccard similarity of their ``shingle_words``-word shingle sets is at
    least ``percent`` / 100. Each signature has ``collections * collection_size`` minhashes.
    """

    shingle_words: int = 5
    percent: int = 75
    collections: int = 16
    collection_size: int = 2

    def __post_init__(self) -> None:
        if (
            not 0 < self.percent <= 100
            or self.collections < 2
            or min(self.shingle_words, self.collection_size) < 1
        ):
            raise ValueError(f"not a usable banding: {self}")

    def miss_probability(self, similarity: float) -> float:
        """Return the probability that two documents share no bucket (by default, 4e-5 at the threshold)."""
        p_match = similarity**self.collection_size
        return (1 - p_match) ** (self.collections - 1) * (
            1 - p_match + self.collections * p_match
        )

    def links(self, overlap: Column, union_size: Column) -> Column:
        """Check whether two sets with this overlap and union size meet the Jaccard threshold."""
        return 100 * overlap >= self.percent * union_size

    def links_sets(self, overlap: Column, total_size: Column) -> Column:
        """Apply the same check as :meth:`links`, given the sum of the two set sizes."""
        return (100 + self.percent) * overlap >= self.percent * total_size


def components(
    documents: DataFrame,
    config: LshConfig = LshConfig(),
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's integer id, ``n_shingles``, ``component_id`` and ``kept`` flag.

    The component id is the minimum id in the connected component of matches, and that document is kept.
    Texts are not truncated. Null, empty and blank texts never match. Rows with a null id never match
    either; they are kept and get a null component. Each id is assumed to identify one text, and
    duplicate rows get the same result. Other columns are ignored, and empty input gives an empty result.
    """
    texts = documents.select(
        F.col(id_col).cast("long").alias("doc"), sanitize_text(text_col).alias("text")
    )
    signatures = snapshot(
        shingles.minhash_signatures(
            texts, config.shingle_words, config.collections, config.collection_size
        )
    )
    with temporary_snapshots() as materialize:
        component_ids = snapshot(
            _ComponentBuilder(texts, signatures, config, materialize).smallest_ids()
        )
    joined = join_salted(
        signatures.drop("halves"),
        component_ids,
        "fingerprint",
        dealt_by="doc",
        how="left",
    )
    component_id = F.when(F.col("doc").isNotNull(), F.coalesce("smallest", "doc"))
    return joined.select(
        F.col("doc").alias(id_col),
        F.col("size").alias("n_shingles"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("doc")).alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame,
    config: LshConfig = LshConfig(),
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the rows that :func:`components` marks as kept, preserving all columns.

    Rows with the same id and text are deduplicated. Distinct texts sharing an id are all retained if
    any of them is kept, so an id collision never causes data loss.
    """
    renamed = documents.select(
        F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")
    )
    flagged = components(renamed, config).filter("doc_id IS NOT NULL")
    id_stats = flagged.groupBy("doc_id").agg(
        F.bool_or("kept").alias("kept"), F.count("*").alias("copies")
    )
    affected_ids = snapshot(id_stats.filter("NOT kept OR copies > 1"))

    def filter_by_ids(ids: DataFrame, how: str) -> DataFrame:
        return documents.join(
            broadcast_if_small(ids), documents[id_col] == ids["doc_id"], how
        )

    unaffected = filter_by_ids(affected_ids, "left_anti")
    duplicate_ids = affected_ids.filter("kept")
    if duplicate_ids.isEmpty():
        return unaffected
    return unaffected.union(
        filter_by_ids(duplicate_ids, "left_semi").dropDuplicates([id_col, text_col])
    )


class _ComponentBuilder:
    """Build connected components from signatures, using one ``doc`` per distinct shingle set."""

    def __init__(
        self,
        texts: DataFrame,
        signatures: DataFrame,
        config: LshConfig,
        store: Callable[[DataFrame], DataFrame],
    ) -> None:
        self._banding, self._store = config, store
        self._classes = store(
            signatures.filter("size > 0 AND doc IS NOT NULL")
            .groupBy("fingerprint")
            .agg(
                F.min("doc").alias("doc"),
                F.count("*").alias("copies"),
                F.first("halves").alias("halves"),
            )
        )
        self._colliding = store(_colliding(self._classes))
        candidates = texts.join(
            broadcast_if_small(self._colliding.select("doc")), "doc", "left_semi"
        )
        self._sets = store(
            shingles.shingle_sets(candidates.distinct(), config.shingle_words)
        )

    def smallest_ids(self) -> DataFrame:
        """Map each ``fingerprint`` that has a duplicate or a match to its component's ``smallest`` id."""
        grouped = self._store(self._grouped_around_pivots())
        unresolved = self._store(self._undecided(grouped))
        cross_group_matches = self._confirmed(self._pairs_between_groups(unresolved))

        # A pivot may itself belong to the group of a higher-ranked pivot.
        pivots = grouped.join(
            grouped.select(F.col("group").alias("doc")).distinct(), "doc"
        )
        edges = cross_group_matches.select("group", "other_group").union(
            pivots.select("doc", "group")
        )
        mapping = connected_components(edges.toDF("a", "b")).toDF("group", "component")
        members = join_salted(
            grouped.select("doc", "group"), mapping, "group", dealt_by="doc", how="left"
        )
        members = members.select(
            "doc", F.coalesce("component", "group").alias("component")
        )
        aggs = {"smallest": F.min("doc"), "members": F.count("*")}
        component_ids = with_totals(
            members, "component", aggs, dealt_by="doc", having="members > 1"
        )
        return (
            self._classes.join(component_ids, "doc", "left")
            .filter("copies > 1 OR smallest IS NOT NULL")
            .select("fingerprint", F.coalesce("smallest", "doc").alias("smallest"))
        )

    def _grouped_around_pivots(self) -> DataFrame:
        """Set each document's ``group`` to its pivot's id if they match, otherwise to its own id."""
        aggs = {
            "pivot": F.min(F.struct((-F.col("typical")).alias("rank"), "doc")),
            "texts": F.count("*"),
        }
        doc_buckets = _explode_buckets(self._colliding)
        members = with_totals(
            doc_buckets, "bucket", aggs, dealt_by="doc", having="texts > 1"
        )
        pairs = (
            members.groupBy("doc")
            .agg(F.min("pivot")["doc"].alias("other"))
            .filter("doc != other")
        )
        with_pivots = self._colliding.join(
            self._confirmed(pairs).distinct(), "doc", "left"
        )
        return with_pivots.select(
            "doc", "halves", F.coalesce("other", "doc").alias("group")
        )

    def _undecided(self, grouped: DataFrame) -> DataFrame:
        """Return the documents that may match a document in another group.

        Each row has the count of shingles unique to its group (``private``), plus the count
        (``shared``) and parity bitmap of those that also occur in other groups.
        """
        candidates = (
            _filter_multi_group_keys(_explode_buckets(grouped), "bucket")
            .select("doc", "group")
            .distinct()
        )
        doc_shingles = self._sets.join(
            broadcast_if_small(self._store(candidates)), "doc"
        ).selectExpr(
            "doc",
            "group",
            "bigint(size(shingles)) AS size",
            "explode(shingles) AS shingle",
        )
        word = f"pmod(shingle >> 6, {len(_BITMAP_COLUMNS)})"
        bit = "1L << int(shingle & 63)"
        bitmap = (
            F.expr(f"bit_xor(if({word} = {n}, {bit}, 0)) AS {name}")
            for n, name in enumerate(_BITMAP_COLUMNS)
        )
        return (
            _filter_multi_group_keys(doc_shingles, "shingle")
            .groupBy("doc", "size")
            .agg(F.count("*").alias("shared"), *bitmap)
            .filter(self._banding.links(F.col("shared"), F.col("size")))
            .selectExpr("doc", "shared", "size - shared AS private", *_BITMAP_COLUMNS)
            .join(grouped, "doc")
        )

    def _pairs_between_groups(self, unresolved: DataFrame) -> DataFrame:
        """Return the cross-group candidate pairs that pass the private-shingle and bitmap bounds.

        The few remaining documents are self-joined on half key, which covers every table using that
        half at once. For each half key, the core is the group of the document with the fewest private
        shingles. One side of the join excludes the core, which avoids pairing a large group with itself.
        """
        half_keys = unresolved.withColumn("half", F.explode("halves")).drop("halves")
        members = self._store(
            _filter_multi_group_keys(
                half_keys,
                "half",
                core=F.min(F.struct("private", "group")),
                drawn=used_salts(),
            )
            .filter(
                self._banding.links(
                    F.col("shared"), F.expr("shared + private + core.private")
                )
            )
            .selectExpr(*half_keys.columns, "drawn", "group = core.group AS in_core")
        )
        other_cols = (
            f"{name} AS other_{name}"
            for name in ("group", "shared", "private", *_BITMAP_COLUMNS)
        )
        non_core = members.filter("NOT in_core").selectExpr(
            "half", "drawn AS salts", "doc AS other", *other_cols
        )

        hamming_dist = " + ".join(
            f"bit_count({name} ^ other_{name})" for name in _BITMAP_COLUMNS
        )
        max_overlap = F.expr(
            f"least(shared, other_shared, (shared + other_shared - ({hamming_dist})) div 2)"
        )
        total_size = F.expr("shared + private + other_shared + other_private")
        return (
            join_salted_many_to_many(members, non_core, "half", dealt_by="doc")
            .filter("group != other_group AND (in_core OR doc < other)")
            .filter(self._banding.links_sets(max_overlap, total_size))
            .select("doc", "other", "group", "other_group")
            .distinct()
        )

    def _confirmed(self, pairs: DataFrame) -> DataFrame:
        """Return the ``pairs`` (``doc``, ``other``) whose exact Jaccard similarity meets the threshold.

        Shingle sets are filtered before the join to avoid shuffling those that no pair references.
        """
        pairs = self._store(pairs)
        n_pairs = pairs.count()
        doc_sets = possible_matches(self._sets, pairs.select("doc"), n_pairs)
        other_sets = possible_matches(
            self._sets.toDF("other", "other_shingles"), pairs.select("other"), n_pairs
        )
        joined = join_salted(pairs, other_sets, "other", dealt_by="doc").join(
            doc_sets, "doc"
        )
        overlap = F.size(F.array_intersect("shingles", "other_shingles")).cast("long")
        total_size = F.size("shingles").cast("long") + F.size("other_shingles")
        return joined.filter(self._banding.links_sets(overlap, total_size)).select(
            pairs.columns
        )


def _colliding(representatives: DataFrame) -> DataFrame:
    """Return the documents that share at least two half keys (``halves``) with other documents.

    ``typical`` is the summed document frequency of those half keys. A table key can collide only if
    both its halves do, so the other keys are never generated.
    """
    half_keys = representatives.select("doc", F.explode("halves").alias("half"))
    shared_keys = with_totals(
        half_keys, "half", {"texts": F.count("*")}, dealt_by="doc", having="texts > 1"
    )
    keys_by_doc = shared_keys.groupBy("doc").agg(
        F.sort_array(F.collect_list("half")).alias("halves"),
        F.sum("texts").alias("typical"),
    )
    return keys_by_doc.filter(F.size("halves") > 1)


def _explode_buckets(texts: DataFrame) -> DataFrame:
    """Explode each document into one ``bucket`` row per pair of its half keys."""
    exploded = texts.select("*", F.posexplode("halves").alias("place", "first"))
    pairs = exploded.withColumn(
        "second", F.explode(F.slice("halves", F.col("place") + 2, F.size("halves")))
    )
    return pairs.select(
        *texts.drop("halves").columns, F.xxhash64("first", "second").alias("bucket")
    )


def _filter_multi_group_keys(df: DataFrame, key: str, **aggs: Column) -> DataFrame:
    """Keep rows whose key occurs in more than one ``group``, adding the per-key aggregates in ``aggs``."""
    group_bounds = {"low": F.min("group"), "high": F.max("group")}
    return with_totals(
        df, key, group_bounds | aggs, dealt_by="doc", having="low < high"
    )
