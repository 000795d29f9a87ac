"""An exact Jaccard self-join on word shingles, implemented as a grouped prefix join.

Texts with the same size and prefix are grouped together (Bouros et al., "Spatio-Textual
Similarity Joins", 2012). Groups that share a prefix token go through size and positional filters
before being expanded into their members, which are verified against their actual shingles.

Near-duplicate clusters are found without enumerating all pairs. The first pass compares each text
with one pivot text per token. The second pass is exhaustive, but skips already connected pairs.
"""

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    expr,
    least,
    lit,
    min_by,
    posexplode,
    shiftright,
    struct,
    xxhash64,
)

from deskgauge.llm.batches import (
    document_id,
    fingerprint,
    map_batches,
    iter_batch_rows,
    sanitize_text,
)
from deskgauge.llm.key_filter import build_bloom_filter, matches_bloom_filter
from deskgauge.llm.shingles import (
    Similarity,
    min_symmetric_difference,
    build_shingle_profiles,
)
from deskgauge.operators.components import connected_components
from deskgauge.operators.joins import lookup, spread_join
from deskgauge.scratch import stage

NEAR_DUPLICATE = Similarity(words=5, threshold=0.8)

_MEMBER_COLUMNS = ("text_id", "size", "signature")
_POSTING_COLUMNS = ("group_id", "size", "position")
_PAIR_COLUMNS = ("text_id", "other_text_id")


class GroupedPrefixJoin:
    """A prefix index over a corpus, used to find similar pairs and clusters.

    Rows with the same text share a ``text_id`` and are indexed once. ``profiles`` holds the
    ``doc_id``, ``text_id`` and shingle set ``size`` of every row.
    """

    def __init__(self, documents: DataFrame, similarity: Similarity = NEAR_DUPLICATE):
        self._similarity = similarity
        self._texts = documents.select(
            document_id(), _text_id(), sanitize_text().cast("binary").alias("body")
        )
        profiles = stage(
            build_shingle_profiles(self._texts, similarity), "jaccard-profiles"
        )
        self.profiles = profiles.select("doc_id", "text_id", "size")
        self._members = stage(_group(profiles), "jaccard-members")
        self._postings = stage(self._list_groups(), "jaccard-postings")

    def links(self) -> DataFrame:
        """Return each similar pair of distinct texts once: ``text_id, other_text_id, jaccard``."""
        return self._verify(
            self._pairs_between(self._members.withColumn("root", col("text_id")))
        )

    def classes(self) -> DataFrame:
        """Return ``profiles`` with a ``root`` that identifies each text's connected component."""
        roots = connected_components(
            self._verify(self._pairs_with_pivots()).select(*_PAIR_COLUMNS)
        )
        new_edges = self._verify(
            self._pairs_between(_with_component_roots(self._members, roots))
        )
        if not new_edges.isEmpty():
            roots = connected_components(roots.union(new_edges.select(*_PAIR_COLUMNS)))
        return _with_component_roots(self.profiles, roots)

    def _list_groups(self) -> DataFrame:
        """Build each token's posting list of groups that could match, with the list's pivot."""
        postings = (
            self._members.groupBy("group_id", "size", "prefix")
            .count()
            .select(
                "group_id",
                "size",
                "count",
                posexplode("prefix").alias("position", "token"),
            )
            .filter("token > 0")
        )
        # Rare shingles sort first, so the group with the lowest token position is the most central.
        token_stats = postings.groupBy("token").agg(
            F.sum("count").alias("texts"),
            F.min("size").alias("least_size"),
            F.min(struct("position", "size", "group_id")).alias("pivot"),
        )
        max_overlap = expr("size - position")
        min_size_sum = expr("size + least_size")
        return (
            lookup(postings, token_stats.filter("texts > 1"), ["token"])
            .filter(self._similarity.is_reached(max_overlap, min_size_sum))
            .select("token", *_POSTING_COLUMNS, "pivot")
        )

    def _may_match(self) -> Column:
        """Return the positional filter for two postings, taking their token as the first shared."""
        max_overlap = least(
            expr("size - position"), expr("other_size - other_position")
        )
        return self._similarity.is_reached(max_overlap, expr("size + other_size"))

    def _pairs_with_pivots(self) -> DataFrame:
        """Pair each text with the first member of its own group and of its tokens' pivot groups."""
        pivot_columns = (
            col("pivot")[name].alias(f"other_{name}") for name in _POSTING_COLUMNS
        )
        group_pairs = (
            self._postings.select(*_POSTING_COLUMNS, *pivot_columns)
            .filter(self._may_match() & expr("group_id != other_group_id"))
            .select("group_id", "other_group_id")
        )
        multi_member_groups = (
            self._members.groupBy("group_id").count().filter("count > 1")
        )
        group_pairs = group_pairs.union(
            multi_member_groups.select("group_id", "group_id")
        ).distinct()
        members = self._members.select("group_id", *_MEMBER_COLUMNS)
        leaders = members.groupBy("group_id").agg(
            F.min(struct(*_MEMBER_COLUMNS)).alias("leader")
        )
        leaders = _add_other_prefix(leaders.select("group_id", "leader.*"))
        pairs_with_leaders = lookup(group_pairs, leaders, ["other_group_id"])
        return members.join(pairs_with_leaders, "group_id").filter(
            "text_id != other_text_id"
        )

    def _pairs_between(self, members: DataFrame) -> DataFrame:
        """Return all candidate pairs whose texts have different roots.

        A cell holds the members of a group that share a root. In each posting list, cells with the
        most common root are only probed by the others, which avoids self-joining a large cluster.
        """
        members = members.select(
            "group_id", xxhash64("root").alias("part"), *_MEMBER_COLUMNS
        )
        members = stage(members, "jaccard-cells")
        cells = members.select("group_id", "part").distinct()
        entries = stage(
            self._postings.drop("pivot").join(cells, "group_id"), "jaccard-entries"
        )
        multi_root_tokens = (
            entries.groupBy("token", "part")
            .count()
            .groupBy("token")
            .agg(
                count("*").alias("parts"), F.max(struct("count", "part")).alias("main")
            )
            .filter("parts > 1")
            .select("token", col("main.part").alias("main_part"))
        )
        entries = stage(lookup(entries, multi_root_tokens, ["token"]), "jaccard-open")
        probe_entries = entries.filter("part != main_part")
        other_entries = _add_other_prefix(entries.drop("main_part")).withColumnRenamed(
            "other_token", "token"
        )
        cell_pairs = (
            spread_join(probe_entries, other_entries, ["token"])
            .filter(
                expr("other_part = main_part or part < other_part") & self._may_match()
            )
            .select("group_id", "part", "other_group_id", "other_part")
            .distinct()
        )
        left_expanded = stage(
            cell_pairs.join(members, ["group_id", "part"]), "jaccard-half-pairs"
        )
        return spread_join(
            left_expanded, _add_other_prefix(members), ["other_group_id", "other_part"]
        )

    def _verify(self, pairs: DataFrame) -> DataFrame:
        """Return the similar pairs, comparing texts only if they pass the signature filter."""
        similarity = self._similarity
        size_sum = expr("size + other_size")
        min_difference = min_symmetric_difference(
            col("signature"), col("other_signature")
        )
        max_overlap = shiftright(size_sum - min_difference, 1)
        filtered_pairs = pairs.filter(
            similarity.is_reached(max_overlap, size_sum)
        ).select(*_PAIR_COLUMNS)
        candidates = stage(filtered_pairs, "jaccard-candidates")
        if candidates.isEmpty():
            return candidates.withColumn("jaccard", lit(1.0))

        candidate_hashes = candidates.select(
            explode(array(*map(xxhash64, _PAIR_COLUMNS)))
        ).distinct()
        bodies = self._texts.filter(
            matches_bloom_filter(xxhash64("text_id"), candidate_hashes)
        ).drop("doc_id")
        bodies = stage(bodies.distinct(), "jaccard-texts")

        def compare_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[Iterator]:
            get_shingles = lru_cache(maxsize=2)(similarity.shingles)

            def compute_overlap(body: bytes, other_body: bytes) -> tuple[int, int]:
                shingles = get_shingles(body)
                other_shingles = get_shingles(other_body)
                return len(shingles & other_shingles), len(shingles) + len(
                    other_shingles
                )

            for batch in batches:
                yield zip(
                    *(
                        (*row[:2], *compute_overlap(*row[2:]))
                        for row in iter_batch_rows(batch)
                    )
                )

        text_pairs = candidates.join(bodies, "text_id").join(
            _add_other_prefix(bodies), "other_text_id"
        )
        schema = "text_id binary, other_text_id binary, overlap long, sizes long"
        similar_pairs = (
            map_batches(
                text_pairs.select(*_PAIR_COLUMNS, "body", "other_body"),
                compare_pairs,
                schema,
            )
            .filter(similarity.is_reached(col("overlap"), col("sizes")))
            .select(
                *_PAIR_COLUMNS, expr("overlap / (sizes - overlap)").alias("jaccard")
            )
        )
        return stage(similar_pairs, "jaccard-links")


def cluster_similar_documents(
    documents: DataFrame, similarity: Similarity = NEAR_DUPLICATE
) -> DataFrame:
    """Return each ``doc_id``, its ``n_shingles`` and its cluster's lowest id as ``component_id``.

    The threshold is inclusive. A null text or one without words has no shingles and forms its own
    cluster. A row with a null ``doc_id`` is clustered normally, but never supplies the lowest id.
    """
    clustered = stage(
        GroupedPrefixJoin(documents, similarity).classes(), "jaccard-classes"
    )
    component_ids = (
        clustered.filter("size > 0")
        .groupBy("root")
        .agg(F.min("doc_id").alias("least_id"))
    )
    return lookup(clustered, component_ids, ["root"], "left").select(
        "doc_id",
        col("size").alias("n_shingles"),
        coalesce("least_id", "doc_id").alias("component_id"),
    )


def count_similar_documents(
    documents: DataFrame, similarity: Similarity = NEAR_DUPLICATE
) -> DataFrame:
    """Return each document's ``doc_id`` and ``n_links``, the number of other rows similar to it.

    Exact duplicates are counted rather than paired, but all similar pairs of distinct texts are
    verified. For corpora with huge near-duplicate clusters, prefer ``cluster_similar_documents``.
    """
    prefix_join = GroupedPrefixJoin(documents, similarity)
    text_counts = (
        prefix_join.profiles.filter("size > 0")
        .groupBy("text_id")
        .agg(count("*").alias("rows"))
    )
    edges = prefix_join.links().select(*_PAIR_COLUMNS)
    neighbours = lookup(
        edges.union(edges.select(*reversed(_PAIR_COLUMNS))),
        _add_other_prefix(text_counts),
        [_PAIR_COLUMNS[1]],
    )
    link_counts = (
        neighbours.select("text_id", "other_rows")
        .union(text_counts.select("text_id", col("rows") - 1))
        .groupBy("text_id")
        .agg(F.sum("other_rows").alias("n_links"))
    )
    profiles_with_counts = lookup(
        prefix_join.profiles, link_counts, ["text_id"], "left"
    )
    return profiles_with_counts.select(
        "doc_id", coalesce("n_links", lit(0)).alias("n_links")
    )


def drop_near_duplicates(
    documents: DataFrame, similarity: Similarity = NEAR_DUPLICATE
) -> DataFrame:
    """Keep the row with the lowest ``doc_id`` in each cluster, preserving all columns.

    Null ids sort last, and identical rows are deduplicated. All texts without words are kept.
    """
    nonempty_profiles = (
        GroupedPrefixJoin(documents, similarity).classes().filter("size > 0")
    )
    clustered = stage(nonempty_profiles, "jaccard-classes")
    representative = F.min(
        struct(col("doc_id").isNull().alias("no_id"), "doc_id", "text_id")
    )
    clusters = clustered.groupBy("root").agg(
        representative.alias("keeper"), count("*").alias("rows")
    )
    texts = clustered.select("root", "text_id").distinct()
    canonical_ids = lookup(texts, clusters.filter("rows > 1"), ["root"])
    canonical_ids = stage(
        canonical_ids.selectExpr("text_id", "keeper.text_id as kept"), "jaccard-keepers"
    )

    keyed_docs = documents.select(
        struct("*").alias("document"), document_id(), _text_id()
    )
    is_candidate = matches_bloom_filter(
        xxhash64("text_id"), canonical_ids.select(xxhash64("text_id"))
    )
    is_candidate &= sanitize_text("document.text").rlike(r"\S")
    # Partial aggregation merges duplicates before the shuffle, avoiding skew on frequent texts.
    first_copy = min_by("document", struct(col("doc_id").isNull(), "doc_id"))
    deduplicated = (
        keyed_docs.filter(is_candidate)
        .groupBy("text_id")
        .agg(first_copy.alias("document"))
        .join(canonical_ids, "text_id", "left")
        .filter("kept is null or kept = text_id")
    )
    return (
        keyed_docs.filter(~is_candidate)
        .select("document.*")
        .union(deduplicated.select("document.*"))
    )


def _text_id() -> Column:
    return fingerprint(sanitize_text()).alias("text_id")


def _add_other_prefix(df: DataFrame) -> DataFrame:
    return df.toDF(*(f"other_{name}" for name in df.columns))


def _with_component_roots(df: DataFrame, roots: DataFrame) -> DataFrame:
    joined = lookup(df, roots.withColumnRenamed("node", "text_id"), ["text_id"], "left")
    return joined.withColumn("root", coalesce("root", "text_id"))


def _group(profiles: DataFrame) -> DataFrame:
    """Return the distinct texts that share a prefix token with another row, with a ``group_id``.

    A token that occurs in only one prefix cannot match, so it is masked to 0. Near duplicates,
    whose prefixes start with their unique edits, then have equal prefixes and share a group.
    """
    token_counts = (
        profiles.select(explode("prefix").alias("token")).groupBy("token").count()
    )
    token_filter = build_bloom_filter(token_counts.filter("count > 1").select("token"))

    def mask_unique_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in batches:
            *member_columns, prefixes = batch.columns
            tokens = prefixes.flatten().to_numpy()
            offsets = np.append(0, prefixes.value_lengths().to_numpy().cumsum())
            is_shared = token_filter.may_hold(tokens)
            any_shared = np.diff(np.append(0, is_shared.cumsum())[offsets]) > 0
            masked_prefixes = pa.ListArray.from_arrays(offsets, tokens * is_shared)
            yield [
                column.filter(any_shared)
                for column in (*member_columns, masked_prefixes)
            ]

    schema = "text_id binary, size long, signature array<long>, prefix array<long>"
    return (
        map_batches(
            profiles.select(*_MEMBER_COLUMNS, "prefix"), mask_unique_tokens, schema
        )
        .distinct()
        .withColumn("group_id", xxhash64("size", "prefix"))
    )
