"""Exact Jaccard self-join on word shingles, with prefix filtering under multiple global orderings.

Two texts are *linked* if they meet the similarity threshold. A candidate pair is verified only if
it shares prefix shingles under all three orderings in ``shingles.py``. Large groups are never
processed in a single task or expanded into pairs:

1. Exact duplicates are reduced to one representative.
2. Each text is assigned an *anchor*: the most typical text that shares a rare prefix shingle with
   it and could be linked to it. In a group of near-duplicates, this is usually the original.
3. A text linked to its anchor is marked ``settled``. Each anchor's settled texts form one *cluster*
   (the ``family`` column) and its unsettled texts form another. A settled cluster is known to be
   connected after just one comparison per text.
4. The remaining comparisons run in tiles of bounded size: within each unsettled cluster, and
   between each cluster and the texts of all less typical clusters that share rare prefix shingles
   with it.

Words are split on ASCII whitespace, with A-Z lowercased. A text shorter than the shingle size
yields one shingle. Null texts and texts without words have no shingles and no links. Rows with a
null id are ignored. Rows that share an id are treated as one document; if their texts differ, the
one with the smallest SHA-256 is used.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_overlap,
    arrow_udf,
    ceil,
    coalesce,
    col,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    max_by,
    octet_length,
    pmod,
    posexplode,
    row_number,
    sequence,
    sha2,
    shiftleft,
    struct,
    substring,
    to_json,
    unhex,
    when,
    xxhash64,
)

from skysift.functions.parsing import quoted
from skysift.llm.components import connected_components
from skysift.llm.corpus import (
    Store,
    drop_null_ids,
    scratch_tables,
    materialize,
    select_texts,
    sanitize_text,
)
from skysift.llm.shingles import (
    BLOCK_BYTES,
    CHECKED_PREFIXES,
    Similarity,
    prefix_profiles,
)
from skysift.llm.tiles import LINK_COLUMNS, Tile
from skysift.llm.words import as_bytes

# Approximate bytes of text on each side of a tile, including a fixed overhead per row.
TILE_SIDE_BYTES = 2**20
_BYTES_PER_ROW = 512
# Size of an id plus a digest, which counts toward the block size even for an empty text.
_KEY_BYTES = 24


@dataclass(frozen=True)
class SimilarPairs:
    """All similar pairs in a corpus, without expanding exact duplicates into pairs.

    ``members`` maps each ``doc_id`` to its ``representative``, the smallest id with the same text.
    ``links`` has ``left_id < right_id, n_shared, n_union`` for each linked pair of representatives.
    """

    members: DataFrame
    links: DataFrame


def similar_pairs(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> SimilarPairs:
    """Find all similar pairs of distinct texts. Output is quadratic in near-duplicate group size."""
    with scratch_tables(docs.sparkSession, "jaccard") as store:
        members, profiles = _build_profiles(docs, similarity, store)
        anchors = _select_anchors(profiles, similarity, store)
        clusters = store(anchors.select("doc_id", _cluster_struct(lit(False))))
        links = _compare_clusters(profiles, clusters, similarity, Tile.all_links, store)
        return SimilarPairs(materialize(members, "copies"), materialize(links, "links"))


def similarity_components(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Compute the connected components of the similarity graph.

    Returns ``doc_id, n_shingles, component_id``, labelling each component with its smallest id.
    """
    with scratch_tables(docs.sparkSession, "jaccard") as store:
        members, profiles = _build_profiles(docs, similarity, store)
        clusters = store(
            _assign_clusters(
                profiles, _select_anchors(profiles, similarity, store), similarity
            )
        )
        anchor_links = clusters.filter("family.settled").select(
            "doc_id", "family.anchor"
        )
        tile_links = _compare_clusters(
            profiles, clusters, similarity, Tile.spanning_links, store
        )
        links = tile_links.select("left_id", "right_id").union(anchor_links)
        components = connected_components(links, store)
        representative_components = store(
            profiles.select(col("doc_id").alias("node"), "n_shingles")
            .join(components, "node", "left")
            .withColumnRenamed("node", "representative")
        )
        component = when(
            col("n_shingles") > 0, coalesce("component_id", "representative")
        )
        result = members.join(representative_components, "representative").select(
            "doc_id", "n_shingles", coalesce(component, "doc_id").alias("component_id")
        )
        return materialize(result, "components")


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Keep one row for the smallest ``doc_id`` in each component, preserving all columns.

    If several rows share that id, keep the one whose text was used for comparison. Remaining ties
    are broken by the smallest JSON serialization of the other columns.
    """
    canonical_docs = similarity_components(docs, similarity).filter(
        col("doc_id") == col("component_id")
    )
    tie_break = to_json(col("row").dropFields("text"))
    dedup_window = Window.partitionBy("doc_id").orderBy(
        _digest(sanitize_text("row.text")), tie_break
    )
    return (
        docs.join(canonical_docs.select("doc_id"), "doc_id", "semi")
        .select("doc_id", struct(*map(quoted, docs.columns)).alias("row"))
        .withColumn("turn", row_number().over(dedup_window))
        .filter(col("turn") == 1)
        .select("row.*")
    )


def _digest(text: Column | str) -> Column:
    return unhex(substring(sha2(text, 256), 1, 32))


def _build_profiles(
    docs: DataFrame, similarity: Similarity, store: Store
) -> tuple[DataFrame, DataFrame]:
    """Return the document-to-representative mapping and the representatives' prefix profiles."""
    texts = select_texts(drop_null_ids(docs)).withColumn("digest", _digest("text"))
    digests = store(
        texts.select(
            "doc_id", "digest", (octet_length("text") + _KEY_BYTES).alias("size")
        )
        .groupBy("doc_id")
        .agg(
            F.min("digest").alias("digest"),
            F.sum("size").alias("size"),
            (F.sum("size") - F.max("size")).alias("repeated_size"),
        )
    )
    # Duplicate rows share a block. Deduplicating costs a shuffle, so do it only if they overflow one.
    if not digests.filter(col("repeated_size") > BLOCK_BYTES).isEmpty():
        texts = texts.distinct()
    unique_digests = store(
        digests.groupBy("digest").agg(
            F.min("doc_id").alias("doc_id"), F.sum("size").alias("size")
        )
    )
    representatives = unique_digests.select(
        "digest", col("doc_id").alias("representative")
    )
    members = digests.join(representatives, "digest").select("doc_id", "representative")
    return members, store(prefix_profiles(texts, unique_digests, similarity))


def _cluster_struct(is_settled: Column) -> Column:
    return struct("merit", "anchor", is_settled.alias("settled")).alias("family")


def _build_postings(profiles: DataFrame, *columns: str | Column) -> DataFrame:
    """Explode profiles into one row per rare prefix ``token``, with the shingle set's ``size``.

    ``reach`` is an upper bound on the overlap with another text if this is their first shared shingle.
    """
    max_overlap = col("n_shingles") - col("n_unique") - col("position")
    return profiles.select(
        "*", posexplode("rare_prefix").alias("position", "token")
    ).select(
        "doc_id",
        "token",
        col("n_shingles").alias("size"),
        max_overlap.alias("reach"),
        *columns,
    )


def _passes_candidate_filters(similarity: Similarity) -> Column:
    """Check the length and positional filters for a posting joined to ``other_size, other_reach``."""
    max_overlap = least("reach", "other_reach")
    return similarity.is_reached(max_overlap, col("size"), col("other_size"))


def _select_anchors(
    profiles: DataFrame, similarity: Similarity, store: Store
) -> DataFrame:
    """Select an anchor for each text that shares a rare prefix shingle.

    Returns ``doc_id, anchor, merit``, where ``merit`` is the anchor's score.
    """
    # Pack the sort key into one integer: typicality in the high bits, a tie-breaking hash below.
    tie_break = pmod(xxhash64("doc_id"), lit(2**40))
    score = (shiftleft(floor(col("typicality") * 2**16), 40) + tie_break).alias("merit")
    token_anchors = store(
        _build_postings(profiles, score)
        .groupBy("token")
        .agg(
            F.max("merit").alias("merit"),
            max_by("doc_id", "merit").alias("anchor"),
            max_by("size", "merit").alias("other_size"),
            max_by("reach", "merit").alias("other_reach"),
            count("*").alias("n_texts"),
        )
        .filter(col("n_texts") > 1)
    )
    # If no anchor passes the filters, use the top-scoring one so the text is compared in a cluster.
    priority = col("merit") + when(
        _passes_candidate_filters(similarity), 2**62
    ).otherwise(0)
    return (
        _build_postings(profiles)
        .join(token_anchors, "token")
        .groupBy("doc_id")
        .agg(*(max_by(name, priority).alias(name) for name in ("anchor", "merit")))
    )


def _assign_clusters(
    profiles: DataFrame, anchors: DataFrame, similarity: Similarity
) -> DataFrame:
    """Compare each text with its anchor once and return its cluster as ``doc_id, family``."""

    @arrow_udf("boolean")
    def is_linked(texts: pa.Array, anchor_texts: pa.Array) -> pa.Array:
        get_shingles = lru_cache(maxsize=2)(similarity.shingles)

        def verify(text: bytes, anchor_text: bytes | None) -> bool:
            if anchor_text is None:
                return False
            shingles = get_shingles(text)
            anchor_shingles = get_shingles(anchor_text)
            return similarity.is_reached(
                len(shingles & anchor_shingles), len(shingles), len(anchor_shingles)
            )

        return pa.array(
            map(verify, as_bytes(texts), as_bytes(anchor_texts)), pa.bool_()
        )

    comparison_cols = ("text", *CHECKED_PREFIXES)
    comparable = profiles.filter(col("text").isNotNull()).select(
        "doc_id", *comparison_cols
    )
    is_anchor = col("doc_id") == col("anchor")
    is_candidate = ~is_anchor
    for prefix in CHECKED_PREFIXES:
        is_candidate &= arrays_overlap(prefix, f"anchor_{prefix}")
    matches_anchor = is_linked("text", when(is_candidate, col("anchor_text")))
    return (
        anchors.join(comparable, "doc_id")
        .join(
            comparable.toDF("anchor", *(f"anchor_{name}" for name in comparison_cols)),
            "anchor",
        )
        .select("doc_id", _cluster_struct(is_anchor | matches_anchor))
    )


def _encounters(texts: DataFrame, similarity: Similarity, store: Store) -> DataFrame:
    """Assign each text to the comparison groups in which it may still have new links.

    Returns ``doc_id, weight, label, host, side``. The more typical of two clusters is the group key
    (``host``) and goes on side 1. Its candidates from all other clusters share side -1, so a large
    cluster is shuffled once regardless of how many small clusters it is compared with. An unsettled
    cluster is also compared with itself, on side 0.

    In a linked pair, the first shared shingle falls in the smaller text's *indexing prefix*: the
    positions with enough ``reach`` to match a text of the same size. Postings probe only clusters
    that have their token in an indexing prefix, and the matching indexed postings are then added to
    the group. This avoids comparing texts that merely share a common passage.
    """

    def build_group_cols(own: str, other: str) -> list[Column]:
        side = (
            when(col(own) > col(other), 1).when(col(own) < col(other), -1).otherwise(0)
        )
        return [greatest(own, other).alias("host"), side.alias("side")]

    label = when(col("family.settled"), col("family.anchor")).otherwise(col("doc_id"))
    postings = _build_postings(texts, "weight", "family", label.alias("label"))
    in_index_prefix = similarity.is_reached(col("reach"), col("size"), col("size"))
    prefix_index = store(
        postings.filter(in_index_prefix)
        .groupBy("token", col("family").alias("other"))
        .agg(
            F.min("size").alias("other_size"),
            F.max("reach").alias("other_reach"),
            count("*").alias("n_texts"),
        )
    )
    has_other_texts = col("n_texts") > in_index_prefix.cast("int")
    needs_comparison = (col("family") != col("other")) | ~col(
        "other.settled"
    ) & has_other_texts
    probes = store(
        postings.join(prefix_index, "token").filter(
            needs_comparison & _passes_candidate_filters(similarity)
        )
    )
    matched_keys = probes.select(
        "token", "other", *build_group_cols("other", "family")
    ).distinct()
    matched_keys = store(matched_keys.withColumnRenamed("other", "family"))
    matched_postings = postings.filter(in_index_prefix).join(
        matched_keys, ["token", "family"]
    )
    return (
        probes.select("doc_id", "weight", "label", *build_group_cols("family", "other"))
        .union(matched_postings.select("doc_id", "weight", "label", "host", "side"))
        .distinct()
    )


def _compare_clusters(
    profiles: DataFrame,
    clusters: DataFrame,
    similarity: Similarity,
    find_links: Callable[[Tile], pa.Table],
    store: Store,
) -> DataFrame:
    """Split each comparison group's sides into chunks and find links in every opposing chunk pair."""
    comparable = profiles.filter(col("text").isNotNull())
    weighted = comparable.withColumn("weight", octet_length("text") + _BYTES_PER_ROW)
    assignments = store(
        _encounters(weighted.join(clusters, "doc_id"), similarity, store)
    )

    n_chunks = ceil(F.sum("weight") / TILE_SIDE_BYTES).alias("n_chunks")
    sides = assignments.groupBy("host", "side").agg(n_chunks)
    opposite_sides = sides.select("host", -col("side"), "n_chunks").toDF(
        "host", "side", "n_faced"
    )
    chunk = array("side", pmod(xxhash64("doc_id"), "n_chunks"))
    other_chunk = array(-col("side"), "faced_chunk")
    return (
        assignments.join(
            store(sides.join(opposite_sides, ["host", "side"])), ["host", "side"]
        )
        .join(comparable, "doc_id")
        .withColumn("faced_chunk", explode(sequence(lit(0), col("n_faced") - 1)))
        .select(
            *comparable.columns,
            "label",
            when(chunk < other_chunk, -1)
            .when(chunk > other_chunk, 1)
            .otherwise(0)
            .alias("side"),
            to_json(
                struct("host", least(chunk, other_chunk), greatest(chunk, other_chunk))
            ).alias("tile"),
        )
        .groupBy("tile")
        .applyInArrow(
            lambda table: find_links(Tile(table, similarity)),
            ", ".join(f"{name} long" for name in LINK_COLUMNS),
        )
    )
