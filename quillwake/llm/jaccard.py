"""Detect near duplicates with an exact Jaccard self-join on word shingles, using parity sketches.

1. Identical texts are deduplicated into one node.
2. Nodes whose sketches match on one of their rarest segments share a bucket. By the pigeonhole
   principle, this covers every similar pair (see `parity_sketches`).
3. Each node is compared within a bounded block of its largest bucket, and with that bucket's pivot
   (its most representative member). This connects even huge near-duplicate groups in linear time.
4. Blocks are then compared only where a bucket still contains nodes that aren't connected.

Every link is therefore verified or transitively implied, and no group is expanded into pairs.
"""

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    greatest,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    struct,
    xxhash64,
)

from quillwake.graphs.components import connected_components
from quillwake.llm.arrays import mix64, run_starts
from quillwake.llm.batches import (
    compute_in_waves,
    map_chunks,
    apply_text_udf,
    text_digest,
    make_temp_name,
    sanitize_text,
    with_lookup_fields,
    with_struct_fields,
)
from quillwake.llm.parity_sketches import BAND_MASK, Sketcher
from quillwake.operators.joins import lookup_join
from quillwake.operators.ordered import first_per_key
from quillwake.session import Materializer, materialize, workspace

_BLOCK_SHINGLES = 1 << 18
_BLOCK_NODES = 512


def similarity_components(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8, waves: int = 2
) -> DataFrame:
    """Add `n_shingles`, `component_id` (the component's minimum `doc_id`) and `component_size`.

    Texts are split on ASCII whitespace, with A-Z lowercased. Each text becomes a set of shingles of
    `shingle_words` words, identified by 64-bit hashes; a shorter text is a single shingle. Two
    documents are linked when their Jaccard similarity is greater than or equal to `threshold`.

    Null texts and texts without words are never linked. Duplicate rows are preserved and count
    toward the component size. Ids don't affect linking and may be duplicated or null. A component
    with only null ids gets a null `component_id`.
    """

    def build_fields(matched: Column) -> Column:
        return struct(
            coalesce(matched.n_shingles, lit(0)).alias("n_shingles"),
            coalesce(matched.first.doc_id, "doc_id").alias("component_id"),
            coalesce(matched.component_size, lit(1)).alias("component_size"),
        )

    clustered = _cluster_texts(docs, shingle_words, threshold, waves)
    return with_lookup_fields(docs, text_digest(), clustered, build_fields)


def count_links(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8, waves: int = 2
) -> DataFrame:
    """Add `n_links`, the number of other rows each row links to (see `similarity_components`).

    Identical texts and duplicate rows link to each other, and texts without words have no links.
    Pairs are never materialized, but links can't be inferred transitively here, so the work is
    quadratic in the number of distinct texts in a group.
    """
    sketcher = _build_sketcher(shingle_words, threshold)
    with workspace(docs.sparkSession, "jaccard") as store:
        nodes = store(_nodes(docs, sketcher))
        members, candidates = _generate_candidates(
            store, nodes.drop("key", "doc_id"), sketcher, waves
        )
        singletons = candidates.drop("text").withColumn("label", col("node"))
        node_counts = (
            _unresolved_tiles(
                store,
                members,
                store(_assign_weighted_blocks(singletons, col("home.key"))),
            )
            .join(candidates.select("node", "copies", "text"), "node")
            .groupBy("tile")
            .applyInArrow(
                lambda tile: sketcher.link_counts(tile), "node long, linked long"
            )
            .groupBy("node")
            .agg(F.sum("linked").alias("linked"))
        )
        n_links = (col("copies") - 1 + coalesce("linked", lit(0))).alias("n_links")
        link_counts = materialize(
            nodes.join(node_counts, "node", "left").select("key", n_links), "links"
        )

    def build_fields(matched: Column) -> Column:
        return struct(coalesce(matched.n_links, lit(0)).alias("n_links"))

    return with_lookup_fields(docs, text_digest(), link_counts, build_fields)


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8, waves: int = 2
) -> DataFrame:
    """Keep the row with the minimum `doc_id` in each component (see `similarity_components`).

    Null ids sort last, and only one copy of a duplicate row is kept. Rows without words are always
    kept. Rows are returned unchanged.
    """
    clustered = _cluster_texts(docs, shingle_words, threshold, waves).filter(
        "component_size > 1"
    )
    first_col = make_temp_name()
    joined = with_lookup_fields(
        docs,
        text_digest(),
        clustered,
        lambda matched: struct(matched.first.alias(first_col)),
    )
    is_first = (col(first_col).key == text_digest()) & col(first_col).doc_id.eqNullSafe(
        col("doc_id")
    )
    first_rows = joined.filter(is_first).select(
        struct("*").alias("row"), col(first_col).key.alias("key")
    )
    deduplicated = first_per_key(first_rows, ["key"], ["key"]).select("row.*")
    return joined.filter(col(first_col).isNull()).union(deduplicated).drop(first_col)


def _cluster_texts(
    docs: DataFrame, shingle_words: int, threshold: float, waves: int
) -> DataFrame:
    """Return the component size and `first` row for each distinct text with words, by `key`."""
    sketcher = _build_sketcher(shingle_words, threshold)
    with workspace(docs.sparkSession, "jaccard") as store:
        nodes = store(_nodes(docs, sketcher))
        labels = _component_labels(
            store, nodes.select("node", "n", "text"), sketcher, waves
        )
        labelled = _with_component_label(nodes.drop("text"), labels)
        components = labelled.groupBy("label").agg(
            F.min(struct(isnull("doc_id").alias("is_last"), "doc_id", "key")).alias(
                "first"
            ),
            F.sum("copies").alias("component_size"),
        )
        clustered = lookup_join(labelled, components, ["label"]).withColumnRenamed(
            "n", "n_shingles"
        )
        return materialize(
            clustered.select("key", "n_shingles", "first", "component_size"), "groups"
        )


def _build_sketcher(shingle_words: int, threshold: float) -> Sketcher:
    if shingle_words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "shingles need a word, and the threshold must be above 0 and at most 1"
        )
    return Sketcher(shingle_words, Fraction(threshold).limit_denominator(10**6))


def _nodes(docs: DataFrame, sketcher: Sketcher) -> DataFrame:
    """Return each distinct text with words, its minimum `doc_id`, `copies` and shingle count `n`."""
    shingle_count = apply_text_udf(
        lambda texts: {"n": np.diff(sketcher.shingles(texts)[1])}, "n bigint"
    )
    distinct_texts = (
        docs.groupBy(sanitize_text())
        .agg(F.min("doc_id").alias("doc_id"), count("*").alias("copies"))
        .withColumns({"key": text_digest(), "node": monotonically_increasing_id()})
    )
    return with_struct_fields(distinct_texts, shingle_count).filter("n > 0")


def _generate_candidates(
    store: Materializer, nodes: DataFrame, sketcher: Sketcher, waves: int
) -> tuple[DataFrame, DataFrame]:
    """Return bucket memberships and the bucketed nodes, each with its largest bucket as `home`."""
    segments = compute_in_waves(
        store, waves, lambda wave: _shared_segments(nodes, sketcher, wave, waves)
    )
    members = _bucket_members(store, segments)
    largest_buckets = members.groupBy("node").agg(
        F.max(struct("size", "key", "pivot")).alias("home")
    )
    return members, store(nodes.join(largest_buckets, "node"))


def _component_labels(
    store: Materializer, nodes: DataFrame, sketcher: Sketcher, waves: int
) -> DataFrame:
    """Map each `node` to its component's `leader`. Nodes without links may be omitted."""
    members, candidates = _generate_candidates(store, nodes, sketcher, waves)

    def find_components(tiles: DataFrame) -> DataFrame:
        tiles = tiles.join(candidates.select("node", "text"), "node")
        links = tiles.groupBy("tile").applyInArrow(
            lambda t: sketcher.links(t), "a long, b long"
        )
        return connected_components(links)

    metadata = candidates.drop("text")
    blocks = store(
        _reblock_by_pivot_match(
            _with_component_label(metadata, find_components(_home_tiles(metadata)))
        )
    )
    merged = find_components(
        _unresolved_tiles(store, members, blocks)
    ).withColumnRenamed("node", "label")
    leaders = blocks.join(merged, "label", "left")
    return store(leaders.select("node", coalesce("leader", "label").alias("leader")))


def _with_component_label(nodes: DataFrame, leaders: DataFrame) -> DataFrame:
    joined = nodes.join(leaders, "node", "left")
    return joined.withColumn("label", coalesce("leader", "node")).drop("leader")


def _shared_segments(
    nodes: DataFrame, sketcher: Sketcher, wave: int, waves: int
) -> DataFrame:
    """Return this wave's segments (`key`, `node`, `needed`) that occur in more than one node.

    A key that repeats within a chunk is already known to be shared. Only one of its rows has to be
    shuffled by key to match other chunks. The rest are salted so that hot keys don't cause skew.
    """

    def extract_segments(chunk: pa.RecordBatch) -> dict:
        text_idx, keys, min_matches = sketcher.segments(chunk["text"])
        wave_idx = np.flatnonzero((keys >> 32) % waves == wave)
        wave_idx = wave_idx[np.argsort(keys[wave_idx])]
        keys = keys[wave_idx]
        node_ids = chunk["node"].to_numpy()[text_idx[wave_idx]]
        is_run_start = run_starts(keys)
        return {
            "route": np.where(
                is_run_start,
                keys,
                mix64((keys ^ node_ids).view(np.uint64)).view(np.int64),
            ),
            "known": pa.array(keys, mask=is_run_start & np.roll(is_run_start, -1)),
            "node": node_ids,
            "needed": min_matches[wave_idx].astype(np.int32),
        }

    return (
        map_chunks(
            nodes,
            extract_segments,
            "route bigint, known bigint, node bigint, needed int",
        )
        .withColumn("met", count("*").over(Window.partitionBy("route")))
        .filter("known IS NOT NULL OR met > 1")
        .select(coalesce("known", "route").alias("key"), "node", "needed")
    )


def _bucket_members(store: Materializer, segments: DataFrame) -> DataFrame:
    """Return `key` and `node`, with the bucket's `size` and most representative member (`pivot`).

    Similar sketches share at least `needed` segments, so their rarest shared segment remains even
    after each side drops its `needed - 1` most frequent segments (prefix filtering).
    """
    sketch_window = Window.partitionBy("node", col("key").bitwiseAND(BAND_MASK))
    candidates = store(
        segments.withColumn("n", count("*").over(sketch_window)).filter("n >= needed")
    )
    frequency_rank = row_number().over(sketch_window.orderBy(desc("count"), "key"))
    rare_segments = store(
        lookup_join(candidates, candidates.groupBy("key").count(), ["key"])
        .withColumns(
            {"place": frequency_rank, "typical": F.sum("count").over(sketch_window)}
        )
        .filter("place >= needed")
        .select("key", "node", "typical")
    )
    buckets = rare_segments.groupBy("key").agg(
        count("*").alias("size"),
        F.max(struct("typical", "node"))["node"].alias("pivot"),
    )
    return store(
        lookup_join(rare_segments.drop("typical"), buckets.filter("size > 1"), ["key"])
    )


def _assign_blocks(nodes: DataFrame, group_key: Column) -> DataFrame:
    """Add `group`, its `weight` and `block`, a hash partition sized by node and shingle count."""
    nodes = nodes.withColumn("group", group_key)
    node_weight = greatest("n", lit(_BLOCK_SHINGLES // _BLOCK_NODES))
    weights = nodes.groupBy("group").agg(F.sum(node_weight).alias("weight"))
    partition = pmod(xxhash64("node"), ceil(col("weight") / _BLOCK_SHINGLES))
    return lookup_join(nodes, weights, ["group"]).withColumn(
        "block", xxhash64("group", partition)
    )


def _home_tiles(nodes: DataFrame) -> DataFrame:
    """Build one tile per block of nodes with the same largest bucket, including its pivot."""
    node_and_pivot = explode(array("node", "home.pivot"))
    return (
        _assign_blocks(nodes, col("home.key"))
        .select(col("block").alias("tile"), node_and_pivot.alias("node"))
        .distinct()
        .withColumns({"label": col("node"), "left": lit(True), "right": lit(True)})
    )


def _reblock_by_pivot_match(nodes: DataFrame) -> DataFrame:
    """Reassign blocks to separate the few nodes outside their pivot's component from the rest."""
    pivots = nodes.select(col("node").alias("pivot"), col("label").alias("pivot_label"))
    nodes = lookup_join(nodes.withColumn("pivot", col("home.pivot")), pivots, ["pivot"])
    return _assign_weighted_blocks(
        nodes, xxhash64("home.key", col("label") == col("pivot_label"))
    )


def _assign_weighted_blocks(nodes: DataFrame, group_key: Column) -> DataFrame:
    """Assign labelled nodes to blocks whose keys sort by group weight."""
    block = struct("weight", "block").alias("block")
    return _assign_blocks(nodes, group_key).select("node", "n", "label", block)


def _unresolved_tiles(
    store: Materializer, members: DataFrame, blocks: DataFrame
) -> DataFrame:
    """Build tiles covering every pair of nodes that share a bucket but aren't yet connected.

    At least one node in such a pair lacks the bucket's most frequent label, so nodes with that
    label needn't be paired with each other. The higher-weight block of a pair is the `host`. All
    blocks paired with a host share its tiles, so a large block isn't replicated for each outlier.
    """
    bucket_blocks = store(
        members.join(blocks, "node").select("key", "label", "block").distinct()
    )
    dominant_labels = (
        bucket_blocks.groupBy("key", "label")
        .count()
        .groupBy("key")
        .agg(F.max(struct("count", "label"))["label"].alias("commonest"))
    )
    outliers = lookup_join(bucket_blocks, dominant_labels, ["key"]).filter(
        "label != commonest"
    )
    candidate_blocks = bucket_blocks.select(
        "key", col("block").alias("other")
    ).distinct()
    block_pairs = (
        lookup_join(
            outliers.select("key", "block").distinct(), candidate_blocks, ["key"]
        )
        .select(least("block", "other"), greatest("block", "other"))
        .toDF("block", "host")
        .distinct()
    )
    left_nodes = store(
        _assign_blocks(lookup_join(block_pairs, blocks, ["block"]), col("host"))
    )
    left_nodes = left_nodes.withColumnRenamed("block", "tile")
    tiles = left_nodes.select("tile", col("host").alias("block")).distinct()

    def tag_side(nodes: DataFrame, is_left: bool) -> DataFrame:
        side_flags = {"left": lit(is_left), "right": lit(not is_left)}
        return nodes.select("tile", "node", "label").withColumns(side_flags)

    return tag_side(left_nodes, True).union(
        tag_side(lookup_join(tiles, blocks, ["block"]), False)
    )
