"""Near-duplicate document clustering with a chosen-path set similarity join (see `chosen_paths`).

1. Deduplicate documents with the same shingle set into one equivalence class, so exact duplicates cost one row.
2. Route the classes through independent trees. Assign those that repeatedly share a pivot to overlapping blocks,
   and compare within each block. This connects a dense cluster of near duplicates at a cost linear in its size.
3. Skip nodes whose members are already connected, and split large nodes of dissimilar members again. In large nodes
   of similar members, such as templated pages, prune members whose exclusive shingles rule out any match.
4. Compare the remaining nodes exhaustively by signature, in tiles of bounded size. Verify candidates against the
   full shingle sets once per pair of blocks, regardless of how many trees produced them.

Only ids and signatures pass through the trees; texts are fetched for the documents that need verification.
A long text takes several slots (`places`) in its block, so words per task stay similar regardless of text length.
Each comparison returns spanning edges for its groups, never all pairs.
"""

from collections import defaultdict
from collections.abc import Iterator
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame

from reelmill.functions.expressions import named, with_columns
from reelmill.llm.arrays import (
    to_arrow_lists,
    lengths_to_offsets,
    batch_slices,
    row_sums,
)
from reelmill.llm.chosen_paths import (
    SUBTREES,
    PathSearch,
    signature_matrix,
    signature_of,
    to_star_edges,
)
from reelmill.llm.words import BATCH_BYTES, split_batches, select_texts
from reelmill.operators.components import component_roots
from reelmill.operators.ordering import top_n_per_group
from reelmill.operators.skew import (
    HotKeys,
    broadcast_if_small,
    fits_broadcast,
    join_skewed,
)
from reelmill.session import get_shuffle_partitions
from reelmill.sources.tables import ensure_min_partitions
from reelmill.sources.workspace import (
    materialize,
    passing_steps,
    materialize_to_parquet,
)

DEFAULT_SEARCH = PathSearch()

# Number of signature tokens sampled, one bit each, to estimate the similarity within a node.
_PROBES = 16
# Tile side length, in leaves. Signatures are small, so several leaves fit.
_LEAVES_PER_SIDE = 4
_EDGES_PER_TASK = 1_000_000
_SHINGLES_PER_SLOT = 4096
# Minimum block capacity, in texts of any length. With fewer, the blocks of a dense cluster would rarely overlap.
_MIN_TEXTS = 8
# Counting a text's exclusive shingles costs about as much as comparing it with this many leaves.
_LEAVES_PER_COUNT = 8


def find_near_duplicate_groups(
    documents: DataFrame, search: PathSearch = DEFAULT_SEARCH, leaf_size: int = 250
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and a `kept` flag for each input row.

    Texts are compared after ASCII lowercasing. `component_id` is the smallest `doc_id` in the connected component,
    and that document is kept. Null texts and texts without words match nothing. Rows with a null id also match
    nothing and are kept. Rows that share a `doc_id` count as one document, which can match through any of its texts.
    """
    texts = select_texts(documents)
    sketches = materialize_to_parquet(
        _compute_sketches(ensure_min_partitions(texts), search)
    )
    classes = sketches.filter("digest IS NOT NULL").groupBy("digest")
    classes = materialize_to_parquet(
        classes.agg(
            *named(
                id="min(doc_id)",
                copies="count(*)",
                size="min(n_shingles)",
                signature="min(signature)",
            )
        )
    )
    with passing_steps(documents.sparkSession):
        roots = _cluster_classes(classes.drop("copies"), texts, search, leaf_size)
    duplicates = _with_component(
        classes.select("digest", "id", "copies"), roots
    ).filter("copies > 1 OR component != id")
    labelled = HotKeys.among(classes, ["digest"], "copies").join(
        sketches.filter("digest IS NOT NULL"),
        duplicates.select("digest", "component"),
        ["doc_id"],
        "left",
    )
    return labelled.unionByName(
        sketches.filter("digest IS NULL"), allowMissingColumns=True
    ).selectExpr(
        "doc_id",
        "n_shingles",
        "coalesce(component, doc_id) AS component_id",
        "doc_id <=> component_id AS kept",
    )


def remove_near_duplicates(
    documents: DataFrame, search: PathSearch = DEFAULT_SEARCH
) -> DataFrame:
    """Keep one document per group, with all its columns. If rows share its id, keep the text that sorts first."""
    with passing_steps(documents.sparkSession):
        groups = find_near_duplicate_groups(documents, search).filter(
            "doc_id IS NOT NULL"
        )
        doc_flags = groups.groupBy("doc_id").agg(
            *named(kept="every(kept)", repeated="count(*) > 1")
        )
        affected = materialize(doc_flags.filter("repeated OR NOT kept"))

    def filter_by_ids(ids: DataFrame, how: str) -> DataFrame:
        return documents.join(
            broadcast_if_small(ids), documents["doc_id"] == ids["doc_id"], how
        )

    unaffected = filter_by_ids(affected.select("doc_id"), "left_anti")
    repeated_ids = affected.filter("kept").select("doc_id")
    if repeated_ids.isEmpty():
        return unaffected
    duplicates = filter_by_ids(repeated_ids, "left_semi").selectExpr(
        "doc_id", "struct(*) AS document"
    )
    return unaffected.union(
        top_n_per_group(duplicates, ["doc_id"], ["document.text NULLS LAST"], 1).select(
            "document.*"
        )
    )


def _compute_sketches(texts: DataFrame, search: PathSearch) -> DataFrame:
    """Compute each row's shingle count, set `digest` and signature. The digest is null for an empty set or null id."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            shingle_sets = search.shingle_sets(batch["text"])
            sizes = np.array([len(s) for s in shingle_sets])
            excluded = (sizes == 0) | batch["doc_id"].is_null().to_numpy(
                zero_copy_only=False
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_shingles": sizes,
                    "digest": pa.array(
                        [xxhash.xxh3_128_digest(s) for s in shingle_sets],
                        pa.binary(),
                        mask=excluded,
                    ),
                    "signature": pa.array(map(signature_of, shingle_sets), pa.binary()),
                }
            )

    return texts.mapInArrow(
        sketch, "doc_id BIGINT, n_shingles BIGINT, digest BINARY, signature BINARY"
    )


def _cluster_classes(
    classes: DataFrame, texts: DataFrame, search: PathSearch, leaf_size: int
) -> DataFrame:
    """Map each class (`node`) to the smallest id in its connected component (`root`), omitting the roots."""
    slots_expr = (
        f"int(ceil(least(size / {_SHINGLES_PER_SLOT}, {leaf_size:d} / {_MIN_TEXTS})))"
    )
    classes = with_columns(classes, places=slots_expr, holder="xxhash64(digest)").drop(
        "digest"
    )
    members = _filter_shared_nodes(
        materialize_to_parquet(
            _descend(with_columns(classes, node="0L"), search, search.trees)
        )
    )
    blocks = materialize_to_parquet(_assign_blocks(members, search.trees, leaf_size))
    roots = _connected_components(
        _confirmed(blocks.selectExpr("explode(blocks) AS tile", "id"), texts, search)
    )
    labelled = _with_component(classes, roots).join(blocks, "id", "left")
    classes = materialize_to_parquet(
        labelled.selectExpr(
            *classes.columns, "component", "coalesce(blocks[0], xxhash64(id)) AS block"
        )
    )

    probed = with_columns(
        classes, probe=f"substring(signature, 1, {2 * _PROBES})"
    ).drop("signature", "block")
    should_split = (
        f"outsiders > {leaf_size:d} AND similarity < {search.branching_limit!r}D"
    )
    leaves = []
    while True:
        unfinished = materialize_to_parquet(
            _unfinished_nodes(members.select("node", "id").join(probed, "id"))
        )
        leaves.append(unfinished.filter(f"NOT ({should_split})"))
        if unfinished.filter(should_split).isEmpty():
            break
        members = materialize_to_parquet(
            _descend(
                unfinished.filter(should_split).join(classes, "id"), search, SUBTREES
            )
        )
    leaves = reduce(DataFrame.union, leaves)
    is_oversized = f"outsiders > {_LEAVES_PER_COUNT * leaf_size:d}"
    if not leaves.filter(is_oversized).isEmpty():
        candidates = materialize_to_parquet(
            _filter_by_similarity_bound(
                leaves.filter(is_oversized), probed, texts, search
            )
        )
        leaves = leaves.filter(f"NOT {is_oversized}").unionByName(
            materialize_to_parquet(_unfinished_nodes(candidates))
        )
    tiles = _build_tiles(
        _reblock_dense_clusters(leaves, classes, search, leaf_size),
        _LEAVES_PER_SIDE * leaf_size,
    )
    return _connected_components(
        _confirmed(_find_candidate_tiles(tiles, search), texts, search).union(roots)
    )


def _descend(members: DataFrame, search: PathSearch, trees: int) -> DataFrame:
    def descend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parents = batch["node"].to_numpy().view(np.uint64)
            nodes, rows = search.descend(
                parents, signature_matrix(batch["signature"]), trees
            )
            yield batch.select(["id", "places"]).take(rows).append_column(
                "node", pa.array(nodes.view(np.int64))
            )

    return members.select("id", "places", "node", "signature").mapInArrow(
        descend, "id BIGINT, places INT, node BIGINT"
    )


def _filter_shared_nodes(members: DataFrame) -> DataFrame:
    """Keep members of multi-member nodes, adding the node's total slots (`crowd`) and minimum id hash (`pivot`)."""
    nodes = members.groupBy("node").agg(
        *named(members="count(*)", crowd="sum(places)", pivot="min(xxhash64(id))")
    )
    return materialize_to_parquet(
        _join_nodes(
            members.drop("places"),
            materialize_to_parquet(nodes.filter("members > 1")),
            "members",
        )
    )


def _join_nodes(members: DataFrame, nodes: DataFrame, size: str) -> DataFrame:
    if fits_broadcast(nodes):
        return members.join(nodes.hint("broadcast"), "node")
    return HotKeys.among(nodes, ["node"], size).join(members, nodes, ["id"])


def _assign_blocks(members: DataFrame, trees: int, block_size: int) -> DataFrame:
    """Assign each `id` that frequently co-occurs with a pivot to one or two `blocks` of other ids that do.

    A pair at the similarity threshold collides about once per tree. A pivot's ids are hashed into as many blocks as
    its largest node needs, using two different hashes so that the blocks of a dense cluster overlap.
    """
    collisions = members.groupBy("id", "pivot").agg(
        *named(times="count(*)", crowd="max(crowd)")
    )
    frequent = collisions.filter(f"times >= {trees} / 4")
    frequent = frequent.selectExpr(
        "id", f"struct(pivot, {_block_count_expr('crowd', block_size)} AS lots) AS met"
    )
    pivots = frequent.groupBy("id").agg(*named(first="min(met)", last="max(met)"))
    block_exprs = ", ".join(
        f"xxhash64({column}, pmod(hash(id, '{column}'), {column}.lots))"
        for column in ("first", "last")
    )
    return pivots.selectExpr("id", f"array_distinct(array({block_exprs})) AS blocks")


def _block_count_expr(places: str, block_size: int) -> str:
    """Return SQL for the block count of `places` slots, rounded up to a power of two so that similar sizes agree."""
    return f"bigint(pow(2, ceil(log2(ceil({places} / {block_size:d})))))"


def _with_component(members: DataFrame, roots: DataFrame) -> DataFrame:
    joined = members.join(roots.selectExpr("node AS id", "root"), "id", "left")
    return with_columns(joined, component="coalesce(root, id)").drop("root")


def _unfinished_nodes(members: DataFrame) -> DataFrame:
    """Return the members of nodes that span multiple components, with per-node statistics.

    `insiders` counts the members of the `largest` component, and `outsiders` counts the rest.
    `similarity` estimates the mean over cross-component pairs. With each probed bit mapped to +1 or -1, the expected
    product of two members' signs is their similarity, and squaring a sum of signs adds up all pairwise products.
    """
    sign_sums = {
        f"sign_{n}": f"sum(crc32(substring(probe, {2 * n + 1}, 2)) % 2 * 2 - 1D)"
        for n in range(_PROBES)
    }
    aggregates = named(
        count="count(*)", places="sum(places)", smallest="min(size)", **sign_sums
    )
    component_stats = members.groupBy("node", "component").agg(*aggregates)

    def sum_cross_terms(column: str) -> str:
        return f"(pow(sum({column}), 2) - sum(pow({column}, 2)))"

    nodes = component_stats.groupBy("node").agg(
        *named(
            largest="max_by(component, count)",
            insiders="max(count)",
            outsiders="sum(count) - max(count)",
            crowd="sum(places)",
            smallest="min(smallest)",
            similarity=f"try_divide({' + '.join(map(sum_cross_terms, sign_sums))}, {_PROBES} * {sum_cross_terms('count')})",
        )
    )
    return _join_nodes(
        members.select("node", "id"),
        materialize_to_parquet(nodes.filter("outsiders > 0")),
        "insiders + outsiders",
    )


def _filter_by_similarity_bound(
    leaves: DataFrame, classes: DataFrame, texts: DataFrame, search: PathSearch
) -> DataFrame:
    """Keep members whose similarity upper bound within their leaf reaches the threshold, joined to their classes.

    The bound assumes a set shares all but its exclusive (`private`) shingles with the leaf's `smallest` set.
    """
    doc_ids = materialize_to_parquet(leaves.selectExpr("id AS doc_id").distinct())
    exclusive_counts = _count_exclusive_shingles(
        texts.join(broadcast_if_small(doc_ids), "doc_id", "left_semi"), search
    )
    overlap_bounds = with_columns(
        classes.join(exclusive_counts, "holder", "left"),
        shared="size - coalesce(private, 0)",
    )
    members = leaves.select("node", "id", "smallest").join(overlap_bounds, "id")
    return members.filter(
        f"shared / (size + greatest(smallest - shared, 0)) >= {search.threshold - 1e-6!r}D"
    )


def _count_exclusive_shingles(texts: DataFrame, search: PathSearch) -> DataFrame:
    """Count the shingles of each distinct set (`holder`) that occur in no other set. Sets with none are omitted."""

    def extract_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            shingle_sets = search.shingle_sets(batch["text"])
            shingles = to_arrow_lists(
                np.concatenate(shingle_sets).view(np.int64),
                [len(s) for s in shingle_sets],
            )
            yield pa.record_batch(
                {
                    "digest": list(map(xxhash.xxh3_128_digest, shingle_sets)),
                    "shingles": shingles,
                }
            )

    shingled = texts.mapInArrow(
        extract_shingles, "digest BINARY, shingles ARRAY<BIGINT>"
    )
    postings = shingled.selectExpr(
        "xxhash64(digest) AS holder", "explode(shingles) AS shingle"
    )
    shingle_stats = postings.groupBy("shingle").agg(
        *named(holder="min(holder)", shared="min(holder) != max(holder)")
    )
    return materialize_to_parquet(
        shingle_stats.filter("NOT shared")
        .groupBy("holder")
        .agg(*named(private="count(*)"))
    )


def _reblock_dense_clusters(
    leaves: DataFrame, classes: DataFrame, search: PathSearch, block_size: int
) -> DataFrame:
    """Join leaves to their classes and reassign each dense cluster to blocks keyed by its largest component.

    A cluster's members are spread over many pivots, and a text is fetched once for each block that it may match.
    """
    dense_leaves = leaves.filter(
        f"crowd > {block_size:d} / 4 AND similarity >= {search.branching_limit!r}D"
    )
    num_blocks = _block_count_expr("crowd", block_size)
    new_blocks = dense_leaves.groupBy("id").agg(
        *named(
            anew=f"max_by(xxhash64(largest, {num_blocks}, pmod(hash(id), {num_blocks})), crowd)"
        )
    )
    return with_columns(
        leaves.join(classes, "id").join(new_blocks, "id", "left"),
        block="coalesce(anew, block)",
    )


def _build_tiles(leaves: DataFrame, bucket_size: int) -> DataFrame:
    """Collect the `members` of each comparison tile. A small node forms a single tile.

    In a larger node, members inside and outside the largest component are hashed into separate buckets.
    Each tile pairs a bucket of outside members with any other bucket.
    """
    outside_buckets = f"ceil(outsiders / {bucket_size:d})"
    inside_buckets = f"ceil(insiders / {bucket_size:d})"
    bucket_expr = f"IF(inside, {outside_buckets} + pmod(hash(id), {inside_buckets}), pmod(hash(id), {outside_buckets})) AS lot"
    partner_expr = f"explode(sequence(0, {outside_buckets} - 1 + IF(inside, 0, {inside_buckets}))) AS partner"
    bucketed = (
        with_columns(leaves, inside="component = largest")
        .selectExpr("*", bucket_expr, partner_expr)
        .filter("lot != partner")
    )
    tiles = bucketed.groupBy(
        "node", *named(first="least(lot, partner)", second="greatest(lot, partner)")
    )
    member_expr = "struct(id, component, inside, block, size, signature)"
    return tiles.agg(*named(members=f"collect_list({member_expr})")).select("members")


def _find_candidate_tiles(tiles: DataFrame, search: PathSearch) -> DataFrame:
    """Build a `tile` for each pair of blocks with candidate edges by signature, holding the endpoint `id`s.

    A dense cluster recurs in every tree, so each batch pre-aggregates its candidates to one row per pair of blocks.
    """

    def compare_signatures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids_by_blocks = defaultdict(set)
            for blocks, ids in _iter_candidate_edges(batch["members"], search):
                ids_by_blocks[blocks].update(ids.tolist())
            columns = (
                pa.array(map(sorted, sets), pa.list_(pa.int64()))
                for sets in (ids_by_blocks, ids_by_blocks.values())
            )
            yield pa.record_batch(list(columns), ["blocks", "ids"])

    candidates = tiles.mapInArrow(
        compare_signatures, "blocks ARRAY<BIGINT>, ids ARRAY<BIGINT>"
    )
    merged = candidates.groupBy("blocks").agg(
        *named(ids="array_distinct(flatten(collect_list(ids)))")
    )
    return materialize_to_parquet(
        merged.selectExpr("xxhash64(blocks) AS tile", "explode(ids) AS id")
    )


def _iter_candidate_edges(
    tiles: pa.ListArray, search: PathSearch
) -> Iterator[tuple[frozenset[int], np.ndarray]]:
    """Yield sets of one or two blocks, each with the endpoint ids of its candidate cross-component edges."""
    members = tiles.flatten()
    fields = ("id", "block", "component", "size", "inside")
    ids, blocks, components, sizes, in_largest = (
        members.field(name).to_numpy(zero_copy_only=False) for name in fields
    )
    signatures = signature_matrix(members.field("signature"))
    for start, stop in pairwise(lengths_to_offsets(tiles.value_lengths().to_numpy())):
        tile = slice(start, stop)
        outside_rows = start + np.flatnonzero(~in_largest[start:stop])
        is_candidate = search.may_link(
            signatures[outside_rows], sizes[outside_rows], signatures[tile], sizes[tile]
        )
        is_candidate &= components[outside_rows, None] != components[tile]
        for src_block in set(blocks[outside_rows[is_candidate.any(axis=1)]].tolist()):
            src_mask = blocks[outside_rows] == src_block
            adjacency = is_candidate[src_mask]
            has_edge = is_candidate[src_mask].any(axis=0)
            for dst_block in set(blocks[tile][has_edge].tolist()):
                dst_mask = has_edge & (blocks[tile] == dst_block)
                src_rows = outside_rows[src_mask][adjacency[:, dst_mask].any(axis=1)]
                yield frozenset([src_block, dst_block]), np.concatenate(
                    [ids[src_rows], ids[tile][dst_mask]]
                )


def _confirmed(wanted: DataFrame, texts: DataFrame, search: PathSearch) -> DataFrame:
    """Verify the ids in each `tile` against their full shingle sets and return spanning edges (`a`, `b`) per group."""
    texts = texts.withColumnRenamed("doc_id", "id")
    if fits_broadcast(wanted):
        candidate_texts = texts.join(wanted.hint("broadcast"), "id")
    else:
        candidate_texts = join_skewed(wanted, texts, ["id"], ["tile"])
    # Tiles are CPU-heavy for their size; a fixed partition count stops Spark from coalescing them into a few tasks.
    tiles = candidate_texts.repartition(
        get_shuffle_partitions(texts.sparkSession), "tile"
    ).groupBy("tile")

    def verify_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            member_lists, counts = (
                batch["members"],
                batch["members"].value_lengths().to_numpy(),
            )
            text_bytes = pc.binary_length(
                member_lists.flatten().field("text")
            ).to_numpy()
            for rows in batch_slices(row_sums(text_bytes, counts), BATCH_BYTES):
                members = member_lists[rows].flatten()
                shingle_sets = search.shingle_sets(members.field("text"))
                pairs = [
                    start + search.links(shingle_sets[start:stop])
                    for start, stop in pairwise(lengths_to_offsets(counts[rows]))
                ]
                yield _edges_to_batch(
                    to_star_edges(members.field("id").to_numpy()[np.concatenate(pairs)])
                )

    tile_members = tiles.agg(*named(members="collect_list(struct(id, text))")).filter(
        "size(members) > 1"
    )
    return materialize_to_parquet(
        tile_members.select("members").mapInArrow(verify_tiles, "a BIGINT, b BIGINT")
    )


def _connected_components(links: DataFrame) -> DataFrame:
    """Run `component_roots` after contracting each bounded partition of edges locally, which saves most iterations."""

    def contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = [np.column_stack(batch.columns) for batch in batches]
        yield _edges_to_batch(
            to_star_edges(np.concatenate([np.empty((0, 2), np.int64), *pairs]))
        )

    partitioned = links.repartition(1 + links.count() // _EDGES_PER_TASK)
    return component_roots(partitioned.mapInArrow(contract_edges, "a BIGINT, b BIGINT"))


def _edges_to_batch(links: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch({"a": links[:, 0], "b": links[:, 1]})
