"""Near-duplicate clustering using a self-join on the Jaccard similarity of word shingles.

1. Texts with identical words are deduplicated, so exact duplicates add no further cost.
2. Texts whose MinHash signatures match on a band share an LSH bucket.
3. In hot buckets, texts very similar to a pivot text form a clique. They are guaranteed to be linked,
   so their links are counted without pairwise comparison.
4. Each bucket is split into blocks, and each pair of blocks forms a tile, unless both belong to the bucket's
   largest clique. This spreads a hot bucket across tasks without losing any pairs.
5. Within a tile, signatures are compared incrementally and unlikely pairs are pruned.
6. Only texts with a remaining candidate pair are fetched, and their exact similarity is computed.

Pairs are never shuffled. Each tile emits a link count and the minimum connected doc_id for each text.
"""

from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby
from operator import itemgetter

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from plantlog.llm.batches import map_records
from plantlog.llm.components import connected_components
from plantlog.llm.corpus import (
    document_texts,
    deduplicate_by_id,
    materialize_table,
    materialize_bucketed_table,
)
from plantlog.llm.minhash import ShingleMatcher
from plantlog.operators.lookups import with_shuffle_boundary

WORDS_PER_BLOCK = 400_000
_BUCKET_KEYS = ["band", "bucket"]
_TILE_KEYS = [*_BUCKET_KEYS, "low", "high"]
_TILE_MEMBER_SCHEMA = "band int, bucket long, low int, high int, block int, doc_id long, copies long, clique long, signature binary"


def cluster_near_duplicates(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    tolerance: float = 1e-6,
    block_size: int = 1000,
    seed: int = 0,
) -> DataFrame:
    """Cluster documents by linking those whose `width`-word shingle sets have Jaccard similarity >= `threshold`.

    Takes (doc_id, text) and returns one row per document: doc_id, class_id (the minimum id in its connected
    component) and n_links (the number of directly linked documents, including exact duplicates). There are
    no false positive links. The false negative rate is on the order of `tolerance` at the threshold, and
    much lower above it.

    Text is split on ASCII whitespace, with A-Z lowercased. A text with fewer than `width` words is a single
    shingle. A null or blank text has no shingles and no links. Rows with a null id are dropped, duplicate
    ids count once, other columns are ignored, and empty input returns no rows. `block_size` limits the
    number of texts on each side of a tile and does not affect the result.
    """
    matcher = ShingleMatcher(width, threshold, tolerance, seed)
    texts = materialize_bucketed_table(document_texts(docs), "doc_id", "texts")
    signatures = materialize_table(_compute_signatures(texts, matcher), "signatures")
    first_aggs = [F.first(name).alias(name) for name in ("n_words", "signature")]
    deduplicated = (
        signatures.dropna()
        .groupBy("digest")
        .agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("copies"), *first_aggs)
    )
    unique_docs = materialize_table(deduplicated, "originals")

    members = _bucket_members(unique_docs, matcher, block_size)
    cliques = _assign_cliques(members.filter("crowded"), texts, matcher)
    with_cliques = unique_docs.join(cliques, "doc_id", "left").withColumn(
        "clique", F.coalesce("clique", "doc_id")
    )
    unique_docs = materialize_table(with_cliques, "originals")
    candidates = materialize_table(
        _prune(_assign_tiles(members, cliques, unique_docs, block_size), matcher),
        "seats",
    )
    links = materialize_table(
        _verify_candidate_pairs(
            candidates.join(texts, "doc_id").select(*candidates.columns, "text"),
            matcher,
        ),
        "links",
    )

    clique_edges = cliques.selectExpr(
        "greatest(doc_id, clique) AS node", "least(doc_id, clique) AS root"
    )
    roots = connected_components(
        clique_edges.union(links.select("doc_id", "root"))
    ).toDF("doc_id", "root")
    clusters = (
        unique_docs.join(
            links.groupBy("doc_id").agg(F.sum("links").alias("links")), "doc_id", "left"
        )
        .join(roots, "doc_id", "left")
        .join(
            with_shuffle_boundary(
                unique_docs.groupBy("clique").agg(F.sum("copies").alias("size"))
            ),
            "clique",
        )
        .selectExpr(
            "digest",
            "coalesce(root, doc_id) AS root",
            "size - 1 + coalesce(links, 0) AS links",
        )
    )
    assignments = signatures.join(clusters, "digest", "left")
    return assignments.selectExpr(
        "doc_id", "coalesce(root, doc_id) AS class_id", "coalesce(links, 0) AS n_links"
    )


def remove_near_duplicates(
    docs: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the document with the minimum id in each `cluster_near_duplicates` cluster, with all its columns."""
    canonical_ids = (
        cluster_near_duplicates(docs, width, threshold)
        .filter("doc_id = class_id")
        .select("doc_id")
    )
    docs = deduplicate_by_id(docs)
    return docs.join(
        canonical_ids, docs["doc_id"] == canonical_ids["doc_id"], "left_semi"
    )


def _compute_signatures(texts: DataFrame, matcher: ShingleMatcher) -> DataFrame:
    def hash_records(records):
        for doc_id, text in records:
            if words := matcher.words(text):
                yield doc_id, xxh3_128_digest(b" ".join(words)), len(
                    words
                ), matcher.signature(words)
            else:
                yield doc_id, None, 0, None

    return map_records(
        texts,
        hash_records,
        "doc_id long, digest binary, n_words long, signature binary",
    )


def _block_count(text_count: Column, word_count: Column, block_size: int) -> Column:
    return F.least(
        F.ceil(F.greatest(text_count / block_size, word_count / WORDS_PER_BLOCK)),
        text_count,
    ).cast("int")


def _bucket_members(
    unique_docs: DataFrame, matcher: ShingleMatcher, block_size: int
) -> DataFrame:
    """Return (band, bucket, doc_id, n_words, crowded) for buckets with at least two texts."""
    band_bytes = 2 * matcher.band_size
    band_hashes = F.array(
        *(
            F.xxhash64(F.substring("signature", band * band_bytes + 1, band_bytes))
            for band in range(matcher.bands)
        )
    )
    entries = unique_docs.select(
        "doc_id", "n_words", F.posexplode(band_hashes).alias(*_BUCKET_KEYS)
    )
    is_hot = (_block_count(F.count("*"), F.sum("n_words"), block_size) > 1).alias(
        "crowded"
    )
    buckets = (
        entries.groupBy(*_BUCKET_KEYS)
        .agg(F.count("*").alias("texts"), is_hot)
        .filter("texts > 1")
        .drop("texts")
    )
    return materialize_table(
        entries.join(materialize_table(buckets, "buckets"), _BUCKET_KEYS), "members"
    )


def _assign_cliques(
    hot_members: DataFrame, texts: DataFrame, matcher: ShingleMatcher
) -> DataFrame:
    """Return (doc_id, clique) for hot-bucket texts that are close to their pivot. The clique id is the pivot's id.

    A text's centrality is the number of hot buckets it belongs to. Its pivot is the most central text in those buckets.
    """

    def filter_close_to_pivot(records):
        get_pivot_shingles = lru_cache(maxsize=4)(matcher.shingles)
        for doc_id, pivot, text, pivot_text in records:
            if matcher.is_close(matcher.shingles(text), get_pivot_shingles(pivot_text)):
                yield doc_id, pivot

    if hot_members.isEmpty():
        return hot_members.selectExpr("doc_id", "doc_id AS clique").limit(0)
    centrality = hot_members.groupBy("doc_id").agg(
        F.struct(F.count("*"), "doc_id").alias("claim")
    )
    bucket_pivots = (
        hot_members.join(centrality, "doc_id")
        .groupBy(*_BUCKET_KEYS)
        .agg(F.max("claim").alias("claim"))
    )
    pivot_candidates = hot_members.join(
        materialize_table(bucket_pivots, "leaders"), _BUCKET_KEYS
    )
    pivots = materialize_table(
        pivot_candidates.groupBy("doc_id").agg(F.max("claim")["doc_id"].alias("pivot")),
        "pivots",
    )
    pivot_texts = materialize_table(
        texts.toDF("pivot", "pivot_text").join(
            pivots.select("pivot").distinct(), "pivot"
        ),
        "centres",
    )
    text_pairs = (
        pivots.join(texts, "doc_id")
        .join(pivot_texts, "pivot")
        .select("doc_id", "pivot", "text", "pivot_text")
    )
    return materialize_table(
        map_records(text_pairs, filter_close_to_pivot, "doc_id long, clique long"),
        "cliques",
    )


def _assign_tiles(
    members: DataFrame, cliques: DataFrame, unique_docs: DataFrame, block_size: int
) -> DataFrame:
    """Return one row per text and tile.

    Blocks outside a bucket's largest clique (`loose`) are numbered first, then the blocks inside it (`tight`).
    """
    largest_clique = F.max(
        F.when(F.isnotnull("clique"), F.struct("texts", "words", "clique"))
    )
    clique_totals = [F.zeroifnull(largest_clique[name]) for name in ("texts", "words")]
    layouts = (
        members.filter("crowded")
        .join(cliques, "doc_id", "left")
        .groupBy(*_BUCKET_KEYS, "clique")
        .agg(F.count("*").alias("texts"), F.sum("n_words").alias("words"))
        .groupBy(*_BUCKET_KEYS)
        .agg(
            largest_clique["clique"].alias("largest"),
            _block_count(
                F.sum("texts") - clique_totals[0],
                F.sum("words") - clique_totals[1],
                block_size,
            ).alias("loose"),
            _block_count(*clique_totals, block_size).alias("tight"),
        )
    )
    block_expr = "int(IF(clique = largest, loose + pmod(xxhash64(doc_id), tight), pmod(xxhash64(doc_id), loose)))"
    tile_count = F.expr("IF(clique = largest, loose, loose + tight)")
    return (
        members.join(materialize_table(layouts, "layouts"), _BUCKET_KEYS, "left")
        .fillna({"loose": 1, "tight": 0})
        .join(unique_docs.select("doc_id", "copies", "clique", "signature"), "doc_id")
        .withColumn("block", F.expr(block_expr))
        .withColumn(
            "other",
            F.explode(F.when(tile_count > 0, F.sequence(F.lit(0), tile_count - 1))),
        )
        .withColumns(
            {"low": F.least("block", "other"), "high": F.greatest("block", "other")}
        )
        .select(*_TILE_KEYS, "block", "doc_id", "copies", "clique", "signature")
    )


def _partition_by_tile(seats: DataFrame) -> DataFrame:
    return seats.repartition(*_TILE_KEYS).sortWithinPartitions(
        "bucket", *_TILE_KEYS, "block", "doc_id"
    )


def _iter_candidate_tiles(
    records: Iterator[tuple], matcher: ShingleMatcher
) -> Iterator[tuple]:
    """Yield (rows, start index of the second block, candidate pairs) for each tile with pairs left after pruning."""
    for (band, _, low, high), tile_rows in groupby(records, itemgetter(0, 1, 2, 3)):
        tile_rows = list(tile_rows)
        blocks, _, _, cliques, signatures = list(zip(*tile_rows))[4:9]
        split_index = blocks.count(low) if low < high else None
        pairs = matcher.likely_pairs(signatures, cliques, split_index, band)
        if pairs.size:
            yield tile_rows, split_index, pairs


def _prune(seats: DataFrame, matcher: ShingleMatcher) -> DataFrame:
    def filter_candidates(records):
        for tile_rows, _, pairs in _iter_candidate_tiles(records, matcher):
            yield from (
                tile_rows[index] for index in np.flatnonzero(np.bincount(pairs.ravel()))
            )

    return map_records(
        _partition_by_tile(seats), filter_candidates, _TILE_MEMBER_SCHEMA
    )


def _verify_candidate_pairs(seats: DataFrame, matcher: ShingleMatcher) -> DataFrame:
    def count_links(records):
        for tile_rows, split_index, pairs in _iter_candidate_tiles(records, matcher):
            doc_ids, copies, _, _, texts = list(zip(*tile_rows))[5:]
            pairs = matcher.verified(texts, split_index, pairs)
            link_counts = np.bincount(
                pairs.ravel(), np.array(copies)[pairs[::-1].ravel()], len(tile_rows)
            ).astype(np.int64)
            roots = _min_component_ids(np.array(doc_ids), pairs)
            yield from (
                row
                for row in zip(doc_ids, roots.tolist(), link_counts.tolist())
                if row[2]
            )

    return map_records(
        _partition_by_tile(seats), count_links, "doc_id long, root long, links long"
    )


def _min_component_ids(ids: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    """Replace each id in place with the minimum id in its connected component, using the index `pairs` as edges."""
    while (unmerged_pairs := pairs[:, ids[pairs[0]] != ids[pairs[1]]]).size:
        np.minimum.at(ids, unmerged_pairs.ravel(), ids[unmerged_pairs[::-1].ravel()])
    return ids
