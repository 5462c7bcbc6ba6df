"""Near-duplicate detection using MinHash LSH with star-shaped candidate edges.

A bucket of n documents yields n - 1 candidate edges, each to the member with the minimum id. This
resolves the bucket unless the other members end up in different groups, in which case two of them
may still be similar. Those documents are rebucketed by their rarest shingles, which similar sets
must share (prefix filtering; Xiao et al., "Efficient Similarity Joins for Near Duplicate
Detection", 2008). Each is then compared with a few of its closest candidates at a time, until no
bucket has an unresolved pair. Bucket sizes are not capped.

Parity bitmaps prune nearly all non-matching pairs before their text is shuffled. The remaining
candidates are verified against the full shingle sets.
"""

import hashlib
from collections.abc import Iterator
from fractions import Fraction
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from registrum.llm import minhash, parities
from registrum.llm.batches import (
    Batches,
    as_bytes,
    iter_chunks,
    map_batches,
    map_chunks,
    map_rows,
)
from registrum.llm.tables import encode_documents, settle
from registrum.llm.tiles import TileBatch, assign_tiles, map_tiles
from registrum.operators.graphs import connected_components
from registrum.operators.joins import lookup_join, semi_join, tiled_join
from registrum.scratch import release, replace_materialized

_SKETCHES = (
    "doc_id long, n_shingles long, wording binary, bitmap binary, buckets array<long>"
)
_TILED = ["bucket", "tile", "side", "doc_id", "n_shingles", "bitmap"]
_STARRED = (
    "bucket long, tile long, side byte, doc_id long, n_shingles long, bitmap binary,"
    " partners array<long>, has_more boolean"
)
_TILE_ROWS = 1500
# Initial edge limit per document in a tile, and the factor it grows by on each later pass.
_STAR_GROWTH = 8


def near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    rows_per_band: int = 6,
    miss_rate: float = 1e-6,
) -> DataFrame:
    """Group documents (`doc_id`, `text`) into connected components of near duplicates.

    Two documents are linked if the Jaccard similarity of their full-text shingle sets is at least
    `threshold`. The number of bands is chosen so that a pair exactly at the threshold shares no
    bucket with probability at most `miss_rate`. Returns one row per document with `doc_id`,
    `n_shingles`, `component_id` (the minimum id in its group) and `kept` (true for that id).

    Words are split on ASCII whitespace and compared ignoring ASCII case. A text shorter than one
    shingle becomes a single shingle; a null text or one without words has no shingles and forms a
    singleton group. Rows with a null id are dropped, duplicate ids keep the maximum text, and
    other columns are ignored. Empty input produces an empty result.
    """
    if shingle_words < 1 or not 0 < threshold <= 1:
        raise ValueError("shingle_words must be positive, and the threshold in (0, 1]")
    docs = encode_documents(docs)
    bound = Fraction(threshold).limit_denominator(10_000)
    bands = minhash.bands_needed(threshold, rows_per_band, miss_rate)
    sketch_fn = partial(
        _sketch_chunk, width=shingle_words, bands=bands, rows_per_band=rows_per_band
    )
    sketches = settle(map_chunks(docs, "content", sketch_fn, _SKETCHES))

    # Deduplicate identical word sequences, using the minimum id as the representative.
    canonical_ids = (
        sketches.filter("n_shingles > 0")
        .groupBy("wording")
        .agg(F.min("doc_id").alias("first"))
    )
    canonical_ids = settle(canonical_ids)
    deduplicated = sketches.join(
        canonical_ids.selectExpr("first AS doc_id"), "doc_id", "left_semi"
    )
    members = settle(
        _stars(deduplicated.select("doc_id", F.explode("buckets").alias("bucket")))
    )
    texts = settle(semi_join(docs, members, ["doc_id"]))
    groups = _DuplicateGroups(texts, shingle_words, bound)
    bitmaps = sketches.select("doc_id", "n_shingles", "bitmap")

    star_edges = members.filter("doc_id != centre")
    groups.link(
        _filter_candidate_edges(
            settle(star_edges.select("doc_id", "centre").distinct()), bitmaps, bound
        )
    )
    unresolved_ids = settle(groups.open_members(star_edges).select("doc_id").distinct())
    if not unresolved_ids.isEmpty():
        unresolved_texts = texts.join(unresolved_ids, "doc_id", "left_semi")
        _link_open_pairs(
            groups,
            _bucket_by_rare_shingles(unresolved_texts, shingle_words, bound),
            bitmaps,
            bound,
        )
    release(members, texts, unresolved_ids, *groups.compared)

    canonicalised = lookup_join(
        sketches.drop("bitmap", "buckets"), canonical_ids, ["wording"]
    )
    labelled = canonicalised.join(
        groups.labels.withColumnRenamed("doc_id", "first"), "first", "left"
    )
    return labelled.selectExpr(
        "doc_id", "n_shingles", "coalesce(label, first, doc_id) AS component_id"
    ).withColumn("kept", F.expr("doc_id = component_id"))


def _sketch_chunk(
    chunk: pa.RecordBatch, width: int, bands: int, rows_per_band: int
) -> list:
    shingle_sets, digests = [], []
    for words in map(minhash.words_of, as_bytes(chunk["content"])):
        shingle_sets.append(minhash.shingle_hashes(words, width))
        digests.append(hashlib.sha256(b" ".join(words)).digest())
    buckets = minhash.band_keys(
        minhash.compute_signatures(shingle_sets, bands * rows_per_band), bands
    )
    bitmaps = list(map(parities.bitmap, shingle_sets))
    return [
        chunk["doc_id"],
        list(map(len, shingle_sets)),
        digests,
        bitmaps,
        list(buckets),
    ]


def _stars(entries: DataFrame) -> DataFrame:
    """Drop singleton buckets and add the bucket's minimum id to each entry as `centre`."""
    centre = F.min("doc_id").alias("centre")
    size = F.count("*").alias("size")
    bucket_centres = (
        entries.groupBy("bucket").agg(centre, size).filter("size > 1").drop("size")
    )
    return lookup_join(entries, bucket_centres, ["bucket"], "inner")


def _with_both(edges: DataFrame, details: DataFrame) -> DataFrame:
    """Join `details` to both endpoints of each edge, splitting skewed `centre` keys.

    The output has `doc_id` and its detail columns, followed by `centre` and its detail columns.
    """
    doc_columns = details.columns
    centre_columns = ["centre", *(f"centre_{column}" for column in doc_columns[1:])]
    with_centres = tiled_join(edges, details.toDF(*centre_columns), ["centre"])
    return with_centres.join(details, "doc_id").select(*doc_columns, *centre_columns)


def _filter_candidate_edges(
    edges: DataFrame, bitmaps: DataFrame, bound: Fraction
) -> DataFrame:
    """Keep the edges whose endpoints pass the parity bitmap filter."""

    def filter_edge(
        doc_id: int,
        size: int,
        bitmap: bytes,
        centre: int,
        centre_size: int,
        centre_bitmap: bytes,
    ):
        if parities.min_symmetric_difference(
            bitmap, centre_bitmap
        ) <= parities.max_symmetric_difference(size + centre_size, bound):
            yield doc_id, centre

    return map_rows(
        _with_both(edges, bitmaps), "bitmap", filter_edge, "doc_id long, centre long"
    )


class _DuplicateGroups:
    """Tracks the duplicate groups found so far.

    `labels` maps each document in `texts` to the minimum id in its group. `compared` holds all
    edges already submitted for full-text verification.
    """

    def __init__(self, texts: DataFrame, width: int, bound: Fraction):
        self._texts = texts
        self._confirm = partial(_confirm, width=width, bound=bound)
        self.labels = settle(texts.selectExpr("doc_id", "doc_id AS label"))
        self.compared: list[DataFrame] = []

    def link(self, edges: DataFrame) -> None:
        """Verify each (`doc_id`, `centre`) edge and merge the groups of matching pairs."""
        for seen_edges in self.compared:
            edges = edges.join(seen_edges, edges.columns, "left_anti")
        self.compared.append(edges := settle(edges))
        if edges.isEmpty():
            return
        matches = map_batches(
            _with_both(edges, self._texts), self._confirm, "src long, dst long"
        )
        # On the first call every label equals its document id, so no relabelling is needed.
        for endpoint in ("src", "dst") if len(self.compared) > 1 else ():
            labelled = matches.join(
                self.labels.withColumnRenamed("doc_id", endpoint), endpoint
            )
            matches = labelled.drop(endpoint).withColumnRenamed("label", endpoint)
        components = connected_components(matches).withColumnRenamed("node", "label")
        with_components = lookup_join(self.labels, components, ["label"])
        self.labels = replace_materialized(
            self.labels,
            with_components.selectExpr("doc_id", "coalesce(component, label) AS label"),
        )

    def open_members(self, members: DataFrame) -> DataFrame:
        """Return the members of buckets that span multiple groups, with their `label`."""
        labelled = members.join(self.labels, "doc_id")
        bucket_flags = labelled.groupBy("bucket").agg(
            F.expr("min(label) < max(label) AS mixed")
        )
        return lookup_join(
            labelled,
            bucket_flags.filter("mixed").drop("mixed"),
            ["bucket"],
            "left_semi",
        )


def _confirm(batches: Batches, width: int, bound: Fraction) -> Batches:
    """Verify pairs by exact Jaccard similarity, emitting one edge per merge in the partition."""
    parents: dict[int, int] = {}

    def find_root(label: int) -> int:
        while (parent := parents.get(label, label)) != label:
            parents[label] = parents.get(parent, parent)
            label = parents[label]
        return label

    @lru_cache(maxsize=2)
    def get_shingles(content: bytes) -> set:
        return minhash.shingle_set(minhash.words_of(content), width)

    for chunk in iter_chunks(batches, "content"):
        for src, src_content, dst, dst_content in zip(
            *(column.to_pylist() for column in chunk.columns)
        ):
            min_root, max_root = sorted((find_root(src), find_root(dst)))
            if min_root != max_root:
                dst_shingles = get_shingles(dst_content)
                src_shingles = get_shingles(src_content)
                overlap = len(src_shingles & dst_shingles)
                if overlap >= bound * (len(src_shingles) + len(dst_shingles) - overlap):
                    parents[max_root] = min_root
    if parents:
        labels = list(parents)
        yield pa.record_batch(
            [labels, list(map(find_root, labels))], names=["src", "dst"]
        )


def _bucket_by_rare_shingles(
    texts: DataFrame, width: int, bound: Fraction
) -> DataFrame:
    """Bucket documents by their rarest shingles, using prefix and positional filtering.

    If a shingle is the rarest one two sets share, their overlap is at most `rest`, the number of
    shingles in either set from that position onwards. This gives `reach`, an upper bound on the
    `size` of any matching set.
    """

    def hash_shingles(chunk: pa.RecordBatch) -> list:
        words = map(minhash.words_of, as_bytes(chunk["content"]))
        return [
            chunk["doc_id"],
            [minhash.shingle_hashes(w, width).view(np.int64) for w in words],
        ]

    shingle_sets = settle(
        map_chunks(texts, "content", hash_shingles, "doc_id long, shingles array<long>")
    )
    entries = shingle_sets.selectExpr("*", "bigint(size(shingles)) AS size").selectExpr(
        "doc_id", "size", "explode(shingles) AS bucket"
    )
    shared_shingles = entries.groupBy("bucket").count().filter("count > 1")
    frequency_window = Window.partitionBy("doc_id").orderBy(F.desc("count"), "bucket")
    p, q = bound.numerator, bound.denominator
    members = settle(
        lookup_join(entries, shared_shingles, ["bucket"], "inner")
        .withColumn("rest", F.row_number().over(frequency_window).cast("long"))
        .filter(f"rest * {q} >= size * {p}")
        .selectExpr(
            "bucket", "doc_id", "size", f"rest * {p + q} DIV {p} - size AS reach"
        )
    )
    release(shingle_sets)
    size_bounds = members.groupBy("bucket").agg(
        F.min("size").alias("low"), F.max("reach").alias("high")
    )
    candidates = lookup_join(members, size_bounds, ["bucket"], "inner").filter(
        "reach >= low AND size <= high"
    )
    return replace_materialized(members, candidates.drop("low", "high"))


def _link_open_pairs(
    groups: _DuplicateGroups, members: DataFrame, bitmaps: DataFrame, bound: Fraction
) -> None:
    """Iteratively link each tile's members by star edges until all candidate pairs are resolved.

    Only the first pass compares all bitmaps in a tile. Later passes revisit only tiles where a
    candidate list was truncated, and only the members that had at least one candidate.
    """
    members = replace_materialized(
        members, groups.open_members(members).select("bucket", "doc_id", "label")
    )
    # Adjacent shingles produce buckets with identical members, so deduplicate by membership.
    digests = (
        F.expr(f"bit_xor(xxhash64({salt}, doc_id)) AS digest_{salt}") for salt in (0, 1)
    )
    fingerprints = members.groupBy("bucket").agg(F.count("*").alias("size"), *digests)
    min_bucket = F.min("bucket").alias("bucket")
    buckets = settle(
        fingerprints.groupBy("size", "digest_0", "digest_1").agg(min_bucket)
    )
    deduplicated = members.join(buckets, "bucket", "left_semi").withColumnRenamed(
        "label", "group"
    )
    large_buckets = buckets.filter(f"size > {_TILE_ROWS}").select("bucket")
    candidates = tiled = assign_tiles(
        deduplicated, large_buckets, "doc_id", _TILE_ROWS
    ).join(bitmaps, "doc_id")

    edges_per_star, unresolved = _STAR_GROWTH, buckets
    while not unresolved.isEmpty():
        build_edges = partial(_build_star_edges, edges=edges_per_star, bound=bound)
        candidates = replace_materialized(
            candidates, map_tiles(tiled, ["bucket"], build_edges, _STARRED)
        )
        star_edges = candidates.selectExpr("doc_id", "explode(partners) AS partner")
        endpoints = (
            "greatest(doc_id, partner) AS doc_id",
            "least(doc_id, partner) AS centre",
        )
        groups.link(star_edges.selectExpr(*endpoints).distinct())
        edges_per_star = edges_per_star * _STAR_GROWTH
        unresolved = candidates.filter("has_more")
        tiled = semi_join(candidates, unresolved, ["bucket", "tile"]).select(*_TILED)
        tiled = tiled.join(groups.labels.withColumnRenamed("label", "group"), "doc_id")
    release(members, buckets, candidates)


def _build_star_edges(
    runs: Iterator[TileBatch], edges: int, bound: Fraction
) -> Batches:
    """Yield members with a candidate in another group, listing up to `edges` of the closest."""
    for rows, left, right, pair_mask in runs:
        ids = rows["doc_id"].to_numpy()
        sizes = rows["n_shingles"].to_numpy()
        bitmaps = rows["bitmap"].to_pylist()
        left_idx, right_idx = parities.find_candidate_pairs(
            bitmaps, sizes, left, right, pair_mask, bound
        )
        if len(paired_idx := np.union1d(left_idx, right_idx)):
            counts = np.bincount(left_idx, minlength=len(rows))[paired_idx]
            neighbours = np.split(ids[right_idx], np.cumsum(counts)[:-1])
            batch = rows.select(_TILED).take(paired_idx)
            batch = batch.append_column(
                "partners", pa.array([n[:edges] for n in neighbours])
            )
            yield batch.append_column("has_more", pa.array(counts > edges))
