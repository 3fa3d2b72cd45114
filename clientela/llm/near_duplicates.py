"""Near-duplicate document detection with weighted MinHash and locality-sensitive hashing (LSH).

Texts are converted to TF-IDF vectors of word shingles. Improved consistent weighted sampling (ICWS; Ioffe, ICDM 2010)
draws samples whose collision probability equals the weighted Jaccard similarity of two vectors. Texts that match on all
samples of a band are candidates, and are linked if their exact weighted Jaccard similarity meets the threshold.

Candidate pairs are never materialized. Each text is first compared with one centre chosen from its buckets, which
resolves a group of near-identical texts in linear time. Texts left outside a bucket's largest cluster are then compared
with the whole bucket in bounded-size tiles, so no bucket is truncated and no link that would merge two clusters is
missed. A pair that shares several buckets is verified in only one. Templated pages fill buckets without being similar,
so a bucket with many such texts is regrouped by their rarest shingles when that reduces the number of comparisons
(see ``prefix_groups``).
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clientela.functions import alias_columns
from clientela.llm.arrays import (
    mix64,
    lengths_to_offsets,
    concat_ranges,
    segment_sums,
    unpack_lists,
)
from clientela.llm.prefix_groups import regroup_by_prefixes
from clientela.llm.shingles import compute_tfidf_vectors
from clientela.llm.staging import select_id_and_text, lean_staging
from clientela.llm.tiles import TILE_KEYS, deal_into_tiles
from clientela.operators.graph import connected_components
from clientela.operators.joins import skew_join, with_group_totals
from clientela.sources.workspace import StagingArea, materialize

_VECTOR_COLUMNS = ("shingles", "weights", "total")
_SHINGLE_BATCH_SIZE = 256

# A bucket is hot if each of its texts would be compared with more than this many probes.
_HOT_PROBE_THRESHOLD = 64


@dataclass(frozen=True)
class MinHashSettings:
    """Settings for linking texts whose ``shingle_words``-word shingles have a similarity of at least ``threshold``.

    A pair with similarity ``s`` becomes a candidate with probability ``1 - (1 - s ** band_samples) ** bands``, by
    default 0.9993 at the threshold. ``idf_floor`` is the weight of a shingle found in every document relative to one
    found in a single document. With a floor of 0 (plain IDF), the more often a text is duplicated, the less similar its
    copies become. Each task compares two blocks of about ``tile_shingles`` shingles; this does not affect the result.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 24
    band_samples: int = 6
    idf_floor: float = 0.5
    tile_shingles: int = 250_000
    seed: int = 0


def cluster_near_duplicates(
    docs: DataFrame, settings: MinHashSettings = MinHashSettings()
) -> DataFrame:
    """Return each row's ``doc_id``, ``class_id`` (its cluster's minimum id) and ``kept`` (whether it has that id).

    Texts with the same words always share a cluster. A text without words matches only identical texts, and null is
    treated as empty. Rows with a null id are skipped; rows with duplicate ids each produce one output row. In scripts
    without spaces, each letter counts as a word. Texts are never truncated, the threshold is inclusive, other columns
    may have any name, and empty input gives empty output.
    """
    texts = select_id_and_text(docs).dropna(subset=["doc_id"])
    with lean_staging(docs.sparkSession) as staging:
        vectors = compute_tfidf_vectors(
            texts,
            settings.shingle_words,
            settings.idf_floor,
            settings.threshold,
            staging,
        )
        vectors = staging.keep(vectors)
        links = _find_verified_links(
            staging.keep(_build_signatures(vectors, settings)), settings, staging
        )
        components = connected_components(links, "node", "other")
        members = with_group_totals(
            vectors.select("doc_id", "fingerprint"),
            ["fingerprint"],
            node=F.min("doc_id"),
        )
        class_id = F.coalesce("component", "node")
        cluster_columns = alias_columns(
            class_id=class_id, kept=F.col("doc_id") == class_id
        )
        return materialize(
            skew_join(members, components, ["node"]).select("doc_id", *cluster_columns)
        )


def drop_near_duplicates(
    docs: DataFrame, settings: MinHashSettings = MinHashSettings()
) -> DataFrame:
    """Keep the row with the minimum id in each cluster, with all its columns. Rows with a null id are dropped.

    If several rows share that id, one is kept per distinct text. Only those rows are deduplicated by text; all others
    are filtered by id alone.
    """
    id_stats = cluster_near_duplicates(docs, settings).groupBy("doc_id")
    id_stats = id_stats.agg(*alias_columns(kept=F.bool_or("kept"), rows=F.count("*")))
    # Materialize each id list so Spark knows its size and shuffles the corpus only if it is too large to broadcast.
    dropped_or_repeated_ids = materialize(
        id_stats.filter(~F.col("kept") | (F.col("rows") > 1)).drop("rows")
    )
    repeated_ids = materialize(dropped_or_repeated_ids.filter("kept"))
    rows = docs.select(
        *alias_columns(doc_id=F.col("doc_id").cast("long"), row=F.struct("*"))
    ).dropna(subset=["doc_id"])
    unique_id_rows = skew_join(
        rows, dropped_or_repeated_ids, ["doc_id"], "left_anti"
    ).select("row.*")
    repeated_id_rows = skew_join(rows, repeated_ids, ["doc_id"], "left_semi").select(
        "row.*"
    )
    return unique_id_rows.union(repeated_id_rows.dropDuplicates(["doc_id", "text"]))


def weighted_minhash(
    keys: np.ndarray, weights: np.ndarray, multipliers: np.ndarray
) -> np.ndarray:
    """Compute the weighted MinHash signature of a sparse vector with 64-bit ``keys`` and positive ``weights``.

    ``multipliers`` comes from ``generate_hash_multipliers`` and must be the same for all vectors being compared.
    """
    stream_ids = np.arange(len(multipliers), dtype=np.uint64)[:, None]
    sample_ids = np.arange(multipliers.shape[1])
    min_scores = np.full(len(sample_ids), np.inf, np.float32)
    samples = np.zeros(len(sample_ids), np.uint64)
    for start in range(0, len(keys), _SHINGLE_BATCH_SIZE):
        chunk = slice(start, start + _SHINGLE_BATCH_SIZE)
        seeds = mix64(keys[chunk] + stream_ids).astype(np.uint32) | np.uint32(1)
        uniform = (multipliers[:, :, None] * seeds[:, None, :]).astype(np.float32)
        uniform *= np.float32(2.0**-32 * (1 - 2.0**-23))
        step = -np.log(uniform[0] * uniform[1])
        scale = -np.log(uniform[2] * uniform[3])
        level = np.floor(np.log(weights[chunk], dtype=np.float32) / step + uniform[4])
        scores = np.log(scale) - step * (level - uniform[4] + 1)
        min_idx = scores.argmin(axis=1)
        chunk_samples = keys[chunk][min_idx] + level[sample_ids, min_idx].astype(
            np.int64
        ).view(np.uint64)
        samples = np.where(
            scores[sample_ids, min_idx] < min_scores, chunk_samples, samples
        )
        min_scores = np.minimum(min_scores, scores[sample_ids, min_idx])
    return mix64(mix64(samples) + sample_ids.astype(np.uint64))


def generate_hash_multipliers(num_samples: int, seed: int) -> np.ndarray:
    """Generate the odd multipliers that hash a key into the five uniform draws needed per sample."""
    return np.random.default_rng(seed).integers(
        1 << 32, size=(5, num_samples), dtype=np.uint32
    ) | np.uint32(1)


def _build_signatures(vectors: DataFrame, settings: MinHashSettings) -> DataFrame:
    """Return one row per distinct text that could have a match, with its minimum id as ``node`` and LSH ``bands``."""
    multipliers = generate_hash_multipliers(
        settings.bands * settings.band_samples, settings.seed
    )
    texts = vectors.filter(F.length("shingles") > 0).groupBy("fingerprint")
    texts = texts.agg(
        F.min("doc_id").alias("node"),
        *(F.first(name).alias(name) for name in _VECTOR_COLUMNS),
    )
    schema = f"{texts.schema.toDDL()}, size long, bands array<long>"
    return texts.mapInArrow(
        partial(_compute_band_hashes, multipliers, settings.bands), schema
    )


def _compute_band_hashes(
    multipliers: np.ndarray, bands: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        (shingles, offsets), (weights, _) = unpack_lists(
            batch["shingles"], np.uint64
        ), unpack_lists(batch["weights"], np.float32)
        # Collapse the shingles unique to a text into one key with their total weight; similarities are unaffected.
        residual_keys = unpack_lists(batch["fingerprint"], np.uint64)[0][::2]
        residual_weights = np.maximum(
            batch["total"].to_numpy() - segment_sums(weights, offsets), 1e-9
        )
        band_hashes = np.empty((len(batch), bands), np.uint64)
        for row, (start, end) in enumerate(pairwise(offsets)):
            vector = np.append(shingles[start:end], residual_keys[row]), np.append(
                weights[start:end], residual_weights[row]
            )
            band_hashes[row] = (
                weighted_minhash(*vector, multipliers).reshape(bands, -1).sum(axis=1)
            )
        band_lists = pa.ListArray.from_arrays(
            np.arange(len(batch) + 1) * bands, band_hashes.view(np.int64).ravel()
        )
        yield batch.append_column("size", pa.array(np.diff(offsets))).append_column(
            "bands", band_lists
        )


def _find_verified_links(
    signatures: DataFrame, settings: MinHashSettings, staging: StagingArea
) -> DataFrame:
    """Return ``node``-``other`` links that give the same connected components as all similar candidate pairs would."""
    bucket_entries = signatures.select(
        "node", "size", F.explode("bands").alias("group")
    )
    bucket_entries = with_group_totals(
        bucket_entries, ["group"], texts=F.count("*")
    ).filter(F.col("texts") > 1)
    candidates = bucket_entries.groupBy("node", "size").agg(
        *alias_columns(groups=F.collect_list("group"), company=F.sum("texts"))
    )
    candidates = staging.keep(candidates)
    # Only the centre is replicated across a star group's tiles, so smaller tiles add almost no overhead.
    star_tiles = deal_into_tiles(
        staging.keep(_build_star_groups(candidates)), settings.tile_shingles // 16 + 1
    )
    vectors = signatures.select("node", *_VECTOR_COLUMNS)
    star_tiles = star_tiles.withColumn(
        "roles", F.array().cast("array<struct<group: long, probing: boolean>>")
    )
    centre_links = staging.keep(_compare_tiles(star_tiles, vectors, settings.threshold))

    labelled = candidates.join(centre_links, "node", "left").withColumn(
        "label", F.coalesce("other", "node")
    )
    members = labelled.select(
        "node", "size", "label", F.explode("groups").alias("group")
    )
    bucket_stats = members.groupBy("group", "label").count().groupBy("group")
    largest_cluster = F.max(F.struct("count", "label"))
    bucket_stats = bucket_stats.agg(
        *alias_columns(
            probes=F.sum("count") - largest_cluster["count"],
            largest=largest_cluster["label"],
        )
    )
    unresolved = skew_join(
        members, bucket_stats.filter(F.col("probes") > 0), ["group"], "inner"
    )
    flags = alias_columns(
        probing=F.col("label") != F.col("largest"),
        hot=F.col("probes") > _HOT_PROBE_THRESHOLD,
    )
    unresolved, metrics = staging.keep_and_measure(
        unresolved.select(*members.columns, *flags), hot=F.count_if("hot")
    )
    if metrics["hot"]:
        regrouped = regroup_by_prefixes(
            unresolved.filter("hot").drop("hot"), vectors, settings.threshold, staging
        )
        unresolved = staging.keep(
            unresolved.filter(~F.col("hot")).drop("hot").unionByName(regrouped)
        )
    # The collected list is bounded: a text belongs to no more groups than it has bands and shingles.
    roles = unresolved.groupBy("node").agg(
        F.collect_list(F.struct("group", "probing")).alias("roles")
    )
    tiles = deal_into_tiles(unresolved.drop("hot"), settings.tile_shingles)
    return centre_links.union(
        _compare_tiles(skew_join(tiles, roles, ["node"]), vectors, settings.threshold)
    )


def _build_star_groups(candidates: DataFrame) -> DataFrame:
    """Group each text under the most frequent centre of its buckets, with that centre as the group's probe.

    A bucket's centre is the member with the largest total bucket size (``company``), as it is the likely original.
    """
    bucket_entries = candidates.select(
        "node", "size", "company", F.explode("groups").alias("group")
    )
    bucket_entries = with_group_totals(
        bucket_entries,
        ["group"],
        centre=F.min(F.struct(-F.col("company"), "node"))["node"],
    )
    assignments = bucket_entries.groupBy("node", "size").agg(
        F.mode("centre", deterministic=True).alias("group")
    )
    roles = F.array(
        F.struct(
            *alias_columns(node="node", label="node", size="size", probing=F.lit(False))
        ),
        F.struct(
            *alias_columns(
                node="group",
                label="group",
                size=F.lit(1).cast("long"),
                probing=F.lit(True),
            )
        ),
    )
    return (
        assignments.filter(F.col("node") != F.col("group"))
        .select("group", F.inline(roles))
        .distinct()
    )


def _compare_tiles(tiles: DataFrame, vectors: DataFrame, threshold: float) -> DataFrame:
    prior_roles = F.filter("roles", lambda role: role["group"] < F.col("group"))
    tiles_with_vectors = skew_join(
        tiles.withColumn("roles", prior_roles), vectors, ["node"], "inner"
    )
    return tiles_with_vectors.groupBy(*TILE_KEYS).applyInArrow(
        lambda tile: _find_links_in_tile(tile, threshold), "node long, other long"
    )


class _PriorComparisons:
    """Identifies pairs in a tile that are already compared in lower-numbered groups, using the members' ``roles``."""

    def __init__(self, tile: pa.Table) -> None:
        self._nodes = tile["node"].to_numpy()
        self._probing = tile["probing"].to_numpy()
        self._lengths = pc.list_value_length(tile["roles"]).to_numpy()
        self._starts = lengths_to_offsets(self._lengths)
        groups, self._probed = (
            column.to_numpy() for column in pc.list_flatten(tile["roles"]).flatten()
        )
        unique_groups, self._groups = np.unique(groups, return_inverse=True)
        self._own = np.zeros(len(unique_groups), np.int8)

    def first_here(self, probe: int, targets: np.ndarray) -> np.ndarray:
        """Return the targets not yet compared with ``probe``. A group compares two members if either is a probe."""
        targets = targets[
            ~self._probing[targets] | (self._nodes[targets] < self._nodes[probe])
        ]
        probe_slice = slice(*self._starts[probe : probe + 2])
        lengths = self._lengths[targets]
        role_indices = concat_ranges(self._starts[targets], lengths)
        self._own[self._groups[probe_slice]] = 1 + self._probed[probe_slice]
        already_compared = (
            self._own[self._groups[role_indices]] + self._probed[role_indices] >= 2
        )
        self._own[self._groups[probe_slice]] = 0
        return targets[segment_sums(already_compared, lengths_to_offsets(lengths)) == 0]


def _find_links_in_tile(tile: pa.Table, threshold: float) -> pa.Table:
    """Link targets to similar probes, skipping pairs already connected by a ``label`` or an earlier link."""
    (shingles, offsets), (weights, _) = unpack_lists(
        tile["shingles"], np.uint64
    ), unpack_lists(tile["weights"], np.float32)
    nodes, totals, is_target = (
        tile[name].to_numpy() for name in ("node", "total", "is_target")
    )
    vocabulary, shingle_ids = np.unique(shingles, return_inverse=True)
    labels = tile["label"].to_numpy().copy()
    lengths = np.diff(offsets)
    shared_weights = segment_sums(weights, offsets)
    probe_weights = np.zeros(len(vocabulary), np.float32)
    links = [np.empty((0, 2), np.int64)]
    prior_comparisons = _PriorComparisons(tile)
    for probe in np.flatnonzero(tile["is_probe"].to_numpy()):
        # Similarity is overlap / (sum of totals - overlap). The epsilon keeps rounding error from rejecting exact ties.
        min_overlaps = (totals + totals[probe]) * (threshold / (1 + threshold) - 1e-9)
        targets = np.flatnonzero(
            is_target
            & (labels != labels[probe])
            & (np.minimum(shared_weights, shared_weights[probe]) >= min_overlaps)
        )
        if not (
            len(targets)
            and len(targets := prior_comparisons.first_here(probe, targets))
        ):
            continue
        probe_slice = slice(offsets[probe], offsets[probe + 1])
        value_indices = concat_ranges(offsets[targets], lengths[targets])
        probe_weights[shingle_ids[probe_slice]] = weights[probe_slice]
        overlaps = segment_sums(
            np.minimum(
                probe_weights[shingle_ids[value_indices]], weights[value_indices]
            ),
            lengths_to_offsets(lengths[targets]),
        )
        probe_weights[shingle_ids[probe_slice]] = 0
        matches = targets[overlaps >= min_overlaps[targets]]
        merged_labels, first_indices = np.unique(labels[matches], return_index=True)
        labels[np.isin(labels, merged_labels)] = labels[probe]
        links.append(
            np.column_stack(
                [
                    nodes[matches[first_indices]],
                    np.full(len(first_indices), nodes[probe]),
                ]
            )
        )
    return pa.table(list(np.concatenate(links).T), ["node", "other"])
