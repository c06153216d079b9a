"""Near-duplicate detection based on the Jaccard similarity of word shingles.

1. Compute a sketch of each text and deduplicate identical shingle sets to one representative.
2. Group representatives that share an LSH band and have a high enough estimated similarity into
   *candidate clusters*. Oversized buckets are a weak signal, since boilerplate can determine a
   whole band. Pairs of documents from such buckets are matched only on their rarest shingles
   (prefix filtering), which has no false negatives and separates texts that share only a template.
3. Shuffle each text to its cluster and verify candidate matches against the full shingle sets.

Each task emits only enough edges to span its connected components and skips pairs that are already
connected. A group of n duplicates therefore takes about n comparisons, and no step materializes
all pairs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from tidegust.llm import hyperminhash as hmh
from tidegust.llm.components import EDGE_SCHEMA, connected_components
from tidegust.llm.tasks import (
    Columns,
    to_binary_array,
    lengths_to_offsets,
    from_binary_array,
    map_batches,
    map_groups,
    apply_text_udf,
    text_bytes,
)
from tidegust.operators.joins import (
    join_summaries,
    broadcast_if_small,
    split_by_group_size,
)
from tidegust.runtime import materialize_as_table


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingle size and the minimum Jaccard similarity for two texts to match."""

    shingle_words: int = 5
    threshold: float = 0.8

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "shingles need a word, and the threshold must be over 0 and at most 1"
            )

    @property
    def ratio(self) -> tuple[int, int]:
        """The threshold as an integer ratio, so that pairs exactly at the threshold match."""
        return Fraction(self.threshold).limit_denominator(10**6).as_integer_ratio()


@dataclass(frozen=True)
class BlockLimits:
    """Size limits per comparison group. These affect partitioning, never the result."""

    bucket_members: int = 256
    members: int = 1024
    shingles: int = 1_000_000


def near_duplicate_groups(
    documents: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    blocks: BlockLimits = BlockLimits(),
) -> DataFrame:
    """Assign each document to a connected component of near duplicates.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the component's smallest id) and ``kept``.

    Every match is verified. The sketch's false negative rate is about 1 in 100,000 for pairs at the
    threshold, and much lower for more similar pairs.

    Null texts and texts without words never match. Rows with a null id never match either, and are
    kept with a null component. Rows that share an id each produce an output row, but are treated as
    one document with the matches of all its texts. Texts are never truncated, empty input returns
    no rows, and other columns are ignored.
    """
    texts = documents.select(
        F.col("doc_id").cast("long").alias("node"), text_bytes().alias("text")
    )
    sketches = materialize_as_table(_compute_sketches(texts, config))
    valid = sketches.filter(F.col("node").isNotNull() & (F.col("size") > 0))

    set_stats = valid.groupBy("set_hash").agg(
        F.min("node").alias("root"), F.count("*").alias("n")
    )
    with_roots = join_summaries(
        valid, set_stats.filter("n > 1"), ["set_hash"], "n", "left"
    )
    copies = with_roots.filter("node != root").select("node", "root")
    representatives = with_roots.filter("root IS NULL OR node = root").drop(
        "set_hash", "root", "n"
    )

    candidates = _candidate_edges(representatives, texts, config, blocks)
    members = _members(connected_components(candidates), valid, blocks)
    roots = _verified_components(members, texts, copies, config, blocks)

    component = F.coalesce("root", "node")
    return sketches.join(roots, "node", "left").select(
        F.col("node").alias("doc_id"),
        F.col("size").alias("n_shingles"),
        component.alias("component_id"),
        component.eqNullSafe(F.col("node")).alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    blocks: BlockLimits = BlockLimits(),
) -> DataFrame:
    """Keep the document with the smallest id in each group, and deduplicate rows by id and text."""
    groups = near_duplicate_groups(documents, config, blocks)
    drop_ids = materialize_as_table(
        groups.filter(~F.col("kept")).select("doc_id").distinct()
    )
    rows = documents.select("doc_id", F.struct("*").alias("row"))
    unique_rows, repeated = split_by_group_size(rows, ["doc_id"], 1)
    if repeated is not None:
        first_row = F.min_by("row", F.to_json("row")).alias("row")
        deduped = repeated.groupBy("doc_id", F.sha2(text_bytes("row.text"), 256)).agg(
            first_row
        )
        unique_rows = unique_rows.unionByName(deduped.select("doc_id", "row"))
    return unique_rows.join(broadcast_if_small(drop_ids), "doc_id", "left_anti").select(
        "row.*"
    )


def _compute_sketches(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    def sketch_batch(batch: list[bytes]) -> Columns:
        sets = hmh.Shingles(batch, config.shingle_words).hashed()
        offsets = np.arange(len(sets) + 1) * hmh.BUCKETS
        return {
            "size": [len(hashes) for hashes in sets],
            "set_hash": [xxh3_128_digest(hashes) for hashes in sets],
            "registers": to_binary_array(hmh.sketch(sets).ravel(), offsets),
        }

    sketch = apply_text_udf(
        sketch_batch, "size long, set_hash binary, registers binary", F.col("text")
    )
    return texts.select("node", sketch.alias("sketch")).select("node", "sketch.*")


def _candidate_edges(
    sketches: DataFrame, texts: DataFrame, config: SimilarityConfig, blocks: BlockLimits
) -> DataFrame:
    """Return edges that connect all potential matches sharing an LSH band."""
    band_rows = hmh.rows_per_band(config.threshold)
    min_estimate = hmh.estimate_lower_bound(config.threshold)

    def compute_band_keys(registers: list[bytes]) -> Columns:
        matrix = np.frombuffer(b"".join(registers), hmh.REGISTER).reshape(
            -1, hmh.BUCKETS
        )
        keys = hmh.band_keys(matrix, band_rows)
        offsets = np.arange(len(keys) + 1) * keys.shape[1]
        return {"keys": pa.ListArray.from_arrays(offsets, keys.ravel())}

    def compare_sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            in_oversized, nodes, sizes, registers = batch["members"].flatten().flatten()
            probe_offsets = lengths_to_offsets(
                ~in_oversized.to_numpy(zero_copy_only=False)
            ).tolist()
            nodes, sizes = nodes.to_numpy(), sizes.to_numpy()
            registers = from_binary_array(registers, hmh.REGISTER)[0].reshape(
                -1, hmh.BUCKETS
            )
            labels = nodes.copy()
            for start, end in pairwise(
                lengths_to_offsets(batch["members"].value_lengths()).tolist()
            ):
                group = slice(start, end)
                n_probes = probe_offsets[end] - probe_offsets[start]
                _merge_labels(
                    labels[group],
                    registers[group],
                    sizes[group],
                    n_probes,
                    min_estimate,
                )
            yield {"node": nodes, "root": labels}

    keys = apply_text_udf(compute_band_keys, "keys array<long>", F.col("registers"))[
        "keys"
    ]
    banded = materialize_as_table(
        sketches.select("node", F.explode(keys).alias("bucket"))
    )
    regular, oversized = split_by_group_size(banded, ["bucket"], blocks.bucket_members)
    # Near duplicates collide in many bands, so deduplicate buckets to avoid repeated comparisons.
    bucket_nodes = (
        regular.repartition("bucket")
        .groupBy("bucket")
        .agg(F.sort_array(F.collect_list("node")).alias("nodes"))
        .filter(F.size("nodes") > 1)
        .select("nodes")
        .distinct()
        .select(F.xxhash64("nodes").alias("meeting"), F.explode("nodes").alias("node"))
    )
    flagged = sketches.withColumn("is_crowded", F.lit(False))
    if oversized is not None:
        oversized_nodes = broadcast_if_small(
            materialize_as_table(
                oversized.groupBy("node").agg(F.lit(True).alias("is_crowded"))
            )
        )
        flagged = sketches.join(oversized_nodes, "node", "left").fillna(
            {"is_crowded": False}
        )
    # Members that are not in any oversized bucket sort first and are the only probes.
    member = F.struct("is_crowded", "node", "size", "registers")
    buckets = (
        bucket_nodes.join(flagged, "node")
        .groupBy("meeting")
        .agg(F.sort_array(F.collect_set(member)).alias("members"))
        .filter(~F.col("members")[0]["is_crowded"])
    )
    edges = map_batches(buckets.select("members"), compare_sketches, EDGE_SCHEMA)
    if oversized is None:
        return edges
    return edges.unionByName(
        _rare_shingle_edges(texts.join(oversized_nodes, "node").distinct(), config)
    )


def _rare_shingle_edges(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Connect documents that share one of their rarest shingles (prefix filtering).

    Each set's shingles are ranked by descending document frequency. The overlap of two sets is at
    most the rank of their rarest shared shingle, and a match at threshold t requires an overlap of
    t / (1 + t) times their combined size. A document containing the shingle can therefore be the
    smaller set of a match only if the rank is high enough, and every document needs at least the
    rank required to match the smallest such set.
    """

    def hash_shingles(batch: list[bytes]) -> Columns:
        sets = hmh.Shingles(batch, config.shingle_words).hashed()
        return {"hashes": [hashes.view(np.int64) for hashes in sets]}

    hashes = apply_text_udf(hash_shingles, "hashes array<long>", F.col("text"))[
        "hashes"
    ]
    sets = materialize_as_table(
        texts.select(
            "node", F.xxhash64("text").alias("version"), hashes.alias("hashes")
        )
    )
    shingles = sets.select(
        "node",
        "version",
        F.size("hashes").cast("long").alias("size"),
        F.explode("hashes").alias("shingle"),
    )
    doc_freqs = shingles.groupBy("shingle").agg(F.count("*").alias("n"))
    shared = join_summaries(shingles, doc_freqs.filter("n > 1"), ["shingle"], "n")
    frequency_window = Window.partitionBy("node", "version").orderBy(
        F.desc("n"), "shingle"
    )
    rank, size, (numerator, denominator) = F.col("rank"), F.col("size"), config.ratio

    def can_match(other_size: Column) -> Column:
        return rank * (denominator + numerator) >= (size + other_size) * numerator

    ranked = shared.withColumn(
        "rank", F.row_number().over(frequency_window).cast("long")
    )
    rare = materialize_as_table(ranked.filter(rank * denominator >= size * numerator))
    min_size = F.min(F.when(can_match(size), size)).alias("smallest")
    root = F.min(F.when(can_match(size), F.col("node"))).alias("root")
    stats = (
        rare.groupBy("shingle").agg(min_size, root, F.count("*").alias("rows")).dropna()
    )
    edges = join_summaries(rare, stats, ["shingle"], "rows").filter(
        can_match(F.col("smallest"))
    )
    return edges.select("node", "root").distinct()


def _members(
    neighbours: DataFrame, sketches: DataFrame, blocks: BlockLimits
) -> DataFrame:
    """Return each clustered ``node`` with its ``size``, cluster id (``hood``) and ``n_blocks``."""
    endpoints = neighbours.withColumn("node", F.explode(F.array("node", "root")))
    combined = endpoints.unionByName(
        sketches.select("node", "size"), allowMissingColumns=True
    )
    nodes = combined.groupBy("node").agg(
        F.max("root").alias("hood"), F.max("size").alias("size")
    )
    members = materialize_as_table(nodes.dropna())
    clusters = members.groupBy("hood").agg(_block_count(blocks).alias("n_blocks"))
    return materialize_as_table(join_summaries(members, clusters, ["hood"], "n_blocks"))


def _verified_components(
    members: DataFrame,
    texts: DataFrame,
    copies: DataFrame,
    config: SimilarityConfig,
    blocks: BlockLimits,
) -> DataFrame:
    """Compute connected components from ``copies`` and the verified matches within each cluster.

    Large clusters are hash-partitioned into blocks twice, with different salts (``deal``), which
    connects their dense core. Only members outside the largest component are then replicated to
    every block.
    """

    def join_texts(df: DataFrame) -> DataFrame:
        return texts.join(broadcast_if_small(df), "node").distinct()

    def assign_block(salt: int | Column, count_col: str = "n_blocks") -> Column:
        return F.pmod(F.xxhash64("node", F.lit(salt)), F.col(count_col))

    def explode_range(count_col: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.col(count_col) - 1))

    def verify_blocks(df: DataFrame) -> DataFrame:
        block_rows = df.select("hood", "deal", "block", "label", "is_probe", "text")
        grouped = block_rows.groupBy("hood", "deal", "block")
        return map_groups(
            grouped, lambda block: _verify_candidates(block, config), EDGE_SCHEMA
        )

    salted = (
        join_texts(members)
        .withColumn("n_deals", F.least("n_blocks", F.lit(2)))
        .withColumn("deal", explode_range("n_deals"))
        .withColumn("block", assign_block(F.col("deal")))
        .withColumns({"label": F.col("node"), "is_probe": F.lit(True)})
    )
    roots = connected_components(verify_blocks(salted).unionByName(copies))

    large = members.filter("n_blocks > 1")
    if large.isEmpty():
        return roots
    large = large.join(roots, "node", "left").withColumn(
        "label", F.coalesce("root", "node")
    )
    large = materialize_as_table(large.drop("root"))
    largest_components = (
        large.groupBy("hood", "label")
        .count()
        .groupBy("hood")
        .agg(
            F.max_by("label", F.struct("count", "label")).alias("core"),
            F.sum("count").alias("n"),
        )
    )
    large = join_summaries(large, largest_components, ["hood"], "n")
    non_core = large.filter("label != core")
    salt_counts = non_core.groupBy("hood", "n").agg(
        _block_count(blocks).alias("n_deals")
    )
    unresolved = materialize_as_table(
        join_summaries(large.drop("n"), salt_counts, ["hood"], "n")
    )
    if unresolved.isEmpty():
        return roots
    unresolved = materialize_as_table(join_texts(unresolved))
    targets = unresolved.withColumn("deal", explode_range("n_deals")).withColumn(
        "block", assign_block(0)
    )
    probes = unresolved.filter("label != core").withColumn(
        "block", explode_range("n_blocks")
    )
    block_rows = targets.withColumn("is_probe", F.lit(False)).unionByName(
        probes.withColumns(
            {"deal": assign_block(1, "n_deals"), "is_probe": F.lit(True)}
        )
    )
    return connected_components(verify_blocks(block_rows).unionByName(roots))


def _block_count(blocks: BlockLimits) -> Column:
    return F.ceil(
        F.greatest(F.count("*") / blocks.members, F.sum("size") / blocks.shingles)
    )


def _verify_candidates(block: pa.Table, config: SimilarityConfig) -> Columns:
    """Match the block's probes by exact Jaccard similarity and return edges between labels."""
    is_probe = block["is_probe"].to_numpy()
    block = block.take(np.argsort(~is_probe, kind="stable"))
    shingles = hmh.Shingles(block["text"].to_pylist(), config.shingle_words)
    sets = shingles.numbered()
    sizes = np.array([len(shingle_ids) for shingle_ids in sets])
    in_probe = np.zeros(
        max(shingle_ids.max(initial=0) for shingle_ids in sets) + 1, np.bool_
    )
    numerator, denominator = config.ratio

    def is_match(probe: int, candidates: np.ndarray) -> np.ndarray:
        in_probe[sets[probe]] = True
        hits = in_probe[
            np.concatenate([sets[candidate] for candidate in candidates.tolist()])
        ]
        in_probe[sets[probe]] = False
        overlap = np.add.reduceat(
            hits, lengths_to_offsets(sizes[candidates])[:-1], dtype=np.int64
        )
        return (
            overlap * denominator
            >= (sizes[probe] + sizes[candidates] - overlap) * numerator
        )

    old_labels = block["label"].to_numpy()
    labels = old_labels.copy()
    min_estimate = hmh.estimate_lower_bound(config.threshold)
    _merge_labels(
        labels,
        hmh.sketch(shingles.hashed()),
        sizes,
        is_probe.sum(),
        min_estimate,
        is_match,
    )
    changed = labels != old_labels
    return {"node": old_labels[changed], "root": labels[changed]}


def _merge_labels(
    labels: np.ndarray,
    registers: np.ndarray,
    sizes: np.ndarray,
    n_probes: int,
    min_estimate: float,
    is_match: Callable[[int, np.ndarray], np.ndarray] | None = None,
) -> None:
    """Compare the first ``n_probes`` members with later ones and merge matching labels in place."""
    for probe in np.flatnonzero(sizes[: min(n_probes, len(labels) - 1)]).tolist():
        is_candidate = (labels[probe + 1 :] != labels[probe]) & (sizes[probe + 1 :] > 0)
        candidates = np.flatnonzero(is_candidate) + probe + 1
        if len(candidates):
            estimates = hmh.estimate_jaccard(
                registers[probe], sizes[probe], registers[candidates], sizes[candidates]
            )
            candidates = candidates[estimates >= min_estimate]
        if len(candidates) and is_match:
            candidates = candidates[is_match(probe, candidates)]
        if len(candidates):
            matched_labels = np.append(labels[candidates], labels[probe])
            labels[(labels[:, None] == matched_labels).any(axis=1)] = (
                matched_labels.min()
            )
