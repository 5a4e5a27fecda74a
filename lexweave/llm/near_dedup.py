"""Near-duplicate detection based on the Jaccard similarity of word shingles.

Identical shingle sets are deduplicated first. Sets that match on a band of SetSketch registers
share an LSH bucket, and each is compared with its bucket's hub (its most central member), which
resolves most groups in linear time. In buckets that still span several groups, sets with too many
unique shingles to match any other are pruned, and the rest are compared in blocks. Candidate pairs
are filtered by the joint likelihood of their sketches, then verified against the full sets.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lexweave.lineage import (
    SizedFrame,
    checkpoint_frame,
    checkpoint_with_metrics,
    checkpoint_with_size,
)
from lexweave.llm import setsketch
from lexweave.llm.arrays import (
    to_binary_array,
    to_byte_buffers,
    list_sums,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    slices_by_size,
    sorted_unique_per_list,
)
from lexweave.llm.documents import (
    CHUNK_BYTES,
    join_by_row_key,
    map_texts,
    row_key,
    unique_column_name,
    sanitized_text,
)
from lexweave.llm.meetings import (
    BLOCK_PAIR_COLUMNS,
    assign_block_pairs,
    balanced_block_rows,
    block_pair_masks,
)
from lexweave.llm.words import hash_whitespace_words
from lexweave.operators.graph.components import connected_components, local_roots
from lexweave.operators.joins import lookup_join
from lexweave.operators.skew import SALT, count_hot_keys

SKETCH = "struct<n_shingles: long, digest: binary, registers: binary>"
LINKS = "a long, b long"
BLOCK_ROWS = 512
BLOCK_SHINGLES = 500_000
PAIRS_AT_ONCE = 2**15


@dataclass(frozen=True)
class NearDedupConfig:
    """Settings for near-duplicate detection.

    Two texts match if their sets of ``words``-word shingles have a Jaccard similarity of at least
    ``similarity``. ``miss`` bounds the false negative probability for a pair exactly at that
    threshold, separately for banding and for the likelihood test. More similar pairs are far less
    likely to be missed, and there are no false positives.
    """

    words: int = 5
    similarity: float = 0.8
    miss: float = 1e-6

    @property
    def band_width(self) -> int:
        return setsketch.band_width(self.similarity, self.miss)

    @property
    def n_bands(self) -> int:
        return setsketch.N_REGISTERS // self.band_width

    def shingle_sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's sorted, distinct 64-bit shingle hashes as values and offsets.

        A text that has words, but too few for a full shingle, yields a single shingle.
        """
        words = hash_whitespace_words(texts)
        counts = np.maximum(words.counts - self.words + 1, words.counts > 0)
        shingles = words.grams(range(self.words))[
            concat_ranges(words.offsets[:-1], counts)
        ]
        return sorted_unique_per_list(shingles, lengths_to_offsets(counts))

    def sketches(self, texts: pa.Array) -> pa.Array:
        """Return the size, 128-bit digest and SetSketch registers of each text's shingle set."""
        shingles, offsets = self.shingle_sets(texts)
        digests = np.column_stack(
            [list_sums(shingles, offsets), list_sums(mix64(shingles), offsets)]
        )
        registers = setsketch.sketch(shingles, offsets)
        row_offsets = np.arange(len(offsets))
        fields = [
            to_binary_array(matrix.ravel(), row_offsets * matrix.shape[1])
            for matrix in (digests, registers)
        ]
        names = ["n_shingles", "digest", "registers"]
        return pa.StructArray.from_arrays([pa.array(np.diff(offsets)), *fields], names)


def find_near_duplicates(
    documents: DataFrame, config: NearDedupConfig = NearDedupConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row.

    ``component_id`` is the smallest id in the row's connected component of near-duplicates.
    Words are split on ASCII whitespace, and A-Z are lowercased. A row with no words or a null id
    matches nothing and uses its own id as ``component_id``. Duplicate rows get the same result;
    rows that share only an id are evaluated on their own texts. Other columns are ignored.
    """
    doc_id = F.col("row.doc_id")
    representative_id = F.col("first.doc_id")
    return _find_group_representatives(documents, config).select(
        doc_id,
        "n_shingles",
        representative_id.alias("component_id"),
        doc_id.eqNullSafe(representative_id).alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame, config: NearDedupConfig = NearDedupConfig()
) -> DataFrame:
    """Keep the row with the smallest id per ``find_near_duplicates`` group, with all columns."""
    grouped = _find_group_representatives(documents, config).filter("has_company")
    keep_flags = grouped.groupBy("row").agg(
        F.bool_and(F.col("row") == F.col("first")).alias("value"),
        F.count("*").alias("n_rows"),
    )
    # True marks a row to keep that has exact duplicates; false marks a row to drop.
    affected = checkpoint_with_size(
        keep_flags.filter(~F.col("value") | (F.col("n_rows") > 1)).drop("n_rows")
    )
    flag_col = unique_column_name(documents, "fate")
    flagged = join_by_row_key(documents, affected, flag_col)
    unique_rows = flagged.filter(F.isnull(flag_col)).drop(flag_col)
    if affected.frame.filter("value").isEmpty():
        return unique_rows
    exact_duplicates = flagged.filter(F.col(flag_col)).withColumn(flag_col, row_key())
    return unique_rows.union(exact_duplicates.dropDuplicates([flag_col]).drop(flag_col))


def _find_group_representatives(
    documents: DataFrame, config: NearDedupConfig
) -> DataFrame:
    """Map each ``row`` key to ``first``, the key of its group's representative.

    Also returns ``n_shingles`` and ``has_company``, which is true if the group has several rows.
    """
    sketched = documents.select(
        row_key().alias("row"), map_texts(config.sketches, SKETCH)
    )
    is_eligible = F.isnotnull("row.doc_id") & (F.col("n_shingles") > 0)
    sketched = sketched.toDF("row", "sketch").select("row", "sketch.*")
    row_sketches = checkpoint_frame(
        sketched.withColumn("digest", F.when(is_eligible, F.col("digest")))
    )
    distinct_sets = (
        row_sketches.filter(F.isnotnull("digest"))
        .groupBy("digest")
        .agg(
            F.min(F.struct("row", "n_shingles", "registers")).alias("set"),
            F.count("*").alias("n"),
        )
    )
    sets, metrics = checkpoint_with_metrics(
        distinct_sets.select(
            "digest", "n", "set.*", F.monotonically_increasing_id().alias("node")
        ),
        n_sets=F.count("*"),
    )
    components = connected_components(
        _links(documents, sets, metrics["n_sets"], config)
    )

    group_members = checkpoint_frame(
        lookup_join(
            sets.select("node", "digest", "row", "n"), components, ["node"], "left"
        )
        .filter(F.isnotnull("component") | (F.col("n") > 1))
        .select("digest", "row", F.coalesce("component", "node").alias("component"))
    )
    representatives = group_members.groupBy("component").agg(
        F.min("row").alias("first")
    )
    representative_by_digest = lookup_join(
        group_members, representatives, ["component"]
    ).select("digest", "first")
    return lookup_join(
        row_sketches.drop("registers"), representative_by_digest, ["digest"], "left"
    ).select(
        "row",
        "n_shingles",
        F.isnotnull("first").alias("has_company"),
        F.coalesce("first", "row").alias("first"),
    )


def _links(
    documents: DataFrame, sets: DataFrame, n_sets: int, config: NearDedupConfig
) -> DataFrame:
    """Return enough verified edges between set nodes to connect every near-duplicate group."""
    members = _bucket_members(sets, config)
    candidates = _with_texts(documents, sets, members.select("node").distinct())
    hub_edges = checkpoint_frame(
        _pair_with_hubs(members, candidates).mapInArrow(
            _make_pair_linker(config), LINKS
        )
    )

    block_rows = balanced_block_rows(documents.sparkSession, n_sets, BLOCK_ROWS)
    row_weight = F.greatest(F.lit(1 / block_rows), F.col("n_shingles") / BLOCK_SHINGLES)
    unresolved = checkpoint_frame(
        _unresolved_members(members, connected_components(hub_edges))
    )
    matchable = _prune_unmatchable_members(unresolved, candidates, config)
    assignments = assign_block_pairs(matchable, ["bucket"], row_weight).drop(
        "n_shingles", "passive"
    )

    def select_candidates(block_pair: pa.Table) -> pa.Table:
        return block_pair.take(
            np.union1d(*_cross_component_pairs(block_pair, config))
        ).select(assignment_columns)

    def build_edges(block_pair: pa.Table) -> pa.Table:
        a, b = _verify_pairs(
            block_pair, *_cross_component_pairs(block_pair, config), config
        )
        nodes = block_pair["node"].to_numpy()
        roots = local_roots(len(block_pair), a, b)
        return pa.table({"a": nodes, "b": nodes[roots]}).filter(nodes != nodes[roots])

    # Shuffle each text only to the block pairs where its sketch has a candidate match.
    assignment_columns = assignments.columns
    block_pair_keys = ["bucket", *BLOCK_PAIR_COLUMNS]
    with_sketches = assignments.join(candidates.drop("text"), "node")
    prefiltered = with_sketches.groupBy(block_pair_keys).applyInArrow(
        select_candidates, assignments.schema
    )
    with_texts = prefiltered.join(candidates, "node")
    return hub_edges.union(
        with_texts.groupBy(block_pair_keys).applyInArrow(build_edges, LINKS)
    )


def _bucket_members(sets: DataFrame, config: NearDedupConfig) -> DataFrame:
    """Return one row per set and non-singleton bucket, with the bucket's ``size`` and ``hub``.

    The hub is the most central member: the one whose buckets have the largest total size.
    """
    band_bytes = config.band_width * setsketch.REGISTER.itemsize
    band = F.explode(F.sequence(F.lit(0), F.lit(config.n_bands - 1)))
    bucket = F.xxhash64(
        "band",
        F.substring("registers", F.col("band") * band_bytes + 1, F.lit(band_bytes)),
    )
    banded = sets.withColumn("band", band).withColumn("bucket", bucket)
    banded = banded.select("bucket", "band", "node", "n_shingles")
    shared_buckets = (
        banded.groupBy("bucket")
        .agg(F.count("*").alias("size"))
        .filter(F.col("size") > 1)
    )
    centrality = F.sum("size").over(Window.partitionBy("node"))
    members = checkpoint_frame(
        lookup_join(banded, shared_buckets, ["bucket"]).withColumn(
            "company", centrality
        )
    )
    hubs = members.groupBy("bucket").agg(
        F.max(F.struct("company", "node")).node.alias("hub")
    )
    return lookup_join(members.drop("company"), hubs, ["bucket"])


def _with_texts(documents: DataFrame, sets: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return ``node``, ``n_shingles``, ``registers`` and one ``text`` for each given node."""
    selected_sets = lookup_join(
        sets.select("row", "node", "n_shingles", "registers"), nodes, ["node"]
    )
    texts = documents.select(row_key().alias("row"), sanitized_text().alias("text"))
    node_texts = texts.join(
        checkpoint_with_size(selected_sets.select("row", "node")).hinted(), "row"
    ).drop("row")
    return checkpoint_frame(
        node_texts.dropDuplicates(["node"]).join(selected_sets.drop("row"), "node")
    )


def _pair_with_hubs(members: DataFrame, candidates: DataFrame) -> DataFrame:
    """Pair each candidate (``one``) with each of its hubs (``other``).

    Hubs are salted according to the shingle counts of their spokes, so the comparisons for a very
    large group are spread over many tasks.
    """
    spokes = members.filter(F.col("node") != F.col("hub")).select(
        "node", "hub", "n_shingles"
    )
    spokes = checkpoint_frame(spokes.distinct())
    hot_keys = count_hot_keys(spokes, ["hub"], F.col("n_shingles"), BLOCK_SHINGLES)
    candidate_structs = candidates.select("node", F.struct("*").alias("one"))
    salted = hot_keys.split(
        spokes.join(candidate_structs, "node"), by=F.xxhash64("node")
    )
    return salted.join(
        hot_keys.copy(candidate_structs.toDF("hub", "other")), ["hub", SALT]
    ).select("one", "other")


def _unresolved_members(members: DataFrame, components: SizedFrame) -> DataFrame:
    """Return the non-hub members of buckets that span multiple components.

    ``passive`` marks members of the bucket's largest component. ``fewest`` is the minimum shingle
    count among the bucket's non-hub members.
    """
    spokes = members.filter("size > 2 AND node != hub").drop("size", "hub")
    labeled = lookup_join(spokes, components, ["node"], "left")
    labeled = labeled.withColumn("component", F.coalesce("component", "node"))
    component_stats = labeled.groupBy("bucket", "component").agg(
        F.count("*").alias("n_members"), F.min("n_shingles").alias("fewest")
    )
    bucket_stats = component_stats.groupBy("bucket").agg(
        F.max_by("component", "n_members").alias("largest"),
        F.min("fewest").alias("fewest"),
        F.count("*").alias("n_components"),
    )
    unresolved = lookup_join(
        labeled,
        bucket_stats.filter("n_components > 1").drop("n_components"),
        ["bucket"],
    )
    return unresolved.withColumn(
        "passive", F.col("component") == F.col("largest")
    ).drop("largest")


def _prune_unmatchable_members(
    members: DataFrame, texts: DataFrame, config: NearDedupConfig
) -> DataFrame:
    """Drop members that cannot reach the similarity threshold with any set in their bucket.

    A shingle unique to one member cannot be in any intersection, so the remaining shingles give
    an upper bound on that member's similarity and no true match is lost. Computing the bound takes
    a single shingle frequency count instead of pairwise comparisons.
    """

    def to_shingle_lists(chunk: pa.Array) -> pa.Array:
        shingles, offsets = config.shingle_sets(chunk)
        return pa.ListArray.from_arrays(offsets, shingles.view(np.int64))

    shingles = map_texts(to_shingle_lists, "array<long>")
    unique_counts = (
        lookup_join(texts, members.select("node").distinct(), ["node"], "left_semi")
        .select("node", F.explode(shingles).alias("shingle"))
        .groupBy("shingle")
        .agg(F.min("node").alias("node"), F.count("*").alias("n_sets"))
        .filter(F.col("n_sets") == 1)
        .groupBy("node")
        .agg(F.count("*").alias("n_own"))
    )
    size = F.col("n_shingles")
    max_intersection = size - F.coalesce("n_own", F.lit(0))
    min_union = size + F.greatest(F.col("fewest") - max_intersection, F.lit(0))
    can_match = max_intersection / min_union >= config.similarity - 1e-9
    return checkpoint_frame(
        lookup_join(members, unique_counts, ["node"], "left")
        .filter(can_match)
        .drop("n_own", "fewest")
    )


def _make_pair_linker(config: NearDedupConfig) -> Callable:
    def link_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pair_bytes = sum(
                pc.binary_length(side.field("text")).to_numpy()
                for side in batch.columns
            )
            for chunk in slices_by_size(pair_bytes, CHUNK_BYTES):
                both_sides = pa.concat_arrays([side[chunk] for side in batch.columns])
                sets, (a, b) = pa.Table.from_struct_array(both_sides), np.arange(
                    len(both_sides)
                ).reshape(2, -1)
                a, b = _verify_pairs(
                    sets, *_filter_pairs_by_sketch(sets, a, b, config), config
                )
                nodes = sets["node"].to_numpy()
                yield pa.record_batch({"a": nodes[a], "b": nodes[b]})

    return link_pairs


def _decode_registers(sets: pa.Table) -> np.ndarray:
    data, _ = to_byte_buffers(sets["registers"].combine_chunks())
    return data.view(setsketch.REGISTER).reshape(-1, setsketch.N_REGISTERS)


def _cross_component_pairs(
    block_pair: pa.Table, config: NearDedupConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row pairs in a block pair that span two components and pass the sketch filter.

    Each pair is emitted only for the first band it shares.
    """
    components, (left_mask, right_mask) = (
        block_pair["component"].to_numpy(),
        block_pair_masks(block_pair)[0],
    )
    pair_mask = np.outer(left_mask, right_mask)
    is_candidate = np.triu(pair_mask | pair_mask.T) & (
        components[:, None] != components
    )
    band_width = config.band_width
    band = block_pair["band"][0].as_py()
    earlier_bands = _decode_registers(block_pair)[:, : band * band_width].reshape(
        len(block_pair), band, band_width
    )
    for band_hashes in (
        (earlier_bands * mix64(np.arange(1, band_width + 1, dtype=np.uint64)))
        .sum(axis=2)
        .T
    ):
        is_candidate &= band_hashes[:, None] != band_hashes
    return _filter_pairs_by_sketch(block_pair, *np.nonzero(is_candidate), config)


def _filter_pairs_by_sketch(
    sets: pa.Table, a: np.ndarray, b: np.ndarray, config: NearDedupConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row pairs whose sketches indicate they may reach the similarity threshold."""
    registers = _decode_registers(sets)
    sizes = sets["n_shingles"].to_numpy()
    can_match = np.zeros(len(a), bool)
    for start in range(0, len(a), PAIRS_AT_ONCE):
        chunk = slice(start, start + PAIRS_AT_ONCE)
        left, right = a[chunk], b[chunk]
        likelihood = setsketch.JointLikelihood(
            registers[left], registers[right], sizes[left], sizes[right]
        )
        can_match[chunk] = likelihood.may_reach(config.similarity, config.miss)
    return a[can_match], b[can_match]


def _verify_pairs(
    sets: pa.Table, a: np.ndarray, b: np.ndarray, config: NearDedupConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row pairs whose exact Jaccard similarity meets the threshold.

    The input pairs must be sorted by ``a`` in ascending order.
    """
    shingles, offsets = config.shingle_sets(sets["text"].combine_chunks())
    sizes = np.diff(offsets)
    n_shared = np.zeros(len(a), np.int64)
    for left_row, start, n_pairs in zip(
        *np.unique(a, return_index=True, return_counts=True)
    ):
        left_shingles = shingles[offsets[left_row] : offsets[left_row + 1]]
        right_rows = b[start : start + n_pairs]
        right_shingles = shingles[concat_ranges(offsets[right_rows], sizes[right_rows])]
        is_shared = (
            left_shingles.take(
                np.searchsorted(left_shingles, right_shingles), mode="clip"
            )
            == right_shingles
        )
        n_shared[start : start + n_pairs] = list_sums(
            is_shared, lengths_to_offsets(sizes[right_rows])
        )
    threshold = Fraction(config.similarity).limit_denominator(10**6)
    is_match = (
        n_shared * threshold.denominator
        >= (sizes[a] + sizes[b] - n_shared) * threshold.numerator
    )
    return a[is_match], b[is_match]
