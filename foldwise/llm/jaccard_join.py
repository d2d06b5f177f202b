"""An exact Jaccard similarity join on sets of word shingles, using R-trees of count vectors.

Links (similar pairs) are found by searching a ``CountTree`` and verifying the candidates that pass its bound. A single
tree for the corpus would be probed by every document, so documents are first partitioned into *neighbourhoods* such
that every link falls within one:

1. Identical sets are deduplicated.
2. Sets with too many unique shingles to reach the threshold are filtered out.
3. Prefix filtering: with shingles sorted by ascending frequency, linked sets share a prefix shingle (Xiao, Wang, Lin
   and Yu, 2008). Sets connected this way form a neighbourhood. Common passages sort last and do not connect sets.
4. Chance matches can chain any number of dissimilar sets. Such a neighbourhood is split into smaller, overlapping ones:
   each prefix shingle picks one of its sets as an *anchor*, and sets are grouped by the anchors of their shingles.

A large neighbourhood is searched in tiles of bounded size. Its *core*, the sets linked to its most central set, is
found first and never compared with itself, which avoids quadratic cost on large groups of near duplicates.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldwise.functions.arrays import to_table, to_vector, rebatch_by_key
from foldwise.functions.expressions import schema_fragment
from foldwise.llm.components import components
from foldwise.llm.corpus import (
    among,
    deduplicate_documents,
    find_exact_duplicates,
    map_texts,
)
from foldwise.llm.count_tree import FAN_OUT, CountTree, count_vectors
from foldwise.llm.words import (
    Words,
    sizes_to_bounds,
    to_list_array,
    mix64,
    group_indices,
    pack_binary,
    range_hashes,
)
from foldwise.operators.joins import skew_join, salted_join
from foldwise.runtime import get_parallelism, stage

# Words are split on ASCII whitespace, which maps to 0. Any other byte maps to its lowercase value plus one.
WORD_BYTE_TABLE = np.array(
    [
        0 if bytes([byte]).isspace() else bytes([byte]).lower()[0] + 1
        for byte in range(256)
    ],
    "u2",
)
LINK_COLUMNS = ("doc_id", "other_doc_id", "n_shared", "n_union")
SET_SUMMARY_SCHEMA = "doc_id bigint, size bigint, digest binary, part array<bigint>"
SHINGLE_SET_SCHEMA = "doc_id bigint, size bigint, shingles array<bigint>"
# Fixed overhead per set, in shingles, used when sizing blocks.
SET_OVERHEAD = 64
# Fraction of a block above which a neighbourhood of many sets counts as large. Also the minimum size of a core block.
SMALL_BLOCK_FRACTION = 1 / 32
# Split a neighbourhood by anchor only if that cuts tile cost by this factor, since its core may already skip many tiles.
MIN_SPLIT_SAVING = 2


class JaccardJoinResult(NamedTuple):
    """The result of a Jaccard join.

    ``documents`` has every ``doc_id`` with its ``n_shingles``, the smallest id with an identical set as ``original``,
    and the smallest id in its connected component as ``component_id``. ``links`` has the ``LINK_COLUMNS`` for enough
    pairs of originals to connect every component.
    """

    documents: DataFrame
    links: DataFrame


def _split_neighbourhoods(members: DataFrame, anchors: DataFrame) -> DataFrame:
    """Split neighbourhoods by anchor where that greatly reduces the replication of sets across tiles.

    Linked sets share an anchor, so no link is lost. Anchors are members, so neighbourhood ids stay unique.
    """
    aggregates = F.expr("sum(weight) * ceil(sum(weight)) AS copies"), F.count(
        "*"
    ).alias("members")
    unsplit_costs = stage(
        members.groupBy("neighbourhood").agg(*aggregates).filter("copies > 1")
    )
    if unsplit_costs.isEmpty():
        return members
    anchored = members.join(anchors, "doc_id")
    anchor_costs = anchored.groupBy("neighbourhood", "anchor").agg(*aggregates)
    split_costs = anchor_costs.groupBy("neighbourhood").agg(
        F.sum("copies").alias("copies_apart")
    )
    to_split = stage(
        unsplit_costs.join(split_costs, "neighbourhood").filter(
            f"copies_apart * {MIN_SPLIT_SAVING} < copies"
        )
    )
    if to_split.isEmpty():
        return members
    joined = salted_join(
        anchored, to_split, ["neighbourhood"], "members", "doc_id", "left"
    )
    reassigned = joined.withColumn(
        "neighbourhood", F.expr("if(copies IS NULL, neighbourhood, anchor)")
    )
    return stage(reassigned.select(members.columns).distinct())


@dataclass(frozen=True)
class JaccardJoin:
    """Links documents whose sets of ``shingle``-word shingles reach a Jaccard ``similarity``, with no false negatives.

    Words are split on ASCII whitespace, A to Z are lowercased, and shingles are compared by 64-bit hash. A count vector
    has about one group per ``group_shingles`` shingles, and each side of a tile holds about ``block_shingles``.

    A text with fewer words than a shingle yields one shingle. Null texts and texts without words have an empty set and
    never link. Texts are never truncated, and the threshold is inclusive. Rows are deduplicated by id, keeping the
    longest text, and rows with a null id are skipped. Empty input gives empty results. Other columns are ignored.
    """

    shingle: int = 5
    similarity: float = 0.8
    group_shingles: int = 2
    block_shingles: int = 1 << 17

    def __post_init__(self):
        if self.shingle < 1 or not 0 < self.similarity <= 1:
            raise ValueError(
                "A shingle needs a word, and the similarity must be above 0 and at most 1."
            )

    @property
    def _threshold(self) -> Fraction:
        return Fraction(self.similarity).limit_denominator(10**6)

    def run(self, documents: DataFrame) -> JaccardJoinResult:
        """Self-join a table of ``doc_id`` and ``text`` on Jaccard similarity."""
        texts = deduplicate_documents(documents.select("doc_id", "text"))
        summaries = stage(map_texts(texts, self._outline, SET_SUMMARY_SCHEMA))
        non_empty = summaries.filter("size > 0")
        duplicates = stage(
            find_exact_duplicates(non_empty.select("doc_id", "digest")).select(
                "doc_id", "original"
            )
        )
        originals = among(
            non_empty, F.col("doc_id"), duplicates.select("doc_id"), "left_anti"
        )
        candidates = among(texts, F.col("doc_id"), self._not_isolated(originals))
        sets = stage(map_texts(candidates, self._whole_sets, SHINGLE_SET_SCHEMA))
        links = self._link(self._neighbourhoods(sets), sets)
        roots = components(
            links.selectExpr("explode(array(doc_id, other_doc_id))", "root")
        )
        with_originals = summaries.join(duplicates, "doc_id", "left").selectExpr(
            "doc_id", "size AS n_shingles", "coalesce(original, doc_id) AS original"
        )
        with_components = skew_join(
            with_originals, roots.toDF("original", "root"), ["original"], "left"
        )
        with_components = with_components.selectExpr(
            *with_originals.columns, "coalesce(root, original) AS component_id"
        )
        return JaccardJoinResult(
            with_components, links.select(*LINK_COLUMNS).distinct()
        )

    def shingle_sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's distinct shingle hashes as one flat array, along with the per-text offsets."""
        words = Words.of(texts, WORD_BYTE_TABLE)
        bounds = sizes_to_bounds(
            np.maximum(words.counts - self.shingle + 1, words.counts > 0)
        )
        text_idx = group_indices(bounds)
        starts = np.arange(bounds[-1]) + (words.bounds - bounds)[text_idx]
        shingles = range_hashes(
            words.hashes,
            starts,
            np.minimum(starts + self.shingle, words.bounds[text_idx + 1]),
        )
        for start, stop in pairwise(bounds.tolist()):
            shingles[start:stop].sort()
        is_first = np.ones(len(shingles), bool)
        is_first[1:] = (shingles[1:] != shingles[:-1]) | (text_idx[1:] != text_idx[:-1])
        return shingles[is_first], sizes_to_bounds(is_first)[bounds]

    def _outline(self, batch: pa.RecordBatch) -> tuple:
        """Summarise each set by its size, 128-bit digest and a hash-range sample of its shingles (``part``).

        The sampled range is wider than the fraction of shingles that a link may leave unmatched.
        """
        shingles, bounds = self.shingle_sets(batch["text"])
        prefix_sums = np.zeros((2, len(shingles) + 1), np.uint64)
        np.cumsum([shingles, mix64(shingles)], axis=1, out=prefix_sums[:, 1:])
        digests = pack_binary(
            np.diff(prefix_sums[:, bounds]).T.ravel(), 2 * np.arange(len(bounds))
        )
        in_sample = shingles >> 32 < int(min(1.5 * (1 - self.similarity), 1) * 2**32)
        sample = to_list_array(
            shingles[in_sample].view(np.int64), sizes_to_bounds(in_sample)[bounds]
        )
        return batch["doc_id"], np.diff(bounds), digests, sample

    def _whole_sets(self, batch: pa.RecordBatch) -> tuple:
        shingles, bounds = self.shingle_sets(batch["text"])
        return (
            batch["doc_id"],
            np.diff(bounds),
            to_list_array(shingles.view(np.int64), bounds),
        )

    def _reaches(self, overlap: str, union: str) -> str:
        return f"{self._threshold.denominator} * ({overlap}) >= {self._threshold.numerator} * ({union})"

    def _not_isolated(self, originals: DataFrame) -> DataFrame:
        """Return the ids whose sample (``part``) has few enough unique shingles for a link to be possible."""
        postings = originals.selectExpr("doc_id", "explode(part) AS shingle")
        doc_freqs = postings.groupBy("shingle").agg(
            F.min("doc_id").alias("doc_id"), F.count("*").alias("holders")
        )
        unique_counts = (
            doc_freqs.filter("holders = 1")
            .groupBy("doc_id")
            .agg(F.count("*").alias("unshared"))
        )
        with_counts = originals.select("doc_id", "size").join(
            unique_counts, "doc_id", "left"
        )
        return with_counts.filter(
            self._reaches("size - coalesce(unshared, 0)", "size")
        ).select("doc_id")

    def _neighbourhoods(self, sets: DataFrame) -> DataFrame:
        """Return the ``doc_id``, ``popularity`` and ``weight`` (in blocks) of the candidates in each ``neighbourhood``.

        The overlap of two sets is at most ``rest``, the number of shingles from their first shared one onwards.
        """
        postings = sets.selectExpr("doc_id", "size", "explode(shingles) AS shingle")
        doc_freqs = stage(
            postings.groupBy("shingle")
            .agg(F.count("*").alias("holders"))
            .filter("holders > 1")
        )
        sorted_sets = (
            salted_join(postings, doc_freqs, ["shingle"], "holders", "doc_id")
            .groupBy("doc_id", "size")
            .agg(
                F.expr(
                    "sort_array(collect_list(struct(holders, shingle)), false).shingle AS common_first"
                ),
                F.expr("sum(holders) / size AS popularity"),
            )
        )
        exploded = sorted_sets.selectExpr(
            "doc_id",
            "size",
            "popularity",
            "posexplode(common_first) AS (after, shingle)",
        )
        prefixes = exploded.selectExpr(
            "doc_id", "size", "popularity", "shingle", "after + 1L AS rest"
        )
        prefixes = stage(prefixes.filter(self._reaches("rest", "size")))
        numerator, denominator = self._threshold.as_integer_ratio()
        buckets = stage(
            prefixes.groupBy("shingle")
            .agg(
                F.count("*").alias("members"),
                F.min("size").alias("smallest"),
                F.expr(
                    f"min(struct({numerator} * size - {numerator + denominator} * rest, doc_id)).doc_id AS anchor"
                ),
            )
            .filter("members > 1")
        )
        edges = salted_join(prefixes, buckets, ["shingle"], "members", "doc_id")
        edges = stage(
            edges.filter(self._reaches("rest", "size + smallest - rest"))
            .select("doc_id", "anchor")
            .distinct()
        )
        members = components(edges).selectExpr(
            "explode(array(node, root)) AS doc_id", "root AS neighbourhood"
        )
        weight_expr = (
            f"least((size + {SET_OVERHEAD}) / {self.block_shingles}, 1) AS weight"
        )
        weighted = prefixes.selectExpr("doc_id", "popularity", weight_expr).distinct()
        return _split_neighbourhoods(
            stage(weighted.join(members.distinct(), "doc_id")), edges
        )

    def _link(self, members: DataFrame, sets: DataFrame) -> DataFrame:
        """Find links in two passes: those to each large neighbourhood's centre, then those involving a non-core set."""
        large_neighbourhoods = stage(
            members.groupBy("neighbourhood")
            .agg(
                F.count("*").alias("members"),
                F.sum("weight").alias("blocks"),
                F.expr("min(struct(-popularity, doc_id)).doc_id AS centre"),
            )
            .filter(f"blocks > if(members > {FAN_OUT}, {SMALL_BLOCK_FRACTION}, 1)")
        )
        with_centres = salted_join(
            members, large_neighbourhoods, ["neighbourhood"], "members", "doc_id"
        )
        core_links = self._search_tiles(
            with_centres.selectExpr(*members.columns, "doc_id != centre AS passive"),
            sets,
        )
        core = core_links.selectExpr(
            "explode(array(doc_id, other_doc_id)) AS doc_id",
            "neighbourhood",
            "true AS passive",
        )
        flagged = stage(
            members.join(core.distinct(), ["doc_id", "neighbourhood"], "left").fillna(
                {"passive": False}
            )
        )
        return core_links.union(self._search_tiles(flagged, sets))

    def _search_tiles(self, members: DataFrame, sets: DataFrame) -> DataFrame:
        """Search every pair of blocks in a neighbourhood, unless both are ``passive``.

        With few active sets, passive blocks shrink to the same total size. This at most doubles the shuffle.
        """
        active_weight = "sum(if(passive, 0, weight))"
        passive_weight = "sum(if(passive, weight, 0))"
        block_counts = stage(
            members.groupBy("neighbourhood")
            .agg(
                F.count("*").alias("members"),
                F.expr(f"ceil({active_weight}) AS active_blocks"),
                F.expr(
                    f"ceil({passive_weight} / least(greatest({active_weight}, {SMALL_BLOCK_FRACTION}), 1)) AS passive_blocks"
                ),
            )
            .filter("active_blocks > 0")
        )
        block_hash = "xxhash64(doc_id, 'block')"
        with_counts = salted_join(
            members, block_counts, ["neighbourhood"], "members", "doc_id"
        )
        replicated = with_counts.join(
            sets.select("doc_id", "shingles"), "doc_id"
        ).selectExpr(
            "*",
            f"if(passive, active_blocks + pmod({block_hash}, passive_blocks), pmod({block_hash}, active_blocks)) AS own",
            "explode(sequence(0, active_blocks + if(passive, 0, passive_blocks) - 1)) AS met",
        )
        keys = ["neighbourhood", "probing", "indexed"]
        tiles = replicated.selectExpr(
            "neighbourhood",
            "least(own, met) AS probing",
            "greatest(own, met) AS indexed",
            "own",
            "doc_id",
            "shingles",
        )
        schema = pa.schema(
            dict.fromkeys((*LINK_COLUMNS, "root", "neighbourhood"), pa.int64())
        )

        def search_partition(batches):
            for table, tile_slices in rebatch_by_key(batches, keys):
                links = (
                    link
                    for tile_slice in tile_slices
                    for link in self._search_tile(table[tile_slice])
                )
                yield from to_table(links, schema).to_batches()

        partitioned = tiles.repartition(
            get_parallelism(tiles.sparkSession), *keys
        ).sortWithinPartitions(*keys, "doc_id")
        return stage(
            partitioned.mapInArrow(
                search_partition, schema_fragment(schema.names, "bigint")
            )
        )

    def _search_tile(self, tile: pa.Table) -> Iterator[tuple]:
        """Yield a spanning forest of the tile's links, each with the smallest id in its component."""
        ids = to_vector(tile, "doc_id")
        block_ids = to_vector(tile, "own")
        shingle_lists = tile["shingles"].combine_chunks()
        probing, indexed = (
            np.flatnonzero(block_ids == tile[side][0].as_py())
            for side in ("probing", "indexed")
        )
        if not (len(probing) and len(indexed)):
            return
        shingles = shingle_lists.flatten().to_numpy()
        sizes = shingle_lists.value_lengths().to_numpy().astype(np.int64)
        bounds = sizes_to_bounds(sizes)
        threshold = self._threshold
        counts = count_vectors(
            shingles, bounds, 1 + len(shingles) // (len(ids) * self.group_shingles)
        )
        tree = CountTree(counts[indexed])
        sets = np.split(np.unique(shingles, return_inverse=True)[1], bounds[1:-1])
        roots = ids.copy()
        in_probe = np.zeros(len(shingles), bool)
        links = []
        for probe in probing:
            candidates = indexed[tree.search(counts[probe], threshold)]
            if not len(candidates := candidates[roots[candidates] != roots[probe]]):
                continue
            in_probe[sets[probe]] = True
            hits = in_probe[
                np.concatenate([sets[candidate] for candidate in candidates])
            ]
            in_probe[sets[probe]] = False
            n_shared = np.add.reduceat(
                hits, sizes_to_bounds(sizes[candidates])[:-1], dtype=np.int64
            )
            n_union = sizes[probe] + sizes[candidates] - n_shared
            for i in np.flatnonzero(
                threshold.denominator * n_shared >= threshold.numerator * n_union
            ):
                new_root, old_root = sorted(roots[[probe, candidates[i]]])
                if new_root != old_root:
                    roots[roots == old_root] = new_root
                    links.append((probe, candidates[i], n_shared[i], n_union[i]))
        for probe, candidate, n_shared, n_union in links:
            yield *sorted(ids[[probe, candidate]]), n_shared, n_union, roots[
                probe
            ], tile["neighbourhood"][0].as_py()
