"""Near-duplicate document detection with Order MinHash (Marçais, DeBlasio, Pandey and Kingsford, 2019).

Each document is represented as a sequence of word shingles, each tagged with its occurrence number. A sketch consists
of the few tagged shingles with the smallest hashes, in text order, so two documents share a sketch only if they agree
in both content and order. Documents that share a sketch are *linked* if a banded alignment of their shingles confirms
the edit similarity, and a *class* is a connected component of these links.

Documents are bucketed by sketch, but a bucket is never expanded into all pairs. Its members are first aligned with a
pivot, the most central member. If several classes remain, a shared-shingle count prunes the members that cannot link
to another class. The rest are compared in tiles of bounded size. None of these steps loses a link between classes.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldwise.functions.arrays import to_table, to_vector
from foldwise.llm.alignment import max_allowed_edits, edit_distance
from foldwise.llm.components import components
from foldwise.llm.corpus import (
    among,
    deduplicate_documents,
    find_exact_duplicates,
    map_batches,
    map_texts,
)
from foldwise.llm.words import (
    HASH_BASE,
    Words,
    sizes_to_bounds,
    group_sums,
    to_list_array,
    mix64,
    occurrence_numbers,
    group_indices,
    range_hashes,
    hash_with_group,
)
from foldwise.operators.joins import skew_join, broadcast_or_salted_join, salted_join
from foldwise.runtime import stage

LINK_SCHEMA = pa.schema({"node": pa.int64(), "root": pa.int64()})
LOW_32_BITS_MASK = np.uint64(0xFFFFFFFF)
# When sizing tiles, a document has a weight of 1, plus 1 for each multiple of this many shingles.
TYPICAL_SHINGLE_COUNT = 1024


def _iter_sequences(column: pa.Array) -> Iterator[np.ndarray]:
    return (cell.values.to_numpy() for cell in column)


def _filter_multi_class_keys(members: DataFrame, key: str) -> DataFrame:
    """Keep rows whose ``key`` occurs in more than one class, adding the key's row count as ``crowd``."""
    key_stats = members.groupBy(key).agg(
        F.expr("min(class_id) < max(class_id) AS mixed"), F.count("*").alias("crowd")
    )
    return salted_join(
        members,
        stage(key_stats.filter("mixed").drop("mixed")),
        [key],
        "crowd",
        "doc_id",
    )


def _lookup_shingles(
    shingles: DataFrame, df: DataFrame, key: str = "doc_id"
) -> DataFrame:
    """Filter ``shingles`` to the documents in ``df``. Shingles are larger than texts, so avoid shuffling the rest."""
    return among(shingles, F.col("doc_id"), df.select(key))


def _select_pivots(members: DataFrame) -> DataFrame:
    """Select each bucket's member with the most widely shared sketches: among edited copies, the least edited one."""
    ranked = members.selectExpr(
        "*", "-sum(crowd) OVER (PARTITION BY doc_id) AS remoteness"
    )
    return ranked.groupBy("bucket", "crowd").agg(
        F.expr("min(struct(remoteness, doc_id, size, class_id)) AS pivot")
    )


def _find_majority_classes(members: DataFrame) -> DataFrame:
    """Return each bucket's top class by weight (``major``), its ``major_weight`` and the others' ``minor_weight``."""
    weights = members.groupBy("bucket", "class_id").agg(
        F.expr(f"sum(1 + size div {TYPICAL_SHINGLE_COUNT}) AS weight")
    )
    return weights.groupBy("bucket").agg(
        F.expr("max(struct(weight, class_id)).class_id AS major"),
        F.expr("max(weight) AS major_weight"),
        F.expr("sum(weight) - max(weight) AS minor_weight"),
    )


@dataclass(frozen=True)
class OrderMinHash:
    """Links documents whose sequences of ``shingle``-word shingles have ``1 - edits / longer length >= similarity``.

    Each document gets ``sketches`` sketches of ``minima`` shingles each. With the defaults, the probability that a pair
    shares no sketch is about 1 in 5,000 at the threshold and 1 in 200 million at a similarity of 0.9. ``block`` is the
    number of documents per side of a tile.

    A text shorter than a shingle is treated as a single shingle. Texts without words match only identical texts, with
    null treated as empty. Texts are never truncated. Rows that share an id are deduplicated, keeping the longest text,
    and rows with a null id are not compared. Empty input produces no classes.
    """

    shingle: int = 5
    similarity: float = 0.8
    minima: int = 3
    sketches: int = 24
    block: int = 256

    def classes(self, documents: DataFrame) -> DataFrame:
        """Return each ``doc_id`` with the smallest id in its class as ``class_id``. Other columns are ignored."""
        return self._classes(deduplicate_documents(documents.select("doc_id", "text")))

    def _classes(self, texts: DataFrame) -> DataFrame:
        """Compute ``classes`` for a DataFrame of ``doc_id`` and ``text`` whose ids are already unique."""
        hashed = texts.withColumn(
            "digest", F.expr("unhex(sha2(coalesce(text, ''), 256))")
        )
        schema = "doc_id bigint, digest binary, size bigint, sketches array<bigint>"
        sketched = stage(map_texts(hashed, self._sketch_batch, schema))
        duplicates = stage(find_exact_duplicates(sketched).select("doc_id", "original"))
        originals = among(
            sketched, F.col("doc_id"), duplicates.select("doc_id"), "left_anti"
        )
        members = originals.selectExpr(
            "doc_id", "size", "doc_id AS class_id", "explode(sketches) AS bucket"
        )
        members = stage(_filter_multi_class_keys(members, "bucket"))
        candidates = among(texts, F.col("doc_id"), members.select("doc_id"))
        shingles = stage(
            map_texts(
                candidates, self._shingle_batch, "doc_id bigint, shingles array<bigint>"
            )
        )
        nodes = sketched.join(duplicates, "doc_id", "left").selectExpr(
            "doc_id", "coalesce(original, doc_id) AS node"
        )
        linked = skew_join(nodes, self._resolve(members, shingles), ["node"], "left")
        return linked.selectExpr("doc_id", "coalesce(root, node) AS class_id")

    def deduplicate(
        self, documents: DataFrame, previous_texts: DataFrame | None = None
    ) -> DataFrame:
        """Keep the document with the smallest id in each class, plus rows with a null id, preserving all columns.

        ``previous_texts`` optionally holds earlier versions of these documents. Documents whose earlier version was a
        duplicate are also removed.
        """
        texts = deduplicate_documents(documents)
        if previous_texts is None:
            classes = self._classes(texts.select("doc_id", "text"))
        else:
            classes = self._classes_of_both(texts, previous_texts)
        duplicate_ids = classes.filter("doc_id != class_id").select("doc_id")
        return among(texts, F.col("doc_id"), duplicate_ids, "left_anti").union(
            documents.filter("doc_id IS NULL")
        )

    def _classes_of_both(
        self, texts: DataFrame, previous_texts: DataFrame
    ) -> DataFrame:
        """Compute ``classes`` for two corpus versions, in a single run if the ids have a spare bit for the version.

        One version's texts are reversed, which preserves similarities within that version and prevents a document from
        matching its own other version.
        """
        if texts.selectExpr(
            "any(shiftright(shiftleft(bigint(doc_id), 1), 1) != doc_id)"
        ).first()[0]:
            return self.classes(texts).union(self.classes(previous_texts))
        current_texts = texts.selectExpr("2L * doc_id AS doc_id", "text")
        classes = self.classes(
            current_texts.union(
                previous_texts.selectExpr("2L * doc_id + 1", "reverse(text)")
            )
        )
        return classes.select(
            *(F.shiftright(name, 1).alias(name) for name in classes.columns)
        )

    def shingles(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated shingle hashes of all texts and the bounds of each text."""
        words = Words.of(texts)
        bounds = sizes_to_bounds(
            np.maximum(words.counts - self.shingle + 1, np.minimum(words.counts, 1))
        )
        text_idx = group_indices(bounds)
        starts = np.arange(bounds[-1]) + (words.bounds - bounds)[text_idx]
        return (
            range_hashes(
                words.hashes,
                starts,
                np.minimum(starts + self.shingle, words.bounds[text_idx + 1]),
            ),
            bounds,
        )

    def sketch(self, shingles: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return one row of sketch hashes for each text that has shingles."""
        occurrence = occurrence_numbers(
            hash_with_group(shingles, group_indices(bounds))
        ).astype(np.uint64)
        tagged = mix64(shingles + occurrence * HASH_BASE)
        positions = np.arange(len(shingles), dtype=np.uint64)
        starts = bounds[:-1][np.diff(bounds) > 0]
        seeds = mix64(np.arange(1, self.sketches + 1, dtype=np.uint64)) | 1
        min_positions = np.empty((len(starts), self.sketches, self.minima), np.int64)
        for sketch_idx, seed in enumerate(seeds):
            # Store each shingle's position in the low 32 bits so the minimum also gives the argmin.
            sort_keys = tagged * seed & ~LOW_32_BITS_MASK | positions
            for rank in range(self.minima):
                min_positions[:, sketch_idx, rank] = (
                    np.minimum.reduceat(sort_keys, starts) & LOW_32_BITS_MASK
                )
                sort_keys[min_positions[:, sketch_idx, rank]] |= ~LOW_32_BITS_MASK
        sketches = seeds
        for shingle_positions in np.sort(min_positions).transpose(2, 0, 1):
            sketches = mix64(sketches + tagged[shingle_positions])
        return sketches

    def aligns(self, left: np.ndarray, right: np.ndarray) -> bool:
        """Return whether two shingle sequences meet the similarity threshold."""
        max_length = max(len(left), len(right))
        limit = max_allowed_edits(max_length, self.similarity)
        sorted_right = np.sort(right)
        num_shared = np.count_nonzero(
            sorted_right.take(sorted_right.searchsorted(left), mode="clip") == left
        )
        return (
            max_length - min(num_shared, len(right)) <= limit
            and edit_distance(left, right, limit) <= limit
        )

    def _shingle_batch(self, batch: pa.RecordBatch) -> tuple:
        shingles, bounds = self.shingles(batch["text"])
        return batch["doc_id"], to_list_array(shingles.view(np.int64), bounds)

    def _sketch_batch(self, batch: pa.RecordBatch) -> tuple:
        shingles, bounds = self.shingles(batch["text"])
        sketches = self.sketch(shingles, bounds).ravel().view(np.int64)
        sizes = np.diff(bounds)
        return (
            batch["doc_id"],
            batch["digest"],
            sizes,
            to_list_array(sketches, sizes_to_bounds((sizes > 0) * self.sketches)),
        )

    def _resolve(self, members: DataFrame, shingles: DataFrame) -> DataFrame:
        """Return the connected components of all links within buckets.

        Retries with new pivots as long as each round at least halves the largest ``minor_weight`` of any bucket.
        """
        roots, max_weight = None, float("inf")
        while True:
            with_pivots = broadcast_or_salted_join(
                members.drop("crowd"),
                stage(_select_pivots(members)),
                ["bucket"],
                "crowd",
                "doc_id",
            )
            non_pivots = with_pivots.filter("doc_id != pivot.doc_id")
            links = self._pivot_links(non_pivots, shingles)
            roots = components(links if roots is None else roots.union(links))
            assigned = non_pivots.join(roots.toDF("doc_id", "root"), "doc_id", "left")
            assigned = assigned.selectExpr(
                "doc_id", "size", "coalesce(root, doc_id) AS class_id", "bucket"
            )
            unresolved = stage(_filter_multi_class_keys(assigned, "bucket"))
            shingles = stage(_lookup_shingles(shingles, unresolved))
            members = stage(self._viable(unresolved, shingles))
            prev_weight = max_weight
            max_weight = (
                _find_majority_classes(members).agg(F.max("minor_weight")).first()[0]
            )
            if not max_weight:
                return roots
            shingles = _lookup_shingles(shingles, members)
            if max_weight <= self.block or 2 * max_weight > prev_weight:
                return components(roots.union(self._tile_links(members, shingles)))

    def _pivot_links(self, non_pivots: DataFrame, shingles: DataFrame) -> DataFrame:
        def verify_pairs(batch):
            linked = batch.filter(
                list(
                    map(
                        self.aligns,
                        _iter_sequences(batch["ours"]),
                        _iter_sequences(batch["theirs"]),
                    )
                )
            )
            yield linked["node"], linked["root"]

        size_filter = (
            f"least(size, pivot.size) >= {self.similarity} * greatest(size, pivot.size)"
        )
        candidates = non_pivots.filter(f"class_id != pivot.class_id AND {size_filter}")
        pairs = stage(
            candidates.selectExpr("doc_id AS node", "pivot.doc_id AS root").distinct()
        )
        nodes, roots = (
            _lookup_shingles(shingles, pairs, key) for key in ("node", "root")
        )
        joined = skew_join(
            pairs.join(nodes.toDF("node", "ours"), "node"),
            roots.toDF("root", "theirs"),
            ["root"],
        )
        return map_batches(joined, verify_pairs, "node bigint, root bigint")

    def _viable(self, members: DataFrame, shingles: DataFrame) -> DataFrame:
        """Keep members that share enough shingles with other classes, a necessary condition for an alignment."""
        doc_shingles = (
            members.select("doc_id", "size", "class_id")
            .distinct()
            .join(shingles, "doc_id")
        )
        doc_shingles = doc_shingles.selectExpr(
            "doc_id", "size", "class_id", "explode(shingles) AS shingle"
        )
        shared_counts = (
            _filter_multi_class_keys(doc_shingles, "shingle")
            .groupBy("doc_id", "size")
            .count()
        )
        return members.join(
            shared_counts.filter(f"count >= {self.similarity} * size"),
            "doc_id",
            "left_semi",
        )

    def _tile_links(self, members: DataFrame, shingles: DataFrame) -> DataFrame:
        """Compare each minority block with every block in its bucket, skipping pairs within the majority class."""
        blocks = (
            _find_majority_classes(members)
            .filter("minor_weight > 0")
            .selectExpr(
                "bucket",
                "major",
                f"ceil(minor_weight / {self.block}) AS minor_blocks",
                f"ceil(major_weight / {self.block}) AS major_blocks",
            )
        )
        id_hash = "xxhash64(doc_id)"
        replicated = (
            skew_join(members, blocks, ["bucket"])
            .join(shingles, "doc_id")
            .selectExpr(
                "*",
                f"if(class_id = major, minor_blocks + pmod({id_hash}, major_blocks), pmod({id_hash}, minor_blocks)) AS own",
                "explode(sequence(0, minor_blocks + if(class_id = major, 0, major_blocks) - 1)) AS met",
            )
        )
        tiles = replicated.selectExpr(
            "bucket",
            "least(own, met) AS a",
            "greatest(own, met) AS b",
            "class_id",
            "shingles",
        )
        by_tile = tiles.groupBy("bucket", "a", "b")
        return by_tile.applyInArrow(
            lambda tile: self._link_tile(tile), "node bigint, root bigint"
        )

    def _link_tile(self, tile: pa.Table) -> pa.Table:
        """Return a minimal set of links (a spanning forest) connecting the matching classes in a tile."""
        sequences = list(_iter_sequences(tile["shingles"]))
        classes = to_vector(tile, "class_id").copy()
        sizes = np.array([len(sequence) for sequence in sequences])
        codes = np.unique(np.concatenate(sequences), return_inverse=True)[1]
        bounds = sizes_to_bounds(sizes)
        links = []
        for i in range(1, len(sequences)):
            has_shingle = np.zeros(len(codes), bool)
            has_shingle[codes[bounds[i] : bounds[i + 1]]] = True
            shared_counts = group_sums(has_shingle[codes[: bounds[i]]], bounds[: i + 1])
            for j in np.flatnonzero(
                shared_counts + 1 > self.similarity * np.maximum(sizes[:i], sizes[i])
            ):
                if classes[i] != classes[j] and self.aligns(sequences[i], sequences[j]):
                    links.append((classes[i], classes[j]))
                    classes[classes == classes[i]] = classes[j]
        return to_table(links, LINK_SCHEMA)
