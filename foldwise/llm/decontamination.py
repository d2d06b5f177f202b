"""Detect benchmark text in training documents by winnowing (Schleimer, Wilkerson and Aiken, 2003).

The k-mer with the smallest hash in each span of words is kept as a fingerprint. Identical spans select the same
k-mer, so joining both sides on their fingerprints finds every shared span. Each hit is then extended word by word
in both directions. This compares the actual words, so a hash collision cannot cause a false positive.
"""

import zlib
from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldwise.functions.arrays import to_vector
from foldwise.llm.corpus import among, map_batches, map_texts
from foldwise.llm.words import (
    Words,
    kmer_hashes,
    to_list_array,
    span_starts,
    window_minima,
)
from foldwise.operators.joins import skew_join
from foldwise.runtime import stage

# ``before`` holds the words before the k-mer, nearest first. ``onward`` holds the k-mer and the words after it.
FINGERPRINTS_TYPE = "array<struct<span: bigint, fingerprint: bigint, word: bigint, before: array<binary>, onward: array<binary>>>"
# Bloom filter bits per fingerprint, and maximum filter size. A saturated filter only gives more false positives.
SCREEN_BITS_EACH = 4096
MAX_SCREEN_BYTES = 32 << 20
# The Bloom filter is assembled from chunks of this size.
BLOOM_CHUNK_BYTES = 256 << 10


def _bloom_filter_slots(
    fingerprints: np.ndarray, num_bytes: int
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return the Bloom filter byte offset and bit mask for each 32-bit half of each fingerprint."""
    halves = (fingerprints & 0xFFFFFFFF, (fingerprints >> 32) & 0xFFFFFFFF)
    return [
        ((half >> 3) % num_bytes, (1 << (half & 7)).astype(np.uint8)) for half in halves
    ]


def _build_bloom_filter(fingerprints: DataFrame, num_fingerprints: int) -> np.ndarray:
    """Build a Bloom filter of benchmark fingerprints, used to drop nearly all non-matches before the shuffle.

    Each chunk is built on an executor, so the driver collects one compressed copy regardless of cluster size.
    """
    num_bytes = min(MAX_SCREEN_BYTES, 1 + num_fingerprints * SCREEN_BITS_EACH // 8)

    def compute_slots(batch):
        return _bloom_filter_slots(to_vector(batch, "fingerprint"), num_bytes)

    def build_chunk(key, table):
        start = key[0].as_py()
        chunk = np.zeros(min(BLOOM_CHUNK_BYTES, num_bytes - start), np.uint8)
        chunk[to_vector(table, "byte") - start] = to_vector(table, "bits")
        return pa.table({"start": [start], "piece": [zlib.compress(chunk)]})

    slots = map_batches(
        fingerprints.select("fingerprint"), compute_slots, "byte bigint, bit smallint"
    )
    byte_masks = slots.groupBy("byte").agg(F.expr("bit_or(bit) AS bits"))
    chunk_groups = byte_masks.withColumn(
        "start", F.expr(f"byte - byte % {BLOOM_CHUNK_BYTES}")
    ).groupBy("start")
    bloom_filter = np.zeros(num_bytes, np.uint8)
    for start, chunk in chunk_groups.applyInArrow(
        build_chunk, "start bigint, piece binary"
    ).collect():
        bloom_filter[start : start + BLOOM_CHUNK_BYTES] = np.frombuffer(
            zlib.decompress(chunk), np.uint8
        )
    return bloom_filter


def _get_context_words(
    words: Words, positions: np.ndarray, offsets: np.ndarray
) -> pa.Array:
    """Return the words at ``offsets`` from each position, with nulls for offsets outside its text."""
    text_ids = words.text_of(positions)[:, None]
    indices = positions[:, None] + offsets
    out_of_bounds = (indices < words.bounds[text_ids]) | (
        indices >= words.bounds[text_ids + 1]
    )
    return to_list_array(
        words.spelled(indices.ravel(), out_of_bounds.ravel()),
        np.arange(len(positions) + 1) * len(offsets),
    )


def _winnow(words: Words, spans: list[int], kmer: int, predicate: Callable) -> pa.Array:
    """Return each text's fingerprints for these span lengths, filtered by ``predicate(span, positions, fingerprints)``."""
    fingerprint_arrays, text_id_arrays = [], []
    for span in spans:
        k = min(kmer, span)
        hashes = kmer_hashes(words.hashes, k).view(np.int64)
        positions = window_minima(hashes, span - k + 1)[span_starts(words.bounds, span)]
        positions = positions[np.diff(positions, prepend=-1) > 0]
        positions = positions[predicate(span, positions, hashes[positions])]
        text_id_arrays.append(words.text_of(positions))
        fields = {
            "span": np.full(len(positions), span),
            "fingerprint": hashes[positions],
            "word": positions - words.bounds[text_id_arrays[-1]],
            "before": _get_context_words(words, positions, -1 - np.arange(span - k)),
            "onward": _get_context_words(words, positions, np.arange(span)),
        }
        fingerprint_arrays.append(
            pa.StructArray.from_arrays(list(fields.values()), list(fields))
        )
    text_ids = np.concatenate(text_id_arrays)
    order = np.argsort(text_ids, kind="stable")
    return to_list_array(
        pa.concat_arrays(fingerprint_arrays).take(order),
        np.searchsorted(text_ids[order], np.arange(len(words.bounds))),
    )


def _fingerprint_benchmark(benchmark: DataFrame, span: int, kmer: int) -> DataFrame:
    """Return one row per item and fingerprint. An item shorter than ``span`` is winnowed as one span of its own length."""

    def fingerprint_batch(batch):
        words = Words.of(batch["text"])
        item_spans = np.minimum(words.counts, span)
        spans = sorted({span, *item_spans.tolist()} - {0})
        return batch["item_id"], _winnow(
            words,
            spans,
            kmer,
            lambda length, positions, _: item_spans[words.text_of(positions)] == length,
        )

    items = benchmark.select("item_id", "text")
    fingerprints = map_texts(
        items,
        fingerprint_batch,
        f"item_id {items.dtypes[0][1]}, prints {FINGERPRINTS_TYPE}",
    )
    return fingerprints.selectExpr("item_id", "inline(prints)").drop("word").distinct()


def _bloom_might_contain(
    screen: np.ndarray, _span, _positions, fingerprints: np.ndarray
) -> np.ndarray:
    return np.logical_and(
        *(
            screen[offset] & mask
            for offset, mask in _bloom_filter_slots(fingerprints, len(screen))
        )
    )


def _common_prefix_sql(column: str) -> str:
    """Build a SQL expression for the common prefix length of a document's and an item's context words."""
    matches_sql = f"zip_with({column}, item_{column}, (ours, theirs) -> coalesce(ours = theirs, false))"
    return f"array_position(array_append({matches_sql}, false), false) - 1"


def find_overlaps(
    documents: DataFrame, benchmark: DataFrame, span: int = 10, kmer: int = 7
) -> DataFrame:
    """Find the benchmark overlaps for each row of ``documents``.

    Returns ``doc_id``, ``n_words``, ``hit_words`` (sorted zero-based word positions) and ``items`` (matched item ids).
    A word is a hit if it lies in an occurrence of ``span`` consecutive words of an item (``item_id``, ``text``), or of
    an entire shorter item. Every such occurrence is found, regardless of text length.

    Null and empty texts have no words and match nothing. Each document row is processed independently, even if its
    id is null or duplicated. Items that share an id are listed once; items with a null id produce hits but are not
    listed. An empty benchmark produces no hits, and an empty ``documents`` table no rows. Other columns are ignored.
    """
    item_fingerprints = stage(_fingerprint_benchmark(benchmark, span, kmer))
    span_counts = dict(item_fingerprints.groupBy("span").count().collect())
    bloom_filter = documents.sparkSession.sparkContext.broadcast(
        _build_bloom_filter(item_fingerprints, sum(span_counts.values()))
    )
    spans = sorted(span_counts) or [span]

    def fingerprint_batch(batch):
        words = Words.of(batch["text"])
        return (
            batch["doc_id"],
            words.counts,
            _winnow(
                words, spans, kmer, partial(_bloom_might_contain, bloom_filter.value)
            ),
        )

    texts = documents.select("doc_id", "text")
    doc_fingerprints = map_texts(
        texts,
        fingerprint_batch,
        f"doc_id {texts.dtypes[0][1]}, n_words bigint, prints {FINGERPRINTS_TYPE}",
    )
    doc_fingerprints = stage(
        doc_fingerprints.withColumn("row", F.monotonically_increasing_id())
    )
    item_fingerprints = item_fingerprints.withColumnsRenamed(
        {"before": "item_before", "onward": "item_onward"}
    )
    hits = skew_join(
        doc_fingerprints.selectExpr("row", "inline(prints)"),
        item_fingerprints,
        ["span", "fingerprint"],
    ).selectExpr(
        "row",
        "item_id",
        "span",
        f"word - ({_common_prefix_sql('before')}) AS start",
        f"word + {_common_prefix_sql('onward')} AS stop",
    )
    overlaps = (
        hits.filter("stop - start >= span")
        .groupBy("row")
        .agg(
            F.expr(
                "sort_array(array_distinct(flatten(collect_set(sequence(start, stop - 1))))) AS hit_words"
            ),
            F.expr("sort_array(collect_set(item_id)) AS items"),
        )
    )
    return doc_fingerprints.join(overlaps, "row", "left").selectExpr(
        "doc_id",
        "n_words",
        "coalesce(hit_words, array()) AS hit_words",
        "coalesce(items, array()) AS items",
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, span: int = 10, kmer: int = 7
) -> DataFrame:
    """Drop rows for which ``find_overlaps`` reports a hit, keeping all columns. Rows are matched on text alone."""
    digest = F.unhex(F.sha2("text", 256))
    overlaps = find_overlaps(
        documents.select(digest.alias("doc_id"), "text"), benchmark, span, kmer
    )
    return among(
        documents,
        digest,
        overlaps.filter("size(hit_words) > 0").select("doc_id"),
        "left_anti",
    )
