"""Fuzzy substring deduplication using seeding, collinear chaining and alignment.

Shared seeds anchor a document to earlier ones (``seeds``). Most anchors are just common phrases, so they are first
screened using a one-byte fingerprint of each surrounding word. Remaining anchors that are close together in both
documents define a pair of excerpts, whose matches are then chained and aligned in a task (``chaining``).
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldwise.functions.arrays import to_vector
from foldwise.functions.expressions import over, schema_fragment
from foldwise.llm.chaining import screen_anchors, find_shared_passages
from foldwise.llm.corpus import (
    among,
    deduplicate_documents,
    find_exact_duplicates,
    map_batches,
    map_texts,
    temp_column_name,
)
from foldwise.llm.seeds import WORD, SeedSelector, unpack_word_codes
from foldwise.llm.words import Words, pack_binary, unpack_binary
from foldwise.operators.joins import salted_join
from foldwise.operators.ordering import PRECEDING_ROWS_FRAME
from foldwise.runtime import Relay, get_parallelism, stage

PASSAGE_COLUMNS = (
    "doc_id",
    "source_doc_id",
    "start",
    "stop",
    "source_start",
    "source_stop",
    "edits",
)
SIDE_PREFIXES = ("", "source_")
# Each word has a 32-bit code and a fingerprint from 1 to 255 (``marks``), which is joined in pages of PAGE_WORDS words.
ENCODED_SCHEMA = "doc_id bigint, digest binary, size bigint, words binary, marks binary"
PAGE_WORDS = 1024


def _coded(batch: pa.RecordBatch) -> tuple:
    words = Words.of(batch["text"])
    codes = words.hashes.astype(WORD)
    fingerprints = (1 + words.hashes % 255).astype(np.uint8)
    return (
        batch["doc_id"],
        batch["digest"],
        words.counts,
        pack_binary(codes, words.bounds),
        pack_binary(fingerprints, words.bounds),
    )


@dataclass(frozen=True)
class PassageFinder:
    """Finds passages of at least ``min_words`` words duplicated from a document with a smaller id, allowing for edits.

    Exact duplicates of that length are always fully covered. A fuzzy duplicate starts and ends on matching words and
    has ``1 - edits / longer length >= similarity``. It is aligned if at least one seed is unedited, along with half of
    the ``min_words`` words around it. Seeds are ``kmer`` words long, with one selected from every ``window``. At a
    similarity of 0.8 there are always four consecutive unedited words, so ``window=1`` guarantees a shared seed.

    Null, empty and short texts produce no passages, and repeats within a document are ignored. Texts are never
    truncated. Rows that share an id are deduplicated, keeping the longest text, and rows with a null id are not
    compared. Empty input produces no passages. Other columns are ignored.
    """

    min_words: int = 50
    similarity: float = 0.8
    kmer: int = 4
    window: int = 3
    gap_cost: float = 1.0

    def __post_init__(self):
        if self.kmer + self.window - 1 > self.min_words:
            raise ValueError("A window of k-mers must fit into the shortest passage.")

    def find(self, documents: DataFrame) -> DataFrame:
        """Return one row per passage, with the ``PASSAGE_COLUMNS`` and a ``similarity`` column.

        Starts and stops are zero-based word offsets, and stops are exclusive. Passages contained in another passage of
        the same document are dropped.
        """
        spark = documents.sparkSession
        texts = deduplicate_documents(documents.select("doc_id", "text"))
        hashed = texts.withColumn("digest", F.unhex(F.sha2("text", 256)))
        with Relay(spark) as corpus, Relay(spark) as pairs:
            encoded = corpus.advance(
                map_texts(hashed, _coded, ENCODED_SCHEMA).filter(
                    f"size >= {self.min_words}"
                )
            )
            duplicates = find_exact_duplicates(encoded).selectExpr(
                "doc_id", "original", "0L", "size", "0L", "size", "0L"
            )
            duplicates = stage(duplicates.toDF(*PASSAGE_COLUMNS))
            originals = among(
                encoded, F.col("doc_id"), duplicates.select("doc_id"), "left_anti"
            )
            with SeedSelector(self.min_words, self.kmer, self.window).anchors(
                originals
            ) as anchors:
                runs = pairs.advance(self._runs(anchors))
            candidates = pairs.advance(
                self._candidates(self._screened(runs, originals))
            )
            passages = stage(self._align(_attach_excerpts(candidates, originals)))
        window_spec = f"PARTITION BY doc_id ORDER BY start, stop DESC, edits, source_doc_id, source_start {PRECEDING_ROWS_FRAME}"
        maximal = passages.selectExpr(
            "*", f"max(stop) OVER ({window_spec}) AS covered"
        ).filter("stop > coalesce(covered, 0)")
        return (
            maximal.drop("covered")
            .unionByName(duplicates)
            .selectExpr(
                "*",
                "1 - edits / greatest(stop - start, source_stop - source_start) AS similarity",
            )
        )

    def _runs(self, anchors: DataFrame) -> DataFrame:
        """Merge anchors on the same diagonal and in the same bucket of ``min_words // 2`` words into one run.

        A run starts at its first anchor, and its ``length`` extends to the last.
        """
        bucket = F.expr(f"at div {max(self.min_words // 2, 1)}")
        runs = anchors.groupBy(
            "doc_id", "source_doc_id", F.expr("source_at - at AS shift"), bucket
        )
        agg_exprs = map(
            F.expr,
            (
                "min(at) AS first",
                "max(at + length) AS last",
                "max(length) > 0 AS recurs",
            ),
        )
        return runs.agg(*agg_exprs).selectExpr(
            "doc_id",
            "source_doc_id",
            "first AS at",
            "first + shift AS source_at",
            "last - first AS length",
            "recurs",
        )

    def _screened(self, runs: DataFrame, encoded: DataFrame) -> DataFrame:
        """Keep runs whose surrounding word fingerprints pass ``screen_anchors``, and runs of recurring seeds."""
        radius = self.min_words
        similarity = self.similarity

        @F.arrow_udf("boolean")
        def contexts_match(
            doc_contexts: pa.Array, source_contexts: pa.Array
        ) -> pa.Array:
            contexts = (
                unpack_binary(side)[0].reshape(-1, 2 * radius)
                for side in (doc_contexts, source_contexts)
            )
            return pa.array(screen_anchors(*contexts, similarity))

        def context_sql(side: str) -> str:
            return f"substring(marks, {side}at % {PAGE_WORDS} + 1, {2 * radius})"

        padded = F.concat(F.lit(bytes(radius)), "marks", F.lit(bytes(radius))).alias(
            "marks"
        )
        pages = encoded.select(
            "doc_id",
            padded,
            F.expr(f"explode(sequence(0, (size - 1) div {PAGE_WORDS})) AS page"),
        )
        page_slice_sql = f"substring(marks, page * {PAGE_WORDS} + 1, {PAGE_WORDS + 2 * radius}) AS marks"
        pages = pages.selectExpr("doc_id", "page", page_slice_sql)
        paged = runs.withColumns(
            {
                f"{side}page": F.expr(f"{side}at div {PAGE_WORDS}")
                for side in SIDE_PREFIXES
            }
        )
        with_context = paged.join(pages, ["doc_id", "page"]).selectExpr(
            *runs.columns, "source_page", f"{context_sql('')} AS ours"
        )
        join_keys = ["source_doc_id", "source_page"]
        sources = pages.toDF(*join_keys, "marks")
        key_counts = paged.groupBy(*join_keys).count()
        joined = salted_join(
            with_context, sources, join_keys, "count", "doc_id", crowds=key_counts
        )
        return joined.filter(
            F.col("recurs") | contexts_match("ours", F.expr(context_sql("source_")))
        ).select(*runs.columns)

    def _candidates(self, runs: DataFrame) -> DataFrame:
        """Cluster nearby runs and return each cluster's padded ``start`` and ``stop`` in both documents."""
        margin = 2 * self.min_words
        keys = ["doc_id", "source_doc_id"]
        ranges = runs.withColumns(
            {
                **{
                    f"{side}start": F.expr(f"greatest({side}at - {margin}, 0)")
                    for side in SIDE_PREFIXES
                },
                **{
                    f"{side}stop": F.expr(f"{side}at + length + {margin}")
                    for side in SIDE_PREFIXES
                },
            }
        )
        for side in SIDE_PREFIXES:
            is_new_cluster = f"int({side}start > max({side}stop) {over(keys, [f'{side}start'], PRECEDING_ROWS_FRAME)})"
            cluster_id = f"coalesce(sum(opens) {over(keys, [f'{side}start'])}, 0)"
            ranges = ranges.withColumn("opens", F.expr(is_new_cluster)).withColumn(
                f"{side}cluster", F.expr(cluster_id)
            )
            keys.append(f"{side}cluster")
        return (
            ranges.groupBy(*keys)
            .agg(
                *(
                    F.min(f"{side}start").alias(f"{side}start")
                    for side in SIDE_PREFIXES
                ),
                *(F.max(f"{side}stop").alias(f"{side}stop") for side in SIDE_PREFIXES),
            )
            .drop(*keys[2:])
        )

    def _align(self, excerpts: DataFrame) -> DataFrame:
        """Chain and align each pair of excerpts. Pairs are repartitioned evenly because the work is CPU-bound."""

        def align_batch(batch):
            sides = [
                unpack_word_codes(batch[f"{side}excerpt"]) for side in SIDE_PREFIXES
            ]
            rows = []
            offsets = np.column_stack(
                [
                    to_vector(batch, name.replace("stop", "start"))
                    for name in PASSAGE_COLUMNS[:-1]
                ]
            )
            for i, pair_offsets in enumerate(offsets):
                sequences = (
                    codes[bounds[i] : bounds[i + 1]] for codes, bounds in sides
                )
                for *span, edits in find_shared_passages(
                    *sequences, self.min_words, self.similarity, self.gap_cost
                ):
                    rows.append([*(pair_offsets + [0, 0, *span]), edits])
            yield np.array(rows, np.int64).reshape(-1, len(PASSAGE_COLUMNS)).T

        repartitioned = excerpts.repartition(
            get_parallelism(excerpts.sparkSession), "doc_id", "source_doc_id", "start"
        )
        return map_batches(
            repartitioned, align_batch, schema_fragment(PASSAGE_COLUMNS, "bigint")
        )


def _attach_excerpts(candidates: DataFrame, encoded: DataFrame) -> DataFrame:
    """Add both excerpts to each candidate, salting the join for sources whose excerpts exceed their size in total."""

    def extract_excerpt(joined: DataFrame, side: str) -> DataFrame:
        start, stop = (
            WORD.itemsize * F.col(f"{side}{bound}") for bound in ("start", "stop")
        )
        excerpt = F.substring("words", start + 1, stop - start)
        return joined.withColumn(f"{side}excerpt", excerpt).drop("words", "size")

    excerpts = extract_excerpt(
        candidates.join(encoded.select("doc_id", "words"), "doc_id"), ""
    )
    sources = encoded.selectExpr("doc_id AS source_doc_id", "size", "words")
    excerpt_totals = candidates.groupBy("source_doc_id").agg(
        F.expr("sum(stop - start) AS wanted")
    )
    key_weights = excerpt_totals.join(sources, "source_doc_id").selectExpr(
        "source_doc_id", "wanted div size AS crowd"
    )
    return extract_excerpt(
        salted_join(
            excerpts, sources, ["source_doc_id"], "crowd", "doc_id", crowds=key_weights
        ),
        "source_",
    )


def _remove_spans(text: pa.Array, spans: list[dict]) -> bytes:
    """Remove the bytes from the first to the last word of each span from a single text. Spans must be sorted."""
    words, segments, cursor = Words.of(text), [], 0
    for span in spans:
        segments.append(words.data[cursor : words.starts[span["start"]]])
        cursor = max(cursor, words.ends[span["stop"] - 1])
    return np.concatenate([*segments, words.data[cursor:-1]]).tobytes()


def remove_passages(documents: DataFrame, passages: DataFrame) -> DataFrame:
    """Remove ``passages`` from the ``text`` of the documents they were found in, keeping each first occurrence.

    Rows that share an id are deduplicated. Rows with a null id and all other columns pass through unchanged.
    """

    @F.arrow_udf("binary")
    def remove_spans_udf(texts: pa.Array, spans: pa.Array) -> pa.Array:
        results = (
            doc_spans and _remove_spans(texts[i : i + 1], doc_spans)
            for i, doc_spans in enumerate(spans.to_pylist())
        )
        return pa.array(results, pa.binary())

    spans_col = temp_column_name()
    by_document = passages.groupBy("doc_id").agg(
        F.expr(f"sort_array(collect_list(struct(start, stop))) AS {spans_col}")
    )
    joined = deduplicate_documents(documents).join(by_document, "doc_id", "left")
    cleaned_text = remove_spans_udf(
        F.when(F.col(spans_col).isNotNull(), F.col("text")), spans_col
    ).cast("string")
    cleaned = joined.withColumn("text", F.coalesce(cleaned_text, "text")).drop(
        spans_col
    )
    return documents.filter("doc_id IS NULL").unionByName(cleaned)
