"""Deduplicate repeated runs of lines using a suffix array built by prefix doubling.

Lines are identified by two 64-bit hashes, and repeated lines are assigned ids. No repeat can span a unique line, so
only *stretches* of consecutive repeated lines are indexed, and each suffix extends to the end of its stretch.

Round ``h`` gives each suffix longer than ``2^(h-1)`` lines a *name*, an order-preserving id for its first ``2^h`` lines
(Manber and Myers, 1993). A suffix's list of names is its sort key, and bounds the longest common prefix (LCP) with its
neighbour. Adjacent suffixes with an LCP of at least ``min_lines`` form an interval of duplicates, of which only the
first occurrence is kept.

Only the DataFrame API is used. Identical suffixes are aggregated before sorting, so a run with millions of duplicates
is one row of the array, and no window spans more than one document or one slice of the array.
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldwise.llm.corpus import deduplicate_documents, temp_column_name
from foldwise.operators.joins import skew_join, salted_join
from foldwise.operators.ordering import SLICE, Ordered
from foldwise.runtime import stage

DOCUMENT_WINDOW = "PARTITION BY doc_id ORDER BY at"
HASH_EXPRESSIONS = {
    "first_hash": "xxhash64(it.content)",
    "second_hash": "xxhash64('second', it.content)",
}


def _hash_lines(documents: DataFrame) -> DataFrame:
    """Return each non-blank line's index in the text (``line``), index among non-blank lines (``at``) and hashes."""
    trimmed = r"transform(split(text, '\n'), (content, line) -> struct(line, btrim(content, ' \t\r') AS content))"
    lines = documents.selectExpr(
        "doc_id", f"posexplode(filter({trimmed}, it -> it.content != '')) AS (at, it)"
    )
    return lines.selectExpr(
        "doc_id",
        "at",
        "it.line",
        *(f"{expr} AS {name}" for name, expr in HASH_EXPRESSIONS.items()),
    )


def _build_initial_suffixes(lines: DataFrame, min_lines: int) -> DataFrame:
    """Build the suffixes of stretches of at least ``min_lines``, with their first name and ``remaining`` line count."""
    repeated_hashes = (
        lines.groupBy(*HASH_EXPRESSIONS)
        .count()
        .filter("count > 1")
        .orderBy(*HASH_EXPRESSIONS)
    )
    line_ids = stage(
        repeated_hashes.withColumn("line_id", F.monotonically_increasing_id())
    )
    repeated_lines = salted_join(
        lines, line_ids, list(HASH_EXPRESSIONS), "count", "doc_id"
    )
    stretch_window = "OVER (PARTITION BY doc_id, stretch)"
    return (
        repeated_lines.selectExpr(
            "*", f"at - row_number() OVER ({DOCUMENT_WINDOW}) AS stretch"
        )
        .selectExpr(
            "doc_id",
            "at",
            "line",
            f"count(*) {stretch_window} AS stretch_lines",
            f"max(at) {stretch_window} - at + 1 AS remaining",
            "array(line_id) AS names",
        )
        .filter(f"stretch_lines >= {min_lines}")
    )


def _double_prefixes(suffixes: DataFrame, span: int) -> DataFrame:
    """Run one prefix-doubling round: name prefixes of ``2 * span`` lines by ranking the distinct pairs of halves."""
    halves = suffixes.selectExpr(
        "*",
        "element_at(names, -1) AS front",
        f"if(remaining > {span}, lead(names, {span}) OVER ({DOCUMENT_WINDOW}), NULL) AS back",
    )
    pairs = halves.filter("back IS NOT NULL").select("front", "back").distinct()
    ranked_pairs = pairs.orderBy("front", "back").withColumn(
        "name", F.monotonically_increasing_id()
    )
    joined = skew_join(halves, ranked_pairs, ["front", "back"], "left")
    return joined.withColumn(
        "names", F.expr("array_compact(array_append(names, name))")
    ).select(suffixes.columns)


def _rank_suffixes(stretches: DataFrame) -> DataFrame:
    """Compute every suffix's names by prefix doubling. Later rounds skip stretches that are already fully covered."""
    max_length = stretches.agg(F.max("stretch_lines")).first()[0] or 0
    span = 1
    finished = []
    while span < max_length:
        finished.append(stretches.filter(f"stretch_lines <= {span}"))
        stretches = stage(
            _double_prefixes(stretches.filter(f"stretch_lines > {span}"), span)
        )
        span *= 2
    return reduce(DataFrame.unionByName, finished, stretches).drop("stretch_lines")


def _compute_lcp(neighbours: DataFrame, suffixes: DataFrame) -> DataFrame:
    """Compute each ``rank``'s LCP in lines with the previous suffix (``lcp``) and the next (``next_lcp``), if any.

    Two suffixes with only ``n`` matching names diverge within ``2^n`` lines. Pairs on the same diagonal of two
    documents diverge at the same line, so each pair is compared only up to the start of the next. This keeps the work
    near linear regardless of repeat length (Kärkkäinen, Manzini and Puglisi, 2009).
    """
    n_matching = "size(filter(zip_with(one.names, other.names, (ours, theirs) -> ours = theirs), same -> same))"
    diagonal_window = "PARTITION BY doc_id, other_doc_id, other_at - at ORDER BY at"
    pairs = neighbours.filter("one.names[0] = other.names[0]").selectExpr(
        *(f"one.{name}" for name in ("rank", "doc_id", "at")),
        *(f"other.{name} AS other_{name}" for name in ("rank", "doc_id", "at")),
        f"least(shiftleft(1, {n_matching}), one.remaining, other.remaining) AS bound",
    )
    steps = pairs.selectExpr(
        "*",
        f"sequence(0, least(bound, lead(at) OVER ({diagonal_window}) - at - 1)) AS steps",
    )
    probes = steps.selectExpr("*", "explode(steps) AS step").selectExpr(
        "rank",
        "other_rank",
        "step",
        "doc_id",
        "other_doc_id",
        "at + step AS at",
        "other_at + step AS other_at",
    )
    for side in ("", "other_"):
        line_ids = suffixes.selectExpr(
            f"doc_id AS {side}doc_id", f"at AS {side}at", f"names[0] AS {side}line_id"
        )
        probes = probes.join(line_ids, [f"{side}doc_id", f"{side}at"], "left")
    first_mismatch = f"min(if(line_id = other_line_id, NULL, at)) OVER ({diagonal_window} DESC ROWS UNBOUNDED PRECEDING)"
    lengths = probes.selectExpr("*", f"{first_mismatch} - at AS lines").filter(
        "step = 0"
    )
    unpivoted = lengths.selectExpr(
        "stack(2, rank, lines, 0, other_rank, 0, lines) AS (rank, lcp, next_lcp)"
    )
    return unpivoted.groupBy("rank").agg(
        F.max("lcp").alias("lcp"), F.max("next_lcp").alias("next_lcp")
    )


@dataclass(frozen=True)
class SuffixArray:
    """A suffix array over the stretches of repeated lines in a corpus.

    ``suffixes`` has one row per line of those stretches. ``entries`` has one row per distinct suffix of at least
    ``min_lines``, ordered by ``rank``, with its ``names``, ``remaining`` line count, number of ``copies``, ``first``
    occurrence, ``lcp`` and ``next_lcp``.
    """

    suffixes: DataFrame
    entries: Ordered
    min_lines: int

    @classmethod
    def build(cls, documents: DataFrame, min_lines: int) -> "SuffixArray":
        """Build the suffix array. Document ids must be unique."""
        suffixes = stage(
            _rank_suffixes(
                stage(_build_initial_suffixes(stage(_hash_lines(documents)), min_lines))
            )
        )
        distinct_suffixes = (
            suffixes.filter(f"remaining >= {min_lines}")
            .groupBy("names", "remaining")
            .agg(
                F.count("*").alias("copies"),
                F.min(F.struct("doc_id", "at")).alias("first"),
            )
        )
        position_cols = {
            SLICE: F.spark_partition_id(),
            "rank": F.monotonically_increasing_id(),
        }
        sliced = stage(distinct_suffixes.orderBy("names").withColumns(position_cols))
        n_slices = 1 + (sliced.agg(F.max(SLICE)).first()[0] or 0)
        suffix_expr = "struct(rank, first.doc_id, first.at, remaining, names)"
        ranked = stage(
            Ordered(sliced, [], ["rank"], n_slices)
            .adjacent(suffix_expr)
            .frame.drop("next")
        )
        lcps = _compute_lcp(
            ranked.selectExpr("rank", f"{suffix_expr} AS one", "previous AS other"),
            suffixes,
        )
        entries = (
            ranked.drop("previous")
            .join(lcps, "rank", "left")
            .fillna(0, ["lcp", "next_lcp"])
        )
        return cls(suffixes, Ordered(stage(entries), [], ["rank"], n_slices), min_lines)

    def intervals(self) -> DataFrame:
        """Return each entry's ``names`` with its interval's first occurrence (``source``) and LCP (``shared``).

        ``repeat`` is the length of the entry's longest prefix that occurs at least twice.
        """
        starts_interval = f"lcp < {self.min_lines}"
        entries = self.entries.running(
            {"interval_no": f"bigint({starts_interval})"}
        ).rows()
        intervals = entries.groupBy("interval_no").agg(
            F.min("first").alias("source"),
            F.expr(f"min(if({starts_interval}, remaining, lcp)) AS shared"),
        )
        repeat_expr = "if(copies > 1, remaining, greatest(lcp, next_lcp)) AS repeat"
        return skew_join(entries, intervals, ["interval_no"]).selectExpr(
            "names", "source", "shared", repeat_expr
        )


def find_repeated_runs(documents: DataFrame, min_lines: int = 2) -> DataFrame:
    """Find the maximal line ranges covered by duplicates of earlier runs of at least ``min_lines``.

    Each row has ``doc_id``, the zero-based ``first_line`` and ``last_line``, the number of non-blank ``lines``, the
    ``source_doc_id`` where the start of the range first occurs, and the ``longest_repeat`` starting in the range.
    Occurrences are ordered by ``doc_id`` and then by line, so repeats within a document count. Lines are trimmed of
    spaces, tabs and carriage returns before comparison, and blank lines neither count towards nor interrupt a run.

    Null and empty texts have no lines, and texts are never truncated. Rows are deduplicated by id, keeping the longest
    text, and rows with a null id are skipped. Other columns are ignored.
    """
    return _find_runs_in_suffix_array(
        SuffixArray.build(
            deduplicate_documents(documents.select("doc_id", "text")), min_lines
        )
    )


def _find_runs_in_suffix_array(index: SuffixArray) -> DataFrame:
    """Compute the result of ``find_repeated_runs`` from a prebuilt suffix array."""
    is_duplicate = "doc_id != source.doc_id OR at != source.at"
    covered_end = f"max(if({is_duplicate}, at + shared, 0)) OVER ({DOCUMENT_WINDOW} ROWS UNBOUNDED PRECEDING)"
    lines = skew_join(index.suffixes, index.intervals(), ["names"], "left").withColumn(
        "reach", F.expr(covered_end)
    )
    covered = lines.filter("at < reach").withColumn(
        "run", F.expr(f"at - row_number() OVER ({DOCUMENT_WINDOW})")
    )
    return (
        covered.groupBy("doc_id", "run")
        .agg(
            F.min("line").alias("first_line"),
            F.max("line").alias("last_line"),
            F.count("*").alias("lines"),
            F.min_by("source.doc_id", "at").alias("source_doc_id"),
            F.max("repeat").alias("longest_repeat"),
        )
        .drop("run")
    )


def remove_repeated_runs(documents: DataFrame, min_lines: int = 2) -> DataFrame:
    """Remove the ranges found by ``find_repeated_runs`` from ``text``, adding ``removed_lines`` and ``longest_repeat``.

    A null text stays null, and a fully duplicated text becomes empty. Rows are deduplicated by id, and rows with a null
    id pass through unchanged. Other columns are preserved, except that the two new ones overwrite any with the same
    name. Empty input gives empty output.
    """
    texts = deduplicate_documents(documents)
    ranges_col = temp_column_name()
    lines_col = temp_column_name()
    runs = _find_runs_in_suffix_array(
        SuffixArray.build(texts.select("doc_id", "text"), min_lines)
    )
    ranges_by_doc = runs.groupBy("doc_id").agg(
        F.struct(
            F.sort_array(F.collect_list("first_line")).alias("firsts"),
            F.sort_array(F.collect_list("last_line")).alias("lasts"),
            F.sum("lines").alias("removed"),
            F.max("longest_repeat").alias("longest"),
        ).alias(ranges_col)
    )
    # Never broadcast the ranges: about half of all web documents lose a line, so they grow with the corpus.
    joined = skew_join(texts, ranges_by_doc.hint("shuffle_hash"), ["doc_id"], "left")
    joined = joined.unionByName(
        documents.filter("doc_id IS NULL"), allowMissingColumns=True
    )
    retained_slices = (
        f"zip_with(array_prepend({ranges_col}.lasts, -1), array_append({ranges_col}.firsts, size({lines_col})), "
        f"(after, before) -> slice({lines_col}, after + 2, before - after - 1))"
    )
    return (
        joined.withColumn(
            lines_col, F.expr(rf"if({ranges_col} IS NULL, NULL, split(text, '\n'))")
        )
        .withColumns(
            {
                "text": F.expr(
                    rf"if({ranges_col} IS NULL, text, array_join(flatten({retained_slices}), '\n'))"
                ),
                "removed_lines": F.expr(f"coalesce({ranges_col}.removed, 0)"),
                "longest_repeat": F.expr(f"coalesce({ranges_col}.longest, 0)"),
            }
        )
        .drop(ranges_col, lines_col)
    )
