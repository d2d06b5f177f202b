"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output, and the directory containing the labels and benchmark.
Every stage except the last returns the ``documents`` schema and drops any extra columns, regardless of name. Texts
are never truncated, ties are broken by the smallest ``doc_id``, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.llm.corpus import among, read_table
from foldwise.llm.decontamination import drop_contaminated
from foldwise.llm.jobs import QUALITY_THRESHOLD, build_packing_plan, train_quality_model
from foldwise.llm.line_runs import remove_repeated_runs
from foldwise.llm.near_duplicates import OrderMinHash
from foldwise.runtime import stage

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out rows rejected by the quality classifier, including null and blank texts.

    Rows are scored on text only, regardless of id. If the training data lacks either label, all rows are kept.
    """
    model = train_quality_model(spark, sf_dir)
    docs_df = docs.select(DOCUMENT_COLUMNS)
    return (
        docs_df.filter(model.score() >= QUALITY_THRESHOLD) if model.trained else docs_df
    )


def delete_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate lines, keeping the first occurrence of each.

    Modified documents have ``n_chars`` recomputed and are dropped if they become blank. Null texts, empty texts and
    rows with a null id pass through. For duplicate ids, the row with the longest text is kept.
    """
    deduped_df = remove_repeated_runs(docs.select(DOCUMENT_COLUMNS), min_lines=1)
    deduped_df = deduped_df.filter(r"removed_lines = 0 OR btrim(text, ' \t\r\n') != ''")
    return deduped_df.withColumn(
        "n_chars", F.expr("if(removed_lines = 0, n_chars, length(text))")
    ).select(DOCUMENT_COLUMNS)


def _find_original_versions(docs: DataFrame, source_df: DataFrame) -> DataFrame:
    """Return the rows of ``source_df`` that match a document in ``docs`` by id and contain all of its lines."""
    line_hashes = r"transform(split(text, '\n'), line -> xxhash64(line))"
    joined_df = docs.selectExpr("doc_id", f"{line_hashes} AS kept").join(
        source_df.selectExpr("doc_id", f"{line_hashes} AS had"), "doc_id"
    )
    return among(
        source_df,
        F.col("doc_id"),
        joined_df.filter("size(array_except(kept, had)) = 0").select("doc_id"),
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each cluster of exact and near duplicates.

    Line deduplication reduces a near duplicate to the lines that differ, so it no longer resembles its original.
    Documents are therefore compared twice: on their current text and on their text before line deduplication.
    Null and empty texts form one cluster. Rows sharing an id count as one document; rows with a null id pass through.
    """
    docs_df = docs.select(DOCUMENT_COLUMNS)
    return OrderMinHash().deduplicate(
        docs_df,
        _find_original_versions(docs_df, read_table(spark, sf_dir, "documents")),
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows that share a word 10-gram with a benchmark item, or contain a shorter item in full.

    Rows are matched on text only, regardless of id. Null and empty texts pass through.
    """
    return drop_contaminated(
        docs.select(DOCUMENT_COLUMNS), read_table(spark, sf_dir, "benchmark")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every chunk of every row to a sequence, regardless of id. Null or empty text yields only the end token."""
    return build_packing_plan(docs)


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("line_dedup", delete_repeated_lines),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result in the shared directory for the next stage to read."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage_fn in STAGES:
        docs = stage(stage_fn(spark, docs, sf_dir))
    return docs
