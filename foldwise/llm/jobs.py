"""Built-in jobs over the corpus tables. Each takes a Spark session and a data directory."""

from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.llm import warc
from foldwise.llm.burst_trie import PrefixTrie
from foldwise.llm.corpus import read_table
from foldwise.llm.decontamination import find_overlaps
from foldwise.llm.jaccard_join import JaccardJoin
from foldwise.llm.line_runs import remove_repeated_runs
from foldwise.llm.near_duplicates import OrderMinHash
from foldwise.llm.packing import assemble_sequences, pack_pieces
from foldwise.llm.passages import PassageFinder, remove_passages
from foldwise.llm.quality import QualityModel
from foldwise.llm.sharding import SHARD_COLUMNS, assign_shards, write_shards
from foldwise.llm.tokens import tokenize_and_split, default_tokenizer_path
from foldwise.llm.toxicity import ToxicityModel
from foldwise.llm.vantage_trees import VantageIndex
from foldwise.llm.whitening import Whitening
from foldwise.runtime import stage
from foldwise.sources.outputs import Output

SEQUENCE_TOKENS = 1024
SHARD_BYTES = 32 << 20
# Per classifier: the predicate that selects the holdout set, and the minimum score for predicting label 1.
QUALITY_HELD_OUT = "crc32(string(doc_id)) % 4 <=> 2"
QUALITY_THRESHOLD = 0.7
TOXICITY_HELD_OUT = "crc32(string(doc_id)) % 5 <=> 0"
TOXICITY_THRESHOLD = 0.5


def statement(job: str) -> str:
    """Return the DuckDB reference query for a job, used to independently verify its output on small tables."""
    return (resources.files("foldwise.llm") / "sql" / f"{job}.sql").read_text()


def _load_labelled_data(
    spark: SparkSession, data_dir: str, label_col: str, held_out_expr: str
) -> tuple[DataFrame, DataFrame]:
    labels = (
        read_table(spark, data_dir, "labels")
        .filter(f"NOT {held_out_expr}")
        .selectExpr("doc_id", f"{label_col} AS label")
    )
    return read_table(spark, data_dir, "documents"), labels


def _predict_labels(
    documents: DataFrame, score: Column, held_out_expr: str, threshold: float
) -> DataFrame:
    scored = documents.select(
        "doc_id", F.expr(held_out_expr).alias("held_out"), score.alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def train_quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """Train the quality classifier on the labelled documents, excluding the holdout set."""
    return QualityModel.fit(
        *_load_labelled_data(spark, data_dir, "quality", QUALITY_HELD_OUT)
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality from 0 to 1, with a quarter of the labels held out."""
    score = train_quality_model(spark, data_dir).score()
    return _predict_labels(
        read_table(spark, data_dir, "documents"),
        score,
        QUALITY_HELD_OUT,
        QUALITY_THRESHOLD,
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's toxicity from 0 to 1, with a fifth of the labels held out."""
    score = ToxicityModel.fit(
        *_load_labelled_data(spark, data_dir, "toxic", TOXICITY_HELD_OUT)
    ).score()
    return _predict_labels(
        read_table(spark, data_dir, "documents"),
        score,
        TOXICITY_HELD_OUT,
        TOXICITY_THRESHOLD,
    )


def repeated_passages(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Find passages of 50 or more words that duplicate text in an earlier document.

    Finds all exact duplicates and nearly all edited ones. If ``output`` is set, also writes the ``documents`` with
    those passages removed.
    """
    documents = read_table(spark, data_dir, "documents")
    passages = PassageFinder().find(documents)
    if output:
        Output(spark, output).save_all(documents=remove_passages(documents, passages))
    return passages


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact and near duplicates into classes, and flag the document to keep in each."""
    classes = OrderMinHash().classes(read_table(spark, data_dir, "documents"))
    return classes.withColumn("keep", F.expr("doc_id = class_id"))


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate single lines and runs of lines across the corpus, keeping the first occurrence."""
    return remove_repeated_runs(
        read_table(spark, data_dir, "documents").select("doc_id", "text"), min_lines=1
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams, and summarise the matching benchmark items."""
    overlaps = find_overlaps(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return overlaps.selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(hit_words)) AS n_hit",
        "bigint(size(items)) AS n_items",
        "sha2(array_join(sort_array(cast(items AS array<string>)), ','), 256) AS items_sha256",
        "size(hit_words) > 0 AS contaminated",
    )


def build_packing_plan(
    documents: DataFrame, tokenizer_path: str | None = None
) -> DataFrame:
    """Return the placement of each document piece, with its token ids replaced by a checksum."""
    pieces = tokenize_and_split(
        documents, tokenizer_path or default_tokenizer_path(), SEQUENCE_TOKENS
    )
    return pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def packed_sequences(
    spark: SparkSession,
    data_dir: str,
    tokenizer_path: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Bin-pack all documents into sequences of 1,024 tokens, and return the placement of each piece.

    If ``output`` is set, also writes the token ids of the ``sequences``. Otherwise no token ids are shuffled.
    """
    documents = read_table(spark, data_dir, "documents")
    if not output:
        return build_packing_plan(documents, tokenizer_path)
    pieces = tokenize_and_split(
        documents, tokenizer_path or default_tokenizer_path(), SEQUENCE_TOKENS
    )
    packed = stage(
        pack_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")), SEQUENCE_TOKENS)
    )
    Output(spark, output).save_all(sequences=assemble_sequences(packed))
    return packed.drop("ids")


def archived_pages(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the pages as WARC archives, with revisit records for duplicate payloads, then read back a summary."""
    with Output(spark, output).publish() as version:
        chunks = warc.to_chunks(
            warc.build_page_records(read_table(spark, data_dir, "pages"))
        )
        manifest = warc.write_archives(chunks, version.path("archives"))
    return warc.summarise_records(warc.read_chunks(manifest))


def sharded_documents(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    limit: int = SHARD_BYTES,
) -> DataFrame:
    """Write the documents as shards of bounded size, and return each document's shard assignment."""
    with Output(spark, output).publish() as version:
        written = write_shards(
            assign_shards(read_table(spark, data_dir, "documents"), limit),
            version.path("shards"),
        )
    return written.selectExpr(
        "doc_id", *SHARD_COLUMNS, "substring(bin(shard_id), 2) AS hash_prefix"
    )


def nearest_embeddings(
    spark: SparkSession, data_dir: str, relax: float = 2.0
) -> DataFrame:
    """Find the approximate top 20 neighbours by inner product for each embedding whose id is divisible by 20."""
    vectors = read_table(spark, data_dir, "embeddings")
    return VantageIndex.build(vectors).search(
        vectors.filter("vec_id % 20 = 0"), 20, relax
    )


def whitened_embeddings(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    components: int | None = None,
) -> DataFrame:
    """Whiten the embeddings to zero mean and identity covariance, and save the ``model`` for use on new ones."""
    vectors = read_table(spark, data_dir, "embeddings")
    model = Whitening.fit(vectors)
    Output(spark, output).save_all(model=model.to_frame(spark))
    return vectors.select(
        "vec_id", model.transform(components=components).alias("embedding")
    )


def jaccard_components(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return each document's connected component at a Jaccard threshold of 0.85 on four-word shingles.

    If ``output`` is set, also writes the ``links`` that connect each component.
    """
    result = JaccardJoin(shingle=4, similarity=0.85).run(
        read_table(spark, data_dir, "documents")
    )
    if output:
        Output(spark, output).save_all(links=result.links)
    return result.documents.select("doc_id", "n_shingles", "component_id")


def conversation_trie(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a trie of the conversations that stores each shared prefix once, with the bytes saved per subtree."""
    turns = read_table(spark, data_dir, "conversations")
    return PrefixTrie.build(turns).with_texts(turns)
