"""Queries that run each operator on a directory of corpus tables, given ``(spark, data_dir)``.

The tables are ``documents``, ``embeddings``, ``pages``, ``benchmark`` and ``labels``. Models are
trained on all but one fold of the documents, so their output also shows performance on held-out
data.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat_ws,
    crc32,
    length,
    lit,
    sha2,
    size,
    sort_array,
)

from tillbook.llm.decontamination import find_contamination
from tillbook.llm.embedding_dedup import find_near_duplicate_vectors
from tillbook.llm.html_text import extract_main_text
from tillbook.llm.jaccard_join import jaccard_join
from tillbook.llm.kneser_ney import KneserNeyModel
from tillbook.llm.language_id import LanguageIdentifier
from tillbook.llm.line_templates import drop_recurring_lines
from tillbook.llm.packing import pack_documents
from tillbook.llm.quality import QualityClassifier
from tillbook.llm.token_files import read_token_files, write_token_files
from tillbook.llm.tokenizing import Vocabulary
from tillbook.runtime import scratch_dir

EOS_TOKEN_ID = 2
STORAGE_TOKENIZER = "word_bpe_49k.json"
PACKING_TOKENIZER = "byte_bpe_50k.json"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``data_dir``."""
    return spark.read.parquet(f"{str(data_dir).rstrip('/')}/{name}.parquet")


def in_fold(fold: int, n_folds: int) -> Column:
    """Return whether the CRC32 of ``doc_id`` assigns a row to ``fold``. False for null ids."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose four-word shingles have a Jaccard similarity of at least 0.85."""
    return jaccard_join(
        read_table(spark, data_dir, "documents"), shingle_words=4, threshold=0.85
    )


def documents_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove boilerplate lines whose templates recur across documents."""
    return drop_recurring_lines(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster embeddings by linking pairs with a cosine similarity of at least 0.95."""
    return find_near_duplicate_vectors(
        read_table(spark, data_dir, "embeddings"), threshold=0.95
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on two thirds of the documents."""
    docs = read_table(spark, data_dir, "documents").withColumn(
        "held_out", in_fold(1, 3)
    )
    predictions = LanguageIdentifier.fit(docs.where("NOT held_out")).predict(docs)
    return predictions.select("doc_id", "held_out", "lang_pred", "score", "accepted")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's word 10-gram overlap with the benchmark and the matched items."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    item_ids_csv = concat_ws(",", sort_array(col("item_ids").cast("array<string>")))
    return find_contamination(docs, benchmark, window_words=10).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    pages = extract_main_text(read_table(spark, data_dir, "pages"))
    return pages.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a classifier trained on four fifths of the labels."""
    docs = read_table(spark, data_dir, "documents").withColumn(
        "held_out", in_fold(0, 5)
    )
    labels = read_table(spark, data_dir, "labels").selectExpr(
        "doc_id", "quality AS label"
    )
    classifier = QualityClassifier.fit(docs, labels.where(~in_fold(0, 5)))
    scored = classifier.predict(docs, threshold=0.3)
    return scored.select("doc_id", "held_out", "score", "predicted")


def stored_token_ids(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the documents as token files, then read back each one's offset, length and checksum."""
    folder = output_dir or scratch_dir(spark, "token-files")
    vocabulary = Vocabulary.from_file(STORAGE_TOKENIZER, EOS_TOKEN_ID)
    write_token_files(read_table(spark, data_dir, "documents"), folder, vocabulary)
    stored_tokens = read_token_files(spark, folder)
    return stored_tokens.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def document_likelihoods(
    spark: SparkSession, data_dir: str, order: int = 3
) -> DataFrame:
    """Score each document with an n-gram model trained on six sevenths of the documents."""
    docs = read_table(spark, data_dir, "documents").withColumn(
        "held_out", in_fold(2, 7)
    )
    model = KneserNeyModel.fit(docs.where("NOT held_out"), order)
    return model.score(docs).select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        lit(model.train_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 1024-token sequences and return each piece's position and checksum."""
    vocabulary = Vocabulary.from_file(PACKING_TOKENIZER, EOS_TOKEN_ID)
    pieces = pack_documents(
        read_table(spark, data_dir, "documents"), vocabulary, capacity=1024
    )
    return pieces.withColumn("ids", crc32("ids")).withColumnRenamed("ids", "ids_crc32")
