"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of the corpus tables.
All but the last return only the ``documents`` columns. Every stage processes texts of any length
without truncation, accepts nulls in ``lang``, ``source`` and ``n_chars``, and returns an empty
DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnull, length, lit, struct, xxhash64

from tillbook.llm.decontamination import find_contamination
from tillbook.llm.jaccard_join import jaccard_join
from tillbook.llm.language_id import LanguageIdentifier
from tillbook.llm.line_templates import drop_recurring_lines
from tillbook.llm.packing import pack_documents
from tillbook.llm.queries import EOS_TOKEN_ID, PACKING_TOKENIZER, read_table
from tillbook.llm.tokenizing import Vocabulary
from tillbook.runtime import materialize
from tillbook.scaling.joins import look_up

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def keep_clear_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents with a confident language prediction, using dictionaries fit on ``lang``.

    Drops null texts, texts without letters and near ties between languages. A null ``lang`` is
    filled with the prediction. Duplicate rows are kept or dropped together. If no row has a
    ``lang``, there are no training labels and all rows are dropped.
    """
    predictions = LanguageIdentifier.fit(docs).predict(docs.select(*DOCUMENT_COLUMNS))
    accepted = predictions.where("accepted").withColumn(
        "lang", coalesce("lang", "lang_pred")
    )
    return accepted.select(*DOCUMENT_COLUMNS)


def drop_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove recurring lines from all but their first document, and recompute ``n_chars``.

    Documents that become blank are dropped. Those that were already null or blank pass through
    unchanged, and duplicate rows get the same result.
    """
    cleaned = drop_recurring_lines(docs.select(*DOCUMENT_COLUMNS), keep_first=True)
    cleaned = cleaned.where((col("n_dropped") == 0) | col("text").rlike(r"\S"))
    return cleaned.withColumn("n_chars", length("text").cast("long")).select(
        *DOCUMENT_COLUMNS
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each cluster of near-duplicates.

    Documents are linked at a Jaccard similarity threshold of 0.8 over five-word shingles. Null ids
    sort last, and a text hash breaks ties between equal ids. Exact duplicates are reduced to one
    row. Null and blank texts belong to no cluster and are all kept.
    """
    keyed = _with_dedup_key(docs)
    clusters = jaccard_join(
        keyed.selectExpr("key AS doc_id", "text"), shingle_words=5, threshold=0.8
    )
    grouped = clusters.where("n_links > 0").groupBy(
        col("doc_id").alias("key"), "component_id"
    )
    duplicates = grouped.count().where("key != component_id OR count > 1")
    duplicates = materialize(
        duplicates.selectExpr("key", "key = component_id AS first"), "surplus-rows"
    )
    unique_docs = look_up(keyed, duplicates.select("key"), ["key"], "left_anti")
    canonical_copies = look_up(
        keyed, duplicates.where("first").select("key"), ["key"], "left_semi"
    )
    return unique_docs.unionByName(canonical_copies.dropDuplicates(["key"])).select(
        *DOCUMENT_COLUMNS
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing ten consecutive words of a benchmark item, or all of a shorter one.

    Each row is checked on its own text, even if its id is null or duplicated. Null and blank texts
    are kept.
    """
    keyed = _with_dedup_key(docs)
    benchmark = read_table(spark, sf_dir, "benchmark")
    contamination = find_contamination(
        keyed.selectExpr("key AS doc_id", "text"), benchmark, window_words=10
    )
    contaminated_keys = materialize(
        contamination.where("n_hit > 0").selectExpr("doc_id AS key").distinct(), "leaks"
    )
    return look_up(keyed, contaminated_keys, ["key"], "left_anti").select(
        *DOCUMENT_COLUMNS
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all documents into sequences of 1024 tokens. See :func:`pack_documents`."""
    return pack_documents(
        docs, Vocabulary.from_file(PACKING_TOKENIZER, EOS_TOKEN_ID), capacity=1024
    )


PIPELINE_STAGES = [
    ("language_id", keep_clear_languages),
    ("line_dedup", drop_boilerplate),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the pipeline on ``documents``, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in PIPELINE_STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def _with_dedup_key(docs: DataFrame) -> DataFrame:
    """Add a ``key`` that sorts by ``doc_id`` (nulls last) and is shared only by duplicate rows."""
    key = struct(
        isnull("doc_id").alias("unnamed"),
        coalesce("doc_id", lit(0)).alias("id"),
        xxhash64("text").alias("content"),
    )
    return docs.select(*DOCUMENT_COLUMNS, key.alias("key"))
