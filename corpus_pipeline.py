"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output and the input table directory. All but
the last preserve the input columns, including any extra ones. Empty input yields empty output.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastegrid.llm.line_dedup import remove_repeated_runs
from tastegrid.llm.near_duplicates import SimilarityConfig, drop_near_duplicates
from tastegrid.llm.packing import chunk_documents, pack_pieces
from tastegrid.llm.quality import fit_quality_model, filter_by_quality
from tastegrid.llm.secret_scan import redact_secrets
from tastegrid.llm.tables import read_table
from tastegrid.runtime.scratch import materialize_result


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality rules or a tree model trained on the ``labels`` table.

    Null and empty texts are dropped. Null and duplicate ids do not affect the result.
    """
    return filter_by_quality(
        docs, fit_quality_model(docs, read_table(spark, sf_dir, "labels"))
    )


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate runs of lines, keeping the first occurrence, and drop documents left empty.

    Null and blank texts are left unchanged, as are rows that only duplicate their own id and text.
    """
    return _recompute_char_count(remove_repeated_runs(docs, drop_emptied=True))


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each group of near-duplicates or duplicate rows.

    Null ids sort last. Documents with no words are always kept.
    """
    return drop_near_duplicates(docs, SimilarityConfig(words=5, percent=80))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with a placeholder. No rows are dropped, and null text stays null."""
    return _recompute_char_count(redact_secrets(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise each row, treating null text as empty, and assign each chunk a sequence and offset.

    Returns ``doc_id, piece, start, length, ids, ids_crc32, sequence_id, offset``.
    """
    return pack_pieces(chunk_documents(docs).withColumn("ids_crc32", F.crc32("ids")))


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", deduplicate_lines),
    ("near_dedup", deduplicate_documents),
    ("secret_scan", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materialising each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_result(spark, partial(stage, spark, docs, sf_dir))
    return docs


def _recompute_char_count(docs: DataFrame) -> DataFrame:
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn(
        "n_chars", F.coalesce(F.length("text").cast("bigint"), "n_chars")
    )
