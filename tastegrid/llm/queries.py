"""Jobs that run each corpus operator on a folder of tables, using production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tastegrid.llm import packing, piece_coding, secret_scan, warc
from tastegrid.llm.html_extraction import extract_main_text
from tastegrid.llm.language_model import fit_language_model, score_documents
from tastegrid.llm.line_dedup import remove_repeated_runs
from tastegrid.llm.near_duplicates import SimilarityConfig, find_near_duplicate_groups
from tastegrid.llm.neighbours import nearest_neighbours
from tastegrid.llm.quality import assess_quality, fit_quality_model
from tastegrid.llm.tables import read_table
from tastegrid.runtime.scratch import new_scratch_path


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Find the ten nearest ``embeddings`` for each vector whose id is divisible by 100."""
    embeddings = read_table(spark, folder, "embeddings")
    return nearest_neighbours(embeddings.where("vec_id % 100 = 0"), embeddings, k=10)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a quality model on ``labels`` and return each document's statistics and filter result."""
    documents = _read_texts(spark, folder)
    model = fit_quality_model(documents, read_table(spark, folder, "labels"))
    return assess_quality(documents, model).drop("text")


def near_duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    """Group near-duplicates by four-word shingles and mark the first of each group as ``kept``."""
    groups = find_near_duplicate_groups(
        _read_texts(spark, folder), SimilarityConfig(words=4, percent=80)
    )
    return groups.selectExpr(
        "doc_id", "n_shingles", "component_id", "doc_id <=> component_id AS kept"
    )


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Remove previously seen runs of lines from each text and count the removed lines."""
    return remove_repeated_runs(
        _read_texts(spark, folder), count_column="n_removed_lines"
    )


def warc_round_trip(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write ``pages`` as WARC to the new folder ``output`` and read back the record metadata.

    The job fails if any record fails verification.
    """
    output_path = output or new_scratch_path(spark)
    warc.write_warc(
        read_table(spark, folder, "pages"), output_path, min_revisit_bytes=0
    )

    def get_header(name: str) -> Column:
        return F.try_element_at("headers", F.lit(name.lower()))

    error_message = F.concat_ws(" ", "file", F.lit("at"), "offset", "error")
    is_valid = F.when(F.col("error").isNull(), True).otherwise(
        F.raise_error(error_message)
    )
    is_revisit = get_header("WARC-Type") == "revisit"
    payload_size = F.when(is_revisit, get_header(warc.PAYLOAD_LENGTH).cast("bigint"))
    records = warc.read_warc(spark, output_path).where(is_valid)
    return records.select(
        get_header(warc.PAGE_ID).cast("bigint").alias("page_id"),
        payload_size.otherwise(F.length("payload")).alias("payload_bytes"),
        F.substring_index(get_header("WARC-Payload-Digest"), ":", -1).alias(
            "payload_digest"
        ),
        get_header("WARC-Type").alias("record_type"),
        get_header(warc.REFERS_TO_PAGE_ID).cast("bigint").alias("refers_to"),
    )


def sentencepiece_ids(
    spark: SparkSession, folder: str, model: str = piece_coding.MODEL
) -> DataFrame:
    """Encode each document as SentencePiece ids and report whether they decode to the same text."""
    encoded = piece_coding.encode_documents(
        _read_texts(spark, folder), piece_coding.load_model(model)
    )
    return encoded.selectExpr(
        "doc_id", "bigint(size(ids)) AS n_tokens", "ids", "round_trip"
    )


def page_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of each row in ``pages`` and add its length in code points."""
    texts = extract_main_text(read_table(spark, folder, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("bigint"))


def packed_pieces(
    spark: SparkSession, folder: str, tokenizer: str = packing.TOKENIZER
) -> DataFrame:
    """Pack document chunks into 1,024-token sequences and return their positions and checksums."""
    chunks = packing.chunk_documents(_read_texts(spark, folder), tokenizer=tokenizer)
    return packing.pack_pieces(
        chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    )


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Train a language model on 90% of the documents, split by id checksum, and score them all.

    Documents with a null id go to the holdout set.
    """
    documents = _read_texts(spark, folder)
    checksum = F.crc32(F.col("doc_id").cast("string").cast("binary"))
    is_held_out = F.coalesce(checksum % 10 == 0, F.lit(True))
    model = fit_language_model(documents.where(~is_held_out))
    return score_documents(documents, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
    )


def secret_spans(
    spark: SparkSession, folder: str, vocabulary: str = secret_scan.VOCABULARY
) -> DataFrame:
    """List each text's secrets as ``kind:start:end``, with counts and a hash for the base kinds."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        entries = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(entries, ",")

    kinds = secret_scan.BASE_KINDS
    return secret_scan.find_secrets(_read_texts(spark, folder), vocabulary).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in kinds
        ),
        F.sha2(format_spans(filter_by_kind(*kinds)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def _read_texts(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "documents").select("doc_id", "text")
