"""Report queries that run each training-data operator on a full table in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    lower,
    lpad,
    octet_length,
    sha2,
    size,
    transform,
)

from ductflow.llm import pii, secret_scan
from ductflow.llm.bpe import ID_TYPE, ByteCodec, round_trip, get_vocabulary_path
from ductflow.llm.embedding_dedup import find_near_duplicate_vectors
from ductflow.llm.language import identify_languages, train_language_model
from ductflow.llm.main_text import extract_main_text, train_content_model
from ductflow.llm.packing import pack_documents
from ductflow.llm.quality import MIN_SCORE, score_quality, train_quality_model
from ductflow.llm.simhash import find_near_duplicate_groups
from ductflow.llm.tables import read_table, read_texts
from ductflow.llm.top_k import top_k_by_inner_product

MULTILINGUAL_RANKS = "byte_bpe_multi_50k.tiktoken"
PACKING_TOKENIZER = "byte_bpe_50k.json"


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, holding out one third of the documents from training."""
    docs = read_texts(spark, data_dir)
    held_out = _assign_fold(3) == 1
    predictions = identify_languages(docs, train_language_model(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's PII spans, plus counts and a digest of the unobfuscated ones."""
    plain_spans = F.filter("pii_spans", lambda span: ~span["disguised"])
    return pii.find_pii(read_texts(spark, data_dir)).select(
        "doc_id",
        *(_count_spans(kind, plain_spans) for kind in pii.KINDS),
        sha2(_format_spans(plain_spans), 256).alias("base_sha256"),
        _format_spans(col("pii_spans")).alias("spans"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality, excluding the held-out labels from training."""
    held_out = _assign_fold(5) == 0
    labels = read_table(spark, data_dir, "labels").filter(~held_out)
    model = train_quality_model(read_table(spark, data_dir, "documents"), labels)
    predicted = (col("score") >= MIN_SCORE).cast("int")
    return score_quality(read_texts(spark, data_dir), model).select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def token_round_trip(
    spark: SparkSession, data_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Report each document's token count and digests of its token ids and decoded text."""
    codec = ByteCodec.from_rank_file(
        get_vocabulary_path(MULTILINGUAL_RANKS, tokenizer_dir)
    )
    return round_trip(read_texts(spark, data_dir), codec).select(
        "doc_id",
        (octet_length("token_ids") / ID_TYPE.itemsize).cast("long").alias("n_tokens"),
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    groups = find_near_duplicate_groups(read_texts(spark, data_dir))
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def packed_pieces(
    spark: SparkSession, data_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 2048-token sequences and report each piece's position and checksum."""
    codec = ByteCodec.from_tokenizer_file(
        get_vocabulary_path(PACKING_TOKENIZER, tokenizer_dir)
    )
    return build_piece_manifest(
        pack_documents(read_table(spark, data_dir, "documents"), codec)
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main content of each web page as plain text."""
    pages = read_texts(spark, data_dir, "pages")
    return extract_main_text(pages, train_content_model(pages)).select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each embedding's near-duplicate links and group at cosine 0.93, with search recall."""
    result = find_near_duplicate_vectors(
        read_table(spark, data_dir, "embeddings"), 0.93
    )
    return result.rows.withColumn("audited_recall", lit(result.recall).cast("double"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five neighbours by integer inner product for every fiftieth embedding."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return top_k_by_inner_product(embeddings.filter("vec_id % 50 = 0"), embeddings, 5)


NEAREST_EMBEDDINGS_SQL = """
WITH weighted AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)::BIGINT) AS weights
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0
), scored AS (
    SELECT q.vec_id AS query_id, c.vec_id,
           coalesce(list_sum([pair[1] * pair[2] FOR pair IN list_zip(q.weights, c.weights)]), 0)
               ::BIGINT AS score
    FROM weighted q JOIN weighted c ON q.vec_id != c.vec_id
    WHERE q.vec_id % 50 = 0
)
SELECT query_id,
       row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank,
       vec_id, score
FROM scored
QUALIFY rank <= 5
"""


def leaked_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's secret spans, plus counts and a digest of those in known formats."""
    samples = secret_scan.generate_labelled_samples(
        read_table(spark, data_dir, "documents")
    )
    model = secret_scan.train_secret_model(samples)
    known_spans = F.filter(
        "secret_spans", lambda span: span["kind"] != secret_scan.RANDOM_TOKEN_RULE.kind
    )
    return secret_scan.find_secrets(read_texts(spark, data_dir), model).select(
        "doc_id",
        *(_count_spans(rule.kind, known_spans) for rule in secret_scan.RULES),
        sha2(_format_spans(known_spans), 256).alias("base_sha256"),
        _format_spans(col("secret_spans")).alias("spans"),
    )


def build_piece_manifest(pieces: DataFrame, *extra_cols: str) -> DataFrame:
    """Select the position and checksum of each packed piece, followed by ``extra_cols``."""
    checksum = crc32("token_ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        *extra_cols,
    )


def _assign_fold(num_folds: int) -> Column:
    return crc32(col("doc_id").cast("string")) % num_folds


def _count_spans(kind: str, spans: Column) -> Column:
    count = size(F.filter(spans, lambda span: span["kind"] == kind))
    return count.cast("long").alias(f"n_{kind}")


def _format_spans(spans: Column) -> Column:
    entries = transform(
        spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
    )
    return array_join(entries, ",")
