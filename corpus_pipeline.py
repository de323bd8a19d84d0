"""Preprocess raw documents into packed training sequences.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py DATA OUTPUT

Each stage reads the previous stage's Parquet output from the shared directory, so losing an
executor never recomputes an earlier stage. Every stage except the last preserves its input columns
and returns an empty result for empty input.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from ductflow.llm.bpe import ByteCodec, get_vocabulary_path
from ductflow.llm.language import (
    calibrate_language_model,
    filter_known_languages,
    train_language_model,
)
from ductflow.llm.packing import pack_documents
from ductflow.llm.pii import redact_pii
from ductflow.llm.quality import filter_high_quality, train_quality_model
from ductflow.llm.queries import PACKING_TOKENIZER, build_piece_manifest
from ductflow.llm.simhash import drop_near_duplicates
from ductflow.llm.tables import read_table
from ductflow.operators.skew import repartition_small_scan
from ductflow.session import build_session
from ductflow.sources.scratch import materialize_to_parquet


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents using a classifier trained on the labels in ``sf_dir``.

    Null text is scored as an empty string. If no document is labelled, all are kept.
    """
    model = train_quality_model(docs, read_table(spark, sf_dir, "labels"))
    return filter_high_quality(repartition_small_scan(docs, "doc_id"), model)


def drop_unknown_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters, or matches no language in the corpus.

    Each document is scored on its text alone and compared with labelled documents of similar length
    in the closest language. Detection is unreliable below about 30 words, so short texts are usually
    kept if their script was seen in training. If no document has a language label, all are kept.
    """
    docs = repartition_small_scan(docs, "doc_id")
    return filter_known_languages(
        docs, calibrate_language_model(docs, train_language_model(docs))
    )


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the smallest id in each group.

    Null and blank texts are treated as duplicates of each other.
    """
    return drop_near_duplicates(repartition_small_scan(docs, "doc_id"))


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Redact PII, including obfuscated forms, and recompute ``n_chars``. Nulls are preserved."""
    return redact_pii(repartition_small_scan(docs, "doc_id")).withColumn(
        "n_chars", length("text").cast("long")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 2048-token sequences and return the pieces with their token ids.

    Null text produces only the end-of-document token.
    """
    codec = ByteCodec.from_tokenizer_file(get_vocabulary_path(PACKING_TOKENIZER))
    return build_piece_manifest(pack_documents(docs, codec), "token_ids")


STAGES = [
    ("quality", drop_low_quality),
    ("language", drop_unknown_languages),
    ("near_duplicates", drop_copies),
    ("pii", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the packed pieces."""
    df = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        df = materialize_to_parquet(stage(spark, df, sf_dir))
    return df


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data", help="folder that holds documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="new folder for the packed pieces")
    args = parser.parse_args()
    run(build_session("corpus-pipeline"), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
