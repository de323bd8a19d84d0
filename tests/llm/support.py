"""Synthetic test data and brute-force reference helpers."""

import random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import length, lit

CONFLICTING_COLUMNS = (
    "id score lang_pred label quality fingerprint component_id token_ids decoded pii_spans "
    "secret_spans start length range shard part root rows vector key word"
).split()


def make_prose(seed: int, num_words: int) -> str:
    """Generate deterministic synthetic text from random syllables."""
    rng = random.Random(seed)
    syllables = "th er on an re he in ed nd ha at en es or nt ea ti st".split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3)))
        + "." * (rng.random() < 0.1)
        for _ in range(num_words)
    )


EDGE_CASE_ROWS = [
    (1, None, "en"),
    (2, "", None),
    (3, " \t\n", "en"),
    (4, "12 + 34", "de"),
    (5, make_prose(5, 150_000), "en"),
    (6, make_prose(6, 60), None),
    (7, make_prose(7, 60), "en"),
    (7, make_prose(7, 60), "en"),
    (8, "x" * 600_000, None),
    (9, "😀 日本語 \x00 Ünï​code", None),
    (None, make_prose(10, 60), "en"),
]


def documents(spark, rows):
    """Build a documents DataFrame from ``(doc_id, text)`` or ``(doc_id, text, lang)`` tuples."""
    schema = pa.schema({"doc_id": pa.int64(), "text": pa.string(), "lang": pa.string()})
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    extra_columns = {
        "source": lit(None).cast("string"),
        "n_chars": length("text").cast("long"),
    }
    return spark.createDataFrame(table).withColumns(extra_columns)


def embeddings(spark, rows):
    """Build an embeddings DataFrame from ``(vec_id, embedding, label)`` tuples.

    The result includes extra columns whose names conflict with internal ones.
    """
    types = {
        "vec_id": pa.int64(),
        "embedding": pa.list_(pa.float32()),
        "label": pa.int32(),
    }
    table = pa.Table.from_pylist(
        [dict(zip(types, row)) for row in rows], pa.schema(types)
    )
    return with_conflicting_columns(spark.createDataFrame(table))


def make_edge_case_documents(spark):
    return with_conflicting_columns(documents(spark, EDGE_CASE_ROWS))


def with_conflicting_columns(df):
    missing_columns = [name for name in CONFLICTING_COLUMNS if name not in df.columns]
    return df.withColumns(dict.fromkeys(missing_columns, lit("x")))


def read_parquet_rows(path) -> list[dict]:
    return pq.read_table(path).to_pylist()


def find_component_roots(ids, edges) -> dict:
    """Map each ID to the smallest ID in its connected component."""
    components = {node: {node} for node in ids}
    for src, dst in edges:
        if dst not in components[src]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
