"""Tests for each stage of the corpus pipeline, using injected test documents."""

import numpy as np
import pytest

import corpus_pipeline
from ductflow.llm.tables import read_table
from ductflow.sources.scratch import materialize_to_parquet
from tests.llm.support import documents, make_prose

# Synthetic documents: spam, Cyrillic text, exact and near duplicates, and PII.
INJECTED_DOCUMENTS = {
    5000: "BUY!! NOW!! " * 80,
    5001: "Это совсем другой язык и другие буквы",
    5002: make_prose(2, 3000),
    5003: make_prose(2, 3000),
    5004: make_prose(2, 3000) + " end",
    5005: f"{make_prose(5, 200)} jo [at] example [dot] com {make_prose(6, 20)} 192.0.2.17",
}


def test_each_stage_changes_only_targeted_documents(spark, corpus_dir, corpus, codec):
    docs_df = read_table(spark, corpus_dir, "documents").unionByName(
        documents(spark, INJECTED_DOCUMENTS.items())
    )
    outputs = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        output_df = materialize_to_parquet(stage(spark, docs_df, corpus_dir))
        assert output_df.dtypes == docs_df.dtypes
        docs_df, outputs[name] = output_df, {
            row.doc_id: row for row in output_df.collect()
        }

    labels = dict(
        read_table(spark, corpus_dir, "labels").select("doc_id", "quality").collect()
    )
    assert {n for n in outputs["language"] if n in labels} == {
        n for n in labels if labels[n]
    }
    assert 5000 not in outputs["quality"]
    assert outputs["quality"].keys() - {5001} == outputs["language"].keys()
    assert outputs["near_duplicates"].keys() & INJECTED_DOCUMENTS.keys() == {5002, 5005}
    assert len({row.text for row in outputs["near_duplicates"].values()}) == len(
        outputs["pii"]
    )
    assert (
        outputs["pii"][5005].text
        == f"{make_prose(5, 200)} [EMAIL] {make_prose(6, 20)} [IP]"
    )
    for doc_id, row in outputs["pii"].items():
        assert row.n_chars == len(row.text)
        assert "[" in row.text or row == outputs["near_duplicates"][doc_id]

    pieces_df = corpus_pipeline.STAGES[-1][1](spark, docs_df, corpus_dir).orderBy(
        "sequence_id", "offset"
    )
    token_ids = np.frombuffer(
        b"".join(piece.token_ids for piece in pieces_df.collect()), "<u4"
    )
    eos_bytes = codec.decode(np.array([1]))
    texts = (row.text.encode() + eos_bytes for _, row in sorted(outputs["pii"].items()))
    assert codec.decode(token_ids) == b"".join(texts)


def test_drops_unknown_languages_in_known_script(spark, corpus_dir, corpus):
    # Synthetic documents: Italian, mislabelled Dutch, and Finnish.
    italian = """Questa mattina siamo andati al mercato per comprare frutta e verdura, ma la piazza
        era chiusa perché gli operai stavano riparando la strada. Abbiamo quindi deciso di fare una
        passeggiata lungo il fiume e di pranzare in una piccola trattoria vicino alla chiesa."""
    dutch = """Vanochtend gingen wij naar de markt om groente en fruit te kopen, maar het plein was
        afgesloten omdat de straat werd hersteld. Daarom besloten wij een wandeling langs de rivier
        te maken en te lunchen in een klein eethuis bij de kerk."""
    finnish = """Tänä aamuna menimme torille ostamaan hedelmiä ja vihanneksia, mutta aukio oli
        suljettu, koska katua korjattiin. Siksi päätimme kävellä joen vartta pitkin ja syödä
        lounasta pienessä ravintolassa kirkon lähellä."""
    # Synthetic documents that must be kept despite low scores due to repetition, padding or PII.
    known_language_texts = {
        6003: f"{make_prose(1, 9)} " * 200,
        6004: make_prose(1, 9) + " 12" * 2000,
        6005: "For enea of erntnd. mlrolffc.97@mail9.example.com 192.0.2.17",
    }
    injected_rows = [
        (6000, italian),
        (6001, dutch, "de"),
        (6002, finnish),
        *known_language_texts.items(),
    ]
    docs_df = read_table(spark, corpus_dir, "documents").unionByName(
        documents(spark, injected_rows)
    )
    filtered_df = corpus_pipeline.drop_unknown_languages(spark, docs_df, corpus_dir)
    assert {
        row.doc_id for row in filtered_df.collect()
    } == corpus.keys() | known_language_texts.keys()


@pytest.mark.parametrize("rows, expected", [(100, {5, 6, 7, 9}), (0, set())])
def test_handles_edge_case_rows_and_empty_tables(
    spark, awkward, tmp_path, rows, expected
):
    awkward.limit(rows).write.parquet(str(tmp_path / "documents.parquet"))
    labels_df = spark.createDataFrame([(6, 1), (7, None)], "doc_id long, quality int")
    labels_df.limit(rows).write.parquet(str(tmp_path / "labels.parquet"))
    pieces_df = corpus_pipeline.run(spark, str(tmp_path)).filter("start = 0")
    assert sorted(row.doc_id for row in pieces_df.collect()) == sorted(expected)
