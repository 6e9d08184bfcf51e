"""The corpus pipeline and its stages on small made-up documents."""

import os

import pytest

from salesmart.llm import decontamination, near_duplicates, personal_data, secrets

corpus_pipeline = pytest.importorskip("corpus_pipeline")

#: Columns that operators also use inside.
CLASHING = ["_id", "_text", "_text_id", "text_id", "_secrets", "_found", "_base", "_all", "spans", "lang_pred", "score", "document"]


@pytest.fixture(scope="module")
def docs(spark):
    words = "the quick brown fox jumps over a lazy dog while many people watch it from their old wooden houses".split()
    long = " ".join(words * 3)
    rows = [
        (1, long), (2, long + " today"), (3, None), (4, ""), (5, "mail me at someone@example.org please, dear friends of the house"),
        (6, " ".join(words[::-1]) + ' password = "hunter2hunter2"'), (7, "copy of the item: " + " ".join(f"bench{c}" for c in "abcdefghijkl")),
    ]  # the address and the password are made up
    rows = [(i, text, "en", "web", len(text or ""), *range(len(CLASHING))) for i, text in rows]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars int, " + ", ".join(f"{c} int" for c in CLASHING))


def test_operators_keep_clashing_columns(spark, docs):
    benchmark = spark.createDataFrame([(1, " ".join(f"bench{c}" for c in "abcdefghijkl"))], "item_id long, text string")
    kept = {
        near_duplicates.deduplicate(docs): {1, 3, 4, 5, 6, 7},
        decontamination.decontaminate(docs, benchmark): {1, 2, 3, 4, 5, 6},
        secrets.redact(docs): set(range(1, 8)),
        personal_data.sanitise(docs): set(range(1, 8)),
        corpus_pipeline.known_language(spark, docs, ""): {1, 2, 5, 6, 7},
    }
    for out, ids in kept.items():
        assert out.columns == docs.columns
        rows = out.collect()
        assert {r.doc_id for r in rows} == ids and all([r[c] for c in CLASHING] == list(range(len(CLASHING))) for r in rows)
    texts = {r.doc_id: r.text for r in secrets.redact(docs).collect()}
    assert "hunter2" not in texts[6] and texts[3] is None and texts[4] == ""
    assert "[email]" in {r.doc_id: r.text for r in personal_data.sanitise(docs).collect()}[5]


def test_all_stages(spark, docs, tmp_path):
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    items = spark.createDataFrame([(1, " ".join(f"bench{c}" for c in "abcdefghijkl"))], "item_id long, text string")
    items.write.parquet(str(tmp_path / "benchmark.parquet"))
    out = {r.doc_id: r for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert set(out) == {1, 5, 6} and os.environ["TOKENIZER_DIR"]
    assert "hunter2" not in out[6].decoded and out[1].n_tokens >= 57
