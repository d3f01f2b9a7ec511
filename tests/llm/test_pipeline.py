"""The corpus pipeline stage by stage, on made-up documents."""

import random

import pytest

import corpus_pipeline as pipeline
from sitelens.llm.tables import recorded, remove_tables, written

SCHEMA = "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT, copy STRING"


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """Near copies that all hold one long line, other texts, labels, and odd rows; the table has a column named copy."""
    rng = random.Random(3)

    def text(n):
        return " ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(n))

    line, body = "this long line stands in many of the documents " + text(3), text(200)
    rows = [(i, f"{body} {text(2)}\n{line}", "s") for i in range(6)] + [(10 + i, text(80), "st"[i % 2]) for i in range(60)]
    rows += [(90, None, "s"), (91, "", None), (None, text(30), "s"), (92, text(20), "t"), (92, text(20), "t")]
    folder = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame([(i, t, "en", s, len(t or ""), "mine") for i, t, s in rows], SCHEMA).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, 1) for i in range(70)], "doc_id BIGINT, quality INT").write.parquet(f"{folder}/labels.parquet")
    return folder, line


def test_a_repeated_line_reaches_the_end(spark, corpus):
    folder, line = corpus
    docs, kept = spark.read.parquet(f"{folder}/documents.parquet"), []
    for name, stage in pipeline.STAGES[:4]:
        before = docs
        docs = written(stage(spark, docs, folder), "test")
        assert docs.columns[:6] == before.columns[:6]
        kept.append(docs.count())
        assert docs.where(docs.text.contains(line)).select("doc_id").distinct().count() == (6 if name == "quality classifier" else 1)
    assert kept[:3] == [71, 71, 66] and docs.where("doc_id < 10").select("doc_id").distinct().count() == 1
    encoded = pipeline.STAGES[4][1](spark, docs, folder)
    assert encoded.count() == docs.count() and encoded.where("n_tokens > 0").count() == docs.where("text <> ''").count()


def test_only_unread_tables_are_removed(spark):
    with recorded() as made:
        one, two = (written(spark.range(n), "test") for n in (3, 4))
    assert remove_tables(spark, made, one) == made[:1]
    assert one.count() == 3
    with pytest.raises(Exception):
        two.count()
