"""Every training-data job over empty tables and over tables with odd rows."""

import pytest

import corpus_pipeline
from stresslens.llm import byte_pairs, mixing, personal_data, quality, shingle_join, toxicity

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"
LABELS = "doc_id long, toxic int, quality int"
EMBEDDINGS = "vec_id long, embedding array<float>, label int"
# Names that the jobs use for columns of their own.
CLASHING = {name: "'1'" for name in ("id", "size", "tokens", "score", "target", "shards", "component_id", "first", "n", "p", "block", "_turn", "_size")}

PER_DOCUMENT = [
    byte_pairs.token_digests,
    personal_data.personal_data,
    toxicity.document_toxicity,
    mixing.source_mix,
    shingle_join.similar_documents,
    quality.document_quality,
]


def odd_documents():
    """Made-up texts: null, empty, blank, one very long word, a very long text, repeated texts and rows."""
    long_text = "Many plain words follow here in a row. " * 20_000
    texts = [None, "", " \n\t", "x" * 300_000, long_text, "\U0001f600 é\u0000 'quoted' \\", "one", "one", "two words"]
    rows = [(i, text, None if i % 2 else "en", None if i % 3 else "web", None) for i, text in enumerate(texts)]
    return [*rows, rows[0], rows[8]]


def write_folder(spark, folder, documents, labels, embeddings):
    for name, rows, schema in (("documents", documents, DOCUMENTS), ("labels", labels, LABELS), ("embeddings", embeddings, EMBEDDINGS)):
        spark.createDataFrame(rows, schema).selectExpr("*", *(f"{v} AS {k}" for k, v in CLASHING.items())).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


@pytest.fixture(scope="module")
def empty_dir(spark, tmp_path_factory):
    return write_folder(spark, tmp_path_factory.mktemp("empty"), [], [], [])


@pytest.fixture(scope="module")
def odd_dir(spark, tmp_path_factory):
    labels = [(0, None, None), (1, 1, 0), (4, 0, 1), (6, None, 1), (99, 1, 1)]
    vectors = [(0, None, None), (20, [0.0, 0.0], 1), (21, [1.0, None], 1), (40, [1.0, 2.0], None), (41, [1.0, 2.0], 3)]
    return write_folder(spark, tmp_path_factory.mktemp("odd"), odd_documents(), labels, vectors)


@pytest.mark.parametrize("job", PER_DOCUMENT, ids=lambda job: job.__name__)
def test_every_odd_document_gets_a_row(spark, odd_dir, job):
    ids = sorted(r["doc_id"] for r in job(spark, odd_dir).select("doc_id").collect())
    assert ids == sorted(row[0] for row in odd_documents())


def test_pipeline_over_empty_and_odd_tables(spark, empty_dir, odd_dir):
    assert corpus_pipeline.run(spark, empty_dir).collect() == []
    rows = corpus_pipeline.run(spark, odd_dir).collect()
    assert rows and all(r["text"].strip() and r["tokens"] and r["_turn"] == "1" and r["size"] == "1" for r in rows)
