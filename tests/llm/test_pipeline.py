"""The whole pipeline over small tables with odd rows, and over empty ones."""

import corpus_pipeline
from corpus import SCHEMA, documents, frame, sentence, words


def write_tables(spark, folder: str, rows: list) -> str:
    frame(spark, rows).write.parquet(f"{folder}/documents.parquet")
    labels = [(r[0], int("$" not in (r[1] or ""))) for r in rows if r[0] is not None]
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(f"{folder}/labels.parquet")
    items = [(1, f"{sentence(900, 30)}. {sentence(901, 9)}.")] if rows else []
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def test_stages_keep_clean_documents_and_their_columns(spark, tmp_path):
    row = lambda i, text: (i, text, None, "hot", len(text), 1, "c", 2)
    good = [row(1000 + i, sentence(500 + i, 60)) for i in range(60)]
    junk = [row(2000 + i, sentence(600 + i, 60).replace(" ", "$$ ")) for i in range(60)]
    leaked = row(3000, f"{sentence(902, 40)} {sentence(900, 30)}. {sentence(901, 9)}. {sentence(903, 40)}")
    folder = write_tables(spark, str(tmp_path / "full"), [*documents(), *good, *junk, leaked])
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, ids = docs.columns, {}
    for name, step in corpus_pipeline.STAGES:
        docs = corpus_pipeline.stage(step(spark, docs, folder), "pipeline-test")
        ids[name] = {r.doc_id for r in docs.select("doc_id").collect()}
        if name != "best-fit packing":
            assert docs.columns == columns
            assert all(r.n_chars == len(r.text or "") for r in docs.select("n_chars", "text").collect() if r.n_chars)
    kept = ids["best-fit packing"]
    assert {r[0] for r in good} <= kept
    assert not kept & {r[0] for r in junk}
    assert 3000 in ids["n-gram Jaccard join"] and 3000 not in kept
    copies = {r[0] for r in documents() if words(r[1]) == words(sentence(5, 200)) and r[0]}
    assert len(copies) == 3 and len(copies & kept) == 1


def test_empty_tables(spark, tmp_path):
    assert spark.createDataFrame([], SCHEMA).isEmpty()
    assert corpus_pipeline.run(spark, write_tables(spark, str(tmp_path / "empty"), [])).collect() == []
