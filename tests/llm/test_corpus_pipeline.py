"""The stages together, and what each of them keeps."""

import os

import corpus_pipeline
from quarry.llm import byte_pairs, near_duplicates as nd
from quarry.session import work_root


def test_stages_take_effect_and_keep_columns(spark):
    work_root(spark)
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, before = docs.columns, docs.count()
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    for n, (_, stage) in enumerate(corpus_pipeline.STAGES[:4]):
        docs = stage(spark, docs, folder).checkpoint()
        assert docs.columns == columns and docs.count() <= before
        if n == 0:
            kept = labels.join(docs, "doc_id", "left_semi").groupBy("quality").count().toPandas().set_index("quality")["count"]
            total = labels.groupBy("quality").count().toPandas().set_index("quality")["count"]
            assert kept.get(1.0, kept.get(1)) > 0.97 * total[1.0] and kept.get(0.0, 0) < 0.1 * total[0.0]
        if n == 1:
            groups = nd.near_duplicate_groups(docs, 4, 4)
            assert groups.count() == groups.select("component_id").distinct().count() < before
        before = docs.count()
    assert docs.where("text rlike '@mail[0-9]+[.]example'").count() == 0
    ids = corpus_pipeline.document_ids(spark, docs, folder)
    decoded = {(r["doc_id"], bytes(r["decoded"]).decode()) for r in byte_pairs.with_decoded(ids).collect()}
    assert decoded == {(r["doc_id"], r["text"] or "") for r in docs.collect()}


def test_short_benchmark_answers_drop_no_documents(spark, tmp_path):
    items = [(1, "Yes"), (2, "Paris"), (3, "what is the capital of France")]
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = spark.createDataFrame([(1, "yes, we went to Paris"), (2, "So what is the capital of France?")], "doc_id long, text string")
    assert [r["doc_id"] for r in corpus_pipeline.unseen_documents(spark, docs, str(tmp_path)).collect()] == [1]


def test_run_gives_tokens(spark):
    rows = corpus_pipeline.run(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"))
    assert rows.columns == ["doc_id", "ids"] and 0 < rows.count() < 200


def test_sizes_of_sources(spark):
    docs = spark.createDataFrame([(1, "a b", "x"), (2, "a b", "x"), (3, "a b", "y"), (4, None, None), (5, None, None), (6, " ", "y")],
                                 "doc_id long, text string, source string")
    ids = spark.createDataFrame([(n, [7] * n) for n in range(1, 6)], "doc_id long, ids array<int>")
    got = {r[0]: tuple(r)[1:] for r in corpus_pipeline.source_sizes(docs, ids).collect()}
    assert got == {"x": (2, 4, 3, 1), "y": (2, 2, 3, 0), None: (2, 0, 9, 0)}
    assert corpus_pipeline.source_sizes(docs.limit(0), ids).count() == 0


def test_source_report_follows_every_document(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    rows = corpus_pipeline.source_report(spark, folder).collect()
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    per_source = {r["source"]: r["count"] for r in docs.groupBy("source").count().collect()}
    assert len(rows) == len(per_source) * (len(corpus_pipeline.STAGES) + 1)
    for source, count in per_source.items():
        own = sorted((r for r in rows if r["source"] == source), key=lambda r: r["stage_number"])
        assert own[0]["documents"] == count and own[0]["dropped"] == 0
        assert own[-1]["documents"] == count - sum(r["dropped"] for r in own) and all(r["dropped"] >= 0 for r in own)
        assert own[-1]["dropped"] == 0


def test_source_report_encodes_each_text_once(spark, tmp_path, monkeypatch):
    # Texts, address and benchmark item are made up for this test.
    docs = [(1, "the quick brown fox jumps over the lazy dog", "x"), (2, "write to nobody@mail.example about seven old wooden boats", "x"),
            (3, "what is the tallest tower of that town", "y"), (4, "several green apples lie under an old tree", "y"), (5, None, "y")]
    spark.createDataFrame(docs, "doc_id long, text string, source string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, "what is the tallest tower")], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    encode, encoded = byte_pairs.encode, []

    def recorded(docs, *args):
        encoded.extend(r["text"] for r in docs.select("text").collect() if r["text"])
        return encode(docs, *args)

    monkeypatch.setattr(byte_pairs, "encode", recorded)
    rows = corpus_pipeline.source_report(spark, str(tmp_path)).collect()
    redacted = "write to <email> about seven old wooden boats"
    assert sorted(encoded) == sorted([redacted, *(text for _, text, _ in docs if text)])
    words = byte_pairs.encoder(byte_pairs.read_ranks())
    count = lambda *texts: sum(len(words.encode_ordinary(t)) for t in texts)
    got = {(r["source"], r["stage_number"]): (r["documents"], r["tokens"]) for r in rows}
    assert got["x", 0] == got["x", 4] == (2, count(docs[0][1], docs[1][1])) and got["x", 5] == (2, count(docs[0][1], redacted))
    assert got["y", 0] == (3, count(docs[2][1], docs[3][1])) and got["y", 3] == got["y", 5] == (2, count(docs[3][1]))
