import corpus_pipeline
from conftest import sf_dir
from firmspark.llm import near_duplicates
from firmspark.session import run_folder


def test_stages_keep_columns_and_take_effect(spark):
    folder = sf_dir("sf0.01")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    seen = {}
    for name, stage in corpus_pipeline.STAGES:
        path = run_folder(spark, name)
        before = docs
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
        seen[name] = docs
        if name != "token_store":
            assert docs.columns == before.columns
            assert docs.exceptAll(before).count() == 0
    ids = lambda name: {r.doc_id for r in seen[name].select("doc_id").collect()}
    labels = {r.doc_id: r.quality for r in spark.read.parquet(f"{folder}/labels.parquet").collect()}
    kept = [labels[i] for i in ids("quality") if i in labels]
    assert kept.count(0) <= 2 and kept.count(1) >= 0.98 * list(labels.values()).count(1)
    groups = near_duplicates.link_near_duplicates(seen["quality"]).collect()
    assert ids("near_duplicates") == {g.component_id for g in groups}
    assert len(ids("decontaminate")) < len(ids("near_duplicates"))
    assert ids("mix_sources") == ids("decontaminate") == ids("token_store")
    # The stream follows the written order of the mix.
    mixed = [r.doc_id for r in seen["mix_sources"].orderBy("_metadata.file_name", "_metadata.row_index").collect()]
    assert [r.doc_id for r in seen["token_store"].orderBy("start").collect()] == mixed != sorted(mixed)


def test_awkward_documents_pass(spark):
    """Nulls, repeated keys and repeated rows in the stored tables."""
    result = corpus_pipeline.run(spark, sf_dir("odd"))
    assert result.count() > 0


def test_missing_and_repeated_ids_lose_no_document(spark):
    folder = sf_dir("sf0.01")
    leak = spark.read.parquet(f"{folder}/benchmark.parquet").first().text
    # Made-up texts: different ones under one id and without an id, copies, and a benchmark item.
    text = lambda name: " ".join(f"{name}{i}" for i in range(40))
    rows = [(None, text("a")), (None, text("b")), (None, text("c")), (None, text("c")), (1, text("d")), (1, text("e")), (2, text("a")), (3, text("e")), (None, leak), (1, leak)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    one = corpus_pipeline.keep_one_of_each(spark, docs, folder)
    want = {(2, text("a")), (None, text("b")), (None, text("c")), (1, text("d")), (1, text("e"))}
    assert sorted(map(repr, map(tuple, one.collect()))) == sorted(map(repr, want | {(1, leak)}))
    clean = corpus_pipeline.drop_leaks(spark, docs, folder)
    assert sorted(map(repr, map(tuple, clean.collect()))) == sorted(map(repr, rows[:-2]))
