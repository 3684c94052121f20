import corpus_pipeline
from tests.llm.rows import documents, prose


def test_stages_filter_mask_and_pack(spark, small_dir):
    junk = " ".join(w + "***" for w in prose(1, 60).split())
    # The credential is made up.
    texts = [prose(i, 80) for i in range(10, 40)] + [prose(10, 80), junk, prose(50, 60) + " token=abcdefgh12"]
    docs = documents(spark, texts, langs=("en",), sources=("a",))
    columns = docs.columns
    kept = docs
    for name, stage in corpus_pipeline.STAGES[1:-1]:
        kept = stage(spark, kept, small_dir)
        assert kept.columns == columns, name
    found = {r["doc_id"]: r["text"] for r in kept.collect()}
    assert set(found) == {*range(30), 32}
    assert found[32].endswith("[SECRET]") and found[3] == texts[3]


def test_run_over_a_folder_of_tables(spark, small_dir):
    packed = corpus_pipeline.run(spark, small_dir)
    ids = {r["doc_id"] for r in packed.select("doc_id").distinct().collect()}
    everything = {r["doc_id"] for r in spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id").collect()}
    assert len(everything) / 2 < len(ids) < len(everything) and ids < everything
