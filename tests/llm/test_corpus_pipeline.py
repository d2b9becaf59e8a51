import corpus_pipeline
from sievelab.runtime import checkpoint_to_parquet
from tests.support import to_pandas, rows, read_stored_table, write_table


def test_drops_low_quality_and_duplicate_docs_and_packs_without_truncation(spark, data):
    segments = to_pandas(corpus_pipeline.run(spark, data))
    assert (
        segments.groupby("doc_id").length.sum()
        == segments.groupby("doc_id").doc_tokens.max()
    ).all()
    docs = read_stored_table(data, "documents").merge(
        read_stored_table(data, "labels"), how="left"
    )
    retained_docs = docs[docs.doc_id.isin(segments.doc_id)]
    high_quality_docs = docs[
        (docs.quality == 1) & (docs.text.str.split().str.len() >= 50)
    ]
    assert (
        retained_docs.text.is_unique
        and (retained_docs.quality == 0).sum() <= 0.02 * (docs.quality == 0).sum()
    )
    assert high_quality_docs.text.isin(retained_docs.text).mean() > 0.88


def test_stages_preserve_schema_on_edge_case_rows(spark, odd_docs, tmp_path):
    write_table(tmp_path, "documents", "doc_id long, text string, lang string", [])
    data_dir, docs = (
        write_table(tmp_path, "labels", "doc_id long, quality int", []),
        odd_docs,
    )
    doc_ids_by_stage = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = checkpoint_to_parquet(stage(spark, docs, data_dir))
        assert docs.dtypes == odd_docs.dtypes
        doc_ids_by_stage.append([doc_id for (doc_id,) in rows(docs.select("doc_id"))])
    assert doc_ids_by_stage == [[None, 4, 4, 6], [None, 4, 4, 6], [None, 4, 6]]
    assert rows(
        corpus_pipeline.pack(spark, docs, data_dir).select("doc_id").distinct()
    ) == [(None,), (4,), (6,)]
    assert corpus_pipeline.run(spark, data_dir).isEmpty()
