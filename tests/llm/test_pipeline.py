"""End-to-end tests covering each corpus pipeline stage. The credential is fake test data."""

import corpus_pipeline
from larder.llm.frames import materialize
from larder.queries.tables import table
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    generate_words,
    with_conflicting_columns,
)
from tests.support import create_df, collect_tuples


def test_each_stage_applies_its_transformation(spark, data_dir, rng):
    base_df = table(spark, data_dir, "documents")
    high_quality_df = base_df.join(table(spark, data_dir, "labels"), "doc_id").filter(
        "lang = 'en' AND quality = 1 AND n_chars > 2000"
    )
    clean_text, toxic_text = (
        high_quality_df.filter(f"toxic = {label}").orderBy("doc_id").first().text
        for label in (0, 1)
    )
    extra_texts = {
        -1: f"{toxic_text} again",
        -3: f"{clean_text} token=0a1b2c3d",
        -2: f"{clean_text} once more",
        -4: " ".join(generate_words(rng, 10**5)),
    }
    extra_rows = [
        *extra_texts.items(),
        *enumerate(EDGE_CASE_TEXTS, 10**6),
        (None, "a"),
        (10**7, "b"),
        (10**7, "b"),
    ]
    docs_df = with_conflicting_columns(
        base_df.union(
            create_df(
                spark,
                DOCUMENT_SCHEMA,
                [{"doc_id": doc_id, "text": text} for doc_id, text in extra_rows],
            )
        )
    )
    texts_by_stage = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        input_df = docs_df
        docs_df = materialize(stage(spark, docs_df, data_dir), name)
        assert docs_df.dtypes == input_df.dtypes
        texts_by_stage[name] = dict(collect_tuples(docs_df, "doc_id", "text"))
    assert_conflicting_columns_preserved(docs_df)

    assert {doc_id for doc_id, _ in extra_rows} - set(texts_by_stage["toxicity"]) == {
        -1
    } and len(texts_by_stage["toxicity"]) > 0.85 * base_df.count()
    assert {doc_id for doc_id, _ in extra_rows} - set(
        texts_by_stage["near_duplicates"]
    ) == {-1, -2}
    assert texts_by_stage["secrets"].keys() == texts_by_stage["near_duplicates"].keys()
    assert texts_by_stage["secrets"][-3] == f"{clean_text} token=[SECRET]"
    assert texts_by_stage["mixing"].items() < texts_by_stage["secrets"].items() and len(
        texts_by_stage["mixing"]
    ) > 0.4 * len(texts_by_stage["secrets"])
    packed_df = corpus_pipeline.STAGES[-1][1](spark, docs_df, data_dir)
    assert collect_tuples(packed_df.filter("piece = 0"), "doc_id") == collect_tuples(
        docs_df, "doc_id"
    )


def test_empty_tables(spark, data_dir, tmp_path):
    for name in ("documents", "labels"):
        table(spark, data_dir, name).limit(0).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
