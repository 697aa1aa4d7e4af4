"""End-to-end tests for the corpus pipeline on synthetic cases. The email address is fictitious."""

from pyspark.sql import functions as F

import corpus_pipeline
from depcensus.llm.tables import load_table
from depcensus.storage import materialize
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    write_data_folder,
    replace_random_words,
    junk,
    prose,
    with_conflicting_columns,
)


def test_each_stage_removes_only_targeted_content(spark, tmp_path):
    texts = [prose(seed, 200) for seed in range(30)] + [
        junk(seed) for seed in range(30)
    ]
    labels = [(doc_id, int(doc_id < 30)) for doc_id in range(60)]
    texts += [
        texts[0],
        replace_random_words(texts[1], 2, 0),
        f"Ask a@example.org. {prose(99)}",
        *EDGE_CASE_TEXTS,
    ]
    input_dir = write_data_folder(tmp_path, texts, labels)
    docs_df = with_conflicting_columns(load_table(spark, input_dir, "documents"))
    docs_df = docs_df.union(docs_df.filter(F.col("doc_id") == 5))

    input_columns, stage_outputs = docs_df.columns, []
    for _, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == input_columns
        docs_df = materialize(stage(spark, docs_df, input_dir))
        stage_outputs.append(docs_df)
    filtered_df, exact_dedup_df, near_dedup_df, sanitised_df, packed_df = stage_outputs
    assert sorted(row.doc_id for row in filtered_df.collect()) == sorted(
        [*range(30), 5, 60, 61, 62]
    )
    assert collect_by_id(exact_dedup_df).keys() == {*range(1, 30), 60, 61, 62}
    assert (
        collect_by_id(near_dedup_df).keys()
        == collect_by_id(packed_df).keys()
        == {*range(1, 30), 60, 62}
    )
    for doc_id, row in collect_by_id(sanitised_df).items():
        assert row.text == texts[doc_id].replace("a@example.org", "[EMAIL]")
        assert (row.n_chars, row.source, row.locator) == (
            len(row.text),
            None,
            "my locator",
        )


def test_empty_corpus_produces_no_sequences(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_data_folder(tmp_path)).isEmpty()
