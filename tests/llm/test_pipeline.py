import numpy as np
import pytest
from pyspark.sql.functions import col, lit, raise_error, when
from tokenizers import Tokenizer

import corpus_pipeline
from spinlog.llm import queries
from spinlog.sources.scratch import materialize
from tests.llm.support import (
    EDGE_CASE_ROWS,
    SCHEMA,
    generate_text,
    with_conflicting_columns,
    split_words,
)


def generate_document(seed):
    return "\n".join(generate_text(f"{seed} {line}", 40, 10**5) for line in range(5))


def test_each_stage_removes_only_targeted_content(spark, frame_of):
    clean_docs = {n: generate_document(n) for n in range(30)}
    passage = " ".join(split_words(clean_docs[3])[20:80])
    # Synthetic low-quality and duplicate documents.
    dirty_docs = {
        40: generate_document(40).upper(),
        41: clean_docs[0],
        42: f"{generate_document(42)}\n{clean_docs[1].splitlines()[2]} more",
        43: clean_docs[2].replace("\n", " "),
        44: f"{passage} {generate_document(44)}",
    }
    docs = [
        *clean_docs.items(),
        (5, clean_docs[5]),
        (None, generate_document("no id")),
        *dirty_docs.items(),
        *EDGE_CASE_ROWS,
    ]
    rows = [(doc_id, text, None, text and len(text) or None) for doc_id, text in docs]
    docs_df = with_conflicting_columns(
        frame_of(rows, f"{SCHEMA}, lang string, n_chars long")
    )

    input_dtypes = docs_df.dtypes
    dirty_ids_by_stage = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialize(stage(spark, docs_df, ""))
        output_rows = docs_df.collect()
        assert docs_df.dtypes == input_dtypes and all(
            row.n_chars == len(row.text) for row in output_rows
        )
        dirty_ids_by_stage.append(
            dirty_docs.keys() & {row.doc_id for row in output_rows}
        )
    assert dirty_ids_by_stage == [{41, 42, 43, 44}, {42, 43, 44}, {42, 44}, {42, 44}]
    expected = {**clean_docs, 42: generate_document(42), 44: generate_document(44)}
    assert sorted(row[:2] for row in output_rows) == sorted(expected.items())

    tokenizer = Tokenizer.from_file(queries.tokenizer_file(queries.WORD_TOKENIZER))
    chunks = corpus_pipeline.STAGES[-1][1](spark, docs_df, "").collect()
    assert {row.doc_id: np.frombuffer(row.ids, "<u4").tolist() for row in chunks} == {
        doc_id: [*tokenizer.encode(text, add_special_tokens=False).ids, 0]
        for doc_id, text in expected.items()
    }


def test_rerun_resumes_from_failed_stage(spark, corpus_of, tmp_path, monkeypatch):
    data_dir = corpus_of(documents=[(n, "text") for n in range(6)])
    calls = []

    def first_stage(spark, docs_df, data_dir):
        calls.append("first")
        return docs_df.filter("doc_id > 1")

    def second_stage(spark, docs_df, data_dir):
        calls.append("second")
        should_succeed = (col("doc_id") < 5) | lit(calls.count("second") > 1)
        return docs_df.filter(
            when(should_succeed, True).otherwise(raise_error("stopped"))
        )

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("first", first_stage), ("second", second_stage)]
    )
    with pytest.raises(Exception, match="stopped"):
        corpus_pipeline.run_and_save_stages(spark, data_dir, str(tmp_path))
    results = corpus_pipeline.run_and_save_stages(spark, data_dir, str(tmp_path))
    assert calls == ["first", "second", "second"]
    assert sorted(row.doc_id for row in results["second"].collect()) == [2, 3, 4, 5]


def test_empty_input_returns_no_rows(spark, empty_corpus):
    assert corpus_pipeline.run(spark, empty_corpus).collect() == []
