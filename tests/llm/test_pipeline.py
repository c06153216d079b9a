"""Test the pipeline stages on sample data with synthetic cases added, and on edge-case rows."""

import numpy as np
import pytest

import corpus_pipeline
from tests.llm.corpus import documents_frame, edge_case_documents, prose
from tests.support import group_rows, collect_records, collect_tuples
from tidegust.llm.encoding import ID_TYPE
from tidegust.runtime import materialize_as_table


def test_each_stage_removes_its_target_documents(spark, sample_dir, sample, plain_ids):
    clean_df = (
        sample["labels"]
        .filter("quality = 1 AND toxic = 0")
        .join(sample["documents"], "doc_id")
    )
    clean_df = (
        clean_df.filter("lang = 'en' AND n_chars BETWEEN 2000 AND 4000")
        .orderBy("doc_id")
        .limit(30)
    )
    clean_rows = collect_tuples(clean_df, "doc_id", "text")
    benchmark_text = sample["benchmark"].first().text
    words = clean_rows[0][1].split()
    reversed_words = words[::-1]
    cases_by_stage = {
        "quality_rules": [(2001, " | ".join(words)), (2002, "too short"), (-3, None)],
        "quality_classifier": [
            (2003, " ".join([*reversed_words[:150], "idiot scum trash clown"]))
        ],
        "near_duplicates": [
            (2004, clean_rows[0][1]),
            (2005, " ".join(["new", *words[1:]])),
        ],
        "decontamination": [
            (2006, " ".join([*reversed_words[150:250], benchmark_text]))
        ],
    }
    docs = documents_frame(
        spark, [*clean_rows, *sum(cases_by_stage.values(), []), *edge_case_documents()]
    )

    for name, stage in corpus_pipeline.STAGES[:-1]:
        input_ids = {doc_id for (doc_id,) in collect_tuples(docs, "doc_id")}
        input_dtypes = docs.dtypes
        docs = materialize_as_table(stage(spark, docs, sample_dir))
        removed_ids = input_ids - {
            doc_id for (doc_id,) in collect_tuples(docs, "doc_id")
        }
        assert removed_ids >= {doc_id for doc_id, _ in cases_by_stage[name]}, name
        assert docs.dtypes == input_dtypes

    retained_rows = set(collect_tuples(docs, "doc_id", "text")) & set(clean_rows)
    assert len(retained_rows) >= 26
    pieces = corpus_pipeline.STAGES[-1][1](spark, docs, sample_dir)
    by_document = group_rows(collect_records(pieces.orderBy("start")), "doc_id")
    assert set(by_document) == set(collect_tuples(docs, "doc_id"))
    for doc_id, text in retained_rows:
        ids = b"".join(piece["ids"] for piece in by_document[doc_id,])
        assert np.frombuffer(ids, ID_TYPE).tolist() == plain_ids(text)


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_each_stage_handles_edge_cases_in_isolation(spark, sample_dir, plain_ids, name):
    rows = [*edge_case_documents(), (20, prose(6, 300_000))]
    docs = documents_frame(spark, rows)
    result = dict(corpus_pipeline.STAGES)[name](spark, docs, sample_dir)
    if name == "packing":
        total_tokens = sum(len(plain_ids(text)) for _, text in rows)
        assert (
            sum(length for (length,) in collect_tuples(result, "length"))
            == total_tokens
        )
        return

    retained_rows = collect_tuples(result, "doc_id", "text")
    assert result.dtypes == docs.dtypes and set(retained_rows) <= set(rows)
    blank_rows = [row for row in retained_rows if not (row[1] or "").strip()]
    if name == "quality_rules":
        assert not blank_rows and retained_rows.count((11, prose(3))) in (0, 2)
    elif name == "quality_classifier":
        assert len(blank_rows) in (0, 4) and retained_rows.count((11, prose(3))) in (
            0,
            2,
        )
    else:
        expected = set(rows) if name == "near_duplicates" else rows
        assert sorted(retained_rows, key=str) == sorted(expected, key=str)


def test_empty_tables_produce_no_pieces(spark, sample, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        sample[name].limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    assert collect_tuples(corpus_pipeline.run(spark, str(tmp_path))) == []
