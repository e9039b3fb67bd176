import pytest

import corpus_pipeline
from tests.llm import brute_force
from tests.llm.corpus import sort_rows, documents, edge_case_documents, stored
from tillworks.llm.queries import read_corpus_table
from tillworks.session import materialize_as_parquet


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/sf0.01"


def test_each_stage_processes_previous_stage_output(spark, folder):
    tables = [read_corpus_table(spark, folder, "documents")]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        tables.append(materialize_as_parquet(stage(spark, tables[-1], folder)))
        assert tables[-1].dtypes == tables[0].dtypes
    raw, filtered, deduped, clean, redacted = (
        sort_rows(df.select("doc_id", "text")) for df in tables
    )

    labels = stored(folder, "labels", "doc_id", "quality")
    assert set(filtered) < set(raw)
    assert sum(
        (doc_id in dict(filtered)) == label for doc_id, label in labels
    ) > 0.99 * len(labels)
    groups = brute_force.near_duplicates(filtered)
    assert (
        filtered
        != deduped
        == [row for row, (i, _, group) in zip(filtered, groups) if i == group]
    )
    hits = brute_force.contamination(
        deduped, stored(folder, "benchmark", "item_id", "text"), 10
    )
    assert (
        deduped
        != clean
        == [row for row, (_, _, n_hit, _) in zip(deduped, hits) if not n_hit]
    )
    ids_with_secrets = {
        doc_id for doc_id, text in clean if brute_force.find_strong_secrets(text)
    }
    assert (
        ids_with_secrets
        and {doc_id for doc_id, _ in set(redacted) ^ set(clean)} == ids_with_secrets
    )
    assert not any(brute_force.find_strong_secrets(text) for _, text in redacted)
    assert tables[-1].filter("n_chars != length(text)").isEmpty()

    packed = corpus_pipeline.run(spark, folder).filter("start = 0").select("doc_id")
    assert sort_rows(packed) == sort_rows(tables[-1].select("doc_id"))


@pytest.mark.parametrize("rows", [edge_case_documents(), []], ids=["odd", "empty"])
def test_all_stages_handle_edge_cases_and_empty_tables(spark, folder, rows):
    docs = documents(spark, rows)
    *filters, (_, pack) = corpus_pipeline.STAGES
    for _, stage in filters:
        result = stage(spark, docs, folder)
        assert result.dtypes == docs.dtypes and set(sort_rows(result)) <= set(
            sort_rows(docs)
        )
    assert sort_rows(corpus_pipeline.redact_secrets(spark, docs, folder)) == sort_rows(
        docs
    )
    assert pack(spark, docs, folder).filter("start = 0").count() == len(rows)
