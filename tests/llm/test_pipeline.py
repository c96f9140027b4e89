"""Tests for the corpus pipeline and its stages. The insults and the secret token are synthetic test data."""

from collections import Counter

import pytest
from tokenizers import Tokenizer

from corpus_pipeline import STAGES, run
from ledgerlake.llm.tables import resolve_tokenizer_path
from ledgerlake.sources.scratch import materialize
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_dataframe,
    generate_text,
    write_corpus,
)
from tests.support import collect_tuples

TEXTS = {
    id: generate_text(id) + " you dolt, you nitwit" * 2 * (id % 5 == 0)
    for id in range(200)
}
TEXTS |= {
    301: TEXTS[1],
    302: TEXTS[2].upper(),
    303: generate_text(303) + ' token = "Zq81xLm0Pw" end',
}
DOCUMENTS = [(id, text, "en", "only", len(text)) for id, text in TEXTS.items()]
EXPECTED_CLEAN_TEXTS = {
    id: text.replace("Zq81xLm0Pw", "[REDACTED]")
    for id, text in TEXTS.items()
    if id % 5 and id not in (301, 302)
}


@pytest.fixture(scope="module")
def corpus(tmp_path_factory):
    labels = [(id, 1, int(id % 5 == 0)) for id in range(120)]
    return write_corpus(
        tmp_path_factory.mktemp("corpus"), documents=DOCUMENTS, labels=labels
    )


def test_pipeline_tokenizes_filtered_deduplicated_and_redacted_documents(spark, corpus):
    rows = collect_tuples(run(spark, corpus), "doc_id", "token_ids")
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path())
    assert {
        id: tokenizer.decode(token_ids) for id, token_ids in rows
    } == EXPECTED_CLEAN_TEXTS
    assert set(Counter(id for id, _ in rows).values()) == {1, 2}
    assert len(rows) == pytest.approx(1.5 * len(EXPECTED_CLEAN_TEXTS), abs=1)


@pytest.mark.parametrize(("name", "stage"), STAGES)
def test_each_stage_handles_edge_case_rows_and_empty_tables(spark, corpus, name, stage):
    rows = (
        DOCUMENTS
        + DOCUMENTS[:3]
        + list(enumerate(EDGE_CASE_TEXTS, 400))
        + [(None, "no id")]
    )
    documents_df = create_dataframe(spark, "documents", rows)
    result_df = materialize(stage(spark, documents_df, corpus))
    assert name == STAGES[-1][0] or result_df.dtypes == documents_df.dtypes
    assert {id for (id,) in collect_tuples(result_df, "doc_id")} >= {
        *EXPECTED_CLEAN_TEXTS,
        403,
        404,
        405,
        406,
        407,
    }
    assert stage(spark, documents_df.limit(0), corpus).collect() == []
