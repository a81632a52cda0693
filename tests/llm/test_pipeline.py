"""Tests that each corpus pipeline stage applies its transformation and handles edge-case rows."""

from collections import Counter

import corpus_pipeline
from tallyhouse.llm.settings import TRAINING_TOKENIZER
from tallyhouse.storage.scratch import materialize
from tests.comparing import rows
from tests.llm.corpora import (
    CONFLICTING_COLUMN_NAMES,
    decoded,
    documents,
    make_edge_case_documents,
    reference_token_ids,
    generate_text,
    add_conflicting_columns,
    write_documents,
)

FOOTER = generate_text("footer", 8)


def test_each_stage_processes_previous_stage_output(spark):
    originals = [
        (
            1000 + n,
            f"{generate_text(n + 50, 1200)}\n{FOOTER}",
            "aa" if n % 2 else None,
            "src12",
        )
        for n in range(30)
    ]
    duplicates = [
        (2000, originals[0][1], "aa", "src12"),
        (2001, "tako " + originals[1][1], "aa", "src12"),
    ]
    seeded_rows = [
        *originals,
        *duplicates,
        (2002, FOOTER, "aa", "src12"),
        (2003, "1 2 3", "aa", "src12"),
    ]
    docs_df = add_conflicting_columns(
        documents(spark, [*seeded_rows, *make_edge_case_documents()])
    )
    stage_outputs = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        input_dtypes = docs_df.dtypes
        docs_df = materialize(stage(spark, docs_df, "unused"))
        stage_outputs[name] = rows(docs_df)
        assert docs_df.dtypes == input_dtypes
        assert all(
            row[4] == len(row[1]) and list(row[5:]) == CONFLICTING_COLUMN_NAMES
            for row in stage_outputs[name]
        )

    def get_seeded_rows_after(stage_name):
        return {
            row[0]: row[1:3]
            for row in stage_outputs[stage_name]
            if row[0] is not None and 1000 <= row[0] < 3000
        }

    assert get_seeded_rows_after("language_id") == {
        row[0]: (row[1], "aa") for row in seeded_rows[:-1]
    }
    without_footer = {
        row[0]: (row[1].removesuffix(f"\n{FOOTER}"), "aa")
        for row in originals + duplicates
    }
    assert get_seeded_rows_after("line_dedup") == without_footer
    assert set(get_seeded_rows_after("near_dedup")) == {row[0] for row in originals}
    assert max(Counter(row[1] for row in stage_outputs["near_dedup"]).values()) == 1
    assert set() < set(stage_outputs["mixing"]) < set(stage_outputs["near_dedup"])

    pieces = corpus_pipeline.STAGES[-1][1](spark, docs_df, "unused").collect()
    packed_tokens = Counter(
        (p.doc_id, p.start + pos, token)
        for p in pieces
        for pos, token in enumerate(decoded(p.ids))
    )
    encoded = (
        (row[0], [*reference_token_ids(row[1], TRAINING_TOKENIZER), 0])
        for row in stage_outputs["mixing"]
    )
    assert packed_tokens == Counter(
        (doc_id, pos, token) for doc_id, ids in encoded for pos, token in enumerate(ids)
    )


def test_downstream_stages_handle_unfiltered_edge_case_rows(spark):
    records = make_edge_case_documents()
    docs_df = add_conflicting_columns(documents(spark, records))

    def run_stage(stage):
        result_df = stage(spark, docs_df, "unused")
        assert result_df.dtypes == docs_df.dtypes
        return Counter(rows(result_df.select("doc_id", "text")))

    non_blank_docs = Counter(row[:2] for row in records if (row[1] or "").strip())
    assert run_stage(corpus_pipeline.remove_boilerplate) == non_blank_docs
    assert run_stage(corpus_pipeline.remove_near_duplicates) == Counter(
        {*non_blank_docs, (0, None)}
    )
    # The mixture leaf with the longest text holds over 90% of all words, so every other leaf is exhausted.
    exhausted_leaf_docs = non_blank_docs & Counter(
        row[:2] for row in records if row[2:] != (None, "src0")
    )
    assert (
        exhausted_leaf_docs < run_stage(corpus_pipeline.mix_sources) <= non_blank_docs
    )

    first_pieces_df = corpus_pipeline.pack_sequences(spark, docs_df, "unused").filter(
        "start = 0"
    )
    token_counts = [
        (row[0], len(reference_token_ids(row[1], TRAINING_TOKENIZER)) + 1)
        for row in records
    ]
    assert rows(first_pieces_df.select("doc_id", "doc_tokens")) == rows(token_counts)


def test_drops_page_with_only_boilerplate_and_blank_lines(spark):
    pages = [(n, f"{generate_text(n)}\n\n{FOOTER}") for n in range(6)] + [
        (6, f"{FOOTER}\n \n\n{FOOTER}")
    ]
    cleaned_df = corpus_pipeline.remove_boilerplate(
        spark, documents(spark, pages), "unused"
    )
    assert rows(cleaned_df.select("doc_id", "text")) == [
        (n, f"{generate_text(n)}\n") for n in range(6)
    ]


def test_empty_input_returns_no_pieces(spark, tmp_path):
    assert (
        rows(corpus_pipeline.run_pipeline(spark, write_documents(tmp_path, []))) == []
    )
