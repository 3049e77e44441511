"""Test that each corpus pipeline stage takes effect, preserves clean documents and handles edge cases."""

import pytest

import corpus_pipeline
from tabml.llm.piece_encoding import decode_pieces
from tabml.llm.piece_model import PieceModel
from tabml.llm.queries import read_table
from tabml.sources.scratch import materialize
from tests.llm.helpers import read_table_rows
from tests.llm.piece_models import public_model


def test_pipeline_end_to_end(spark, medium_dir):
    tokenised_df = corpus_pipeline.run(spark, medium_dir)
    rows = (
        decode_pieces(tokenised_df, PieceModel.parse(public_model()))
        .select("doc_id", "decoded", "lossless")
        .collect()
    )
    output_texts = {row.doc_id: row.decoded for row in rows}
    assert all(row.lossless for row in rows) and len(set(output_texts.values())) == len(
        rows
    )

    input_texts = {
        doc["doc_id"]: doc["text"] for doc in read_table_rows(medium_dir, "documents")
    }
    labels = {
        label["doc_id"]: label["quality"]
        for label in read_table_rows(medium_dir, "labels")
    }
    good_retained, poor_retained = (
        [doc_id in output_texts for doc_id in labels if labels[doc_id] == quality]
        for quality in (1, 0)
    )
    assert sum(good_retained) > 0.85 * len(good_retained) and sum(
        poor_retained
    ) < 0.03 * len(poor_retained)

    items = [item["text"] for item in read_table_rows(medium_dir, "benchmark")]
    contaminated_ids = {
        doc_id
        for doc_id in output_texts
        if any(item in input_texts[doc_id] for item in items)
    }
    assert contaminated_ids and not any(
        item in text for text in output_texts.values() for item in items
    )
    assert sum(
        text != input_texts[doc_id] for doc_id, text in output_texts.items()
    ) <= 2 * len(contaminated_ids)


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_edge_case_rows_and_empty_tables(spark, small_dir, name, stage):
    source_df = read_table(spark, small_dir, "documents")
    good_ids = {
        label["doc_id"]
        for label in read_table_rows(small_dir, "labels")
        if label["quality"] == 1
    }
    long_text = "\n".join(
        doc["text"]
        for doc in read_table_rows(small_dir, "documents")
        if doc["doc_id"] in good_ids
    )
    rows = [
        (None,) * 5,
        (1, "", "en", "a", 0),
        (1, "", "en", "a", 0),
        (2, long_text, None, None, None),
    ]
    docs_df = spark.createDataFrame(rows, source_df.schema).selectExpr(
        "*", "1 as score", "2 as row", "3 as salt", "4 as ids"
    )
    result_df = materialize(stage(spark, docs_df, small_dir))
    assert result_df.filter("doc_id = 2").count() == 1
    assert result_df.dtypes == docs_df.dtypes or name == corpus_pipeline.STAGES[-1][0]
    assert stage(spark, docs_df.limit(0), small_dir).isEmpty()
