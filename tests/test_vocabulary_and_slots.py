"""Tests for frequency-ordered category indexing and feature vector assembly."""

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import StringIndexer
from pyspark.ml.linalg import Vectors

from tabml.models.encoding import FeatureEncoder, FeatureLayout
from tabml.operators.slots import (
    SlotAssembler,
    build_category_table,
    fit_slot_categories,
)
from tabml.operators.vocabulary import MAX_INLINE_VALUES, Vocabulary
from tabml.plans.incidents import IncidentFieldExtractor, label_lines
from tabml.schemas import LINES, to_ddl
from tabml.sources.tables import create_local_dataframe
from tests.helpers import assert_same_rows, rows_of


@pytest.fixture(scope="module")
def rows(spark):
    """Return a DataFrame where `few` has a vocabulary small enough to inline and `many` requires a lookup join."""
    return spark.range(3000).selectExpr(
        "id", "id * id % 11 as few", "if(id % 3 = 0, 'hot', string(id % 700)) as many"
    )


@pytest.fixture(scope="module")
def vocabulary(rows):
    return Vocabulary.fit(rows, ["few", "many"])


def test_vocabulary_breaks_ties_lexicographically_and_excludes_nulls(spark):
    values = [
        (9, True, "😀"),
        (10, False, "￮"),
        (2, None, ""),
        (2, None, None),
        (None, None, None),
    ]
    df = create_local_dataframe(spark, values, "number int, flag boolean, text string")
    expected = {
        "number": ["2", "10", "9"],
        "flag": ["false", "true"],
        "text": ["", "￮", "😀"],
    }
    assert Vocabulary.fit(df, df.columns).lists == expected


def test_indexes_match_string_indexer(rows, as_if_large):
    vocab = Vocabulary.fit(rows, ["few", "many"])
    assert vocab.sizes["few"] <= MAX_INLINE_VALUES < vocab.sizes["many"]
    expected_df = (
        StringIndexer(inputCols=["few", "many"], outputCols=["a", "b"])
        .fit(rows)
        .transform(rows)
    )
    assert_same_rows(vocab.encode(rows, {"few": "a", "many": "b"}), expected_df)


@pytest.mark.parametrize("column", ["few", "many"])
def test_saved_vocabulary_decodes_indexes(spark, rows, vocabulary, tmp_path, column):
    vocabulary.save(str(tmp_path))
    encoded_df = vocabulary.encode(rows, {column: "index"}).select("id", "index")
    decoded_df = (
        Vocabulary.load(spark, str(tmp_path))
        .decode(encoded_df, column, "index", "value")
        .drop("index")
    )
    assert_same_rows(decoded_df, rows.selectExpr("id", f"string({column}) as value"))


@pytest.mark.parametrize("column", ["few", "many"])
def test_unseen_values(spark, vocabulary, column):
    unseen_df = create_local_dataframe(
        spark, [(-5, "-5"), (None, None)], "few bigint, many string"
    )

    def encode_unseen(policy):
        return [
            row.at
            for row in vocabulary.encode(unseen_df, {column: "at"}, policy).collect()
        ]

    assert encode_unseen("null") == [None, None]
    assert encode_unseen("last") == [vocabulary.sizes[column]] * 2
    with pytest.raises(SparkRuntimeException, match=f"unseen value in {column}"):
        encode_unseen("error")
    with pytest.raises(ValueError, match="unseen"):
        encode_unseen("skip")


def test_empty_vocabulary_encodes_all_values_as_null(rows):
    encoded_df = Vocabulary.fit(rows.limit(0), ["few"]).encode(rows, {"few": "at"})
    assert rows_of(encoded_df.select("at").distinct()) == [(None,)]


def test_encoder_counts_frequencies_across_all_inputs(spark):
    schema = "name string, size double"
    first_df, second_df = (
        create_local_dataframe(spark, [(name, 0.5) for name in names], schema)
        for names in ("aab", "bbc")
    )
    encoder = FeatureEncoder.fit(
        FeatureLayout({"name": "name_index"}, ["size"]), first_df, second_df
    )
    vectors = {
        row.name: list(row.features)
        for row in encoder.transform(first_df.union(second_df)).collect()
    }
    assert vectors == {"b": [0, 0.5], "a": [1, 0.5], "c": [2, 0.5]}


def test_assembler_preserves_column_order_and_sets_attribute_types(spark):
    df = create_local_dataframe(
        spark, [(0, "2.5", True)], "zero int, text string, flag boolean"
    )
    assembled_df = SlotAssembler(
        ["flag", "zero", "text"], nominalCols=["flag"]
    ).transform(df)
    assert assembled_df.first().features == Vectors.dense(1, 0, 2.5)
    assert assembled_df.schema["features"].metadata["ml_attr"]["attrs"] == {
        "nominal": [{"idx": 0, "name": "flag"}],
        "numeric": [{"idx": 1, "name": "zero"}, {"idx": 2, "name": "text"}],
    }


@pytest.mark.parametrize(
    "stage",
    [SlotAssembler(["missing"], strict=False), IncidentFieldExtractor(strict=False)],
)
def test_non_strict_stages_pass_through_when_input_columns_are_missing(spark, stage):
    assert stage.transform(spark.range(1)).columns == ["id"]


def test_stages_work_in_saved_pipeline(spark, tmp_path):
    header = "Y,X,PdDistrict,DayOfWeek,Category,Dates"
    lines_df = create_local_dataframe(
        spark, [(1, "f", "2,1,NORTH,Sunday,THEFT,2024-01-07 10:00:00")], to_ddl(LINES)
    )
    labelled_df = label_lines(lines_df, header)
    stages = [
        IncidentFieldExtractor(header),
        SlotAssembler(["x_coord", "y_coord", "quarter", "weekend"]),
    ]
    Pipeline(stages=stages).fit(labelled_df).save(str(tmp_path / "pipeline"))
    assert list(
        PipelineModel.load(str(tmp_path / "pipeline"))
        .transform(labelled_df)
        .first()
        .features
    ) == [1, 2, 3, 1]


def test_low_cardinality_slots_are_indexed_with_zero_first(spark):
    df = create_local_dataframe(
        spark, [(-1, 1, 5), (0, 2, 7), (4, 3, 5), (4, 4, 6)], "a int, b int, c int"
    )
    assembled_df = SlotAssembler(df.columns).transform(df)
    indexer = fit_slot_categories(assembled_df, max_categories=3)
    category_map = {
        (slot, value): index
        for slot, value, index in build_category_table(spark, indexer).collect()
    }
    assert category_map == {
        (0, 0): 0,
        (0, -1): 1,
        (0, 4): 2,
        (2, 5): 0,
        (2, 6): 1,
        (2, 7): 2,
    }
    attrs = (
        indexer.transform(assembled_df)
        .schema["indexed_features"]
        .metadata["ml_attr"]["attrs"]
    )
    assert {
        attr_type: [slot["name"] for slot in slots]
        for attr_type, slots in attrs.items()
    } == {
        "nominal": ["a", "c"],
        "numeric": ["b"],
    }


@pytest.mark.parametrize("slots", [1, 5])
def test_finite_assembler_uses_interpreted_evaluation_for_only_one_slot(
    spark, capsys, slots
):
    literals = ["'NaN'", "'-Infinity'", "null", "'-0.0'", "'2.5'"][:slots]
    df = spark.range(1).selectExpr(
        *(f"double({literal}) as s{i}" for i, literal in enumerate(literals))
    )
    assembled_df = SlotAssembler(df.columns, finite=True).transform(df)
    assert str(assembled_df.first().features.values.tolist()) == str(
        [1e300, -1e300, 1e300, 0.0, 2.5][:slots]
    )
    assembled_df.explain(extended=True)
    assert f"transform(array(cast(s{slots - 1}#" in capsys.readouterr().out
