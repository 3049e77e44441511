"""Conversions between scalar columns, ML vectors and strings."""

from collections.abc import Collection, Sequence

from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column
from pyspark.sql.functions import array_join, concat, lit


def slot_metadata(
    feature_names: Sequence[str], nominal_features: Collection[str] = ()
) -> dict:
    """Build `pyspark.ml` column metadata that names each feature in a vector and marks it as nominal or numeric."""
    attrs_by_type: dict[str, list[dict]] = {}
    for idx, name in enumerate(feature_names):
        attrs_by_type.setdefault(
            "nominal" if name in nominal_features else "numeric", []
        ).append({"idx": idx, "name": name})
    return {"ml_attr": {"attrs": attrs_by_type, "num_attrs": len(feature_names)}}


def class_metadata(num_classes: int) -> dict:
    """Build column metadata that sets the number of classes, even if some are absent from the training set."""
    return {"ml_attr": {"type": "nominal", "num_vals": num_classes}}


def slot_columns(vector: Column, feature_names: Sequence[str]) -> list[Column]:
    """Expand a vector into one named double column per feature."""
    values = vector_to_array(vector)
    return [values[idx].alias(name) for idx, name in enumerate(feature_names)]


def vector_to_string(vector: Column) -> Column:
    """Serialize a vector as `[v0,v1,...]` for formats that have no vector type."""
    return concat(
        lit("["),
        array_join(vector_to_array(vector).cast("array<string>"), ","),
        lit("]"),
    )
