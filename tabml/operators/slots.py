"""Feature vector assembly and categorical feature detection."""

from collections.abc import Sequence

from pyspark.ml import Transformer
from pyspark.ml.feature import VectorIndexer, VectorIndexerModel
from pyspark.ml.functions import array_to_vector
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCols, HasOutputCol
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, concat, expr, transform

from tabml.functions.numbers import made_finite
from tabml.functions.vectors import slot_metadata
from tabml.sources.tables import create_local_dataframe

MAX_CATEGORIES = 100


class SlotAssembler(
    Transformer,
    HasInputCols,
    HasOutputCol,
    DefaultParamsReadable,
    DefaultParamsWritable,
):
    """A transformer that assembles numeric, boolean or numeric string columns into a dense vector with named slots.

    Unlike `VectorAssembler`, it marks a slot as nominal only if it is listed in `nominalCols`, ignoring input metadata.
    A high-cardinality index can therefore be split on as a continuous feature.
    """

    nominalCols = Param(
        Params._dummy(),
        "nominalCols",
        "slots to declare nominal",
        TypeConverters.toListString,
    )
    finite = Param(
        Params._dummy(),
        "finite",
        "pass every slot through `made_finite`",
        TypeConverters.toBoolean,
    )
    strict = Param(
        Params._dummy(),
        "strict",
        "fail on a missing column instead of passing the table on",
        TypeConverters.toBoolean,
    )

    def __init__(
        self,
        inputCols: Sequence[str] = (),
        outputCol: str = "features",
        nominalCols: Sequence[str] = (),
        finite: bool = False,
        strict: bool = True,
    ) -> None:
        super().__init__()
        self._set(
            inputCols=list(inputCols),
            outputCol=outputCol,
            nominalCols=list(nominalCols),
        )
        self._set(finite=finite, strict=strict)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        input_cols = self.getInputCols()
        output_col = self.getOutputCol()
        if not self.getOrDefault(self.strict) and not set(input_cols) <= set(
            dataset.columns
        ):
            return dataset
        double_cols = [expr(f"cast(`{name}` as double)") for name in input_cols]
        values = array(*double_cols)
        if self.getOrDefault(self.finite):
            # `transform` is interpreted, so apply it to the last slot only. That is enough to stop codegen from fusing
            # the other slots into a single method, which would be too large for the JVM to compile.
            values = concat(
                array(*map(made_finite, double_cols[:-1])),
                transform(array(double_cols[-1:]), made_finite),
            )
        metadata = slot_metadata(input_cols, self.getOrDefault(self.nominalCols))
        return dataset.select(
            "*", array_to_vector(values).alias(output_col, metadata=metadata)
        )


def fit_slot_categories(
    features_df: DataFrame, max_categories: int = MAX_CATEGORIES
) -> VectorIndexerModel:
    """Fit an indexer for the `features` slots with at most `max_categories` values, ordered zero first, then ascending.

    The model's `transform` adds `indexed_features`, whose metadata marks each slot as categorical or continuous. A task
    stops tracking a slot once it exceeds the limit, so the fit is exact, takes one pass and uses bounded memory.
    """
    return VectorIndexer(
        inputCol="features", outputCol="indexed_features", maxCategories=max_categories
    ).fit(features_df)


def build_category_table(
    spark: SparkSession, indexer_model: VectorIndexerModel
) -> DataFrame:
    """Return a `slot, slot_value, category_index` row for every value of every categorical slot."""
    rows = [
        (slot, float(value), index)
        for slot, category_map in indexer_model.categoryMaps.items()
        for value, index in category_map.items()
    ]
    return create_local_dataframe(
        spark, rows, "slot int, slot_value double, category_index int"
    )
