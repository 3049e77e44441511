"""Encode input columns as feature vectors for classifiers."""

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tabml.operators.slots import SlotAssembler
from tabml.operators.vocabulary import Vocabulary
from tabml.sources.filesystem import read_metadata, write_note


@dataclass(frozen=True)
class FeatureLayout:
    """Feature vector layout: the frequency indices of the `indexed` columns, followed by the `numeric` columns.

    `indexed` maps each input column to its slot name.
    """

    indexed: Mapping[str, str]
    numeric: Sequence[str] = ()

    @property
    def columns(self) -> list[str]:
        """The input columns, in slot order."""
        return [*self.indexed, *self.numeric]

    @property
    def slots(self) -> list[str]:
        """The slot names, in order."""
        return [*self.indexed.values(), *self.numeric]


@dataclass(frozen=True)
class FeatureEncoder:
    """A feature layout and its fitted vocabulary, shared by training and scoring to prevent training-serving skew."""

    layout: FeatureLayout
    vocabulary: Vocabulary

    @classmethod
    def fit(
        cls, layout: FeatureLayout, *dfs: DataFrame, also_index: Sequence[str] = ()
    ) -> "FeatureEncoder":
        """Fit a vocabulary on the union of `dfs` for the layout's indexed columns and those in `also_index`."""
        columns = [*layout.indexed, *also_index]
        union_df = dfs[0].select(*columns)
        for df in dfs[1:]:
            union_df = union_df.unionByName(df.select(*columns))
        return cls(layout, Vocabulary.fit(union_df, columns))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "FeatureEncoder":
        """Load a saved encoder from `path`."""
        return cls(
            FeatureLayout(**read_metadata(spark, f"{path}/layout.json")),
            Vocabulary.load(spark, f"{path}/vocabulary"),
        )

    def save(self, path: str) -> None:
        """Save the layout and vocabulary under `path`."""
        self.vocabulary.save(f"{path}/vocabulary")
        layout = {
            "indexed": dict(self.layout.indexed),
            "numeric": list(self.layout.numeric),
        }
        write_note(self.vocabulary.table.sparkSession, f"{path}/layout.json", layout)

    def transform(
        self, df: DataFrame, nominal: Collection[str] = (), finite: bool = False
    ) -> DataFrame:
        """Add the index columns and assemble `features` with `SlotAssembler`.

        Null and unseen values are indexed after all known values.
        """
        indexed_df = self.vocabulary.encode(df, self.layout.indexed, unseen="last")
        return SlotAssembler(
            self.layout.slots, nominalCols=list(nominal), finite=finite
        ).transform(indexed_df)
