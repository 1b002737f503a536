"""A star schema (a fact table and its dimension tables), loaded incrementally in batches of years.

Dimensions are append-only, and a load extends them before writing its facts. The facts become visible once their
version is committed, replacing all earlier facts for the same years. Referential integrity therefore holds wherever a
load fails, and surrogate keys are never reused or changed. Concurrent writers to the same store are not supported.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, element_at, explode, lit, split

from panelkit.errors import InputError
from panelkit.operators.grid import in_years, year_list
from panelkit.operators.hot_keys import skew_aware_lookup, with_row_number
from panelkit.operators.reshape import union_all
from panelkit.session import run_in_parallel
from panelkit.sources.versioned import VersionedFolder

# Natural key columns of each dimension, replaced by a surrogate key in the fact table.
DIMENSIONS = {"area": ("state", "district"), "segment": ("sex", "age", "ethnicity")}

# An area has at most one fact per source, year and segment, whereas a single segment may account for most facts.
_UNSKEWED_DIMENSION = "area"

_FACT_SCHEMA = "source string, year int, area_key long, segment_key long, amount double"


class StarStore:
    """The fact table and the two dimension tables stored under ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._dimensions = {
            name: VersionedFolder(spark, f"{path}/{name}") for name in DIMENSIONS
        }
        self._loads = VersionedFolder(spark, f"{path}/fact")

    def load(self, df: DataFrame, years: Sequence[int]) -> None:
        """Replace the facts for ``years`` with those in ``df``. A year with no rows in ``df`` is cleared.

        ``df`` must be materialized and have natural keys rather than surrogate keys.
        """
        df = df.filter(in_years(years))
        run_in_parallel(
            self.spark, [partial(self._extend, name, df) for name in DIMENSIONS]
        )
        for name, join_keys in DIMENSIONS.items():
            df = skew_aware_lookup(
                df, self.dimension(name), join_keys, even=name == _UNSKEWED_DIMENSION
            ).drop(*join_keys)
        years_df = self.spark.range(1, numPartitions=1).select(
            explode(year_list(years)).alias("year")
        )
        parts = [
            df.withColumn("part", lit("facts")),
            years_df.withColumn("part", lit("years")),
        ]
        self._loads.commit(
            union_all(parts).sortWithinPartitions("part", "year"),
            "load",
            partition_by=["part"],
        )

    def dimension(self, name: str) -> DataFrame:
        """Read the ``area`` or ``segment`` dimension table."""
        if not self._dimensions[name].exists():
            raise InputError(
                f"nothing has been loaded into {self._dimensions[name].path}"
            )
        return self.spark.read.parquet(*self._dimensions[name].versions)

    def facts(self) -> DataFrame:
        """Read the facts from each year's latest load. Facts in fully superseded loads are not scanned."""
        if not self._loads.exists():
            raise InputError(f"nothing has been loaded into {self._loads.path}")
        years_df = self.spark.read.schema("year int").parquet(
            *(f"{load}/part=years" for load in self._loads.versions)
        )
        load_name = element_at(split("_metadata.file_path", "/"), -3)
        latest_df = (
            years_df.select("year", load_name.alias("name"))
            .groupBy("year")
            .agg(F.max("name").alias("name"))
        )
        reader = self.spark.read.schema(f"{_FACT_SCHEMA}, part string")
        return union_all(
            reader.parquet(f"{self._loads.path}/{name}").filter(
                (col("part") == "facts") & in_years(years)
            )
            for name, years in latest_df.groupBy("name")
            .agg(collect_list("year"))
            .collect()
        ).drop("part")

    def labelled_facts(self) -> DataFrame:
        """Return the facts joined with their dimension attributes."""
        df = self.facts()
        for name in DIMENSIONS:
            df = skew_aware_lookup(
                df,
                self.dimension(name),
                [f"{name}_key"],
                even=name == _UNSKEWED_DIMENSION,
            )
        return df

    def _extend(self, name: str, facts_df: DataFrame) -> None:
        """Append new dimension members from ``facts_df``, assigning the next surrogate keys in natural key order."""
        members_df = facts_df.select(*DIMENSIONS[name]).distinct()
        table = self._dimensions[name]
        key = f"{name}_key"
        max_key = 0
        if table.exists():
            members_df = members_df.join(
                self.dimension(name), members_df.columns, "left_anti"
            )
            max_key = self.dimension(name).count()
        numbered_df = with_row_number(members_df, [], members_df.columns, key)
        table.commit(
            numbered_df.select(
                (col(key) + max_key).cast("long").alias(key), *members_df.columns
            ),
            "members",
        )
