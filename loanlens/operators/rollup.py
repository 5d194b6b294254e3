"""Aggregate child rows by parent key into a row count and statistics for each measure.

All statistics use map-side partial aggregation, so even a skewed key that holds a third of the table
shuffles only one row per task.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlens.functions import sql
from loanlens.functions.measures import as_number
from loanlens.operators.columns import (
    NON_FEATURE_COLUMNS,
    numeric_columns,
    require_columns,
)
from loanlens.operators.joins import left_join_skewed

STATISTICS = ("mean", "max", "min")

# Partial aggregates used to derive the final statistics, each mapped to its merge function.
_MERGE_FUNCTIONS = {"sum": "sum", "count": "sum", "max": "max", "min": "min"}


@dataclass(frozen=True)
class Rollup:
    """An aggregation that computes ``PREFIX_record_count`` and ``PREFIX_MEASURE_STATISTIC`` per non-null ``key``.

    ``measures`` maps a name to its per-row SQL expression, and ``statistics`` are names of SQL aggregate
    functions. Statistics ignore null and NaN, and are null if no value remains.
    """

    key: str
    prefix: str
    measures: Mapping[str, str]
    statistics: Sequence[str] = STATISTICS

    @classmethod
    def of_numeric_columns(cls, df: DataFrame, key: str, prefix: str) -> Rollup:
        """Create a rollup over the numeric and boolean columns of ``df``, excluding IDs and the label."""
        require_columns(df, [key], "The table to roll up")
        measure_columns = numeric_columns(df, exclude=(key, *NON_FEATURE_COLUMNS))
        return cls(
            key,
            prefix,
            {name.lower(): sql.identifier(name) for name in measure_columns},
        )

    @property
    def count_name(self) -> str:
        return f"{self.prefix}_record_count"

    @property
    def aggregates(self) -> dict[str, str]:
        """The aggregate expression for each feature, in output order."""
        return {self.count_name: "count(*)"} | self._per_measure(self.statistics)

    @property
    def features(self) -> tuple[str, ...]:
        return tuple(self.aggregates)

    def apply(self, df: DataFrame) -> DataFrame:
        """Return one row per key with one column per feature. Supports streaming DataFrames."""
        return aggregate_measures(df, self.key, self.measures, self.aggregates)

    def apply_packed(self, df: DataFrame, features: Collection[str]) -> DataFrame:
        """Return one row per key with ``features`` packed, in order, into an array column named after the prefix."""
        aggregates = self.aggregates
        packed_expr = sql.array((aggregates[name] for name in features), "double")
        return aggregate_measures(
            df, self.key, self.measures, {self.prefix: packed_expr}
        )

    def apply_by_measure(self, df: DataFrame) -> DataFrame:
        """Return one row per key with the record count and one array of statistics per measure."""
        array_exprs = {
            f"{self.prefix}_{name}": sql.array(
                (f"{stat}({sql.identifier(name)})" for stat in self.statistics),
                "double",
            )
            for name in self.measures
        }
        return aggregate_measures(
            df, self.key, self.measures, {self.count_name: "count(*)", **array_exprs}
        )

    def totals(self, df: DataFrame) -> DataFrame:
        """Compute partial aggregates per key, which can be updated incrementally without rereading ``df``."""
        return aggregate_measures(
            df,
            self.key,
            self.measures,
            {self.count_name: "count(*)"} | self._per_measure(_MERGE_FUNCTIONS),
        )

    def merge_totals(
        self, totals_df: DataFrame, counter_columns: Sequence[str] = ()
    ) -> DataFrame:
        """Merge partial aggregates by key. ``counter_columns`` are additional columns to sum."""
        merge_functions = {self.count_name: "sum"}
        merge_functions |= {
            self._name(m, stat): function
            for m in self.measures
            for stat, function in _MERGE_FUNCTIONS.items()
        }
        merge_functions |= dict.fromkeys(counter_columns, "sum")
        merge_exprs = {
            name: f"{function}({sql.identifier(name)})"
            for name, function in merge_functions.items()
        }
        return totals_df.groupBy(sql.identifier(self.key)).agg(
            *map(F.expr, sql.alias_expressions(merge_exprs))
        )

    def finish_totals(self, totals_df: DataFrame) -> DataFrame:
        """Add mean columns to the partial aggregates, completing the features for the default statistics."""
        mean_exprs = {}
        for measure in self.measures:
            sum_column, count_column = (
                sql.identifier(self._name(measure, stat)) for stat in ("sum", "count")
            )
            mean_exprs[self._name(measure, "mean")] = (
                f"try_divide({sum_column}, {count_column})"
            )
        return totals_df.selectExpr("*", *sql.alias_expressions(mean_exprs))

    def _per_measure(self, functions: Collection[str]) -> dict[str, str]:
        return {
            self._name(measure, function): f"{function}({sql.identifier(measure)})"
            for measure in self.measures
            for function in functions
        }

    def _name(self, measure: str, statistic: str) -> str:
        return f"{self.prefix}_{measure}_{statistic}"


def aggregate_measures(
    df: DataFrame, key: str, measures: Mapping[str, str], aggregates: Mapping[str, str]
) -> DataFrame:
    """Evaluate ``measures`` per row as doubles, with NaN as null, then compute ``aggregates`` per non-null key."""
    key = sql.identifier(key)
    measure_exprs = {
        name: as_number(expression) for name, expression in measures.items()
    }
    measures_df = df.where(f"{key} IS NOT NULL").selectExpr(
        key, *sql.alias_expressions(measure_exprs)
    )
    return measures_df.groupBy(key).agg(*map(F.expr, sql.alias_expressions(aggregates)))


def join_child_summaries(
    links_df: DataFrame, summaries_df: DataFrame, parent_key: str, child_key: str
) -> DataFrame:
    """Left join parent-child links to per-child summaries, as the intermediate step of a two-level rollup.

    Links without a summary are kept with null measures; summaries without a link are dropped.
    Aggregating the result by ``parent_key`` weights every link equally.
    """
    valid_links_df = links_df.select(parent_key, child_key).where(
        f"{sql.identifier(parent_key)} IS NOT NULL"
    )
    return left_join_skewed(valid_links_df, summaries_df, [child_key])
