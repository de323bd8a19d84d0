"""Skew-resistant window operations that avoid processing a key's full history in one task.

A window partitioned by node or series sends a hot key, perhaps a third of all rows, to a single
task. This module splits each key's rows into consecutive slices and processes them in parallel.
Only one or two rows per slice are shuffled again to propagate results across slice boundaries.
The results match those of a plain window regardless of where the boundaries fall.
"""

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    isnotnull,
    isnull,
    lag,
    last,
    lead,
    lit,
    max_by,
    struct,
    when,
)

from ductflow.operators.skew import with_shuffle_hint
from ductflow.operators.slices import build_time_slice_column

Aggregate = Callable[[Column | str], Column]


@dataclass(frozen=True)
class Timeline:
    """A window partitioned by ``keys``, sorted by ``order`` and split into slices by ``slice_of``.

    Key and order columns must not be null, and ``slice_of`` must be non-decreasing in sort order.
    """

    keys: Sequence[str]
    order: Sequence[str]
    slice_of: Column

    @classmethod
    def of_readings(cls, source_df: DataFrame, keys: Sequence[str]) -> "Timeline":
        """Create a timeline ordered by ``ts`` for rows derived from the table ``source_df``."""
        return cls(keys, ("ts",), build_time_slice_column(source_df, ("ts",)))

    def neighbours(
        self,
        df: DataFrame,
        previous: Mapping[str, str] | None = None,
        following: Mapping[str, str] | None = None,
    ) -> DataFrame:
        """Add lag (``previous``) and lead (``following``) columns, given as ``{alias: column}``.

        ``df`` is shuffled once. Only the first and last row of each slice are shuffled again.
        """
        offset_specs = [
            (name, lag(column), "_first") for name, column in (previous or {}).items()
        ]
        offset_specs += [
            (name, lead(column), "_last") for name, column in (following or {}).items()
        ]
        slice_window = self._window("_slice").orderBy(*self.order)
        partial_df = self._sliced(df).withColumns(
            {
                "_first": lag("_slice").over(slice_window).isNull(),
                "_last": lead("_slice").over(slice_window).isNull(),
                **{name: expr.over(slice_window) for name, expr, _ in offset_specs},
            }
        )
        cross_slice_window = self._window().orderBy("_slice", "_last")
        boundary_df = partial_df.filter("_first OR _last").withColumns(
            {
                name: when(col(boundary_flag), expr.over(cross_slice_window)).otherwise(
                    col(name)
                )
                for name, expr, boundary_flag in offset_specs
            }
        )
        return (
            partial_df.filter("NOT (_first OR _last)")
            .union(boundary_df)
            .drop("_slice", "_first", "_last")
        )

    def last_before(self, df: DataFrame, **columns: str) -> DataFrame:
        """Add each column's last non-null value before the current row, given as ``alias=column``.

        ``df`` is scanned twice but shuffled once.
        """
        sliced_df = self._sliced(df)
        sort_key = struct(*self.order)
        last_values_df = sliced_df.groupBy(*self.keys, "_slice").agg(
            *(
                max_by(c, when(isnotnull(c), sort_key)).alias(n)
                for n, c in columns.items()
            )
        )
        slice_window = _rows_before(self._window("_slice").orderBy(*self.order))
        partial_df = sliced_df.withColumns(
            {n: _last_non_null(c).over(slice_window) for n, c in columns.items()}
        )
        return (
            self._with_earlier_slices(
                partial_df, last_values_df, columns, _last_non_null
            )
            .withColumns({name: coalesce(name, f"_earlier.{name}") for name in columns})
            .drop("_slice", "_earlier")
        )

    def running_total(self, df: DataFrame, **columns: str) -> DataFrame:
        """Add each column's cumulative sum, including the current row. ``df`` is scanned twice."""
        sliced_df = self._sliced(df)
        totals_df = sliced_df.groupBy(*self.keys, "_slice").agg(
            *(F.sum(column).alias(name) for name, column in columns.items())
        )
        slice_window = self._window("_slice").orderBy(*self.order)
        partial_df = sliced_df.withColumns(
            {n: F.sum(c).over(slice_window) for n, c in columns.items()}
        )
        return (
            self._with_earlier_slices(partial_df, totals_df, columns, F.sum)
            .withColumns(
                {n: F.expr(f"{n} + coalesce(_earlier.{n}, 0)") for n in columns}
            )
            .drop("_slice", "_earlier")
        )

    def runs(
        self,
        df: DataFrame,
        state_col: str,
        wanted: Column | None = None,
        **measures: tuple[Aggregate, Column | str],
    ) -> DataFrame:
        """Aggregate each run of consecutive rows with the same ``state_col`` (gaps and islands).

        Each output row has the keys, the state, ``run_rows`` and three values of the first order
        column: ``run_start``, ``run_end`` and ``next_start``, which is null for the key's last run.
        ``measures`` are given as ``name=(aggregate, column)``, with ``F.min``, ``F.max`` or ``F.sum``.

        ``wanted`` is a predicate on runs and must not reference ``next_start``. It is applied as
        soon as a run is known to be complete, which for most runs is before slices are merged.
        """
        wanted = lit(True) if wanted is None else wanted
        time_col = self.order[0]
        measures = {
            "run_start": (F.min, time_col),
            "run_end": (F.max, time_col),
            "run_rows": (F.sum, lit(1)),
            **measures,
        }

        def has_state_changed(window: WindowSpec) -> Column:
            return ~lag(state_col).over(window).eqNullSafe(col(state_col))

        slice_window = self._window("_slice").orderBy(*self.order)
        is_run_start = lag("_slice").over(slice_window).isNotNull() & has_state_changed(
            slice_window
        )
        partial_runs_df = (
            self._sliced(df)
            .withColumns(
                {"_opens": is_run_start, "_next": lead(time_col).over(slice_window)}
            )
            .withColumn("_piece", count_if("_opens").over(slice_window))
            .groupBy(*self.keys, "_slice", "_piece", state_col)
            .agg(
                F.expr("bool_or(_next IS NULL) AS _last"),
                F.max("_next").alias("_next"),
                *(
                    agg_func(column).alias(name)
                    for name, (agg_func, column) in measures.items()
                ),
            )
            # Only the first and last partial run of a slice can cross a slice boundary.
            .withColumn("_inner", F.expr("if(_piece = 0 OR _last, NULL, _slice)"))
            .filter(isnull("_inner") | wanted)
        )
        cross_slice_window = self._window("_inner").orderBy("_slice", "_piece")
        next_start = when(col("_last"), lead("run_start").over(cross_slice_window))
        return (
            partial_runs_df.withColumns(
                {
                    "_opens": (col("_piece") > 0)
                    | has_state_changed(cross_slice_window),
                    "_next": next_start.otherwise(col("_next")),
                }
            )
            .withColumn("_run", count_if("_opens").over(cross_slice_window))
            .groupBy(*self.keys, "_inner", "_run", state_col)
            .agg(
                F.expr("if(bool_or(_next IS NULL), NULL, max(_next)) AS next_start"),
                *(
                    agg_func(name).alias(name)
                    for name, (agg_func, _) in measures.items()
                ),
            )
            .filter(wanted)
            .drop("_inner", "_run")
        )

    def _with_earlier_slices(
        self,
        df: DataFrame,
        summaries_df: DataFrame,
        names: Iterable[str],
        agg_func: Aggregate,
    ) -> DataFrame:
        """Add an ``_earlier`` struct that aggregates the summaries of the key's preceding slices."""
        preceding_window = _rows_before(self._window().orderBy("_slice"))
        aggregates = struct(
            *(agg_func(name).over(preceding_window).alias(name) for name in names)
        )
        preceding_df = summaries_df.select(
            *self.keys, "_slice", aggregates.alias("_earlier")
        )
        # The window has already partitioned and sorted the rows as a sort-merge join requires.
        return df.join(with_shuffle_hint(preceding_df), ["_slice", *self.keys], "left")

    def _sliced(self, df: DataFrame) -> DataFrame:
        return df.withColumn("_slice", self.slice_of)

    def _window(self, *extra_keys: str) -> WindowSpec:
        # Extra keys go first: Spark's sort prefix is the first eight bytes of the first column,
        # and many names share that prefix.
        return Window.partitionBy(*extra_keys, *self.keys)


def _rows_before(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _last_non_null(column: Column | str) -> Column:
    return last(column, ignorenulls=True)
