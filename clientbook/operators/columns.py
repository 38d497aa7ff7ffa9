"""Helpers for projecting and transforming wide DataFrames."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clientbook.functions.text import standard_name
from clientbook.layout import Schema

# Up to this many columns, each gets its own generated code and can be pruned separately.
_MAX_SEPARATE_COLUMNS = 10


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def columns_to_array(columns: Iterable[str]) -> Column:
    """Pack the named columns into a single array column."""
    return F.expr(f"array({', '.join(map(quoted, columns))})")


def wide_columns_to_array(columns: Sequence[str]) -> Column:
    """Pack many columns like `columns_to_array`, but exclude the projection from whole-stage codegen.

    Fusing it with adjacent operators would generate a method too large to JIT-compile, leaving it interpreted.
    Spark skips whole-stage codegen for a projection that contains a lambda and splits it into small methods.
    """
    first, *rest = map(quoted, columns)
    return F.expr(
        f"array({', '.join([f'transform(array({first}), cell -> cell)[0]', *rest])})"
    )


def column_names_array(columns: Iterable[str]) -> Column:
    """Return the column names as a constant array."""
    return F.split(F.lit(" ".join(columns)), " ")


def _cast(name: str, source_type: str, target_type: str) -> str:
    if source_type == target_type:
        return quoted(name)
    if target_type == "string" and source_type in ("double", "float"):
        # A plain cast would use scientific notation (1.2345678E7), which the text parsers misread as another number.
        return f"format_number(CAST(CAST({quoted(name)} AS string) AS double), '0.{'#' * 20}')"
    return f"CAST({quoted(name)} AS {target_type})"


def cast_to_text(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Cast any non-string `columns` to strings, formatted as they would be in a spreadsheet."""
    source_types = {
        name: dtype
        for name, dtype in df.dtypes
        if dtype != "string" and name in columns
    }
    cast_exprs = {
        name: F.expr(_cast(name, dtype, "string"))
        for name, dtype in source_types.items()
    }
    return df.withColumns(cast_exprs) if cast_exprs else df


def optimizer_barrier(expr: Column) -> Column:
    """Wrap an expression in a generator so that the optimizer can't inline it.

    Catalyst inlines an ordinary expression into every downstream filter, once per reference. It
    can't do that with a generator's output, but it also can't prune that output when it is unused.
    """
    return F.explode(F.array(expr))


def map_columns(
    df: DataFrame,
    columns: Sequence[str],
    func: Callable[[Column], Column],
    prefix: str = "",
    pin: bool = False,
) -> DataFrame:
    """Cast `columns` to strings and apply `func` to each, naming each result `prefix` plus the column name.

    Large column sets are transformed as one array, wrapped in `optimizer_barrier` if `pin` is set. One expression
    per column would exceed the JVM's method size limit and take longer to compile than to run.
    """
    df = cast_to_text(df, columns)
    if len(columns) <= _MAX_SEPARATE_COLUMNS:
        return (
            df.withColumns({prefix + name: func(F.col(name)) for name in columns})
            if columns
            else df
        )
    values = F.transform(columns_to_array(columns), lambda value: func(value))
    mapped = df.withColumn("_mapped", optimizer_barrier(values) if pin else values)
    exprs = {name: quoted(name) for name in df.columns}
    exprs |= {
        prefix + name: f"_mapped[{index}] AS {quoted(prefix + name)}"
        for index, name in enumerate(columns)
    }
    return mapped.selectExpr(*exprs.values())


def conform_to_schema(
    df: DataFrame, schema: Schema, keep_extra: bool = False
) -> DataFrame:
    """Select and cast columns to match `schema`.

    Missing columns become null. Extra columns are dropped, or appended at the end if `keep_extra` is set.
    """
    source_types = dict(df.dtypes)

    def build_column_expr(name: str, dtype: str) -> str:
        expr = (
            _cast(name, source_types[name], dtype)
            if name in source_types
            else f"CAST(NULL AS {dtype})"
        )
        return expr if source_types.get(name) == dtype else f"{expr} AS {quoted(name)}"

    extra_columns = [
        quoted(name) for name in source_types if keep_extra and name not in schema
    ]
    return df.selectExpr(
        *(build_column_expr(name, dtype) for name, dtype in schema.items()),
        *extra_columns,
    )


def filter_without_pushdown(df: DataFrame, condition: Column) -> DataFrame:
    """Filter rows without predicate pushdown or constraint propagation.

    Use this for conditions that are expensive or span many columns. For an ordinary filter, Catalyst infers a
    constraint for each combination of column aliases, which effectively hangs planning with 80 columns.
    """
    return df.withColumn(
        "_kept", F.explode(F.when(condition, F.array(F.lit(True))))
    ).drop("_kept")


def first_match(cases: Iterable[tuple[Column, Column | str]]) -> Column:
    """Build a CASE WHEN expression that returns the value of the first matching case, or null."""
    (condition, value), *rest = cases
    result = F.when(condition, value)
    for condition, value in rest:
        result = result.when(condition, value)
    return result


def aggregate_by_level(
    df: DataFrame, levels: Mapping[str, str], aggregates: Sequence[Column]
) -> DataFrame:
    """Compute a grand total (`level` "all") and nested subtotals. `levels` maps level names to grouping keys.

    Unlike `rollup`, this returns the grand total for empty input too. It adds a placeholder row
    to do so, which means `aggregates` must ignore nulls.
    """
    depth = F.col("_depth")
    exploded = df.withColumn(
        "_depth", F.explode(F.sequence(F.lit(0), F.lit(len(levels))))
    )
    exploded = exploded.unionByName(
        df.sparkSession.range(1, numPartitions=1).toDF("_depth"),
        allowMissingColumns=True,
    )
    keys = [
        F.when(depth > index, F.col(key)).alias(key)
        for index, key in enumerate(levels.values())
    ]
    return exploded.groupBy(
        column_names_array(["all", *levels])[depth].alias("level"), *keys
    ).agg(*aggregates)


def with_standard_names(df: DataFrame) -> DataFrame:
    """Normalize spreadsheet headers to standard column names. Raises ValueError if two names collide."""
    names_expr = F.transform(F.lit(df.columns), standard_name)
    (names,) = df.sparkSession.range(1, numPartitions=1).select(names_expr).first()
    if duplicates := sorted({name for name in names if names.count(name) > 1}):
        raise ValueError(
            f"several headers stand for the same column: {', '.join(duplicates)}"
        )
    return df.toDF(*names)
