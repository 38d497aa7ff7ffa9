"""Build the full 108-column report and migrate rows stored with the legacy schema."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clientbook.functions.numbers import parse_amount, truncate_to_int
from clientbook.layout import (
    DERIVED_SCHEMA,
    REPORT_SCHEMA,
    SOURCE_COLUMNS,
    SOURCE_SCHEMA,
    STAMP_SCHEMA,
)
from clientbook.operators.columns import (
    conform_to_schema,
    quoted,
    wide_columns_to_array,
)
from clientbook.operators.commission import TIERS
from clientbook.operators.products import ACCOUNT, BILLING, CARD, TERMINAL, VOLUME
from clientbook.operators.rules import RuleSet, apply_rules

# Maps legacy column names to their current names.
RENAMED_COLUMNS = {
    "faixa_max": "faixa_maximo",
    "threshiold_cash_in": "threshold_cash_in",
    "threshold_saldo_medio": "thereshold_saldo_medio",
}


def _get_load_metadata_schema(df: DataFrame) -> dict[str, str]:
    return {name: dtype for name, dtype in STAMP_SCHEMA.items() if name in df.columns}


def enrich(
    df: DataFrame, keep_extra: bool = False, tier_rule_set: RuleSet = TIERS
) -> DataFrame:
    """Return the load metadata, the 80 source columns as given, and the 28 columns derived from them.

    Missing source columns are treated as null, and existing derived columns are recomputed.
    Extra columns are dropped unless `keep_extra` is set. This does not trigger a shuffle.
    """
    metadata = _get_load_metadata_schema(df)
    extra = [
        quoted(name)
        for name in df.columns
        if keep_extra and name not in metadata | REPORT_SCHEMA
    ]
    rule_sets = (VOLUME, CARD, TERMINAL, BILLING, ACCOUNT, tier_rule_set)
    inputs = sorted({name for rule_set in rule_sets for name in rule_set.inputs})
    # Each rule layer copies the row, and one array is far cheaper to copy than 80 columns.
    array_col = wide_columns_to_array(SOURCE_COLUMNS).alias("_source")
    packed = conform_to_schema(df, metadata | SOURCE_SCHEMA, keep_extra).select(
        *metadata, *inputs, array_col, *extra
    )
    source_exprs = [
        f"_source[{index}] AS {name}" for index, name in enumerate(SOURCE_COLUMNS)
    ]
    return apply_rules(packed, *rule_sets).selectExpr(
        *metadata, *source_exprs, *DERIVED_SCHEMA, *extra
    )


def has_current_layout(df: DataFrame) -> bool:
    return set(REPORT_SCHEMA) <= set(df.columns)


def upgrade_layout(df: DataFrame) -> DataFrame:
    """Migrate stored clients or snapshots from the legacy schema to the current one without recomputing values.

    Drops retired columns, adds new ones as null, and parses derived numeric columns that were stored as
    strings. The legacy `status_qualificacao` followed different rules, so it is set to null. A DataFrame
    that already has the current schema is returned unchanged.
    """
    if has_current_layout(df):
        return df
    renamed = df.drop("status_qualificacao").withColumnsRenamed(RENAMED_COLUMNS)
    parsers = {
        "double": parse_amount,
        "int": lambda value: truncate_to_int(parse_amount(value)),
    }
    numeric_exprs = {
        name: parsers[DERIVED_SCHEMA[name]](F.col(name))
        for name, dtype in renamed.dtypes
        if dtype == "string" and DERIVED_SCHEMA.get(name) in parsers
    }
    return conform_to_schema(
        renamed.withColumns(numeric_exprs),
        _get_load_metadata_schema(df) | REPORT_SCHEMA,
    )
