"""Declare business rules and apply them to report rows."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import zip_longest
from string import Formatter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clientbook.functions.dates import parse_date
from clientbook.functions.display import format_count, format_day, format_money
from clientbook.functions.numbers import amount_or_zero
from clientbook.functions.text import clean_cell
from clientbook.operators.columns import map_columns


@dataclass
class RuleSet:
    """A set of row-level derived columns.

    `numbers`, `dates` and `texts` list the source columns that the rules read through `number`, `date`
    and `text`. `build` returns layers of named expressions, each of which may reference earlier
    layers. Columns whose names start with an underscore are intermediate and dropped from the result.
    """

    build: Callable[[], Sequence[Mapping[str, Column]]]
    numbers: Sequence[str] = ()
    dates: Sequence[str] = ()
    texts: Sequence[str] = ()

    @cached_property
    def layers(self) -> Sequence[Mapping[str, Column]]:
        return self.build()

    @property
    def inputs(self) -> tuple[str, ...]:
        return (*self.numbers, *self.dates, *self.texts)


def number(column: str) -> Column:
    """Return a source column parsed as a number, or 0 if it is empty or unparseable."""
    return F.col(f"_number_{column}")


def date(column: str) -> Column:
    """Return a source column parsed as a timestamp, or null if it is empty or unparseable."""
    return F.col(f"_date_{column}")


def has_date(column: str) -> Column:
    return date(column).isNotNull()


def text(column: str) -> Column:
    """Return a source column as cleaned text."""
    return F.col(f"_text_{column}")


def sentence(template: str, **template_args: Column) -> Column:
    """Render a message template. `{column:money}`, `{column:day}` and `{column:count}` format a source column."""
    formatters = {
        "money": lambda name: format_money(number(name)),
        "day": lambda name: format_day(date(name)),
        "count": lambda name: format_count(F.col(name)),
        "": template_args.__getitem__,
    }
    parts = []
    for literal, name, format_spec, _ in Formatter().parse(template):
        parts.append(F.lit(literal))
        if name:
            parts.append(formatters[format_spec](name))
    return F.concat(*parts)


def apply_rules(df: DataFrame, *rule_sets: RuleSet) -> DataFrame:
    """Add the rule sets' derived columns, replacing any with the same name. Other columns are unchanged.

    Each input is parsed once regardless of how many rules read it, and raw and cleaned inputs give the
    same result. The rule sets share their projections, so plan depth is set by the deepest rule set.
    """
    derived_df = df
    for prefix, parser, columns in (
        (
            "_text_",
            clean_cell,
            {name for rule_set in rule_sets for name in rule_set.texts},
        ),
        (
            "_date_",
            parse_date,
            {name for rule_set in rule_sets for name in rule_set.dates},
        ),
        (
            "_number_",
            amount_or_zero,
            {name for rule_set in rule_sets for name in rule_set.numbers},
        ),
    ):
        derived_df = map_columns(derived_df, sorted(columns), parser, prefix, pin=True)
    derived_cols = []
    # Align the rule sets on their last layer, so final columns aren't carried through extra projections.
    reversed_layers = zip_longest(
        *(reversed(rule_set.layers) for rule_set in rule_sets), fillvalue={}
    )
    for layers in reversed(list(reversed_layers)):
        projection = {name: expr for layer in layers for name, expr in layer.items()}
        derived_df = derived_df.withColumns(projection)
        derived_cols += [name for name in projection if not name.startswith("_")]
    output_cols = {*df.columns, *derived_cols}
    return derived_df.drop(
        *(name for name in derived_df.columns if name not in output_cols)
    )
