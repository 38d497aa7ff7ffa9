"""Tests for cleaning, parsing and formatting individual cell values."""

from __future__ import annotations

import unicodedata
from datetime import date, datetime

import pyarrow as pa
import pytest
from hypothesis import HealthCheck, Phase, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from clientbook.functions.dates import clean_report_date, date_in_filename, parse_date
from clientbook.functions.display import (
    display_header,
    format_fields,
    format_count,
    format_day,
    format_money,
)
from clientbook.functions.numbers import parse_amount, truncate_to_int
from clientbook.functions.text import (
    are_blank,
    clean_cell,
    clean_tax_id,
    fold_text,
    is_blank,
    pack_cells,
    standard_name,
    to_ascii,
)
from clientbook.layout import REPORT_COLUMNS
from clientbook.operators.columns import with_standard_names
from tests import brute_force

hypothesis_settings = settings(
    max_examples=12,
    deadline=None,
    derandomize=True,
    phases=[Phase.generate],
    suppress_health_check=list(HealthCheck),
)

TEXT_FRAGMENTS = [
    *"0019,.-/: T|\\%_eRNn",
    ".0",
    "00",
    "2026",
    "nan",
    "<NA>",
    "\t",
    "\n",
    " ",
    " ",
    "ã",
    "̃",
    "٣",
    "ﬁ",
]
malformed_text = st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=7).map("".join)
date_like_text = st.from_regex(
    r" ?[0-3]?[0-9](20)?[/.-][01]?[0-9][/.-](20)?[0-3][0-9]([ T][0-2][0-4](:[056]0){1,2})?",
    fullmatch=True,
)
cells = st.lists(
    st.none() | malformed_text | date_like_text | st.text(max_size=6),
    min_size=150,
    max_size=150,
)


def evaluate_rule(spark, rule, values, data_type=pa.string()):
    input_df = spark.createDataFrame(
        pa.table({"value": pa.array(list(values), data_type)})
    )
    return input_df.select(rule(F.col("value"))).toArrow().column(0).to_pylist()


def assert_examples(spark, rule, examples, data_type=pa.string()):
    assert (
        dict(zip(examples, evaluate_rule(spark, rule, examples, data_type))) == examples
    )


def test_clean_cell(spark):
    examples = {
        "1.0": "1",
        "-3.00": "-3",
        "5.000": "5",
        "1.50": "1.50",
        " a  b\t\n": "a  b",
        "v1.0": "v1.0",
    }
    assert_examples(
        spark,
        clean_cell,
        examples
        | dict.fromkeys([None, "", " NaN ", "<na>", "NULL"])
        | {"nana": "nana"},
    )


def test_clean_tax_id(spark):
    examples = {
        "12.345.678/0001-90": "12345678000190",
        "7501147000104.0": "7501147000104",
        "nan": None,
        "isento": None,
    }
    assert_examples(spark, clean_tax_id, examples)


def test_parse_amount(spark):
    examples = {
        "R$ 1.234,56": 1234.56,
        "12,5": 12.5,
        "1.500": 1.5,
        "1,234.56": 1.23456,
        "R$ -,5": -0.5,
    }
    assert_examples(
        spark,
        parse_amount,
        examples
        | dict.fromkeys(["1.234.567", "150,00-", "-", "NaN", "Infinity", None]),
    )


def test_parse_date(spark):
    day = datetime(2026, 2, 21)
    examples = dict.fromkeys(
        ["21/02/2026", "21-2-2026", "21.02.2026", "21/2/26", "2026-02-21", "46074"], day
    )
    examples |= {
        "46074.5": day.replace(hour=12),
        "2026-03-02T08:05": datetime(2026, 3, 2, 8, 5),
    }
    # This time falls in a daylight saving gap in the session time zone.
    examples |= {"04/11/2018 00:30": datetime(2018, 11, 4, 0, 30)}
    assert_examples(
        spark,
        parse_date,
        examples | dict.fromkeys(["31/02/2026", "21.02.26", "123456", "sem data"]),
    )


def test_clean_report_date_normalizes_format_and_keeps_unparseable_values(spark):
    examples = {
        "21/02/2026": "2026-02-21 00:00:00",
        " sem data ": "sem data",
        "nan": None,
        "0000-01-01": "0000-01-01",
    }
    assert_examples(spark, clean_report_date, examples)


def test_date_in_filename_uses_only_first_match(spark):
    examples = {
        "Relatorio de Producao - 21.02.26.xlsx": date(2026, 2, 21),
        "a 21.02.2026.xlsx": date(2020, 2, 21),
        "31.02.26 ou 05.02.26.xlsx": None,
        "final.xlsx": None,
    }
    assert_examples(spark, date_in_filename, examples)


def test_formats_money_dates_and_counts(spark):
    money_examples = {
        1234.56: "R$ 1.234,56",
        -1234.5: "R$ -1.234,50",
        None: "R$ 0,00",
        2.675: "R$ 2,67",
        0.125: "R$ 0,12",
    }
    assert_examples(spark, format_money, money_examples, pa.float64())
    assert_examples(
        spark,
        lambda cell: format_day(parse_date(cell)),
        {"2018-11-04": "04/11/2018", None: ""},
    )
    assert_examples(spark, format_count, {"12.0": "12", "doze": "doze", None: "0"})


def test_fold_text(spark):
    assert_examples(
        spark,
        fold_text,
        {
            "São  Paulo": "SAO PAULO",
            "Ltda.": "LTDA",
            "S/A": "S A",
            "Nº 2": "NO 2",
            None: "",
        },
    )


def test_standard_name_normalizes_headers(spark):
    examples = {display_header(name): name for name in REPORT_COLUMNS}
    assert_examples(
        spark,
        standard_name,
        examples | {"30 dias/mês": "col_30_dias_mes", "?!": "", "a%b": "a_pct_b"},
    )


def test_rejects_headers_that_normalize_to_same_column_name(spark):
    assert with_standard_names(spark.range(1).toDF("% Cash.In")).columns == [
        "pct_cash_in"
    ]
    with pytest.raises(ValueError, match="uf"):
        with_standard_names(spark.range(1).selectExpr("id AS UF", "id AS `uf `"))


def test_to_ascii_matches_nfkd_for_all_characters(spark):
    characters = [
        char
        for char in map(chr, range(0x110000))
        if unicodedata.category(char) not in ("Cs", "Cn", "Co")
    ]
    texts = [
        "".join(characters[start : start + 40])
        for start in range(0, len(characters), 40)
    ]
    assert evaluate_rule(spark, to_ascii, texts) == [
        brute_force.plain(text) for text in texts
    ]


def test_long_text_is_not_truncated_and_integer_overflow_is_clamped(spark):
    long_text = "a" + " " * 200_000 + "b"
    assert evaluate_rule(spark, clean_cell, [f" {long_text} "]) == [long_text]
    values = [
        "2147483647",
        "-2147483648",
        "-2,9",
        "2147483648",
        "9" * 400,
        "-" + "9" * 30,
        "x",
    ]
    tiers = evaluate_rule(
        spark, lambda cell: truncate_to_int(parse_amount(cell)), values
    )
    assert tiers == [2**31 - 1, -(2**31), -2, 2**31 - 1, 2**31 - 1, -(2**31), None]


def test_cell_containing_delimiter_is_not_blank(spark):
    rows = [
        ["nan", None, " "],
        ["nan|nan", None, None],
        ["|", "", ""],
        [None, None, "0"],
    ]
    assert evaluate_rule(
        spark, lambda row: are_blank(row, 3), rows, pa.list_(pa.string())
    ) == [True, False, False, False]


@hypothesis_settings
@given(cells)
def test_cell_rules_match_python_reference(spark, values):
    rule_pairs = [
        (clean_cell, brute_force.clean),
        (lambda cell: clean_cell(clean_cell(cell)), brute_force.clean),
        (is_blank, lambda cell: brute_force.clean(cell) is None),
        (clean_tax_id, brute_force.tax_id),
        (parse_amount, brute_force.amount),
        (parse_date, brute_force.time),
        (clean_report_date, brute_force.report_date),
        (fold_text, brute_force.fold),
        (standard_name, lambda cell: cell and brute_force.column_name(cell)),
        (
            lambda cell: pack_cells(F.array(cell, cell)),
            lambda cell: brute_force.pack([cell, cell]),
        ),
    ]
    results = evaluate_rule(
        spark, lambda cell: F.struct(*(rule(cell) for rule, _ in rule_pairs)), values
    )
    for value, result in zip(values, results):
        assert list(result.values()) == [
            reference_rule(value) for _, reference_rule in rule_pairs
        ], value


@hypothesis_settings
@given(
    st.lists(
        st.floats(-1e5, 1e5) | st.integers(-(10**7), 10**7).map(lambda n: n / 1000),
        min_size=200,
        max_size=200,
    )
)
def test_rounding_uses_exact_binary_value(spark, values):
    numbers_df = spark.createDataFrame(
        pa.table({"total_tpv": values, "pct_cash_in": values})
    )
    formatted_rows = numbers_df.select(
        format_fields(["total_tpv", "pct_cash_in"]), format_money(F.col("total_tpv"))
    ).collect()
    brazilian_separators = str.maketrans(",.", ".,")
    assert formatted_rows == [
        ([f"{n:.2f}", f"{n:.10f}"], f"R$ {n:,.2f}".translate(brazilian_separators))
        for n in values
    ]
