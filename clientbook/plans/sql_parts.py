"""Shared expressions and CTEs for the reference SQL.

Each `*_sql` module defines the expected results of its sibling module's queries in DuckDB SQL, over views
named after the input tables. The statements favour readability over performance and share no logic with
the Spark code, which is tested against them.
"""

from __future__ import annotations

from collections.abc import Iterable

from clientbook.layout import SOURCE_COLUMNS, TAX_ID_COLUMNS

_WHITESPACE_PATTERN = r"[\t-\r\x{85}\p{Z}]+"
_TIME_PATTERN = "([ T][0-9]{2}:[0-9]{2}(:[0-9]{2})?)?"


def build_query(body: str, *cte_groups: tuple[str, ...]) -> str:
    """Build a query from its body and CTEs, deduplicating the CTEs while preserving their order."""
    unique_ctes = dict.fromkeys(cte for group in cte_groups for cte in group)
    return f"WITH RECURSIVE {', '.join(unique_ctes)} {body}"


def render_per_column(template: str, columns: Iterable[str]) -> str:
    """Render the template for each column, replacing `@` with the column name, and join with commas."""
    return ", ".join(template.replace("@", name) for name in columns)


def digits(expr: str) -> str:
    return f"nullif(regexp_replace({expr}, '[^0-9]', '', 'g'), '')"


def amount(expr: str) -> str:
    stripped = f"regexp_replace({expr}, '[^0-9,.-]', '', 'g')"
    normalized = f"replace(CASE WHEN contains({expr}, ',') THEN replace({stripped}, '.', '') ELSE {stripped} END, ',', '.')"
    return rf"CAST(nullif(regexp_extract({normalized}, '^-?([0-9]+\.?[0-9]*|\.[0-9]+)$'), '') AS DOUBLE)"


def number(expr: str) -> str:
    return f"coalesce({amount(expr)}, 0)"


def to_int_sql(expr: str) -> str:
    bounds = f"WHEN {expr} > 2147483647 THEN 2147483647 WHEN {expr} < -2147483648 THEN -2147483648"
    return f"CAST(CASE {bounds} ELSE trunc({expr}) END AS INTEGER)"


def time(expr: str) -> str:
    """Return SQL that parses a cleaned cell as a timestamp."""

    def build_formats(date_format: str) -> str:
        return f"['{date_format}', '{date_format} %H:%M', '{date_format} %H:%M:%S']"

    normalized = f"replace({expr}, 'T', ' ')"
    day_first_pattern = "|".join(
        f"[0-9]{{1,2}}[{sep}][0-9]{{1,2}}[{sep}][0-9]{{4}}" for sep in "/.-"
    )
    return rf"""CASE
        WHEN regexp_full_match({expr}, '[0-9]{{1,5}}(\.[0-9]+)?')
            THEN TIMESTAMP '1899-12-30' + to_seconds(CAST(round(CAST({expr} AS DOUBLE) * 86400) AS BIGINT))
        WHEN regexp_full_match({expr}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}{_TIME_PATTERN}')
            THEN try_strptime({normalized}, {build_formats("%Y-%m-%d")})
        WHEN regexp_full_match({expr}, '({day_first_pattern}){_TIME_PATTERN}')
            THEN try_strptime(translate({normalized}, '.-', '//'), {build_formats("%d/%m/%Y")})
        WHEN regexp_full_match({expr}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{2}}{_TIME_PATTERN}')
            THEN try_strptime(regexp_replace({normalized}, '^(.*/)', '\120'), {build_formats("%d/%m/%Y")})
        END"""


def money(expr: str) -> str:
    return f"'R$ ' || translate(format('{{:,.2f}}', {expr}), ',.', '.,')"


def day(expr: str) -> str:
    return f"coalesce(strftime({expr}, '%d/%m/%Y'), '')"


def strip_accents_sql(expr: str) -> str:
    """Return SQL that approximates NFKD-based ASCII folding for Portuguese text, since DuckDB has no NFKD."""
    normalized = f"translate({expr}, 'ºª¹²³' || chr(160), 'oa123 ')"
    return f"regexp_replace(strip_accents({normalized}), '[^[:ascii:]]', '', 'g')"


def normalize_text_sql(expr: str) -> str:
    return f"coalesce(upper(trim(regexp_replace({strip_accents_sql(expr)}, '[^A-Za-z0-9_]+', ' ', 'g'))), '')"


def packed(columns: Iterable[str] = SOURCE_COLUMNS) -> str:
    escape_template = r"coalesce(replace(replace(@, '\', '\\'), '|', '\|'), '\N')"
    return f"concat_ws('|', {render_per_column(escape_template, columns)})"


def name_list_sql(columns: Iterable[str]) -> str:
    return "[" + render_per_column("'@'", columns) + "]"


_TRIM_TEMPLATE = (
    f"regexp_replace(@, '^{_WHITESPACE_PATTERN}|{_WHITESPACE_PATTERN}$', '', 'g') AS @"
)
_NORMALIZE_CELL_TEMPLATE = r"""CASE WHEN lower(@) NOT IN ('', 'nan', 'none', 'nat', 'null', '<na>')
    THEN regexp_replace(@, '^(-?[0-9]+)\.0+$', '\1') END AS @"""

CLEANED_CTES = (
    f"trimmed AS (SELECT etl_job_id, row_no, loaded_at, {render_per_column(_TRIM_TEMPLATE, SOURCE_COLUMNS)} FROM report_rows)",
    f"plain AS (SELECT etl_job_id, row_no, loaded_at, {render_per_column(_NORMALIZE_CELL_TEMPLATE, SOURCE_COLUMNS)} FROM trimmed)",
    f"""cleaned AS (
        SELECT * REPLACE (
            {render_per_column(digits("@") + " AS @", TAX_ID_COLUMNS)},
            coalesce(strftime({time("data_base")}, '%Y-%m-%d %H:%M:%S'), data_base) AS data_base)
        FROM plain)""",
)

IS_BLANK = f"coalesce({render_per_column('@', SOURCE_COLUMNS)}) IS NULL"

QUALITY_GATE_CTES = (
    *CLEANED_CTES,
    f"""gate AS (
        SELECT etl_job_id, count(*) AS rows_total, count(*) FILTER ({IS_BLANK}) AS rows_bad,
            rows_total - rows_bad AS rows_ok, 100 * rows_bad / rows_total AS bad_pct,
            100 * rows_bad <= 5 * rows_total AS passed,
            row_number() OVER (ORDER BY min(loaded_at), etl_job_id) AS load_no
        FROM cleaned GROUP BY etl_job_id)""",
)

NEWEST_FIRST = "data_base DESC NULLS LAST, loaded_at DESC, etl_job_id DESC, row_no DESC"

LATEST_ROW_CTES = (
    *CLEANED_CTES,
    f"""latest AS (
        SELECT * FROM cleaned WHERE cd_cpf_cnpj_cliente IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY cd_cpf_cnpj_cliente ORDER BY {NEWEST_FIRST}) = 1)""",
)

CLIENT_CTES = (
    f"clients AS (SELECT {render_per_column('@', SOURCE_COLUMNS)} FROM client_state WHERE cd_cpf_cnpj_cliente IS NOT NULL)",
)
