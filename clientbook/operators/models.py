"""Two predictive models for the sales team, each a regularised logistic regression trained with Spark ML."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clientbook.functions.numbers import amount_or_zero, parse_amount
from clientbook.functions.text import fold_text
from clientbook.layout import CLIENT_ID
from clientbook.operators.columns import columns_to_array
from clientbook.operators.monthly import MONTH, is_qualified, adjacent_month_value
from clientbook.sources.folders import materialize, scratch_folder

TRAIN = "train"
TEST = "test"
UNLABELLED = "unlabelled"

# Clients whose id ends in one of these digits are held out.
TEST_DIGITS = ("0", "1", "2")

_SIZE_COLUMNS = (
    "limite_conta",
    "limite_cartao",
    "vl_cash_in_mtd",
    "vl_spending_total_mtd",
    "vl_saldo_medio_mensalizado",
    "tpv_c6pay_potencial",
    "tpv_bolcob_potencial",
)
PROPENSITY_INPUTS = (*_SIZE_COLUMNS, "fl_elegivel_venda_c6pay", "fl_propensao_bolcob")
FORECAST_INPUTS = (
    *_SIZE_COLUMNS,
    "tpv_m0",
    "vl_cash_in_conta_global_mtd",
    "conta_ativa_90d",
    "fl_cash_in_puro",
    "fl_qualificado_comiss",
    "faixa_cash_in",
    "faixa_saldo_medio",
    "faixa_domicilio",
    "apuracao_comiss",
    "ja_pago_comiss",
)

SECTOR_BUCKETS = 1024
REGULARISATION = 0.02
MAX_ITERATIONS = 30


def _log_amounts(columns: Sequence[str]) -> Column:
    """Apply log1p to each column's amount. Negative amounts and those that overflow to infinity are treated as 0."""
    log_values = F.transform(
        columns_to_array(columns),
        lambda cell: F.log1p(F.greatest(amount_or_zero(cell), F.lit(0.0))),
    )
    return F.transform(log_values, lambda x: F.when(x < float("inf"), x).otherwise(0.0))


def _assign_split(is_held_out: Column) -> Column:
    return (
        F.when(F.col("label").isNull(), UNLABELLED)
        .when(is_held_out, TEST)
        .otherwise(TRAIN)
    )


def _fit(train_df: DataFrame) -> LogisticRegressionModel:
    """Fit a model, then save and reload it to drop its training summary.

    The summary references the SparkSession, which is no longer serializable once it has observed metrics on a write.
    """
    path = f"{scratch_folder(train_df.sparkSession, 'model')}/fitted"
    LogisticRegression(regParam=REGULARISATION, maxIter=MAX_ITERATIONS, tol=1e-4).fit(
        train_df
    ).save(path)
    return LogisticRegressionModel.load(path)


def fit_and_score(examples: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Fit on the training split's `magnitudes` and `sector`, then score every row with its probability of `label` 1."""
    examples = materialize(
        examples.select(*keys, "split", "label", "magnitudes", "sector")
    )
    is_train = F.col("split") == TRAIN
    num_rows, num_positives = (
        examples.filter(is_train)
        .agg(F.count("*"), F.count_if(F.col("label") == 1))
        .first()
    )
    if num_positives in (0, num_rows):
        # With fewer than two classes there is nothing to fit, so fall back to the Laplace-smoothed base rate.
        return examples.select(
            *keys,
            "split",
            "label",
            F.lit((num_positives + 1) / (num_rows + 2)).alias("score"),
        )

    # A zero amount carries more signal than its logarithm captures, so add non-zero indicators as features.
    nonzero_flags = F.transform("magnitudes", lambda x: F.signum(x))
    features = examples.withColumn(
        "amounts", array_to_vector(F.concat("magnitudes", nonzero_flags))
    )
    features = FeatureHasher(
        inputCols=["sector"], outputCol="sectors", numFeatures=SECTOR_BUCKETS
    ).transform(features)
    features = VectorAssembler(
        inputCols=["amounts", "sectors"], outputCol="features"
    ).transform(features)
    model = _fit(features.filter(is_train))
    return model.transform(features).select(
        *keys, "split", "label", vector_to_array("probability")[1].alias("score")
    )


def terminal_propensity(clients: DataFrame) -> DataFrame:
    """Predict each cleaned client's probability of being flagged by the bank as a payment terminal prospect."""
    flag = parse_amount(F.col("fl_propensao_c6pay"))
    examples = clients.select(
        CLIENT_ID,
        F.when(flag == 1, 1).when(flag == 0, 0).alias("label"),
        _log_amounts(PROPENSITY_INPUTS).alias("magnitudes"),
        fold_text(F.col("ramo_atuacao")).alias("sector"),
    )
    is_held_out = F.substring(CLIENT_ID, -1, 1).isin(*TEST_DIGITS)
    return fit_and_score(
        examples.withColumn("split", _assign_split(is_held_out)), [CLIENT_ID]
    )


def qualification_forecast(closing_rows: DataFrame, test_from: date) -> DataFrame:
    """Predict each closing row's probability of qualifying next month. Months from `test_from` onward are held out."""
    monthly = closing_rows.select(
        CLIENT_ID,
        MONTH,
        is_qualified().cast("int").alias("qualified"),
        # Month-to-date amounts are less informative early in the month, so include the report day as a feature.
        F.array_append(
            _log_amounts(FORECAST_INPUTS), F.log(F.dayofmonth("reported_at"))
        ).alias("this_month"),
        fold_text(F.col("ramo_atuacao")).alias("sector"),
    )
    last_month = F.coalesce(
        adjacent_month_value("this_month", CLIENT_ID, -1), F.col("this_month")
    )
    examples = monthly.withColumns(
        {
            "label": adjacent_month_value("qualified", CLIENT_ID, 1),
            "magnitudes": F.concat("this_month", last_month),
        }
    )
    return fit_and_score(
        examples.withColumn("split", _assign_split(F.col(MONTH) >= F.lit(test_from))),
        [CLIENT_ID, MONTH],
    )
