"""Plans that fit models to warehouse data and return the rows needed to evaluate them."""

from datetime import UTC, date, datetime

from pyspark.ml.regression import LinearRegressionModel
from pyspark.sql import DataFrame, SparkSession

from tallyhouse.domain import NATION
from tallyhouse.models import clustering, forecast, imputation, raking, revision_risk
from tallyhouse.sources.tables import read_facts, read_table, read_tables
from tallyhouse.storage.scratch import materialize, scratch_path


def rake_industries_to_totals(
    spark: SparkSession, data_dir: str, nation: str = NATION
) -> DataFrame:
    """Rake industry employment to match each region's total while preserving the overall industry mix."""
    return raking.rake(read_facts(spark, data_dir), nation)


def cluster_geographies_by_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster geographies into peer groups with a similar industry mix."""
    return clustering.find_peer_groups(read_facts(spark, data_dir))


def forecast_unemployment_rate(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    split_date: date = date(2023, 6, 1),
) -> DataFrame:
    """Fit a forecast model to the months before ``split_date``, save it in a new folder and backtest it on the rest."""
    histories_df = materialize(
        forecast.rate_histories(read_facts(spark, data_dir)), "rate-histories"
    )
    model = forecast.fit(histories_df, before=split_date)
    model.save(folder or scratch_path(spark, "forecast-model"))
    return forecast.backtest(model, histories_df, since=split_date)


def forecast_next_month(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Forecast next month's unemployment rates with the model saved in ``folder``, or one fitted to all months."""
    facts_df = read_facts(spark, data_dir)
    if folder:
        return forecast.next_month(LinearRegressionModel.load(folder), facts_df)
    return forecast.next_month(
        forecast.fit(materialize(forecast.rate_histories(facts_df), "rate-histories")),
        facts_df,
    )


def impute_suppressed_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute suppressed values, along with known values held out for evaluation."""
    return imputation.impute(
        read_facts(spark, data_dir), imputation.is_default_holdout_month()
    )


def imputation_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the imputation error on held-out values for each indicator."""
    catalog_df = read_table(spark, data_dir, "series_catalog")
    return imputation.compute_holdout_errors(
        impute_suppressed_values(spark, data_dir), catalog_df
    )


def predict_revision_risk(
    spark: SparkSession,
    data_dir: str,
    split_time: datetime = datetime(2025, 1, 1, tzinfo=UTC),
) -> DataFrame:
    """Train on batches before ``split_time`` to predict which re-reads find a revision, then score the later ones."""
    tables = read_tables(
        spark, data_dir, "observations", "series_catalog", "load_batches"
    )
    rereads_df = materialize(revision_risk.rereads(*tables), "rereads")
    return revision_risk.risks(
        revision_risk.fit(rereads_df, before=split_time), rereads_df, since=split_time
    )
