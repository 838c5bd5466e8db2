"""Reports on the current facts."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.domain import NATION
from tallyhouse.plans.defaults import sized
from tallyhouse.reports import industries, rates, series
from tallyhouse.sources.tables import read_facts


@sized
def region_vs_nation_rates(
    spark: SparkSession, data_dir: str, nation: str = NATION
) -> DataFrame:
    """Compare each region's headline rates with the national rates, giving the gap in percentage points."""
    return rates.region_vs_nation(read_facts(spark, data_dir), nation)


@sized
def unemployment_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each unemployment rate with its 12-month rolling mean and year-over-year change, using row offsets."""
    return rates.unemployment_trend(read_facts(spark, data_dir))


@sized
def calendar_true_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each series' 12-month rolling mean and year-over-year change, using calendar months to allow for gaps."""
    return series.calendar_trend(read_facts(spark, data_dir))


@sized
def total_employment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return employment across all industries per geography and month."""
    return rates.total_employment(read_facts(spark, data_dir))


@sized
def headline_figures(
    spark: SparkSession, data_dir: str, nation: str = NATION
) -> DataFrame:
    """Return each region's latest rates and employment, their year-over-year change and whether it is favourable."""
    return rates.headline_figures(read_facts(spark, data_dir), nation)


@sized
def trailing_years_rates(
    spark: SparkSession, data_dir: str, years: int = 10
) -> DataFrame:
    """Return each geography's unemployment and participation rates for the last ``years`` years; 0 keeps all months."""
    return rates.trailing_years(read_facts(spark, data_dir), years)


@sized
def last_24_months_table(
    spark: SparkSession, data_dir: str, nation: str = NATION
) -> DataFrame:
    """Return each region's latest 24 months of unemployment and participation rates alongside the national rates."""
    return rates.recent_months(read_facts(spark, data_dir), nation, 24)


@sized
def unemployment_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each geography's record low and high unemployment rates, and the last month below its current rate."""
    return rates.unemployment_records(read_facts(spark, data_dir))


@sized
def decade_average_gaps(
    spark: SparkSession, data_dir: str, nation: str = NATION
) -> DataFrame:
    """Return each region's mean rates and mean gap to the national rates by decade."""
    return rates.decade_gaps(read_facts(spark, data_dir), nation)


@sized
def ten_year_rate_shift(
    spark: SparkSession, data_dir: str, nation: str = NATION
) -> DataFrame:
    """Compare each region's latest 12-month mean rates and gaps to the national rates with those ten years earlier."""
    return rates.ten_year_shift(read_facts(spark, data_dir), nation)


@sized
def region_rate_ranking(
    spark: SparkSession, data_dir: str, nation: str = NATION
) -> DataFrame:
    """Rank the regions by unemployment rate in each month, with the year-over-year change in rank."""
    return rates.region_ranking(read_facts(spark, data_dir), nation)


@sized
def industry_growth_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each geography's industries by ten-year employment growth."""
    return industries.growth_ranking(read_facts(spark, data_dir))


@sized
def annual_sector_rollup(
    spark: SparkSession, data_dir: str, nation: str = NATION
) -> DataFrame:
    """Roll up annual employment by sector, with subtotals per region and across all regions."""
    return industries.annual_sector_rollup(read_facts(spark, data_dir), nation)


@sized
def suppression_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the runs of consecutive months in which the publisher suppresses a series' value."""
    return series.find_suppressed_runs(read_facts(spark, data_dir))
