"""Analysis of the field observation extract: roll-ups, statistics, the yield
model, trend forecasts and the two CSV exports, each a function of
(spark, tables folder), plus the whole analysis run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import forecast, model, observations as ob, statistics as st
from ..operators.reports import order_report
from ..session import prepare_session, run_folder
from ..sources.sinks import read_single_csv, write_single_csv
from ..sources.tables import read_raw


def observations(spark: SparkSession, root: str) -> DataFrame:
    """The cleaned extract: NaN as NULL, with per-row attainment and yield per hectare."""
    prepare_session(spark)
    return ob.clean_observations(read_raw(spark, root, "field_observation"))


def observation_profile(spark: SparkSession, root: str) -> DataFrame:
    return ob.observation_profile(observations(spark, root))


def observation_quarterly_summary(spark: SparkSession, root: str) -> DataFrame:
    return ob.quarterly_summary(observations(spark, root))


def annual_crop_summary(spark: SparkSession, root: str) -> DataFrame:
    return ob.annual_crop_summary(observations(spark, root))


def monthly_kpi(spark: SparkSession, root: str) -> DataFrame:
    return ob.monthly_kpi(observations(spark, root))


def export_monthly_kpi(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the monthly KPI table as one CSV file and return what it reads back."""
    folder = out or run_folder(spark, "export_monthly_kpi")
    ordered = order_report(monthly_kpi(spark, root), ["date", "farm", "crop"])
    path = write_single_csv(ordered, folder, "monthly_kpi_export")
    schema = ("date date, farm string, crop string, yield_mt double, yield_per_ha double, "
              "attainment_pct double, fertilizer_kg_ha double, labour_mandays_ha double, "
              "rainfall_mm double")
    return read_single_csv(spark, path, schema)


def rainfall_band_stats(spark: SparkSession, root: str) -> DataFrame:
    return ob.rainfall_band_stats(spark, observations(spark, root))


def yield_series_stats(spark: SparkSession, root: str) -> DataFrame:
    return ob.series_stats(observations(spark, root))


def yield_first_difference(spark: SparkSession, root: str) -> DataFrame:
    return ob.first_difference(observations(spark, root))


def yield_normality_test(spark: SparkSession, root: str) -> DataFrame:
    return ob.normality_test(ob.first_difference(observations(spark, root)))


def correlation_matrix(spark: SparkSession, root: str) -> DataFrame:
    return st.correlation_matrix(observations(spark, root))


def pearson_test(spark: SparkSession, root: str) -> DataFrame:
    return st.pearson_test(observations(spark, root))


def linear_trend(spark: SparkSession, root: str) -> DataFrame:
    return st.linear_trend(observations(spark, root)).drop("x_min", "x_max")


def trend_line(spark: SparkSession, root: str) -> DataFrame:
    return st.trend_line(st.linear_trend(observations(spark, root)))


def yield_feature_matrix(spark: SparkSession, root: str) -> DataFrame:
    wide, features = model.design_matrix(observations(spark, root))
    return model.long_features(wide, features)


def holdout_split(spark: SparkSession, root: str, test_share: float = 0.2, seed: int = 42) -> DataFrame:
    wide, _ = model.design_matrix(observations(spark, root))
    return model.holdout_split(wide, test_share, seed)


class YieldModel:
    """The fitted yield model over one extract: split, coefficients and scores."""

    def __init__(self, spark: SparkSession, root: str, test_share: float = 0.2, seed: int = 42):
        self.spark = spark
        wide, self.features = model.design_matrix(observations(spark, root))
        labelled = wide.withColumn("split", model.split_label(test_share, seed))
        self.train = labelled.filter(F.col("split") == "train")
        self.test = labelled.filter(F.col("split") == "test")
        self.beta, self.n_train = model.fit_ols(self.train, self.features)

    def coefficients(self) -> DataFrame:
        return model.coefficients_frame(self.spark, self.beta, self.features, self.n_train)

    def predictions(self) -> DataFrame:
        return model.predict(self.test, self.beta, self.features)

    def metrics(self) -> DataFrame:
        return model.regression_metrics(self.predictions(), self.n_train)


def fit_yield_model(spark: SparkSession, root: str) -> DataFrame:
    return YieldModel(spark, root).coefficients()


def yield_model_predictions(spark: SparkSession, root: str) -> DataFrame:
    return YieldModel(spark, root).predictions()


def regression_metrics(spark: SparkSession, root: str) -> DataFrame:
    return YieldModel(spark, root).metrics()


def top_yield_drivers(spark: SparkSession, root: str) -> DataFrame:
    return model.top_coefficients(YieldModel(spark, root).coefficients())


def trend_forecast(spark: SparkSession, root: str) -> DataFrame:
    return forecast.trend_forecast(observations(spark, root))


def forecast_backtest(spark: SparkSession, root: str) -> DataFrame:
    """How far the trend forecast was off in the past, per crop and step ahead."""
    return forecast.forecast_backtest(observations(spark, root))


def history_with_forecast(spark: SparkSession, root: str) -> DataFrame:
    obs = observations(spark, root)
    return forecast.history_with_forecast(obs, forecast.trend_forecast(obs))


def forecast_table(spark: SparkSession, root: str) -> DataFrame:
    """Every series' forecast under the column names of the export."""
    return forecast.trend_forecast(observations(spark, root)).select(
        "farm", "crop", F.col("month_label").alias("Month"), F.col("forecast_mt").alias("Forecast_MT"),
        F.col("ci_lower").alias("CI_Lower"), F.col("ci_upper").alias("CI_Upper"))


def export_trend_forecast(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write every series' forecast as one CSV file and return what it reads back."""
    f = forecast_table(spark, root)
    folder = out or run_folder(spark, "export_trend_forecast")
    path = write_single_csv(order_report(f.withColumn("_m", F.to_date("Month", "MMM yyyy")), ["farm", "crop", "_m"])
                            .drop("_m"), folder, "trend_forecast")
    schema = "farm string, crop string, Month string, Forecast_MT double, CI_Lower double, CI_Upper double"
    return read_single_csv(spark, path, schema)


def statistical_analysis_report(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The whole analysis run: every dataset behind the report and its charts
    is written under ``out`` as Parquet, and the two CSV exports beside them.
    Returns one row per dataset with its row count and location."""
    folder = out or run_folder(spark, "statistical_analysis_report")
    obs = observations(spark, root)
    fit = st.linear_trend(obs)
    ym = YieldModel(spark, root)
    fc = forecast.trend_forecast(obs)
    diffs = ob.first_difference(obs)
    datasets = {
        "observation_profile": ob.observation_profile(obs),
        "quarterly_summary": ob.quarterly_summary(obs),
        "annual_crop_summary": ob.annual_crop_summary(obs),
        "correlation_matrix": st.correlation_matrix(obs),
        "pearson_test": st.pearson_test(obs),
        "linear_trend": fit.drop("x_min", "x_max"),
        "trend_line": st.trend_line(fit),
        "rainfall_band_stats": ob.rainfall_band_stats(spark, obs),
        "model_coefficients": ym.coefficients(),
        "model_predictions": ym.predictions(),
        "model_metrics": ym.metrics(),
        "top_yield_drivers": model.top_coefficients(ym.coefficients()),
        "series_stats": ob.series_stats(obs),
        "normality_test": ob.normality_test(diffs),
        "trend_forecast": fc,
        "history_with_forecast": forecast.history_with_forecast(obs, fc),
    }
    rows = []
    for name, df in datasets.items():
        path = f"{folder}/{name}"
        df.write.mode("errorifexists").parquet(path)
        rows.append((name, spark.read.parquet(path).count(), path))
    rows.append(("monthly_kpi_csv", export_monthly_kpi(spark, root, f"{folder}/csv").count(),
                 f"{folder}/csv/monthly_kpi_export"))
    rows.append(("trend_forecast_csv", export_trend_forecast(spark, root, f"{folder}/csv").count(),
                 f"{folder}/csv/trend_forecast"))
    return spark.createDataFrame(rows, "dataset string, rows bigint, location string")
