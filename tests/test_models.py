"""Test models and sketches: exact outputs against DuckDB, estimates against holdout accuracy and error bounds."""

import numpy as np
import pytest
from pyspark.sql.functions import expr, rand

from pricelake.analytics import anomalies, estimates, forest, markets, summaries
from pricelake.analytics.forest import train_forests, with_anomaly_score
from pricelake.queries.feed import stamp_provenance
from pricelake.queries.models import price_anomaly_features
from pricelake.queries.sql import load_duckdb_sql
from pricelake.queries.streams import stream_anomaly_scores
from pricelake.schema import BRONZE, PRICE_KEY, SERIES
from pricelake.sources.lakehouse import read_table
from pricelake.sources.scratch import materialize
from tests.builders import (
    bronze,
    make_bronze_row,
    money,
    collect_sorted,
    make_series_rows,
    table,
)
from tests.compare import assert_same_rows, connect

KEY = ", ".join(PRICE_KEY)
SERIES_KEY = ", ".join(SERIES)


class DuckDBResult:
    """Registers a Spark DataFrame as the DuckDB table `result` alongside the input tables."""

    def __init__(self, rows, tables_dir):
        self.rows = rows.toArrow()
        self.database = connect(tables_dir)
        self.database.register("result", self.rows)
        self.database.sql(
            "create view priced as from bronze_prices where modal_price > 0"
        )

    def value(self, sql):
        return self.database.sql(sql).fetchall()[0][0]

    def assert_has(self, sql):
        assert_same_rows(self.rows, self.database.sql(sql).to_arrow_table())


@pytest.fixture(scope="module")
def prices(spark, sample_tables):
    return read_table(spark, sample_tables, BRONZE)


@pytest.mark.parametrize(
    "model",
    [
        anomalies.flag_anomalies,
        markets.segments,
        summaries.stratified_sample,
        lambda rows: estimates.forecast_next_prices(rows).rows,
        lambda rows: estimates.impute_modal_prices(rows).rows,
    ],
    ids=["anomalies", "segments", "sample", "forecast", "imputation"],
)
def test_results_do_not_depend_on_row_order(prices, model):
    assert_same_rows(
        model(prices).toArrow(), model(prices.repartition(5, rand(1))).toArrow()
    )


def test_isolation_forest_scores_all_prices_and_detects_extreme_outliers(
    prices, sample_tables
):
    result = DuckDBResult(anomalies.flag_anomalies(prices), sample_tables)
    result.assert_has(
        f"select {KEY}, series_ratio, peer_ratio from ({load_duckdb_sql(price_anomaly_features)})"
    )
    assert result.value("""select bool_and(sound) from (
            select count_if(is_anomaly) = count(*) // 100 and min(anomaly_score) > 0 and max(anomaly_score) <= 1
                and min(if(is_anomaly, anomaly_score, 1)) >= max(if(is_anomaly, 0, anomaly_score))
                and count(distinct (series_ratio, peer_ratio, anomaly_score))
                    = count(distinct (series_ratio, peer_ratio)) as sound
            from result group by commodity_code)""")
    assert 0.9 <= result.value(
        """select avg((place <= 0.1)::int) from (
            select series_ratio not between 0.2 and 5 as gross,
                cume_dist() over (code order by anomaly_score desc) as place
            from result window code as (partition by commodity_code)
            qualify gross and count(*) over code >= 256 and avg(gross::int) over code < 0.02)"""
    )


def test_forest_scores_match_recursive_reference_implementation(spark):
    rng = np.random.default_rng(0)
    points = np.vstack([rng.normal(size=(62, 2)), [[6, 0], [0, -9]]])

    def avg_path_length(n):
        return 2 * (np.log(n - 1) + np.euler_gamma - (n - 1) / n) if n > 2 else n - 1

    def path_lengths(rows, depth=0):
        lengths = np.full(len(rows), depth + avg_path_length(len(rows)), float)
        if len(rows) > 1 and depth < 6:
            values = rows[:, rng.integers(2)]
            left = values <= rng.uniform(values.min(), values.max())
            lengths[left], lengths[~left] = path_lengths(
                rows[left], depth + 1
            ), path_lengths(rows[~left], depth + 1)
        return lengths

    expected = 2 ** (
        -np.mean([path_lengths(points) for _ in range(500)], axis=0)
        / avg_path_length(64)
    )
    rows = [(1, n, *point) for n, point in enumerate(points)] + [
        (2, 64, 0, 0),
        (3, 65, 1, 1),
        (3, 66, 1, 1),
    ]
    rows = table(spark, "commodity_code bigint, n int, x double, y double", rows)
    forests_df = materialize(train_forests(rows, ["x", "y"], ["n"]))
    scores = collect_sorted(
        with_anomaly_score(rows, forests_df, ["x", "y"], ["n"], shard_rows=10),
        "n",
        "anomaly_score",
    )
    assert [score for _, score in scores] == pytest.approx(
        [*expected, 0.5, 0.5, 0.5], abs=0.04
    )


def test_trees_sample_from_all_rows_of_large_commodity(spark):
    df = spark.range(200_000).selectExpr(
        "7L as commodity_code", "id", "double(id) as x"
    )
    hash_ordered_values = (
        df.selectExpr("x", "xxhash64(0, id) as lot")
        .toArrow()
        .sort_by("lot")["x"]
        .to_numpy()
    )
    sample_indices, rng = forest._draw_sample_indices(
        7, len(hash_ordered_values), seed=0
    )
    expected = forest._build_forest(
        hash_ordered_values.astype(np.float32)[sample_indices, None], rng
    )
    assert len(np.unique(sample_indices)) > 23_000
    assert train_forests(df, ["x"], ["id"]).first().thresholds == expected["thresholds"]


def test_stream_scores_each_valid_record_once(spark, sample_tables):
    result = DuckDBResult(stream_anomaly_scores(spark, sample_tables), sample_tables)
    result.assert_has(
        f"""select src_offset, {KEY}, modal_price, modal_price::double / usual as series_ratio
        from ({load_duckdb_sql(stamp_provenance)})
        left join (select {SERIES_KEY}, median(modal_price::double) as usual from priced group by all)
            using ({SERIES_KEY})
        where modal_price > 0"""
    )
    assert result.value(
        """select bool_and((anomaly_score is not null) = (series_ratio is not null and commodity_code in (
            select commodity_code from priced group by all having count(*) >= 256))) from result"""
    )
    assert 0.9 <= result.value(
        """select avg((anomaly_score > (select median(anomaly_score) from result))::int)
        from result where series_ratio not between 0.2 and 5"""
    )


def test_quantiles_are_observed_prices_within_one_percent_rank_error(
    prices, sample_tables
):
    result = DuckDBResult(summaries.price_quantiles(prices), sample_tables)
    periods_sql = "(select *, unnest([strftime(arrival_date, '%Y-%m'), 'all']) as period from priced)"
    result.assert_has(
        f"select commodity_code, period, count(*) as price_rows from {periods_sql} group by all"
    )
    for name, quantile in summaries.QUANTILES.items():
        assert result.value(
            f"""select bool_and(close) from (
                select bool_or(modal_price = {name}) and count_if(modal_price < {name}) <= {quantile + 0.01} * count(*)
                    and count_if(modal_price <= {name}) + 1 >= {quantile - 0.01} * count(*) as close
                from {periods_sql} join result using (commodity_code, period) group by commodity_code, period)"""
        )


def test_coverage_estimates_are_within_tolerance(spark, prices, sample_tables):
    DuckDBResult(
        summaries.market_coverage(summaries.coverage_sketches(prices)), sample_tables
    ).assert_has(
        """select commodity_code, period, count(*) as price_rows, count(distinct (state, district, market)) as markets,
            count(distinct (state, district, market, variety)) as series_count
        from (select *, unnest([strftime(arrival_date, '%Y-%m'), strftime(arrival_date, '%Y'), 'all']) as period
            from bronze_prices)
        group by all"""
    )
    high_cardinality_df = bronze(
        spark, [make_bronze_row(0), make_bronze_row(40)]
    ).withColumn("market", expr("explode(sequence(1, 60000))"))
    counts = collect_sorted(
        summaries.market_coverage(summaries.coverage_sketches(high_cardinality_df)),
        "markets",
    )
    assert [count for count, in counts] == pytest.approx([60_000] * 4, rel=0.03)


def test_stratified_sample_has_exact_size_and_is_unbiased(prices, sample_tables):
    result = DuckDBResult(summaries.stratified_sample(prices), sample_tables)
    assert result.value("select sum(weight) from result") == pytest.approx(
        prices.count()
    )
    matched_key_count = result.value(
        f"select count(distinct ({KEY})) from result semi join bronze_prices using ({KEY})"
    )
    assert matched_key_count == len(result.rows)
    strata_sql = """(select commodity_code, date_trunc('month', arrival_date) as month_start, count(*) as n,
        avg((day(arrival_date) <= 15)::int) as early from bronze_prices group by all)"""
    assert result.value(f"select sum(least(n, 20)) from {strata_sql}") == len(
        result.rows
    )
    assert 2 > result.value(
        f"""select abs(avg((day(arrival_date) <= 15)::int - early)) * sqrt(count(*))
        from result join {strata_sql} using (commodity_code, month_start) where n > 20"""
    )


@pytest.mark.parametrize("tables", ["sample_tables", "large_tables"])
def test_segments_have_low_within_cluster_variance(spark, request, tables):
    tables_dir = request.getfixturevalue(tables)
    result = DuckDBResult(
        markets.segments(read_table(spark, tables_dir, BRONZE)), tables_dir
    )
    result.assert_has(
        """select state, district, market, count(*) as price_rows, count(distinct commodity_code) as commodities,
            exp(avg(ln(modal_price) - usual)) as price_level
        from (select *,
            avg(ln(modal_price)) over (partition by commodity_code, date_trunc('month', arrival_date)) as usual
            from priced)
        group by all"""
    )
    points = np.log(
        [
            result.rows[name].to_numpy()
            for name in ("price_rows", "commodities", "price_level")
        ]
    ).T
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    labels, assignments = np.unique(result.rows["segment"], return_inverse=True)
    distances = np.array(
        [
            ((points - points[assignments == n].mean(axis=0)) ** 2).sum(axis=1)
            for n in range(len(labels))
        ]
    )
    assert set(labels) <= set(range(5))
    assert np.mean(distances.argmin(axis=0) == assignments) >= 0.95
    assert np.choose(assignments, distances).sum() <= 0.55 * (points**2).sum()


def test_forecast_outperforms_last_price_baseline(spark, large_tables):
    forecast = estimates.forecast_next_prices(read_table(spark, large_tables, BRONZE))
    result = DuckDBResult(forecast.rows, large_tables)
    result.assert_has(
        f"""select {KEY}, modal_price as actual_price,
            lag(modal_price) over (partition by {SERIES_KEY} order by arrival_date) as last_price
        from priced qualify last_price is not null and arrival_date > (select max(arrival_date) from priced) - 28"""
    )
    error = result.value(
        "select avg(abs(ln(predicted_price / actual_price))) from result"
    )
    assert forecast.model_error == pytest.approx(error)
    assert forecast.model_error < 0.95 * forecast.baseline_error


def test_forecast_does_not_leak_same_day_or_future_prices(spark):
    history = list(100 + np.random.default_rng(0).normal(0, 5, 400))

    def predict(prices):
        forecast_df = estimates.forecast_next_prices(
            bronze(spark, make_series_rows(prices))
        ).rows
        return collect_sorted(forecast_df, "arrival_date", "predicted_price")

    assert predict(history)[:-9] == predict(history[:-10] + [900] * 10)[:-9]


def test_imputation_outperforms_midpoint_baseline(prices, sample_tables):
    imputed = estimates.impute_modal_prices(prices)
    result = DuckDBResult(imputed.rows, sample_tables)
    result.assert_has(
        f"""select {KEY}, min_price, max_price, modal_price, if(modal_price > 0, 'holdout', 'missing') as row_kind
        from bronze_prices
        where min_price > 0 and max_price >= min_price
            and (row_kind = 'missing' or day(arrival_date) in (10, 20, 30))"""
    )
    assert result.value(
        "select bool_and((estimated_price between min_price and max_price) is true) from result"
    )
    error_sql = "select median(abs(estimated_price / modal_price - 1)) from result where row_kind = 'holdout'"
    assert imputed.model_error == pytest.approx(result.value(error_sql), rel=0.02)
    assert imputed.model_error < 0.8 * imputed.baseline_error


def test_imputation_falls_back_from_series_to_market_to_midpoint_and_ignores_holdouts(
    spark,
):
    price_range = {"min_price": money(100), "max_price": money(200)}
    rows = [
        make_bronze_row(0, 120, **price_range),
        make_bronze_row(9, 199, **price_range),
        make_bronze_row(1, None, **price_range, variety="White"),
        make_bronze_row(9, 199, **price_range, market="East"),
    ]
    assert collect_sorted(
        estimates.impute_modal_prices(bronze(spark, rows)).rows,
        "market",
        "variety",
        "estimated_price",
    ) == [
        ("Central", "Red", 120),
        ("Central", "White", 120),
        ("East", "Red", 150),
    ]
