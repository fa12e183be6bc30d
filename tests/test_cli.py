from pricelake import cli
from pricelake.schema import BRONZE, FACT
from pricelake.sources.lakehouse import read_table
from pricelake.sources.record_files import write_record_files
from pricelake.streaming.pages import FETCH_HEALTH
from tests.builders import (
    fetches,
    page,
    raw_records,
    make_raw_row,
    record,
    collect_sorted,
)


def test_pipeline_loads_pages_and_record_files_into_star_schema_and_publishes(
    spark, lake, tmp_path, capsys
):
    pages_path = str(tmp_path / "pages")
    records_path = str(tmp_path / "files")
    fetches(spark, page(0, [record()])).write.parquet(pages_path)
    write_record_files(
        raw_records(spark, make_raw_row(0, Market="East", Modal_Price="7")),
        records_path,
    )
    for command, *options in (
        ["init"],
        ["ingest", "--pages", pages_path],
        ["load-records", records_path],
        ["recover"],
        ["star"],
        ["star", "--full"],
        ["migrate"],
        ["repair"],
        ["compact", "--min-folders", "2"],
        ["check"],
        ["stream", "fetch-health", pages_path],
        ["publish", "jdbc:derby:memory:cli;create=true"],
    ):
        assert cli.main([command, lake.root, *options]) == 0
    assert collect_sorted(lake.read(FACT), "modal_price") == [(7,), (1200,)]
    assert collect_sorted(lake.read(FETCH_HEALTH), "good_fetches") == [(1,)]
    assert "rows published: 2" in capsys.readouterr().out


def test_query_command_writes_full_result(spark, odd_tables, tmp_path):
    assert (
        cli.main(["query", "date_spine", odd_tables, "--output", f"{tmp_path}/days"])
        == 0
    )
    assert spark.read.parquet(f"{tmp_path}/days").count() == 130


def test_sql_command_resolves_tables_by_name(spark, lake, odd_tables, tmp_path):
    statement = "select count(*) from bronze_prices left anti join fact_rejects using (batch_id)"
    assert (
        cli.main(
            [
                "sql",
                lake.root,
                statement,
                "--seed",
                odd_tables,
                "--output",
                f"{tmp_path}/count",
            ]
        )
        == 0
    )
    assert collect_sorted(spark.read.parquet(f"{tmp_path}/count")) == [
        (read_table(spark, odd_tables, BRONZE).count(),)
    ]
