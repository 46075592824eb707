"""Tests for the command-line interface."""

import pytest

from shelfcast import cli
from tests.made_up import make_sale, write_inputs


def test_runs_job_with_options_and_config_file(spark, tmp_path, out_dir):
    input_dir = write_inputs(
        tmp_path, daily_sales=[make_sale(0, 5, 1, units=2), make_sale(2, 6, 1, units=3)]
    )
    config = tmp_path / "chain.toml"
    config.write_text("[settings]\nshop_aliases = { 5 = 6 }\n")
    options = ["--offsets", "[2]", "--config", str(config), "--save", out_dir]
    cli.main(["period_lags", input_dir, *options])
    assert sorted(spark.read.parquet(out_dir).collect()) == [
        (0, 6, 1, 2, 0),
        (2, 6, 1, 3, 2),
    ]


def test_invalid_config_and_missing_table_exit_with_error_message(
    spark, tmp_path, capsys
):
    config = tmp_path / "chain.toml"
    config.write_text("[settings]\nunit_cup = 5\n")
    with pytest.raises(SystemExit, match="2"):
        cli.main(["monthly_sales", str(tmp_path), "--config", str(config)])
    with pytest.raises(SystemExit, match="1"):
        cli.main(["monthly_sales", str(tmp_path)])
    stderr = capsys.readouterr().err
    assert "unit_cup" in stderr and "holds no table daily_sales" in stderr
