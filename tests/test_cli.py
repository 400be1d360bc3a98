"""Tests for the command-line interface."""

import pytest

from buyerscope import cli
from buyerscope.sources.schemas import SchemaError


def test_options_match_job_parameters():
    options = cli.build_parser().parse_args(
        [
            "maintenance_horizon",
            "in",
            "--output-dir",
            "out",
            "--steps",
            "4",
            "--threshold",
            "0.9",
        ]
    )
    assert (options.input_dir, options.output_dir) == ("in", "out")
    assert (options.step_days, options.steps, options.threshold) == (7, 4, 0.9)


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    assert set(cli.JOBS) <= set(capsys.readouterr().out.split())


def test_result_is_saved_and_printed(spark, tiny_dir, tmp_path, capsys):
    output_dir = str(tmp_path / "preview")
    cli.main(["--save", output_dir, "preview_clean_orders", tiny_dir, "--size", "2"])
    assert spark.read.parquet(output_dir).count() == 2
    assert "row_rank" in capsys.readouterr().out


def test_missing_input_column_fails_schema_validation(spark, tmp_path):
    spark.range(1).write.parquet(str(tmp_path / "geolocation.parquet"))
    with pytest.raises(
        SchemaError, match="geolocation_lat should be double but is missing"
    ):
        cli.main(["zip_centroids", str(tmp_path)])
