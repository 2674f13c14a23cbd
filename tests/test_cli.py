"""Tests for the command-line interface."""

import pytest

from aftermath.cli import COMMANDS, main


@pytest.mark.parametrize("command", COMMANDS)
def test_every_command_prints_help(command, capsys):
    with pytest.raises(SystemExit, match="0"):
        main([command, "--help"])
    assert "--output" in capsys.readouterr().out


def test_query_result_is_published_to_printed_path(spark, small_dir, tmp_path, capsys):
    output_option = f"--output={tmp_path}"
    assert (
        main(
            [
                "query",
                "--name=yearly_incidents",
                f"--tables={small_dir}",
                output_option,
            ],
            spark,
        )
        == 0
    )
    stdout = capsys.readouterr().out
    table_name, table_path = stdout.split()
    assert (
        table_name == "yearly_incidents" and spark.read.parquet(table_path).count() > 0
    )
    assert main(["locate", output_option], spark) == 0
    assert capsys.readouterr().out == stdout


def test_stream_command_uses_feed_options(spark, small_dir, tmp_path, capsys):
    spark.read.parquet(f"{small_dir}/raw_scores.parquet").write.parquet(
        f"{tmp_path}/inbox"
    )
    options = [
        f"--feed={tmp_path}/inbox",
        "--bytes-per-batch=1",
        f"--output={tmp_path}/out",
    ]
    assert main(["stream-latest-predictions", *options], spark) == 0
    assert capsys.readouterr().out.startswith("latest_predictions")


def test_job_error_prints_message_and_returns_nonzero_exit_code(
    spark, tmp_path, capsys
):
    options = [f"--incidents={tmp_path}/absent", f"--output={tmp_path}/out"]
    assert main(["train-model", *options], spark) == 1
    assert "does not exist" in capsys.readouterr().err
