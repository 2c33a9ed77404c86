"""Tests for the command-line interface."""

import pytest

from tablewright import cli
from tablewright.sources.versions import VersionedFolder
from tests.support import assert_rows, run_reference_query


def test_every_job_has_help(capsys):
    parser = cli.build_parser()
    for args in [[], *([name] for name in cli.discover_jobs())]:
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([*args, "--help"])
        assert "usage: tablewright" in capsys.readouterr().out


def test_flags_are_parsed_as_job_parameter_types():
    options = cli.build_parser().parse_args(
        "fit-tweedie --data-dir d --powers 1 1.5 --cache-dir c".split()
    )
    assert (options.data_dir, options.powers, options.alphas, options.cache_dir) == (
        "d",
        [1, 1.5],
        (0, 1),
        "c",
    )
    assert (
        cli.build_parser()
        .parse_args("score-saved-model --data-dir d --no-retrain".split())
        .retrain
        is False
    )


def test_result_is_printed_or_saved(spark, tiny_dir, tmp_path, capsys):
    args = [
        "quantiles",
        "--data-dir",
        tiny_dir,
        "--columns",
        "lot_area",
        "--percents",
        "50",
    ]
    cli.main(args)
    assert "|lot_area" in capsys.readouterr().out
    cli.main([*args, "--save", str(tmp_path), "--format", "csv"])
    assert_rows(
        VersionedFolder(spark, tmp_path).read(),
        [("lot_area", 50, run_reference_query(tiny_dir, "roll").lot_area.median())],
    )
