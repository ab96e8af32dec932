from datetime import date

import pytest
from marketloom.catalog import JOBS
from marketloom.cli import build_parser


def test_every_job_has_help(capsys):
    parser = build_parser()
    for args in [[], *([job_name] for job_name in JOBS)]:
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([*args, "--help"])
    assert "--files-per-batch" in capsys.readouterr().out


def test_options_are_parsed_to_expected_types():
    parse_args = build_parser().parse_args
    assert parse_args(
        ["run_full_analysis", "in", "--as-of", "2024-05-06"]
    ).as_of == date(2024, 5, 6)
    assert parse_args(["budget_cut_plan", "in", "--cut", "0.3"]).cut == 0.3
