"""Tests for the command-line interface."""

from __future__ import annotations

import pytest
from pytest import approx

from tauline.cli import main
from tauline.sources.versions import read_latest
from tests import by_hand


def run(command: str) -> None:
    main(command.split())


def test_queries_can_be_listed_and_run(spark, small_dir, output, capsys):
    run("list")
    assert "one_hot" in capsys.readouterr().out
    run(f"query one_hot --data {small_dir} --output {output}")
    indicators = read_latest(spark, output).toPandas()
    listings = by_hand.read(small_dir, "listings")
    assert indicators.body_type_sedan.sum() == (listings.body_type == "sedan").sum()


def test_rejects_quantile_outside_open_unit_interval(capsys):
    with pytest.raises(SystemExit):
        run("fit input --tau 1 --output output")
    assert "between 0 and 1" in capsys.readouterr().err
