"""Tests for the command-line interface."""

import json

import pyarrow.parquet as pq
import pytest

from reelmill import cli
from tests.support.tables import write_tables


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda master: spark)


def test_job_parameters_are_exposed_as_cli_options(tmp_path):
    movies = [
        dict(record_id=i, rating=str(i), genres=["odd" if i % 2 else "even"])
        for i in range(9)
    ]
    options = [
        "--genre",
        "odd",
        "--count",
        "3",
        "--save-result",
        str(tmp_path / "result"),
    ]
    assert (
        cli.main(
            ["best_movies_of_genre", write_tables(tmp_path, movies=movies), *options]
        )
        == 0
    )
    assert pq.read_table(tmp_path / "result")["record_id"].to_pylist() == [7, 5, 3]


def test_loads_specification_from_file(tmp_path, capsys):
    data_dir = write_tables(
        tmp_path, pages=[dict(page_id=1, html="<b class=price>now 12 coins</b>")]
    )
    spec_path = tmp_path / "shop.json"
    spec_path.write_text(
        json.dumps({"price": {"selector": ".price", "pattern": r"(\d+)"}})
    )
    options = ["--specification", str(spec_path), "--required", "price"]
    assert cli.main(["extract_fields_by_spec", data_dir, *options]) == 0
    assert "|      1|   12|    true|" in capsys.readouterr().out


def test_missing_input_prints_one_line_error_and_exits_nonzero(tmp_path, capsys):
    assert cli.main(["genre_distribution", str(tmp_path)]) == 1
    assert (
        capsys.readouterr().err
        == f"reelmill genre_distribution: Input not found: {tmp_path}/movies.parquet\n"
    )
