import pytest

from gleanery.cli import main
from gleanery.plans.registry import all_queries
from tests.support import read_output_lines

pytestmark = pytest.mark.usefixtures("spark")


def test_list_command_prints_every_query_with_summary(capsys):
    main(["list"])
    summaries = dict(
        line.split(": ", 1) for line in capsys.readouterr().out.splitlines()
    )
    assert list(summaries) == list(all_queries()) and all(summaries.values())


def test_query_command_prints_and_writes_result(spark, data_root, tmp_path, capsys):
    main(
        [
            "query",
            "trip_crosstab",
            str(data_root / "sf0.001"),
            "--output",
            str(tmp_path),
        ]
    )
    assert "row_count" in capsys.readouterr().out
    assert not spark.read.parquet(str(tmp_path / "trip_crosstab")).isEmpty()


def test_job_command_uses_given_input_and_output_paths(tmp_path):
    (tmp_path / "text.txt").write_text("b a b")
    main(["count-words", str(tmp_path / "text.txt"), str(tmp_path / "counts")])
    assert read_output_lines(tmp_path / "counts") == ["a\t1", "b\t2"]


@pytest.mark.parametrize(
    "arguments", [["query", "unknown", "tables"], ["track", "in", "out"], []]
)
def test_invalid_arguments_exit_with_usage_message(arguments, capsys):
    with pytest.raises(SystemExit):
        main(arguments)
    assert "usage:" in capsys.readouterr().err
