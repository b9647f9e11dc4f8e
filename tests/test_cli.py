import pytest

from growthledger.catalog import get_analyses
from growthledger.cli import main
from growthledger.sources.published import read_published


def test_list_prints_all_analyses_with_descriptions(capsys):
    main(["list"])
    lines = [line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()]
    assert [name for name, _ in lines] == sorted(get_analyses())


def test_list_filters_by_subject(capsys):
    main(["list", "streaming"])
    lines = capsys.readouterr().out.splitlines()
    assert len(lines) == 6 and all(line.startswith("stream_") for line in lines)


def test_describe_prints_description_and_defaults(capsys):
    main(["describe", "winback_candidates"])
    stdout = capsys.readouterr().out
    assert (
        stdout.startswith("The most valuable payers")
        and "--set per_language=100" in stdout
    )


def test_sql_queries_tables_in_input_dir(spark, odd_dir, capsys):
    main(["sql", "SELECT count(*) AS n FROM facebook_campaign", "--input", odd_dir])
    assert "|8  |" in capsys.readouterr().out


def test_run_prints_result_without_output_dir(spark, odd_dir, capsys):
    main(["run", "platform_comparison", "--input", odd_dir])
    assert "|google" in capsys.readouterr().out


def test_run_publishes_result_with_parameter_overrides(spark, odd_dir, tmp_path):
    main(
        [
            "run",
            "top_earners",
            "--input",
            odd_dir,
            "--output",
            str(tmp_path),
            "--set",
            "count=2",
        ]
    )
    assert read_published(spark, f"{tmp_path}/top_earners").count() == 2


def test_run_passes_output_dir_to_jobs_that_write(spark, odd_dir, tmp_path, caplog):
    main(["run", "revenue_report", "--input", odd_dir, "--output", str(tmp_path)])
    assert [entry.name for entry in tmp_path.iterdir()] == ["revenue_report"]
    assert f"Published version 1 of {tmp_path}/revenue_report" in caplog.messages


@pytest.mark.parametrize(
    "arguments", [["no_such_thing"], ["top_earners", "--set", "year=1"]]
)
def test_run_rejects_unknown_analysis_or_parameter(arguments):
    with pytest.raises(SystemExit):
        main(["run", *arguments, "--input", "anywhere"])
