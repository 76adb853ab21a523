import pytest

from settlecast import cli
from settlecast.models.classical import Forest
from settlecast.streaming.feed import TriggerConfig
from tests.support import assert_same_rows, run_reference_query


def parse_args(*argv):
    return cli.build_parser().parse_args(argv)


@pytest.mark.parametrize("command", cli.COMMANDS)
def test_every_command_prints_help(command, capsys):
    with pytest.raises(SystemExit, match="0"):
        parse_args(command, "--help")
    assert f"usage: settlecast {command}" in capsys.readouterr().out


def test_json_options_override_only_specified_fields():
    path_args = ("--trajectory", "in", "--output", "out")
    assert parse_args(
        "train-forest", *path_args, "--learner", '{"n_trees": 7}'
    ).learner == Forest(7)

    space_json = '{"n_trees": [7], "n_draws": 2}'
    sweep_args = parse_args(
        "sweep-prefixes-forest",
        *path_args,
        "--steps",
        "10",
        "20",
        "--space",
        space_json,
    )
    assert sweep_args.steps == [10, 20]
    assert [candidate.n_trees for candidate in sweep_args.space.candidates()] == [7, 7]

    trigger_args = ("--pace", '{"poll_seconds": 60}')
    stream_args = parse_args(
        "stream-trade-archive", "--trades", "in", "--output", "out", *trigger_args
    )
    assert stream_args.pace == TriggerConfig(poll_seconds=60)


@pytest.mark.parametrize(
    "command, option", [("train-forest", "learner"), ("tune-forest", "space")]
)
def test_unknown_setting_is_usage_error(command, option, capsys):
    with pytest.raises(SystemExit, match="2"):
        parse_args(command, f"--{option}", '{"leaves": [7]}')
    assert "leaves" in capsys.readouterr().err


def test_query_prints_and_saves_result(spark, tiny, tmp_path, capsys):
    argv = [
        "query",
        "--name",
        "top_categories",
        "--exports",
        tiny,
        "--output",
        str(tmp_path),
    ]
    assert cli.main(argv, spark) == 0
    assert "yes_rate" in capsys.readouterr().out
    assert_same_rows(
        spark.read.parquet(str(tmp_path)), run_reference_query("top_categories", tiny)
    )


@pytest.mark.parametrize(
    "command, complaint",
    [
        ("evaluate-baseline --test {nowhere}", "nowhere does not exist"),
        ("stream-trade-archive --trades {nowhere}", "no trades files"),
        ("validate-and-split --summary {summary} --cutoff 01/02/2025", "is not a date"),
        (
            "build-prefix-features --trajectory {trajectory} --steps 5 5",
            "distinct steps",
        ),
        ("query --name nothing --exports {nowhere}", "choose from auc_approx"),
    ],
)
def test_invalid_input_prints_error_and_writes_no_output(
    spark, saved, tmp_path, capsys, command, complaint
):
    argv = [
        arg.format(nowhere=tmp_path / "nowhere", **vars(saved))
        for arg in command.split()
    ]
    assert cli.main([*argv, "--output", str(tmp_path)], spark) == 1
    assert complaint in capsys.readouterr().err
    assert not list(tmp_path.iterdir())
