import os
import subprocess
import sys
from pathlib import Path

import tastegrid
from tastegrid import cli
from tastegrid.plans import tuning
from tests.support import dense
from tests.support.compare import assert_rows


def test_cli_options_match_job_parameters():
    arguments = ["implicit_grid_search", "in", "--ranks", "4", "8", "--iterations", "2"]
    assert vars(cli.build_parser().parse_args(arguments)) == {
        "job": tuning.implicit_grid_search,
        "folder": "in",
        "ranks": [4, 8],
        "regs": (0.8, 8.0, 80.0),
        "iterations": 2,
        "result": None,
        "conf": [],
    }


def test_help_and_readme_list_every_job():
    readme = (Path(tastegrid.__file__).parent.parent / "README.md").read_text()
    usage = cli.build_parser().format_help()
    for name in cli.find_jobs():
        assert name in usage and f"`{name}`" in readme


def test_job_runs_without_package_on_executor_pythonpath(
    spark, quirky, tmp_path, output
):
    root = str(Path(tastegrid.__file__).parent.parent)
    launcher = f"import sys; sys.path.insert(0, {root!r}); from tastegrid.cli import main; main()"
    subprocess.run(
        [
            sys.executable,
            "-c",
            launcher,
            "linear_least_squares",
            quirky.folder,
            "--result",
            output,
        ],
        cwd=tmp_path,
        env={name: value for name, value in os.environ.items() if name != "PYTHONPATH"},
        check=True,
        timeout=300,
    )
    assert_rows(spark.read.parquet(output), dense.least_squares(quirky))
