"""Check that executors need only the text operators' dependencies, not this package."""

import os
import subprocess
import sys
from pathlib import Path

import corpus_pipeline

RUN_ALL_SCRIPT = """
import inspect, sys
sys.path.insert(0, sys.argv[1])
import corpus_pipeline
from settlecast.concurrency import map_concurrently
from settlecast.llm import queries
from settlecast.session import build_session

spark = build_session({"spark.sql.shuffle.partitions": "2", "spark.driver.memory": "3g"})
runs = [corpus_pipeline.run] + [
    function
    for name, function in inspect.getmembers(queries, inspect.isfunction)
    if "folder" in inspect.signature(function).parameters and name not in ("read_table", "_texts")
    and function.__module__ == queries.__name__
]
print(*map_concurrently(spark, lambda run: len(run(spark, sys.argv[2]).collect()), runs))
"""


def test_all_queries_run_without_package_on_executors(tiny, tmp_path):
    env = {name: value for name, value in os.environ.items() if name != "PYTHONPATH"}
    command = [
        sys.executable,
        "-c",
        RUN_ALL_SCRIPT,
        Path(corpus_pipeline.__file__).parent,
        tiny,
    ]
    stdout = subprocess.check_output(
        command, cwd=tmp_path, env=env, text=True, timeout=900
    )
    row_counts = list(map(int, stdout.splitlines()[-1].split()))
    assert len(row_counts) == 14 and all(row_counts)
