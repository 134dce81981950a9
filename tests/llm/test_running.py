"""Tests for task retries, executors without the package installed, and the command-line interface."""

import subprocess
import sys

import pytest
from pyspark import cloudpickle

from curbside.llm import decoding, html_extraction, max_plus, secret_scan
from curbside.llm.__main__ import main
from curbside.llm.curriculum import assign_schedules_round_robin, plan_mix
from curbside.llm.jaccard_join import similarity_components
from curbside.llm.substring_dedup import remove_repeated_passages
from tests.llm.support import collect_by_id, documents, prose
from tests.support import fail_first_task_attempt


@pytest.mark.parametrize(
    "operator",
    [
        similarity_components,
        remove_repeated_passages,
        lambda docs: plan_mix(docs, assign_schedules_round_robin(docs)),
    ],
    ids=["join", "passages", "mix"],
)
def test_task_retries_do_not_change_results(spark, operator):
    docs = documents(
        spark,
        [prose(seed % 8) + " more" * (seed % 3) for seed in range(20)],
        sources=["a", "b"] * 10,
    )
    assert collect_by_id(operator(fail_first_task_attempt(docs))) == collect_by_id(
        operator(docs)
    )


def test_task_functions_unpickle_without_package_installed(tmp_path):
    pickled_functions = cloudpickle.dumps(
        [
            decoding.unwrap,
            html_extraction.main_text,
            max_plus.best_path,
            secret_scan.redact,
        ]
    )
    unpickle_script = "import pickle, sys; sys.modules['curbside'] = None; pickle.load(sys.stdin.buffer)"
    subprocess.run(
        [sys.executable, "-c", unpickle_script],
        input=pickled_functions,
        cwd=tmp_path,
        check=True,
    )


def test_cli_runs_query_and_writes_output(spark, data_root, tmp_path):
    main(
        [
            "page_texts",
            "--data",
            str(data_root / "sf0.001"),
            "--output",
            str(tmp_path / "texts"),
        ]
    )
    assert (
        spark.read.parquet(str(tmp_path / "texts")).filter("n_chars > 0").count() == 50
    )
