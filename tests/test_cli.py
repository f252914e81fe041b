"""The command line and its job catalogue."""

from __future__ import annotations

import contextlib
import io

from tallyflow.__main__ import main
from tallyflow.plans import catalog, text


def test_catalogue_lists_every_job_once():
    names = [n for names in catalog.JOB_NAMES.values() for n in names]
    assert len(names) == len(set(names)) == len(catalog.jobs())
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        assert main(["list"]) == 0
    assert len(out.getvalue().splitlines()) == len(names)
    assert all(catalog.describe(n) for n in names)


def test_run_writes_the_result(spark, data_dir, tmp_path):
    out = io.StringIO()
    target = str(tmp_path / "counts")
    with contextlib.redirect_stdout(out):
        assert main(["run", "word_count", f"{data_dir}/sf0.001", "--show", "3", "--out", target]) == 0
    written = {r.word: r.cnt for r in spark.read.parquet(target).collect()}
    assert written == {r.word: r.cnt for r in text.word_count(spark, f"{data_dir}/sf0.001").collect()}
    assert out.getvalue().splitlines()[0] == "word | cnt"


def test_unknown_job_is_refused(spark, data_dir):
    with contextlib.redirect_stdout(io.StringIO()), contextlib.redirect_stderr(io.StringIO()):
        assert main(["run", "no_such_job", f"{data_dir}/sf0.001"]) == 2
