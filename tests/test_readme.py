"""Tests that the README example runs and that the documented jobs exist."""

import re
from pathlib import Path

from tablewright.cli import discover_jobs
from tablewright.sources.catalog import PROPERTIES, read_table

README = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")


def test_operator_example_runs(spark, tiny_dir, capsys):
    namespace = {"spark": spark, "properties": read_table(spark, tiny_dir, PROPERTIES)}
    exec(re.search(r"```python\n(.*?)```", README, re.DOTALL)[1], namespace)
    assert "LassoLars" in capsys.readouterr().out
    assert namespace["clustered"].select("cluster").dropna().distinct().count() == 4


def test_documented_jobs_exist():
    assert set(re.findall(r"`([a-z]+(?:-[a-z]+)+)`", README)) <= set(discover_jobs())
