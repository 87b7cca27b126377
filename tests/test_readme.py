"""Test that the README's Python examples run as written."""

import re
from pathlib import Path

import pytest

README = Path(__file__).parents[1] / "README.md"
EXAMPLES = re.findall(
    r"```python\n(.*?)```", README.read_text(encoding="utf-8"), re.DOTALL
)


@pytest.mark.parametrize("example", EXAMPLES, ids=["job", "operators"])
def test_readme_example_runs(spark, sample_dir, example):
    exec(example, {"spark": spark, "data_dir": sample_dir})
