"""Tests that the README examples run as written."""

from __future__ import annotations

import re
from pathlib import Path

from tests.support import column


def test_readme_examples_run_in_order(spark):
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    namespace = {}
    for example in re.findall(r"```python\n(.*?)```", readme, re.DOTALL):
        exec(example, namespace)

    assert (
        column(namespace["valid"], "order_id"),
        column(namespace["invalid"], "order_id"),
    ) == ([1, 3], [2, 2, 3])
    assert column(namespace["saved"].quarantine, "amount") == [-3, 900]
    assert len(namespace["written"]) == 1
