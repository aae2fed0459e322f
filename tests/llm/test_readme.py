"""Check that the examples in the ``assayer.llm`` README run as written."""

from __future__ import annotations

import re
from importlib import resources

from assayer import llm
from tests.support import column


def test_readme_examples_run_in_order(spark):
    namespace = {}
    readme = resources.files(llm).joinpath("README.md").read_text(encoding="utf-8")
    for example in re.findall(r"```python\n(.*?)```", readme, re.DOTALL):
        exec(example, namespace)
    assert column(namespace["mixture"], "doc_id") == [1, 3]
    assert namespace["third"].first().token_ids == [
        *namespace["encoded"].filter("doc_id = 3").first().token_ids,
        50256,
    ]
