import re
from pathlib import Path

from tillworks.catalog import all_queries


def test_every_query_is_documented():
    query_docs = (Path(__file__).parents[1] / "QUERIES.md").read_text("utf-8")
    assert sorted(re.findall(r"^\| `(\w+)`", query_docs, re.MULTILINE)) == sorted(
        all_queries()
    )
