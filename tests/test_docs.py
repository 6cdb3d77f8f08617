"""Check that the documentation lists every CLI command and built-in query."""

import inspect
import re
from pathlib import Path

from tarn.cli import COMMANDS
from tarn.queries.directory import QUERIES

ROOT = Path(__file__).resolve().parent.parent


def test_readme_lists_every_command():
    readme = (ROOT / "README.md").read_text(encoding="utf-8")
    assert [
        command.name for command in COMMANDS if f"`{command.name}`" not in readme
    ] == []


def read_documented_queries():
    markdown = (ROOT / "docs" / "queries.md").read_text(encoding="utf-8")
    return re.findall(r"^\| `(\w+)` \| (.+) \| (.+) \|$", markdown, re.MULTILINE)


def test_documented_queries_match_docstrings():
    summaries = {
        name: inspect.getdoc(query).splitlines()[0] for name, query in QUERIES.items()
    }
    assert {
        name: summary for name, summary, _ in read_documented_queries()
    } == summaries
