"""Check that the docs list every query and that their example commands parse."""

import re
import shlex
from pathlib import Path

from cabledger.cli import build_parser
from cabledger.ready_made import QUERIES

ROOT = Path(__file__).parents[1]


def test_all_queries_are_documented():
    _, queries_section = (
        (ROOT / "docs/queries.md").read_text(encoding="utf-8").split("## Batch jobs")
    )
    assert sorted(
        re.findall(r"^\| `(\w+)` \|", queries_section, re.MULTILINE)
    ) == sorted(QUERIES)


def test_example_commands_parse():
    doc_paths = [ROOT / "README.md", *ROOT.glob("docs/*.md")]
    text = "\n".join(path.read_text(encoding="utf-8") for path in doc_paths)
    examples = re.findall(r"^python -m cabledger (.*)$", text, re.MULTILINE)
    parser = build_parser()
    assert examples and all(
        parser.parse_args(shlex.split(line)).command for line in examples
    )
