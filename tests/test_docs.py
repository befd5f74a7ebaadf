"""Test that the documentation lists every query and CLI command."""

import re
from pathlib import Path

from tillhouse.catalog import get_all_queries
from tillhouse.commands import COMMANDS

REPO_ROOT = Path(__file__).resolve().parents[1]


def test_every_query_is_documented():
    documented_queries = re.findall(
        r"^\| `(\w+)`",
        (REPO_ROOT / "docs/queries.md").read_text(encoding="utf-8"),
        re.MULTILINE,
    )
    assert documented_queries == list(get_all_queries())


def test_every_command_is_documented():
    readme = (REPO_ROOT / "README.md").read_text(encoding="utf-8")
    assert [name for name in COMMANDS if f"`{name}`" not in readme] == []
