"""Tests that every query and CLI command is documented."""

import re
from pathlib import Path

import pytest

from storefront import cli
from storefront.queries import QUERIES

ROOT = Path(__file__).resolve().parent.parent


def test_every_query_is_in_the_catalogue():
    catalogue = (ROOT / "docs" / "queries.md").read_text(encoding="utf-8")
    assert sorted(re.findall(r"^\| `(\w+)`", catalogue, re.MULTILINE)) == sorted(
        QUERIES
    )


def test_every_command_is_in_the_readme(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    commands = re.findall(r"^ {4}([a-z-]+)", capsys.readouterr().out, re.MULTILINE)
    readme = (ROOT / "README.md").read_text(encoding="utf-8")
    assert commands
    assert [
        name for name in commands if not re.search(rf"(`|storefront ){name}\b", readme)
    ] == []
