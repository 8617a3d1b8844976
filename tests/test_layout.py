"""The library stands alone: it imports neither the entry-point file nor the driver-side
checks folder, and names no data folder of its own."""

import pathlib
import re

PACKAGE = pathlib.Path(__file__).resolve().parent.parent / "tableshape"


def test_library_imports_nothing_outside_itself():
    for path in PACKAGE.rglob("*.py"):
        text = path.read_text(encoding="utf-8")
        assert not re.search(r"^\s*(from|import)\s+(_checks|__spark_entry__)\b", text, re.M), path
        assert "/root/" not in text, path
