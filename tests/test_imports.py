"""Every module of the library imports on its own."""

from __future__ import annotations

import subprocess
import sys
from pathlib import Path

SCRIPT = """
import importlib, pkgutil, sys
import clickflow
names = [m.name for m in pkgutil.walk_packages(clickflow.__path__, "clickflow.")]
for name in names:
    importlib.import_module(name)
assert len(names) > 20
assert not {"_checks", "__spark_entry__"} & set(sys.modules)
"""


def test_all_modules_import_without_entry_points():
    subprocess.run([sys.executable, "-c", SCRIPT], check=True, cwd=Path(__file__).parents[1])
