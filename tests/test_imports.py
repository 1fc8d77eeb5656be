"""Every library module imports on its own, without the entry module or check tools."""

from __future__ import annotations

import os
import pkgutil
import subprocess
import sys

import rankweave

IMPORTS = """
import importlib, sys
for name in sys.argv[1:]:
    importlib.import_module(name)
print(*(m for m in sys.modules if m.split(".")[0] in ("_checks", "__spark_entry__")))
"""


def test_all_modules_import():
    """Runs in a process of its own: other tests may have imported anything here."""
    names = [m.name for m in pkgutil.walk_packages(rankweave.__path__, "rankweave.")]
    assert len(names) > 20
    root = os.path.dirname(rankweave.__path__[0])
    env = os.environ | {"PYTHONPATH": os.pathsep.join([root, os.environ.get("PYTHONPATH", "")])}
    done = subprocess.run([sys.executable, "-c", IMPORTS, *names], env=env, capture_output=True, text=True)
    assert done.returncode == 0, done.stderr
    assert done.stdout.strip() == ""
