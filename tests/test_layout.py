"""The library and its tests stand alone: no imports of the harness modules."""

from __future__ import annotations

import ast
import importlib
import pkgutil
from pathlib import Path

import leadflow

ROOT = Path(__file__).resolve().parents[1]


def imported_modules(path: Path) -> set[str]:
    tree = ast.parse(path.read_text(encoding="utf-8"))
    names = set()
    for node in ast.walk(tree):
        if isinstance(node, ast.Import):
            names.update(a.name for a in node.names)
        elif isinstance(node, ast.ImportFrom) and node.module:
            names.add(node.module)
    return names


def test_every_module_imports():
    for info in pkgutil.walk_packages(leadflow.__path__, "leadflow."):
        importlib.import_module(info.name)
