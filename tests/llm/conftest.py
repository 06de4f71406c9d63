"""The corpus tests use the library's shared session; its Python workers import the library too."""

import os
from pathlib import Path

ROOT = str(Path(__file__).parents[2])
os.environ["PYTHONPATH"] = os.pathsep.join([ROOT, *filter(None, [os.environ.get("PYTHONPATH")])])
