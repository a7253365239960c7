import os
import pathlib

# Python workers need the package too; they start with this environment.
_root = str(pathlib.Path(__file__).parents[2])
os.environ["PYTHONPATH"] = os.pathsep.join(filter(None, [_root, os.environ.get("PYTHONPATH")]))
