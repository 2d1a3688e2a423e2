"""The Python code run inside tasks travels with the job, not as a package."""

import subprocess
import sys
import tempfile

import numpy as np
from pyspark import cloudpickle

from roofatlas.functions import hexcell as HC
from roofatlas.operators import exact_arrow

_LOAD = """
import sys, pickle
import numpy as np, pandas as pd
sys.path = [p for p in sys.path if "repo" not in p]
f = pickle.loads(open(sys.argv[1], "rb").read())
out = f(pd.Series([37.3615593, None]), pd.Series([-122.0553238, 0.0]))
print(format(int(out.iloc[0]), "x"), out.isna().iloc[1])
"""


def test_cell_udf_runs_without_the_package(spark):
    func = HC._cell_udf(5).func
    path = tempfile.mktemp(suffix=".pkl")
    with open(path, "wb") as fh:
        fh.write(cloudpickle.dumps(func))
    work = tempfile.mkdtemp()
    done = subprocess.run(
        [sys.executable, "-c", _LOAD, path], cwd=work, capture_output=True, text=True, env={"PATH": "/usr/bin:/bin"}
    )
    assert done.returncode == 0, done.stderr
    assert done.stdout.split() == ["85283473fffffff", "True"]


def test_arrow_test_runs_without_the_package():
    import roofatlas.operators.spatial_join  # registers the module to travel by value

    assert roofatlas.operators.spatial_join.exact_arrow is exact_arrow
    path = tempfile.mktemp(suffix=".pkl")
    with open(path, "wb") as fh:
        fh.write(cloudpickle.dumps(exact_arrow.exact_hits))
    code = (
        "import sys, pickle\n"
        "sys.path = [p for p in sys.path if 'repo' not in p]\n"
        "f = pickle.loads(open(sys.argv[1], 'rb').read())\n"
        "print(f.__name__)\n"
    )
    done = subprocess.run(
        [sys.executable, "-c", code, path], cwd=tempfile.mkdtemp(), capture_output=True, text=True,
        env={"PATH": "/usr/bin:/bin"},
    )
    assert done.returncode == 0, done.stderr
    assert done.stdout.strip() == "exact_hits"
    assert np.asarray([1]).size == 1
