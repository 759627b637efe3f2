"""Settings given to spark-submit hold."""

import os
import subprocess
import sys

SCRIPT = """
from tallybus.session import build_session
spark = build_session()
print("GOT", spark.sparkContext.master, spark.conf.get("spark.sql.shuffle.partitions"))
"""


def test_submitted_master_and_partitions_are_kept():
    submitted = "--master local[2] --conf spark.sql.shuffle.partitions=64 pyspark-shell"
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    env = os.environ | {"PYSPARK_SUBMIT_ARGS": submitted, "PYTHONPATH": root}
    out = subprocess.run([sys.executable, "-c", SCRIPT], env=env, capture_output=True, text=True, timeout=120)
    assert "GOT local[2] 64" in out.stdout, out.stderr[-2000:]
