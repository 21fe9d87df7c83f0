"""Python workers run the Arrow-batched functions without importing this package themselves."""

import os
import subprocess
import sys
import tempfile

SCRIPT = """
import sys
sys.path.insert(0, PACKAGE_ROOT)  # visible to this process only, not to the Python workers
from pyspark.sql import SparkSession
from tallyspark.operators import fractions as FO

spark = (SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false")
         .config("spark.sql.shuffle.partitions", "2").getOrCreate())
df = spark.createDataFrame([(1, 1, [3, 6]), (2, 1, [1, 4]), (3, 2, [5, 0])], "frac_id long, batch_id long, frac array<long>")
print(sorted(tuple(r) for r in FO.reduce_fractions(df).collect()))
print(sorted(tuple(r) for r in FO.batch_sums(df).collect()))
spark.stop()
"""

TRENDS = """
import sys
sys.path.insert(0, PACKAGE_ROOT)  # visible to this process only, not to the Python workers
from pyspark.sql import SparkSession
from tallyspark.operators import fleet as FL

spark = (SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false")
         .config("spark.sql.shuffle.partitions", "2").getOrCreate())
days = spark.sql("SELECT date_add(DATE'2022-07-01', CAST(id AS INT)) AS date, 'a' AS serial_number, 'M' AS model, 2 * id AS smart_194_raw FROM range(3)")
print([tuple(r) for r in FL.temperature_trends(days).collect()])
spark.stop()
"""


def run_elsewhere(script: str) -> list[str]:
    package_root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    script = script.replace("PACKAGE_ROOT", repr(package_root))
    out = subprocess.run(
        [sys.executable, "-c", script], cwd=tempfile.mkdtemp(prefix="tallyspark-elsewhere-"),
        env=env, capture_output=True, text=True, timeout=600,
    )
    assert out.returncode == 0, out.stderr[-2000:]
    return out.stdout.strip().splitlines()


def test_udfs_run_when_started_elsewhere():
    lines = run_elsewhere(SCRIPT)
    assert lines[-2] == "[(1, 1, 2), (2, 1, 4), (3, None, None)]"
    assert lines[-1] == "[(1, 2, 3, 4), (2, 1, None, None)]"


def test_trends_run_when_started_elsewhere():
    assert run_elsewhere(TRENDS)[-1] == "[('a', 'M', 3, 2.0)]"
