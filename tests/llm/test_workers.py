"""Executors need numpy and pyarrow, but not this package."""

import os
import subprocess
import sys

SCRIPT = """
import sys
sys.path.insert(0, sys.argv[1])  # the driver alone finds the package
from pyspark.sql import SparkSession
from landfall.llm.quality_neighbours import score_quality
from landfall.llm.toxicity import score_toxicity

spark = SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").config("spark.sql.shuffle.partitions", "2").getOrCreate()


def importable(batches):
    import importlib.util

    for batch in batches:
        yield batch.assign(id=int(importlib.util.find_spec("landfall") is not None))


assert spark.range(1).mapInPandas(importable, "id long").first()[0] == 0
docs = spark.createDataFrame([(i, f"some text {i}") for i in range(8)], "doc_id long, text string")
labels = spark.createDataFrame([(i, i % 2, i % 2) for i in range(8)], "doc_id long, quality int, toxic int")
assert score_quality(docs, labels).count() == 8 and score_toxicity(docs, labels).count() == 8
print("scored")
"""


def test_scores_without_the_package_on_workers(tmp_path):
    root = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    (tmp_path / "job.py").write_text(SCRIPT)
    run = subprocess.run([sys.executable, "job.py", root], cwd=tmp_path, env=env, capture_output=True, text=True, timeout=300)
    assert "scored" in run.stdout, run.stderr[-3000:]
