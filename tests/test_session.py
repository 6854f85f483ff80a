"""Shared folders come from the session's settings."""

from shopwise.session import ensure_checkpoint_dir, new_run_folder, shared_root, warehouse_root


def test_shared_folders_follow_the_session(spark):
    root = shared_root(spark)
    assert root == spark.conf.get("spark.checkpoint.dir").rstrip("/")
    first, second = new_run_folder(spark, "job"), new_run_folder(spark, "job")
    assert first != second and first.startswith(root + "/shopwise/job/")
    assert warehouse_root(spark).endswith("warehouse")
    ensure_checkpoint_dir(spark)
    assert spark.sparkContext.getCheckpointDir() is not None


def test_local_session_without_checkpoint_setting_gets_its_own_folder(data_root, tmp_path):
    import os
    import subprocess
    import sys

    repo = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    code = f"""
import sys
sys.path.insert(0, {repo!r})
from pyspark.sql import SparkSession
spark = (SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false")
         .config("spark.sql.shuffle.partitions", "2")
         .config("spark.sql.warehouse.dir", {str(tmp_path / 'wh')!r}).getOrCreate())
assert spark.conf.get("spark.checkpoint.dir", None) is None
from shopwise.plans import streams
print("rows", streams.stream_monthly_visits(spark, {data_root + '/sf0.001'!r}).count())
"""
    env = dict(os.environ, SPARK_CONF_DIR=str(tmp_path))
    done = subprocess.run([sys.executable, "-c", code], env=env, capture_output=True, text=True, timeout=600)
    assert done.returncode == 0, done.stderr[-2000:]
    assert "rows " in done.stdout


def test_settings_given_from_outside_survive():
    import os
    import subprocess
    import sys

    repo = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    code = ("from shopwise.session import build_session; s = build_session(); "
            "print('got', s.sparkContext.master, s.conf.get('spark.sql.shuffle.partitions'))")
    env = dict(os.environ, PYSPARK_SUBMIT_ARGS="--master local[1] --conf spark.sql.shuffle.partitions=77 pyspark-shell")
    done = subprocess.run([sys.executable, "-c", code], cwd=repo, env=env, capture_output=True, text=True, timeout=600)
    assert "got local[1] 77" in done.stdout, done.stderr[-2000:]
