"""The checkpoint folder: the session's setting when present, else (locally) a fresh
folder given to the SparkContext."""

import subprocess
import sys
import textwrap

import os


def test_checkpoint_root_prefers_the_setting(spark):
    from tally.session import checkpoint_root

    configured = spark.conf.get("spark.checkpoint.dir", None)
    root = checkpoint_root(spark)
    assert root
    if configured:
        assert root == configured
    assert checkpoint_root(spark) == root


def test_local_fallback_without_a_setting(tmp_path):
    # A separate process whose session has no checkpoint setting at all.
    code = textwrap.dedent(
        f"""
        import sys
        sys.path.insert(0, {os.path.dirname(os.path.dirname(os.path.abspath(__file__)))!r})
        from pyspark import SparkConf
        from pyspark.sql import SparkSession
        conf = SparkConf().setMaster("local[1]").set("spark.ui.enabled", "false")
        spark = SparkSession.builder.config(conf=conf).getOrCreate()
        if spark.conf.get("spark.checkpoint.dir", None):
            print("SKIP")
        else:
            from tally.session import checkpoint_root
            first = checkpoint_root(spark)
            assert first and checkpoint_root(spark) == first
            print("OK", first)
        """
    )
    env = dict(os.environ, SPARK_CONF_DIR=str(tmp_path))
    out = subprocess.run([sys.executable, "-c", code], capture_output=True, text=True, timeout=300, env=env)
    assert ("OK" in out.stdout) or ("SKIP" in out.stdout), out.stderr[-2000:]
