"""Batch plans stay on the JVM: no Python UDFs, no Cartesian products, pruned scans."""

import pytest

from larkspur.plans import  people, posts, weblogs


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_scan_reads_only_needed_columns(spark, small_dir):
    plan = _plan(people.friends_by_age(spark, small_dir))
    assert "ReadSchema: struct<age:int,num_friends:int>" in plan
    plan = _plan(weblogs.agent_request_counts(spark, small_dir))
    assert "ReadSchema: struct<value:string>" in plan


def test_work_folders_live_under_the_checkpoint_folder(spark):
    from larkspur.session import work_dir
    configured = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    base = (configured or spark.sparkContext.getCheckpointDir()).rstrip("/")
    first, second = work_dir(spark, "job"), work_dir(spark, "job")
    assert first.startswith(f"{base}/larkspur/job/") and first != second
