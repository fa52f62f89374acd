"""The command-line runner lists the jobs and writes a job's result."""

import os

from offerlens.__main__ import jobs, main
from tests.oracle import data_dir


def test_every_job_is_listed():
    names = jobs()
    assert {"summarize_offers", "answer_requests", "stream_ingest_responses",
            "route_demand_supply"} <= set(names)
    assert len(names) >= 69


def test_runner_writes_the_result(spark, scratch):
    out = os.path.join(scratch, "top")
    assert main(["top_routes", data_dir("sf0.001"), out, "--format", "json"]) == 0
    written = spark.read.json(out)
    assert written.count() == spark.read.json(out).select("rank").distinct().count() > 0
