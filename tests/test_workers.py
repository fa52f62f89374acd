"""Functions that Spark sends to Python workers on machines without this library."""

import subprocess
import sys

import pyarrow as pa
from pyspark import cloudpickle

from offerlens.sources import responses

LOAD = "import sys, pickle; f = pickle.load(sys.stdin.buffer); print(f(*{args!r}))"


def on_a_worker(function, *args) -> str:
    """What a function prints in a Python process that can't import the library."""
    run = subprocess.run([sys.executable, "-I", "-c", LOAD.format(args=args)], input=cloudpickle.dumps(function),
                         cwd="/", capture_output=True, check=True)
    return run.stdout.decode().strip()


def test_response_files_are_read():
    assert '"id": "7"' in on_a_worker(responses._shaper(responses.OFFERS_JSON), '[{"id": "7"}]')
    assert on_a_worker(responses._kind_walker(), '[{"id": "7"}]') == "[('id', 'string', 1)]"
