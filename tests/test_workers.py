"""The library must not need to be installed: run a stream from a process started
in another folder."""

import os
import subprocess
import sys
import tempfile

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))

SCRIPT = """
import sys
sys.path.insert(0, {root!r})
from matchlake.session import build_session
from matchlake import entry_points as ep
spark = build_session("local[2]", spark__sql__shuffle__partitions="2")
rows = ep.run_stream_duplicate_match_ids(spark, {tables!r}).collect()
print("ROWS", len(rows))
"""


def test_stream_from_another_folder(data_root):
    tables_dir = os.path.join(data_root, "sf0.01")
    elsewhere = tempfile.mkdtemp(prefix="matchlake-cwd-")
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    out = subprocess.run(
        [sys.executable, "-c", SCRIPT.format(root=ROOT, tables=tables_dir)],
        cwd=elsewhere, env=env, capture_output=True, text=True, timeout=600,
    )
    assert "ROWS" in out.stdout, out.stderr[-3000:]
