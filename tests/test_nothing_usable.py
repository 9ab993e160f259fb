"""Every query copes with empty tables and with an archive of co-op matches only."""

import inspect
import os

import pytest
from pyspark.sql import functions as F

from matchlake import entry_points as ep
from matchlake.sources import tables

QUERIES = sorted(n for n, f in inspect.getmembers(ep, inspect.isfunction) if n.startswith("run_"))


@pytest.fixture(scope="module")
def folders(spark, data_root, tmp_path_factory):
    """A folder of empty tables and one whose matches are all co-op matches."""
    source, root = os.path.join(data_root, "sf0.001"), tmp_path_factory.mktemp("tables")
    for name in (tables.MATCH_RECORDS, tables.MATCH_LINES, tables.API_PAGES, tables.SEQ_RANGES, tables.RANGE_DONE):
        table = tables.read_table(spark, source, name)
        table.limit(0).write.parquet(tables.table_path(str(root / "empty"), name))
        if name == tables.MATCH_RECORDS:
            table = table.withColumn("lobby_type", F.lit(4))
        elif name == tables.MATCH_LINES:
            table = table.withColumn("line", F.regexp_replace("line", '"lobby_type": ?[0-9]+', '"lobby_type":4'))
        table.write.parquet(tables.table_path(str(root / "coop"), name))
    return root


@pytest.mark.parametrize("name", QUERIES)
def test_runs(spark, folders, name):
    for folder in ("empty", "coop"):
        getattr(ep, name)(spark, str(folders / folder)).collect()
