import datetime as dt
import os

from depthbook import __main__ as cli
from depthbook.plans import on_tables as Q


def test_cli_stream_changes_catch_up(spark, data_root, scratch):
    tables = os.path.join(data_root, "sf0.01")
    out = f"{scratch}/changes"
    from depthbook.sources import tables as io

    cli.run(spark, ["stream-changes", "--ticks-landing", io.file_glob(f"{tables}/tick_log.parquet"),
                    "--out", out, "--checkpoint", f"{scratch}/ck", "--catch-up"])
    emitted = spark.read.parquet(out)
    assert emitted.select("symbol").distinct().count() == Q.latest_per_symbol(spark, tables).count()
