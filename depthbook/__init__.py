"""depthbook: PySpark analytics for level-2 market-depth data.

Modules, from the edge inwards:

* ``sources``: fixed-schema readers of landed snapshots, feed messages and
  stored tables, batch and streaming;
* ``functions``: column expressions for book metrics, level lists and text;
* ``operators``: DataFrame-to-DataFrame operators (ticks, rollups, lookups,
  depth, health, subscribers, exports, arrivals, retention, quality);
* ``plans``: the stored tables on disk, the batch jobs, every query over a
  folder of tables, and reference SQL for the tests;
* ``streaming``: Structured Streaming jobs built on the same operators.
"""

__version__ = "0.1.0"
