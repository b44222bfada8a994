"""brickyard: warehouse modelling and product-analytics jobs on Apache Spark.

The package turns raw events and periodic snapshots into modelled tables and
metrics: cumulative and slowly changing dimensions, deduplicated facts, date
lists and activity bitmaps, reduced array facts, property graphs, growth
accounting, funnels, dashboard pre-aggregates, experiment analysis,
data-quality gates and event-time streaming windows.

Layout:

* ``functions``  -- column expressions (parsing, classification, bit maths).
* ``operators``  -- reusable DataFrame -> DataFrame building blocks.
* ``sources``    -- table readers and writers (partitioned, bucketed, upserts).
* ``plans``      -- the jobs: each takes ``(spark, data_dir)`` and returns a DataFrame.
* ``streaming``  -- Structured Streaming jobs over the traffic topic.
"""

__version__ = "0.1.0"
