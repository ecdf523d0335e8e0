"""cuenca: Spark jobs for oil production and fuel price analytics.

The package loads CSV feeds about oil output and pump prices, stages them,
derives fact tables and serves the queries behind a dashboard.  Every step is
a DataFrame transformation, so Catalyst plans the whole pipeline and the same
code runs on a laptop or on a large cluster.

Layout:

* ``functions``  -- column expressions (title case, keys, month parsing).
* ``operators``  -- general DataFrame operators (reliable periods, share and
  rank, year-over-year change, rebasing, range position, streaks, checks).
* ``sources``    -- table schemas, raw table readers, CSV line parsing and
  versioned table publishing.
* ``plans``      -- the named jobs: staging, marts, reports, panels, dims,
  data tests, ingest and the daily refresh.
* ``streaming``  -- Structured Streaming versions of the price ingest and the
  monthly Brent mart.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
