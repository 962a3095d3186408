"""areaflow: Spark jobs for per-area epidemic time series and the flows of people between areas.

From daily case reports, census text and origin-destination trips, the package builds
cumulative totals, growth, rolling incidence per 100,000 residents, mobility tables that
pair inbound trips with the incidence at their origin, weekly regional means, locality
rates for maps and data-quality reports.  Every operator is a plain DataFrame-to-DataFrame
function, so it composes with ``df.transform`` and runs wherever the caller's Spark
session runs.
"""

__version__ = "0.1.0"
