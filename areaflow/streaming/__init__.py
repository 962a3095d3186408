"""Structured Streaming jobs over the case, trip and locality feeds.

Append-only ingests use Spark's file sink, whose metadata log gives exactly-once output
across restarts.  Jobs that maintain keyed state add each micro-batch's changed rows to a
table (:mod:`areaflow.streaming.tables`) whose readers keep the newest row of each key, so a
replayed batch changes nothing and a restart neither loses nor doubles rows.
"""
