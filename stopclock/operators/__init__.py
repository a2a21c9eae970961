"""DataFrame transformations, independent of input and output paths.

Most are lazy and only build a query plan. Those that iterate or reuse an expensive result trigger
jobs and materialise intermediate results in the session's checkpoint directory.

General building blocks: keys, changes, series, quantiles, graph.
Feed-to-dashboard pipeline: feeds, delays, matching, dimensions, facts, repair, kpis, reports.
Data quality and timetables: feed_quality, downloads, timetable, service.
Delay analysis: punctuality, regularity, passengers, predictions, disruptions, alerts, sketches.
Vehicle and geospatial analysis: fleet, lines, traces, proximity, network.
Back office: staff, orders.
"""
