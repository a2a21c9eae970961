"""Structured Streaming jobs over the live feeds.

Feed rows can arrive days late, and a late row can overwrite an earlier one. A watermark would either
drop these rows or retain days of feed data in the state store. These jobs keep their state in
day-partitioned tables instead, and each micro-batch recomputes only the affected results. Every step
is idempotent, so results do not depend on arrival order, batch boundaries or restarts.
"""
