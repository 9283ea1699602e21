"""Structured Streaming versions of the batch load steps.

Each job's table converges to the result of a batch computation over all rows, regardless of arrival
order, micro-batch boundaries or restarts. No job uses a watermark: corrections and redeliveries can
arrive at any time, so late data is never dropped.
"""
