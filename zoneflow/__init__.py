"""zoneflow: vehicle movement and emission analytics around landmarks, on Spark.

Traces and message feeds become typed observations; observations are matched to every
landmark within a radius and aggregated per event-time window, in batch or as a stream.
See ``zoneflow.plans`` for batch jobs and ``zoneflow.streaming`` for streaming jobs.
"""

__version__ = "0.1.0"
