"""Air-quality analytics on Spark.

Cleans station readings and uploaded sensor files, labels readings with a
PM2.5 risk level and air quality index, builds trend and location reports,
trains and evaluates a decision-tree risk classifier with Spark ML, and scores
requests in batches or as a Structured Streaming job.
"""

from smogline.config import CLASSES, FEATURES

__all__ = ["CLASSES", "FEATURES"]
