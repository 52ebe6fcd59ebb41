"""funnelforge: conversion-funnel and experiment analytics on Apache Spark.

Operators are plain DataFrame -> DataFrame functions built from Spark's own
expressions (``funnelforge.operators``); ``funnelforge.plans`` chains them
into stored bronze, silver and gold layers and ready-to-run jobs;
``funnelforge.streaming`` keeps the same results current from arriving data.
"""

__version__ = "0.1.0"
