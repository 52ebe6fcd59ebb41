"""DataFrame operators: funnel, experiments, click-stream, quality, insights."""
