"""Structured Streaming jobs: live grading to the graded topic, sliding-window state,
the graded-reading archive and the anomaly job with its two sinks. Each job takes its
source, sinks and checkpoint folders as parameters and returns started queries."""

__all__ = [
    
]
