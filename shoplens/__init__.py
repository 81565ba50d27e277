"""shoplens: clickstream and ad-click analytics on Spark DataFrames.

Batch reports (cohorts, category and page reports, area rankings) live in
``shoplens.operators``; the real-time ad job and other streams live in
``shoplens.streaming``; ``shoplens.plans`` holds one runnable job per report,
each taking ``(spark, data_dir)``.
"""

__all__ = ["operators", "sources", "functions", "plans", "streaming"]
