"""Batch jobs.

A job is a function ``(spark, data_dir, ...) -> DataFrame`` that reads the tables in ``data_dir``.
Most also take ``workspace``, the directory where results are persisted for reuse; see
:class:`panelcast.sources.workspace.Workspace`. Once ``plant_panel`` has run in a workspace, jobs
on plant series read its saved panel instead of rescanning the reports.
"""
