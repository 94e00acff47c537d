"""Batch jobs that run plans, validate the results and publish them to a warehouse folder.

Each module ends with entry points of the form ``name(spark, data_dir, output_dir=None)``, which run
the job on a folder of source tables and return its main result. If ``output_dir`` is omitted, the warehouse
is a temporary folder that exists for the lifetime of the application.
"""
