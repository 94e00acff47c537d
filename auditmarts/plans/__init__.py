"""Reporting logic, expressed as DataFrame transformations that do not publish any output.

Each module defines its transformations first, followed by entry points of the form
``name(spark, data_dir)`` that apply them to a directory of source tables. The ``sql`` directory contains
the equivalent queries in plain SQL.
"""
