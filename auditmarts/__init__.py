"""Spark jobs that transform operational audit data into validated reporting tables."""
