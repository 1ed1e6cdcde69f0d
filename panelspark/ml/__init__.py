"""Learners, splits, validation and scoring with Spark MLlib."""
