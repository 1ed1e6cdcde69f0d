"""panelspark: feature engineering and return-direction models for stock panels on Spark.

A panel row is one stock on one trading day with its 20 previous returns and
volume rates. The package cleans and profiles such panels, derives technical
indicators and sector features with DataFrame expressions and windows, and
trains, validates and applies classifiers with Spark MLlib.
"""

__version__ = "0.1.0"
