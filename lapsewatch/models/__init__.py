"""Fitting, explaining and comparing churn classifiers with Spark ML."""
