"""Estimators and models beyond the ones Spark ML ships."""
