"""Spark-native analytics for public-safety incident records.

The library cleans and deduplicates raw incident feeds, flags gun-related
incidents with keyword rules, rolls them up per community area and month,
joins per-area socioeconomic indicators, answers dashboard and report
queries, and ranks areas by risk with logistic-regression and random-forest
models. Every operator is a DataFrame -> DataFrame function; the job
functions in :mod:`areawatch.plans.jobs` read the input tables from a folder
and compose the operators.
"""

__all__ = ["constants"]
