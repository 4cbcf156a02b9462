"""Marketplace analytics on Spark.

Turns raw order, item, payment, review, customer, product, seller and
geolocation tables into one item-grain feature table and runs the analyses
that read it: profiling, reports, rank tests, text analytics, a review-outcome
classifier and seller segmentation. Every job is a DataFrame / Spark ML plan.
"""

__version__ = "0.1.0"
