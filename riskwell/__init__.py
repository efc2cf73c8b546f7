"""riskwell: company financial-risk analytics on Spark.

Reads analyst deliveries of company measures, accounting ratios and bankruptcy
filings, unifies them into one typed company table, analyses which measures
separate failing firms from healthy ones, trains and selects MLlib classifiers,
and scores company profiles in batch or as a stream.
"""

__version__ = "0.1.0"
