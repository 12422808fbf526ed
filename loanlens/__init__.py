"""loanlens: credit-risk analytics on retail-banking tables, written as Spark jobs.

The library cleans raw account, card, client, disposition, district, loan,
payment-order and transaction tables, joins them into one row per loan and
account holder, computes balance statistics over look-back windows before each
loan, encodes features, splits repeatably, trains random forests with MLlib and
reports evaluation metrics as DataFrames.

Layout:
    functions/  column expressions (dates, code translation, birth numbers)
    sources/    declared schemas and readers (parquet, delimited text, catalog)
    operators/  DataFrame -> DataFrame building blocks
    plans/      named jobs that read a folder of raw tables and return a result
    streaming/  Structured Streaming versions of the transaction jobs
"""

__version__ = "0.1.0"
