"""linkgauge: network-quality analytics on Spark.

Raw speed tests are summarised into nearest-rank percentiles per period and
geography/network granularity, scored from 0 to 1 against configurable rule
sets, and explored through roll-ups, trends and audits of the stored tables.
Every operator is a plain function from DataFrames to a DataFrame.
"""

__all__ = ["schemas"]
