"""tally: election-result analytics on Apache Spark.

Raw two-ballot election feeds (cumulative result snapshots, reference lists and raw
JSON documents) are flattened into silver tables, modelled as a star schema of six
dimensions and two facts, validated, published, and analysed by a set of reports.
Everything is expressed with the DataFrame API so Catalyst plans it and executors
run it; nothing passes whole through the driver.
"""

__version__ = "0.1.0"
