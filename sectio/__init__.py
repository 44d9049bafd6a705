"""Section-heading mining on Spark.

Imports encyclopedia page dumps and entity-link dumps, extracts and cleans
section headings, groups articles about the same entity across editions and
computes heading statistics, frequent itemsets, association rules and ranked
heading alignments for every pair of editions.  Every step is a
``DataFrame -> DataFrame`` function built from Spark SQL expressions, so a
whole flow is planned and optimised by Catalyst as one job.
"""

__version__ = "0.1.0"
