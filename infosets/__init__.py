"""infosets: maximally informative k-itemset mining on Spark DataFrames.

The package turns raw text, XML dump records or transaction files into
set-valued rows and a feature list, scores itemsets by joint entropy and
searches for highly informative k-itemsets with a global greedy miner and a
partitioned two-phase miner.  Every operator is a function from DataFrames to
DataFrames built from Spark's own expressions.
"""

__version__ = "0.1.0"
