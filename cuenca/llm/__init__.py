"""Operators that prepare text corpora for model training.

Every operator takes and returns DataFrames and names the columns it reads by
argument.  The functions named after what they compute and taking (spark,
folder) apply an operator with production settings to the whole table.
"""
