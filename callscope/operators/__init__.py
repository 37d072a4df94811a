"""DataFrame-in, DataFrame-out building blocks.

Operators take a message DataFrame (the 18 export columns, usually plus
``export_file``) or a raw-line DataFrame and return a lazy DataFrame.  They
use built-in column expressions only, so Catalyst can prune columns, push
filters into the scan and plan partial aggregation before each shuffle.
"""
