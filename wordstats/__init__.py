"""Word statistics over large tables of community comments, on Spark.

Cleans and tokenizes raw comment dumps, ranks the most frequent words per
group with the group's measures, writes and compares stored reports, and
keeps word statistics current over a live change feed.
"""
