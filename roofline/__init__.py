"""roofline: housing-market analytics on Spark.

Turns daily listing crawls (sale and rent observations, stored list and detail
pages, crawl markers) into current-state listing tables, change-only price
histories and daily district snapshots; computes market reports; and runs the
rental finder (watchlist, comparables, commutes, scoring) as DataFrame jobs.
"""
