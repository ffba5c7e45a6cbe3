"""quietfeed: find data sources that have gone silent, as Spark DataFrame jobs.

A *run* is one scraper pass over a territory's website.  The library reads raw
run records, normalises them into a seven-column run table and reports the
territories that used to yield items but now yield none, with the run where the
silence began.  Every step is a ``DataFrame -> DataFrame`` function, so the
stages can be reused on any keyed event history.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
