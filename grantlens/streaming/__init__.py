"""Streaming jobs that consume the crawl feed and incrementally update stored tables.

Records can arrive weeks late and must not be dropped, so no watermark can bound Spark's state
store. State is kept in the output tables instead, where it uses no executor memory and is
committed together with the results.
"""
