"""DataFrame-to-DataFrame operators.  They know nothing of sources or sinks,
so the same code serves a table, a file replay and a live stream.
"""
