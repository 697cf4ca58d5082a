"""Structured Streaming jobs: the stream load and running stream reports.

Each job is ``readStream`` -> ``writeStream.foreachBatch`` (or a streaming
aggregation) with its checkpoint stored next to its output, so a restart
resumes where the last committed micro-batch ended and a re-run micro-batch
overwrites exactly what its failed attempt wrote.
"""
