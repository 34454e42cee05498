"""Structured Streaming jobs that consume the change feed as its files arrive.

By default, each job processes all available data and stops. Its checkpoint is stored with its
output table, so rerunning it with the same ``output_dir``, on a schedule or after a failure,
resumes where it left off. With ``poll_seconds`` it keeps running and polls at that interval.

No job uses a watermark, because redelivered changes and reused ids must be detected however late
they arrive. History is tracked in Spark's keyed state, which is checkpointed and backed by RocksDB
unless the session configures another state store. Each micro-batch accesses only its own keys.
"""
