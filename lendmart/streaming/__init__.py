"""Tables maintained incrementally with Structured Streaming.

Records can arrive months late and correct earlier ones, so no watermark could safely expire a key's state. The jobs
therefore keep state in persisted tables and merge each micro-batch idempotently: a replay after a restart is a no-op.
"""
