"""Structured Streaming jobs that update tables as feed deliveries and registrations arrive.

Data can arrive weeks late and must never be dropped, so none of these jobs uses a watermark. Each
job resumes from its checkpoint after a restart and handles replayed input idempotently.
"""
