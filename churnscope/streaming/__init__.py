"""Structured Streaming jobs: weekly change counts, the subscriber merge, live KPIs, file landing.

Every stream runs from a checkpoint folder, so a restart resumes where it
stopped; writes inside ``foreachBatch`` are idempotent per batch, so a
replayed batch changes nothing.
"""
