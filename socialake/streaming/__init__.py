"""Structured Streaming versions of the cleaning, session, activity, notification and cache jobs."""
