"""Structured Streaming jobs that incrementally update tables as payroll files arrive.

Late payroll data must never be dropped, so there are no watermarks. Every job stores its checkpoint next to its table,
and restarting it on the same target resumes it without data loss or duplicates.
"""
