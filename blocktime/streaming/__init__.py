"""Structured Streaming jobs.

Each job maintains its tables and checkpoint in its ``output`` directory. When restarted with the
same directory, it resumes without losing or duplicating rows. No job uses a watermark, because
flight records must be processed however late they arrive.
"""
