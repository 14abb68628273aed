"""Column expressions shared by batch and streaming jobs.

All of them are built from Spark SQL built-ins, so they stay inside
whole-stage code generation and need no Python worker.
"""
