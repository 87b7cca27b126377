"""Streaming jobs that incrementally update an output table as new source files arrive.

Each job stores all its recovery state in one ``state_dir``; without one it starts from scratch.
Results do not depend on arrival order, micro-batch boundaries or restarts, and late data is
never dropped.
"""
