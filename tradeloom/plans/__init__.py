"""Batch jobs that write data: polling, syncing, history tracking, archiving and repairs."""
